"""Bounded-memory heavy hitters per region over the post stream.

Each region keeps a Misra-Gries summary of at most ``k`` counters.  A
micro-batch is counted exactly (a normal aggregation with map-side
combining), added to the previous summary, and reduced again: per region
the (k+1)-th largest counter value is subtracted from every counter and
non-positive counters are dropped.  Summaries merged this way keep the
Misra-Gries guarantee (Agarwal et al., "Mergeable summaries", 2012): for a
region with N occurrences, ``c - N/(k+1) <= estimate <= c``.  Only the top
``k+1`` counters of a region matter for the reduction, so it runs as a
``WindowGroupLimit`` and never sorts a region's whole batch in one task.

The summary is a small table (at most ``k`` rows per region) stored per
batch id; a replayed batch finds its version already written and skips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtrends.operators.ranking import rank_within
from tagtrends.streaming.common import path_exists, run_bounded
from tagtrends.streaming.counts import dedup_posts
from tagtrends.streaming.regional import countable_posts, regional_occurrences

SUMMARY_SCHEMA = T.StructType([
    T.StructField("abbr", T.StringType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("est_cnt", T.LongType()),
])
TOTALS_SCHEMA = T.StructType([
    T.StructField("abbr", T.StringType()),
    T.StructField("n", T.LongType()),
])


def merge_summaries(summary: DataFrame, batch_counts: DataFrame, k: int) -> DataFrame:
    """Add exact batch counts (abbr, hashtag, cnt) to a summary and reduce to k."""
    added = summary.select("abbr", "hashtag", F.col("est_cnt").alias("c")).unionByName(
        batch_counts.select("abbr", "hashtag", F.col("cnt").alias("c")))
    summed = added.groupBy("abbr", "hashtag").agg(F.sum("c").alias("c"))
    top = rank_within(summed, ["abbr"], [F.col("c").desc(), F.col("hashtag").asc()], "_r",
                      1, k + 1)
    cut = top.groupBy("abbr").agg(
        F.max(F.when(F.col("_r") == k + 1, F.col("c"))).alias("_cut"))
    reduced = top.join(cut, "abbr").select(
        "abbr", "hashtag", (F.col("c") - F.coalesce(F.col("_cut"), F.lit(0))).alias("est_cnt"))
    return reduced.where(F.col("est_cnt") > 0)


def heavy_hitters(summary: DataFrame, totals: DataFrame, support: float = 0.009) -> DataFrame:
    """Tags whose estimate reaches ``support`` of their region's occurrences."""
    return summary.join(totals, "abbr").where(
        F.col("est_cnt") >= F.lit(support) * F.col("n")).select("abbr", "hashtag", "est_cnt")


def _versions(spark, root):
    from tagtrends.sinks.publish import published_versions
    return published_versions(spark, root)


def run_stream_heavy_hitters(spark: SparkSession, stream: DataFrame, regions: DataFrame, work: str,
                             k: int = 1000, support: float = 0.009) -> DataFrame:
    """Maintain per-region summaries over the post stream; return the heavy hitters.

    With the default ``k = 1000`` the error is below 0.1% of a region's
    occurrences, so every tag with at least 1% appears and none under 0.9%.
    """
    from tagtrends.sinks.publish import (mark_complete, publish_version, staging_path,
                                         version_path)
    # The summaries are bounded; the ids of countable posts are kept to drop copies.
    posts = dedup_posts(countable_posts(stream))
    root = f"{work}/summaries"

    def load(version):
        if version is None:
            return (spark.createDataFrame([], SUMMARY_SCHEMA),
                    spark.createDataFrame([], TOTALS_SCHEMA))
        base = version_path(root, version)
        return (spark.read.schema(SUMMARY_SCHEMA).parquet(f"{base}/summary"),
                spark.read.schema(TOTALS_SCHEMA).parquet(f"{base}/totals"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if path_exists(spark, version_path(root, version)):
            return
        # every earlier batch has published its version
        summary, totals = load(version - 1 if batch_id else None)
        counts = regional_occurrences(batch, regions).groupBy(
            "abbr", "hashtag").agg(
            F.count(F.lit(1)).alias("cnt")).persist()
        new_summary = merge_summaries(summary, counts, k)
        new_totals = totals.unionByName(counts.groupBy("abbr").agg(
            F.sum("cnt").alias("n"))).groupBy("abbr").agg(F.sum("n").alias("n"))
        stage = staging_path(root, version)
        new_summary.write.mode("overwrite").parquet(f"{stage}/summary")
        new_totals.write.mode("overwrite").parquet(f"{stage}/totals")
        mark_complete(spark, stage)
        publish_version(spark, root, version)
        counts.unpersist()

    run_bounded(posts, f"{work}/checkpoint", on_batch)
    versions = _versions(spark, root)
    summary, totals = load(versions[-1] if versions else None)
    return heavy_hitters(summary, totals, support)

