"""Regional streaming jobs: per-region window counts, snapshots and the
relayed-line count.

Posts are joined to the region boxes inside each micro-batch (a broadcast of
the small region list), so one query serves all regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtrends import schemas
from tagtrends.config import DEFAULT_RULES, CleanerRules
from tagtrends.functions.hashtags import is_valid_hashtag, normalise_hashtag, split_tokens
from tagtrends.operators.posts import language_filter
from tagtrends.operators.ranking import by_count_then_tag, rank_within
from tagtrends.operators.regions import assign_regions
from tagtrends.sinks.files import write_count_table, write_region_json_snapshot
from tagtrends.session import materialize
from tagtrends.sources import feed
from tagtrends.streaming.common import path_exists, read_batches, run_bounded, write_batch
from tagtrends.streaming.counts import (
    dedup_posts,
    summed_increments,
    tag_occurrences,
    window_counts,
)

REGION_WINDOW_SCHEMA = T.StructType([
    T.StructField("abbr", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def countable_posts(posts: DataFrame, languages=("en",)) -> DataFrame:
    """The posts that can count in a region, with the columns that this takes.

    Streams choose them before they remove copies: copies are equal, and the
    state then holds no ids of posts that never count.
    """
    return posts.where(language_filter(languages)).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("ts").isNotNull()
        & F.col("text").contains("#")).select("post_id", "ts", "lang", "lat", "lon", "text")


def regional_occurrences(posts: DataFrame, regions: DataFrame, languages=("en",),
                         rules: CleanerRules = DEFAULT_RULES) -> DataFrame:
    """(abbr, ts, hashtag) for each standard tag of de-duplicated posts, per
    region whose box holds the post."""
    tags = tag_occurrences(countable_posts(posts, languages), rules, keep=("ts", "lat", "lon"))
    return assign_regions(tags, regions).drop("lat", "lon")


def regional_window_counts(posts: DataFrame, regions: DataFrame, length: str = "10 seconds",
                           languages=("en",), rules: CleanerRules = DEFAULT_RULES) -> DataFrame:
    """Counts per region, window and tag of de-duplicated posts."""
    return window_counts(regional_occurrences(posts, regions, languages, rules),
                         length, keys=("abbr",))


def latest_window_update(previous: DataFrame, increments: DataFrame, batch_id: int) -> DataFrame:
    """New snapshot rows for the regions in ``increments``.

    A region's latest window is the greatest window start with a tag.  If the
    batch reaches a newer window the snapshot becomes that window's counts;
    if it adds to the current window the counts grow; rows for older windows
    leave it as it is.  Regions already written by this batch id (a replay)
    are skipped.
    """
    touched = increments.select("abbr").distinct()
    prev = previous.join(touched, "abbr", "left_semi")
    applied = prev.where(F.col("batch_id") >= batch_id).select("abbr").distinct()
    prev = prev.join(applied, "abbr", "left_anti")
    inc = increments.join(applied, "abbr", "left_anti")
    both = prev.select("abbr", "window_start", "window_end", "hashtag", "cnt").unionByName(
        inc.select("abbr", "window_start", "window_end", "hashtag", "cnt"))
    newest = both.groupBy("abbr").agg(F.max("window_start").alias("_latest"))
    current = both.join(newest, "abbr").where(F.col("window_start") == F.col("_latest"))
    summed = current.groupBy("abbr", "window_start", "window_end", "hashtag").agg(
        F.sum("cnt").alias("cnt"))
    return summed.withColumn("batch_id", F.lit(batch_id).cast("long"))


def run_latest_region_snapshot(spark: SparkSession, stream: DataFrame, regions: DataFrame, work: str,
                               length: str = "10 seconds") -> DataFrame:
    """Keep each region's latest non-empty window as JSON partitioned by region.

    Each batch overwrites only the regions it touched; a batch with no tags
    for a region leaves that region's snapshot alone.
    """
    posts = dedup_posts(countable_posts(stream))
    snap = f"{work}/snapshot"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        inc = regional_window_counts(batch, regions, length)
        previous = read_snapshot(spark, snap)
        rows = latest_window_update(previous, inc, batch_id).checkpoint(eager=True)
        if not rows.isEmpty():
            write_region_json_snapshot(rows, snap)

    run_bounded(posts, f"{work}/checkpoint", on_batch)
    return read_snapshot(spark, snap).drop("batch_id")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], REGION_WINDOW_SCHEMA)
    return spark.read.schema(REGION_WINDOW_SCHEMA).json(path).select(
        *REGION_WINDOW_SCHEMA.fieldNames())


def preview_top(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest counts of each window, highest first."""
    return rank_within(counts, ["window_start"], by_count_then_tag(), "_r", 1, n).orderBy(
        "window_start", "_r").drop("_r")


def run_line_tag_windows(spark: SparkSession, stream: DataFrame, region: str, work: str,
                         length: str = "10 seconds",
                         rules: CleanerRules = DEFAULT_RULES
                         ) -> DataFrame:
    """Count hashtags of relayed text lines per window of arrival time.

    Lines split on single spaces only.  Each non-empty batch is written as
    JSON under ``work/counts/region=<region>/batch_id=N``, and the top ten of each
    of its windows under ``work/preview/region=<region>/batch_id=N``.
    """
    lines = stream
    out = f"{work}/counts/region={region}"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        toks = batch.where(F.col("line").contains("#")).select(
            "arrived_at", F.explode(split_tokens("line")).alias("token"))
        tags = toks.where(is_valid_hashtag(F.col("token"), "standard", rules)).select(
            "arrived_at", normalise_hashtag(F.col("token"), "standard", rules).alias("hashtag"))
        counts = window_counts(tags, length, time_col="arrived_at").persist()
        if not counts.isEmpty():
            write_batch(counts, out, batch_id, fmt="json")
            write_batch(preview_top(counts), f"{work}/preview/region={region}", batch_id, fmt="json")
        counts.unpersist()

    run_bounded(lines, f"{work}/checkpoint", on_batch)
    schema = T.StructType([f for f in REGION_WINDOW_SCHEMA.fields if f.name != "abbr"])
    counts = summed_increments(read_batches(spark, out, schema, fmt="json"))
    return counts.select(F.lit(region).alias("region"), "window_start", "window_end",
                         "hashtag", "cnt")


def run_feed_region_windows(spark: SparkSession, stream: DataFrame, quarantine_stream: DataFrame,
                            regions: DataFrame, work: str, length: str = "10 seconds",
                            every_s: float | None = None, for_s: float = 0) -> DataFrame:
    """Count hashtags per region and window straight from raw feed messages.

    Two queries read the feed folder: one decodes, de-duplicates on the post
    id (messages without one all count) and appends per-batch counts to a table partitioned by region; the
    other sets aside undecodable messages in a quarantine table.  Both resume
    from their own checkpoints, and run for ``for_s`` seconds if ``every_s`` is given.
    """
    decoded = countable_posts(feed.feed_posts(stream))
    posts = dedup_posts(decoded.where(F.col("post_id").isNotNull())).unionByName(
        decoded.where(F.col("post_id").isNull()))
    table = f"{work}/region_counts"
    quarantine = f"{work}/quarantine"

    def on_counts(batch: DataFrame, batch_id: int) -> None:
        counts = regional_window_counts(batch, regions, length)
        write_batch(counts.withColumn("written_at", F.current_timestamp()), table, batch_id,
                    partition_cols=("abbr",))

    def on_bad(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, quarantine, batch_id)

    run_bounded(posts, f"{work}/checkpoint_counts", on_counts, every_s=every_s, for_s=for_s)
    run_bounded(feed.feed_message_quarantine(quarantine_stream), f"{work}/checkpoint_quarantine",
                on_bad, every_s=every_s, for_s=for_s)
    counts = read_batches(spark, table, REGION_WINDOW_SCHEMA)
    return summed_increments(counts, keys=("abbr",))


def load_streamed_counts(spark: SparkSession, work: str) -> DataFrame:
    """Load the counts that a stream staged since the last load into a table partitioned by region.

    Counts of one window from several batches are added up, negative ones too; what falls to
    0 is not returned.  Only regions with new counts are read and replaced.  Every region's
    greatest ``batch_id`` tells which batches it has, so loading again after a crash adds nothing twice.
    """
    table, done = f"{work}/count_table", f"{work}/loaded"
    stored = read_batches(spark, table, schemas.TAG_WINDOW_COUNTS)
    last = read_batches(spark, done, T.StructType([T.StructField("batch_id", T.LongType())])).agg(F.max("batch_id")).first()[0]
    staged = read_batches(spark, f"{work}/region_counts", schemas.TAG_WINDOW_COUNTS)
    fresh = staged if last is None else staged.where(F.col("batch_id") > last)
    newest = fresh.agg(F.max("batch_id")).first()[0]
    if newest is not None:
        regions = [r.abbr for r in fresh.select("abbr").distinct().collect()]
        old = stored.where(F.col("abbr").isin(regions))
        known = old.groupBy("abbr").agg(F.max("batch_id").alias("known"))
        new = fresh.join(known, "abbr", "left").where("known is null or batch_id > known").drop("known")
        merged = materialize(old.unionByName(new).groupBy("abbr", "window_start", "window_end", "hashtag").agg(
            F.sum("cnt").alias("cnt"), F.max("batch_id").alias("batch_id"), F.max("written_at").alias("written_at")))
        write_count_table(merged, table)
        spark.createDataFrame([(newest,)], "batch_id long").write.mode("append").parquet(done)
        stored = read_batches(spark, table, schemas.TAG_WINDOW_COUNTS)
    return stored.where("cnt != 0")
