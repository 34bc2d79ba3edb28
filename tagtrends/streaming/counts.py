"""Streaming hashtag counts over the post stream.

* ``dedup_posts`` drops re-delivered posts with streaming de-duplication on
  ``post_id``.  Without a watermark the seen ids stay in the state store
  (RocksDB keeps them off-heap), so a copy is dropped however late it comes;
  ``within`` bounds the state when copies are known to arrive close together.
* Windowed counts are written as per-batch increments: each micro-batch
  counts its own rows per window and tag and writes them under its batch id.
  Late rows simply count in their own window; no window state is held, and
  the result is the sum of the increments.
* Running totals use Spark's streaming aggregation in ``update`` mode, so
  each batch emits the new totals of the tags it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtrends import schemas
from tagtrends.config import DEFAULT_RULES, CleanerRules
from tagtrends.functions.hashtags import is_valid_hashtag, normalise_hashtag, post_token_array
from tagtrends.streaming.common import BatchLog, read_batches, run_bounded, write_batch

WINDOW_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def dedup_posts(stream: DataFrame, within: str | None = None) -> DataFrame:
    """Each post_id passes once.  ``within`` (e.g. ``"1 day"``) bounds state."""
    if within:
        return stream.withWatermark("ts", within).dropDuplicatesWithinWatermark(["post_id"])
    return stream.dropDuplicates(["post_id"])


def tag_occurrences(posts: DataFrame, rules: CleanerRules = DEFAULT_RULES,
                    keep: tuple[str, ...] = ("ts",)) -> DataFrame:
    """Standard hashtag occurrences of (already de-duplicated) posts."""
    tokens = posts.where(F.col("text").contains("#")).select(
        *keep, F.explode(post_token_array("text")).alias("token"))
    return tokens.where(is_valid_hashtag(F.col("token"), "standard", rules)).select(
        *keep, normalise_hashtag(F.col("token"), "standard", rules).alias("hashtag"))


def window_counts(tags: DataFrame, length: str = "10 seconds", slide: str | None = None,
                  time_col: str = "ts", keys: tuple[str, ...] = ()) -> DataFrame:
    """Counts per epoch-aligned window ``[start, start+length)`` and tag."""
    w = F.window(time_col, length, slide) if slide else F.window(time_col, length)
    grouped = tags.groupBy(*keys, w.alias("w"), "hashtag").agg(F.count(F.lit(1)).alias("cnt"))
    return grouped.select(*keys, F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "hashtag", "cnt")


def summed_increments(increments: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Final window counts: the per-batch increments added up."""
    return increments.groupBy(*keys, "window_start", "window_end", "hashtag").agg(
        F.sum("cnt").alias("cnt"))


def _sum_log(rows: DataFrame) -> DataFrame:
    return summed_increments(rows).withColumn("batch_id", F.lit(None).cast("long"))


def run_window_counts(spark: SparkSession, stream: DataFrame, work: str,
                      length: str = "10 seconds", slide: str | None = None,
                      rules: CleanerRules = DEFAULT_RULES,
                      compact_every: int = 100) -> DataFrame:
    """One bounded run of the windowed count over a Parquet post stream.

    ``work`` holds the checkpoint and the increments; calling again with the
    same ``work`` resumes.  Every ``compact_every`` batches the increments so
    far are folded into one compacted version, so the final read does not
    grow with the number of batches.  Returns the counts over everything
    seen so far.
    """
    posts = dedup_posts(stream.where(F.col("text").contains("#")).select("post_id", "ts", "text"))
    log = BatchLog(spark, f"{work}/increments", WINDOW_COUNT_SCHEMA, _sum_log, compact_every)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        log.write(window_counts(tag_occurrences(batch, rules), length, slide), batch_id)

    run_bounded(posts, f"{work}/checkpoint", on_batch)
    return log.read().drop("batch_id")


def run_dedup_posts(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Run the de-duplicating pass and return every post that passed, once."""
    posts = dedup_posts(stream)
    out = f"{work}/posts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    run_bounded(posts, f"{work}/checkpoint", on_batch)
    schema = T.StructType(schemas.POSTS.fields + [T.StructField("batch_id", T.LongType())])
    return read_batches(spark, out, schema).drop("batch_id")


def _newest_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hashtag").agg(F.max_by("cnt", "batch_id").alias("cnt"),
                                       F.max("batch_id").alias("batch_id"))


def run_running_totals(spark: SparkSession, stream: DataFrame, work: str,
                       rules: CleanerRules = DEFAULT_RULES,
                       compact_every: int = 100) -> DataFrame:
    """All-time totals per tag; each batch writes the totals it changed.

    Every ``compact_every`` batches the newest totals so far are folded into
    one compacted version.  Returns the newest total of every tag.
    """
    posts = dedup_posts(stream.where(F.col("text").contains("#")).select("post_id", "ts", "text"))
    totals = tag_occurrences(posts, rules, keep=()).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("cnt"))
    schema = T.StructType([T.StructField("hashtag", T.StringType()),
                           T.StructField("cnt", T.LongType()),
                           T.StructField("batch_id", T.LongType())])
    log = BatchLog(spark, f"{work}/updates", schema, _newest_totals, compact_every)
    run_bounded(totals, f"{work}/checkpoint", log.write, output_mode="update")
    return log.read().drop("batch_id")
