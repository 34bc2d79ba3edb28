"""Alerts for hashtags that suddenly take off in a region, raised while posts stream in.

Posts are counted per region, tag and hour, and an hour is held against the tag's usual
count: its mean over the 24 hours before.  One alert is raised when a tag takes off, and
none again until it has been back at its usual count for an hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtrends.streaming.common import BatchLog, read_batches, run_bounded, write_batch
from tagtrends.streaming.counts import dedup_posts, summed_increments
from tagtrends.streaming.regional import REGION_WINDOW_SCHEMA, countable_posts, regional_window_counts

USUAL_HOURS = 24
_RAISED = (T.StructType().add("abbr", "string").add("hashtag", "string").add("hour_start", "timestamp")
           .add("cnt", "long").add("usual", "double").add("batch_id", "long"))
_FIRST = T.StructType().add("ts", "timestamp").add("batch_id", "long")


def topic_alerts(hourly: DataFrame, first_post: DataFrame, min_cnt: int = 5, factor: float = 3) -> DataFrame:
    """The hours in which an armed tag counts at least ``min_cnt`` and over ``factor`` times its usual count.

    ``hourly`` has one row per abbr, hashtag and hour_start with its cnt; hours without the
    tag have none and count 0.  ``first_post`` has one row with the earliest ``ts``; the first
    24 hours from there raise nothing, since nothing is usual yet.  An alert disarms its tag in
    its region until an hour's count is at most usual.

    Columns: abbr, hashtag, hour_start, cnt, usual.
    """
    if factor < 1:
        raise ValueError(f"factor must be at least 1, not {factor}")
    by_hour = Window.partitionBy("abbr", "hashtag").orderBy("_hour")
    day_before = by_hour.rangeBetween(-USUAL_HOURS, -1)
    hour = F.floor(F.unix_seconds("hour_start") / 3600)
    start = first_post.select(F.floor(F.unix_seconds(F.min("ts")) / 3600) + USUAL_HOURS)
    rows = hourly.withColumn("_hour", hour).select(
        "*", F.coalesce(F.sum("cnt").over(day_before), F.lit(0)).alias("_sum"),
        # an hour without the tag lies between this row and the one before: the tag is armed
        F.coalesce(F.col("_hour") - F.lag("_hour").over(by_hour) > 1, F.lit(True)).cast("int").alias("_after_gap"))
    high = (F.col("cnt") >= min_cnt) & (F.col("cnt") * USUAL_HOURS > F.lit(factor) * F.col("_sum")) & (F.col("_hour") >= start.scalar())
    marked = rows.select(
        "*", F.sum("_after_gap").over(by_hour).alias("_run"),
        F.when(high, True).when(F.col("cnt") * USUAL_HOURS <= F.col("_sum"), False).alias("_high"))
    earlier = Window.partitionBy("abbr", "hashtag", "_run").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    return marked.withColumn("_disarmed", F.coalesce(F.last("_high", ignorenulls=True).over(earlier), F.lit(False))).where(
        "_high and not _disarmed").select("abbr", "hashtag", "hour_start", "cnt", (F.col("_sum") / USUAL_HOURS).alias("usual"))


def _sum_hours(rows: DataFrame) -> DataFrame:
    return summed_increments(rows, ("abbr",)).withColumn("batch_id", F.lit(None).cast("long"))


def run_topic_alerts(spark: SparkSession, stream: DataFrame, regions: DataFrame, work: str, min_cnt: int = 5,
                     factor: float = 3, compact_every: int = 100) -> DataFrame:
    """Raise alerts over a post stream; calling again with the same ``work`` resumes.

    Each batch adds its posts to their own hours, however late they come, looks again at the
    tags that it touched, and writes the alerts not raised before to ``work/raised``: each one
    once, also across restarts.  Returns the alerts that hold by all counts so far; one that
    late posts have since explained away stays in ``work/raised`` alone.
    """
    log = BatchLog(spark, f"{work}/hours", REGION_WINDOW_SCHEMA, _sum_hours, compact_every)
    first = BatchLog(spark, f"{work}/first", _FIRST,
                     lambda rows: rows.agg(F.min("ts").alias("ts"), F.max("batch_id").alias("batch_id")), compact_every)
    raised = f"{work}/raised"

    def alerts(hours: DataFrame) -> DataFrame:
        return topic_alerts(hours.select("abbr", "hashtag", F.col("window_start").alias("hour_start"), "cnt"),
                            first.read(), min_cnt, factor)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counts = regional_window_counts(batch, regions, "1 hour").persist()
        log.write(counts, batch_id)
        now = alerts(log.read(upto=batch_id).join(counts.select("abbr", "hashtag").distinct(), ["abbr", "hashtag"], "left_semi"))
        before = read_batches(spark, raised, _RAISED).where(F.col("batch_id") < batch_id)
        write_batch(now.join(before, ["abbr", "hashtag", "hour_start"], "left_anti"), raised, batch_id)
        counts.unpersist()

    run_bounded(stream.select("ts"), f"{work}/checkpoint_first", lambda batch, n: first.write(batch.agg(F.min("ts").alias("ts")), n))
    run_bounded(dedup_posts(countable_posts(stream)), f"{work}/checkpoint_hours", on_batch)
    return alerts(log.read())
