"""Stored counts that follow the feed's delete notices, and the feed checked against the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtrends.config import DEFAULT_RULES, CleanerRules
from tagtrends.functions.hashtags import is_valid_hashtag, normalise_hashtag, post_token_array
from tagtrends.operators.regions import assign_regions
from tagtrends.sources import feed
from tagtrends.streaming.common import BatchLog, run_bounded, write_batch
from tagtrends.streaming.counts import window_counts
from tagtrends.streaming.regional import countable_posts, load_streamed_counts

def surviving_posts(stream: DataFrame, languages=("en",), rules: CleanerRules = DEFAULT_RULES) -> DataFrame:
    """Changes to the counts by posts and delete notices of the feed: ts, lat, lon, tags, sign.

    Each post counts once and is taken back once, whichever of post and notice comes first.
    Messages without an id all count and stay.  The state has one entry per countable post and
    notice, with the post's tags instead of its text, and when post and notice first came: all
    rows of a batch have its time.  What this batch brought is the change.  For output mode "update".
    """
    events = feed.feed_posts_and_deletions(stream)
    tags = F.transform(F.filter(post_token_array("text"), lambda x: is_valid_hashtag(x, "standard", rules)),
                       lambda x: normalise_hashtag(x, "standard", rules))
    posts = countable_posts(events.where("not deleted"), languages).select(
        "post_id", "ts", "lat", "lon", tags.alias("tags"), F.lit(False).alias("deleted")).where("size(tags) > 0")
    notices = events.where("deleted").select("post_id", "ts", "lat", "lon", F.lit(None).cast("array<string>").alias("tags"), "deleted")
    now = F.current_timestamp()
    followed = posts.where("post_id is not null").unionByName(notices).withColumn("at", now).groupBy("post_id").agg(
        F.min(F.when(~F.col("deleted"), F.struct("at", "ts", "lat", "lon", "tags"))).alias("post"),
        F.min(F.when(F.col("deleted"), F.col("at"))).alias("gone")).withColumn("now", now)
    sign = F.when(F.expr("post.at = now and gone is null"), 1).when(F.expr("post.at < now and gone = now"), -1)
    changes = followed.select("post.ts", "post.lat", "post.lon", "post.tags", sign.alias("sign")).where("sign is not null")
    return changes.unionByName(posts.where("post_id is null").select("ts", "lat", "lon", "tags", F.lit(1).alias("sign")))


def run_retractions(spark: SparkSession, stream: DataFrame, quarantine_stream: DataFrame, regions: DataFrame,
                    work: str, length: str = "10 seconds") -> DataFrame:
    """Window counts per region of the posts that still exist, kept in a table partitioned by region.

    Every batch stages its changes, and the load adds them to what is stored.  Messages
    that can't be decoded go to a quarantine table.  Calling again with the same ``work`` resumes.
    """
    def on_changes(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("ts", "lat", "lon", "sign", F.explode("tags").alias("hashtag"))
        signed = assign_regions(rows, regions)
        counts = [window_counts(signed.where(F.col("sign") == sign), length, keys=("abbr",)).withColumn("cnt", F.col("cnt") * sign)
                  for sign in (1, -1)]
        changes = counts[0].unionByName(counts[1]).groupBy("abbr", "window_start", "window_end", "hashtag").agg(F.sum("cnt").alias("cnt"))
        write_batch(changes.where("cnt != 0").withColumn("written_at", F.current_timestamp()), f"{work}/region_counts", batch_id,
                    partition_cols=("abbr",))

    run_bounded(surviving_posts(stream), f"{work}/checkpoint_counts", on_changes, output_mode="update")
    run_bounded(feed.feed_message_quarantine(quarantine_stream), f"{work}/checkpoint_quarantine",
                lambda batch, batch_id: write_batch(batch, f"{work}/quarantine", batch_id))
    return load_streamed_counts(spark, work).select("abbr", "window_start", "window_end", "hashtag", "cnt")


GAP_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("archived_ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("matched", T.BooleanType()),
    T.StructField("batch_id", T.LongType())])


def _newest_sides(rows: DataFrame) -> DataFrame:
    columns = ("archived_ts", "received_at", "matched")
    return rows.groupBy("post_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("x"), F.max("batch_id").alias("batch_id")).select(
        "post_id", "x.*", "batch_id")


def run_archive_gaps(spark: SparkSession, archive: DataFrame, messages: DataFrame, work: str, limit_s: int = 6 * 3600,
                     compact_every: int = 100) -> DataFrame:
    """Posts that the archive or the feed lacks, or that lie over ``limit_s`` seconds apart in the two.

    Both streams meet in one state per post_id: the archive's time and the times of its
    messages.  Either side may come first, and however late, so the state keeps every id.  Each
    batch writes the ids that it changed, and the newest row of an id holds.
    Columns: post_id, archived_ts, received_at (of the first message).
    """
    received = feed.decode_feed_messages(messages).select("post_id", F.lit(None).cast("timestamp").alias("ts"), "received_at")
    both = archive.select("post_id", "ts", F.lit(None).cast("timestamp").alias("received_at")).unionByName(received)
    sides = both.where("post_id is not null").groupBy("post_id").agg(F.min("ts").alias("archived_ts"), F.collect_set("received_at").alias("times"))
    apart = F.exists("times", lambda t: F.abs(F.unix_micros(t) - F.unix_micros("archived_ts")) <= limit_s * 1_000_000)
    found = sides.select("post_id", "archived_ts", F.array_min("times").alias("received_at"), F.coalesce(apart, F.lit(False)).alias("matched"))
    log = BatchLog(spark, f"{work}/sides", GAP_SCHEMA, _newest_sides, compact_every)
    run_bounded(found, f"{work}/checkpoint", log.write, output_mode="update")
    return log.read().where("not matched").select("post_id", "archived_ts", "received_at")
