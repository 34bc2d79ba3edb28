"""Ready-to-run streaming jobs over the tables of one folder.

Each function takes ``(spark, base_dir)``, reads a table of ``base_dir`` as
a Parquet file stream, runs the query to the end of the available input
with ``availableNow`` (a later run with the same work folder resumes), and
returns the final result as a DataFrame.  Work folders (checkpoints, state,
outputs) are fresh folders below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtrends.operators.cases import latest_case_totals
from tagtrends.operators.examples import example_posts
from tagtrends.operators.stored import lead_topics, region_topics_ordered
from tagtrends.plans.report import assemble_report, write_report_version
from tagtrends.session import apply_streaming_conf, materialize, scratch_path
from tagtrends.sources import feed, maps
from tagtrends.sources import tables as t
from tagtrends.streaming import alerts, corrections, counts, heavy_hitters, regional, report_refresh


def _start(spark: SparkSession, name: str) -> str:
    apply_streaming_conf(spark)
    return scratch_path(spark, name)


def _stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return t.read_stream_table(spark, base_dir, name)


def stream_tumbling_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag counts per 10-second event-time window over the post stream."""
    work = _start(spark, "stream_tumbling")
    return counts.run_window_counts(spark, _stream(spark, base_dir, "posts"), work,
                                    "10 seconds").select("window_start", "window_end",
                                                         "hashtag", "cnt")


def stream_sliding_tag_counts(spark: SparkSession, base_dir: str, length: str = "30 seconds",
                              slide: str = "10 seconds") -> DataFrame:
    """Tag counts over sliding event-time windows (30 s every 10 s by default)."""
    work = _start(spark, "stream_sliding")
    return counts.run_window_counts(spark, _stream(spark, base_dir, "posts"), work, length,
                                    slide).select("window_start", "window_end", "hashtag",
                                                  "cnt")


def stream_running_tag_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time totals per tag, updated after every micro-batch."""
    work = _start(spark, "stream_running")
    return counts.run_running_totals(spark, _stream(spark, base_dir, "posts"), work)


def stream_dedup_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post passes the stream once, however late a copy arrives."""
    work = _start(spark, "stream_dedup")
    return counts.run_dedup_posts(spark, _stream(spark, base_dir, "posts"), work)


def stream_latest_region_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's latest non-empty 10-second window, kept as JSON."""
    work = _start(spark, "stream_snapshot")
    return regional.run_latest_region_snapshot(spark, _stream(spark, base_dir, "posts"),
                                               t.regions(spark, base_dir), work)


def stream_line_tag_windows(spark: SparkSession, base_dir: str, region: str = "HQ"
                            ) -> DataFrame:
    """Tag counts per 10-second arrival window of relayed lines for one region."""
    work = _start(spark, "stream_lines")
    return regional.run_line_tag_windows(spark, _stream(spark, base_dir, "relay_lines"), region,
                                         work)


def stream_region_tag_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag counts per region and window straight from the raw feed."""
    work = _start(spark, "stream_feed")
    return regional.run_feed_region_windows(spark, _stream(spark, base_dir, "feed_messages"),
                                            _stream(spark, base_dir, "feed_messages"),
                                            t.regions(spark, base_dir), work)


def approx_stream_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags with at least 1% of a region's occurrences, in bounded memory."""
    work = _start(spark, "stream_heavy_hitters")
    return heavy_hitters.run_stream_heavy_hitters(spark, _stream(spark, base_dir, "posts"),
                                                  t.regions(spark, base_dir), work)


def report_refresh_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The regional report, republished after every micro-batch of counts."""
    work = _start(spark, "report_refresh")
    features = maps.map_features(t.map_files(spark, base_dir))
    latest = latest_case_totals(t.case_reports(spark, base_dir))
    return report_refresh.run_report_refresh(
        spark, _stream(spark, base_dir, "tag_window_counts"), features,
        t.regions(spark, base_dir), latest, t.posts(spark, base_dir), work)


def stream_feed_to_report(spark: SparkSession, base_dir: str, every_s: float = 1,
                          for_s: float = 1) -> DataFrame:
    """From the raw feed to the published report: the feed is counted as a stream for
    a set time, its counts are loaded into the count table, and the topics and their
    example posts come from there and from the feed's own messages."""
    work = _start(spark, "feed_to_report")
    regions = t.regions(spark, base_dir)
    regional.run_feed_region_windows(spark, _stream(spark, base_dir, "feed_messages"),
                                     _stream(spark, base_dir, "feed_messages"), regions, work,
                                     every_s=every_s, for_s=for_s)
    topics = materialize(region_topics_ordered(regional.load_streamed_counts(spark, work)))
    messages = feed.decode_feed_messages(t.feed_messages(spark, base_dir)).where(
        "post_id is not null").withColumnRenamed("created_at", "ts")
    examples = example_posts(messages, lead_topics(regions, topics), 10, differing_copies=True)
    report = assemble_report(maps.map_features(t.map_files(spark, base_dir)), regions, topics,
                             latest_case_totals(t.case_reports(spark, base_dir)), examples)
    path = write_report_version(report, f"{work}/reports", 1)
    return spark.read.parquet(f"{path}/rows")


def retract_deleted_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional window counts from the raw feed, with deleted posts taken back out."""
    work = _start(spark, "retractions")
    return corrections.run_retractions(spark, _stream(spark, base_dir, "feed_messages"), _stream(spark, base_dir, "feed_messages"),
                                       t.regions(spark, base_dir), work)


def feed_archive_gaps(spark: SparkSession, base_dir: str, limit_s: int = 6 * 3600) -> DataFrame:
    """Posts that the archive or the feed lost, or that came over ``limit_s`` seconds apart."""
    work = _start(spark, "archive_gaps")
    return corrections.run_archive_gaps(spark, _stream(spark, base_dir, "posts"), _stream(spark, base_dir, "feed_messages"), work, limit_s)


def stream_topic_alerts(spark: SparkSession, base_dir: str, min_cnt: int = 5, factor: float = 3) -> DataFrame:
    """One alert whenever a hashtag suddenly takes off in a region."""
    work = _start(spark, "topic_alerts")
    return alerts.run_topic_alerts(spark, _stream(spark, base_dir, "posts"), t.regions(spark, base_dir), work, min_cnt, factor)
