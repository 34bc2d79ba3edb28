"""Streaming jobs: final results equal the DuckDB statements and the batch
jobs; stopping and resuming neither loses nor repeats input."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tagtrends.operators.counts import region_hashtag_counts
from tagtrends.plans import jobs as batch_jobs
from tagtrends.sources import tables as t
from tagtrends.streaming import counts as stream_counts
from tagtrends.streaming import corrections_sql, jobs, streaming_sql
from tests.conftest import data_root
from tests.oracle import diff, duck, duck_rows, spark_rows

CASES = {
    "stream_tumbling_tag_counts": streaming_sql.STREAM_TUMBLING_TAG_COUNTS,
    "stream_sliding_tag_counts": streaming_sql.STREAM_SLIDING_TAG_COUNTS,
    "stream_running_tag_totals": streaming_sql.STREAM_RUNNING_TAG_TOTALS,
    "stream_dedup_posts": streaming_sql.STREAM_DEDUP_POSTS,
    "stream_latest_region_snapshot": streaming_sql.STREAM_LATEST_REGION_SNAPSHOT,
    "stream_line_tag_windows": streaming_sql.STREAM_LINE_TAG_WINDOWS,
    "stream_region_tag_windows": streaming_sql.STREAM_REGION_TAG_WINDOWS,
    "stream_feed_to_report": streaming_sql.STREAM_FEED_TO_REPORT,
    "stream_topic_alerts": streaming_sql.STREAM_TOPIC_ALERTS,
    "retract_deleted_posts": corrections_sql.RETRACT_DELETED_POSTS,
    "feed_archive_gaps": corrections_sql.FEED_ARCHIVE_GAPS,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    got = spark_rows(getattr(jobs, name)(spark, base))
    want = duck_rows(duck(base), CASES[name])
    assert got == want, diff(got, want)


def test_report_refresh_equals_batch_report(spark, sf_small):
    streamed = spark_rows(jobs.report_refresh_stream(spark, sf_small))
    batch = spark_rows(batch_jobs.regional_report(spark, sf_small))
    assert streamed == batch, diff(streamed, batch)


def test_heavy_hitters_bounds(spark):
    base = os.path.join(data_root(), "sf0.01")
    got = {(r.abbr, r.hashtag): r.est_cnt
           for r in jobs.approx_stream_heavy_hitters(spark, base).collect()}
    exact = region_hashtag_counts(t.posts(spark, base), t.regions(spark, base))
    totals = {r.abbr: r.n for r in exact.groupBy("abbr").agg(F.sum("cnt").alias("n")).collect()}
    for r in exact.collect():
        n = totals[r.abbr]
        key = (r.abbr, r.hashtag)
        if r.cnt >= 0.01 * n:
            assert key in got, key
        if r.cnt < 0.009 * n:
            assert key not in got, key
        if key in got:
            assert r.cnt - 0.001 * n <= got[key] <= r.cnt


def _split_posts(spark, base, folder, parts):
    """Write the posts table as ``parts`` files in arrival (post_id) order."""
    posts = t.posts(spark, base)
    staged = os.path.join(folder, "all")
    posts.repartitionByRange(parts, "post_id").write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def test_resume_after_stop_counts_each_file_once(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="tagtrends-resume-")
    files = _split_posts(spark, sf_small, folder, 3)
    incoming = os.path.join(folder, "incoming")
    os.makedirs(incoming)
    work = os.path.join(folder, "work")
    totals = []
    for f in files:
        os.link(f, os.path.join(incoming, os.path.basename(f)))
        stream = t.read_stream_folder(spark, incoming, "posts")
        result = stream_counts.run_window_counts(spark, stream, work)
        totals.append(result.agg(F.sum("cnt")).first()[0])
    again = stream_counts.run_window_counts(spark, t.read_stream_folder(spark, incoming, "posts"),
                                            work)
    assert again.agg(F.sum("cnt")).first()[0] == totals[-1]
    assert totals == sorted(totals)
    want = duck_rows(duck(sf_small), streaming_sql.STREAM_TUMBLING_TAG_COUNTS)
    got = spark_rows(again.select("window_start", "window_end", "hashtag", "cnt"))
    assert got == want, diff(got, want)


def test_report_refresh_restarts_after_a_half_made_index(spark, sf_small):
    from tagtrends.operators.cases import latest_case_totals
    from tagtrends.plans import report_sql
    from tagtrends.sources import maps
    from tagtrends.streaming.report_refresh import run_report_refresh
    work = tempfile.mkdtemp(prefix="tagtrends-refresh-")
    os.makedirs(os.path.join(work, "example_index", "_temporary"))
    args = (maps.map_features(t.map_files(spark, sf_small)), t.regions(spark, sf_small),
            latest_case_totals(t.case_reports(spark, sf_small)), t.posts(spark, sf_small), work)
    for _ in range(2):  # the second run finds nothing new and returns the same report
        got = run_report_refresh(spark, t.read_stream_table(spark, sf_small, "tag_window_counts"), *args)
        assert spark_rows(got) == duck_rows(duck(sf_small), report_sql.REGIONAL_REPORT)


def test_every_window_has_its_preview(spark, sf_small):
    from tagtrends.streaming.regional import run_line_tag_windows
    work = tempfile.mkdtemp(prefix="tagtrends-preview-")
    counts = run_line_tag_windows(spark, t.read_stream_table(spark, sf_small, "relay_lines"), "HQ", work)
    shown = spark.read.json(os.path.join(work, "preview"))
    assert shown.select("window_start").distinct().count() == counts.select("window_start").distinct().count()
    assert shown.groupBy("window_start").count().where("count > 10").count() == 0


def test_messages_without_an_id_all_count(spark):
    from tagtrends.streaming.regional import run_feed_region_windows
    # made-up messages: two without an id, and one delivered twice
    body = ('"created_at": "Fri Apr 10 00:07:14 +0000 2020", "lang": "en", "text": "#mask",'
            ' "coordinates": {"type": "Point", "coordinates": [5.0, 5.0]}}')
    rows = [f"{{{body}", f"{{{body}", f'{{"id_str": "x1", {body}', f'{{"id_str": "x1", {body}']
    folder = tempfile.mkdtemp(prefix="tagtrends-feed-")
    spark.createDataFrame([(r,) for r in rows], "payload string").selectExpr(
        "timestamp'2020-04-10 00:08:00' as received_at", "payload").write.parquet(f"{folder}/in")
    regions = spark.createDataFrame([("AA", 0.0, 0.0, 9.0, 9.0)],
                                    "abbr string, south double, west double, north double, east double")
    feed = t.read_stream_folder(spark, f"{folder}/in", "feed_messages")
    got = run_feed_region_windows(spark, feed, feed, regions, f"{folder}/work").collect()
    assert [(r.abbr, r.hashtag, r.cnt) for r in got] == [("AA", "#mask", 3)]


def test_compacted_logs_give_the_same_results(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="tagtrends-compact-")
    files = _split_posts(spark, sf_small, folder, 5)
    incoming = os.path.join(folder, "incoming")
    os.makedirs(incoming)
    for i, f in enumerate(files):
        target = os.path.join(incoming, os.path.basename(f))
        os.link(f, target)
        os.utime(target, (1_600_000_000 + 10 * i, 1_600_000_000 + 10 * i))

    def stream():
        return t.read_stream_folder(spark, incoming, "posts", max_files_per_trigger=1)

    work = os.path.join(folder, "windows")
    windows = stream_counts.run_window_counts(spark, stream(), work, compact_every=2)
    assert len(os.listdir(os.path.join(work, "increments", "folds"))) >= 2
    con = duck(sf_small)
    assert spark_rows(windows) == duck_rows(con, streaming_sql.STREAM_TUMBLING_TAG_COUNTS)
    totals = stream_counts.run_running_totals(spark, stream(), os.path.join(folder, "totals"),
                                              compact_every=2)
    assert spark_rows(totals) == duck_rows(con, streaming_sql.STREAM_RUNNING_TAG_TOTALS)


def test_timed_run_takes_later_files_in_later_turns(spark, sf_small):
    from tagtrends.streaming.common import run_bounded
    folder = tempfile.mkdtemp(prefix="tagtrends-timed-")
    files = _split_posts(spark, sf_small, folder, 3)
    incoming = os.path.join(folder, "incoming")
    os.makedirs(incoming)
    waiting, finished = list(files), []

    def deliver():
        if waiting:
            f = waiting.pop(0)
            os.link(f, os.path.join(incoming, os.path.basename(f)))

    def on_batch(batch, batch_id):
        deliver()  # arrives while this batch runs
        finished.append((batch_id, batch.count()))

    deliver()
    run_bounded(t.read_stream_folder(spark, incoming, "posts"), os.path.join(folder, "checkpoint"),
                on_batch, every_s=0.2, for_s=10)
    assert [b for b, _ in finished] == [0, 1, 2]
    assert sum(n for _, n in finished) == t.posts(spark, sf_small).count()


def test_streamed_counts_load_again_without_doubling(spark, sf_small):
    from tagtrends.streaming.regional import load_streamed_counts, run_feed_region_windows
    work = tempfile.mkdtemp(prefix="tagtrends-load-")
    want = duck_rows(duck(sf_small), streaming_sql.STREAM_REGION_TAG_WINDOWS)
    for _ in range(2):  # the second run resumes, finds nothing new and loads the same counts
        feed = t.read_stream_table(spark, sf_small, "feed_messages")
        run_feed_region_windows(spark, feed, feed, t.regions(spark, sf_small), work)
        got = load_streamed_counts(spark, work)
        assert spark_rows(got.select("abbr", "window_start", "window_end", "hashtag", "cnt")) == want
        assert got.where("written_at is null").count() == 0


def test_examples_take_the_latest_match_of_differing_copies(spark):
    from tagtrends.operators.examples import example_posts
    posts = spark.createDataFrame(
        [(1, "2020-04-10 00:00:00", "#mask"), (1, "2020-04-10 03:00:00", "#mask"),
         (1, "2020-04-10 09:00:00", "none"), (2, "2020-04-10 02:00:00", "#Mask"), (3, None, "#mask")],
        "post_id long, ts string, text string").withColumn("ts", F.to_timestamp("ts"))
    leads = spark.createDataFrame([("AA", "#mask")], "abbr string, lead_hashtag string")
    assert example_posts(posts, leads, differing_copies=True).first().example_ids == ["1", "2", "3"]
