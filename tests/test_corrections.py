"""Delete notices and the archive check, delivered in several runs; loads and parsing that do no more than they must."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tagtrends.operators.cases import region_detail_lookup
from tagtrends.sources import feed
from tagtrends.sources import tables as t
from tagtrends.streaming import corrections, regional

BOXES = "abbr string, south double, west double, north double, east double"


def post(name, text="#mask"):
    """A feed message, made up for the test."""
    return (f'{{"id_str": "{name}", "created_at": "Fri Apr 10 00:07:14 +0000 2020", "lang": "en", "text": "{text}",'
            ' "coordinates": {"type": "Point", "coordinates": [5.0, 5.0]}}')


def notice(name):
    """A delete notice, made up for the test."""
    return f'{{"delete": {{"status": {{"id_str": "{name}"}}}}}}'


def deliver(spark, folder, payloads):
    spark.createDataFrame([(p,) for p in payloads], "payload string").selectExpr(
        "timestamp'2020-04-10 00:08:00' as received_at", "payload").coalesce(1).write.mode("append").parquet(f"{folder}/in")
    return t.read_stream_folder(spark, f"{folder}/in", "feed_messages")


def test_notices_take_posts_back_in_any_order(spark):
    folder = tempfile.mkdtemp(prefix="tagtrends-retract-")
    regions = spark.createDataFrame([("AA", 0.0, 0.0, 9.0, 9.0), ("BB", 4.0, 4.0, 6.0, 6.0)], BOXES)
    runs = [([post("1", "#mask #stay #mask"), post("2"), notice("3"), "not json"], {("#mask", 3), ("#stay", 1)}),
            ([notice("1"), notice("1"), post("3"), post("4")], {("#mask", 2)}),
            ([post("1"), notice("2"), notice("4"), notice("9")], set()),
            ([post("5", "#home")], {("#home", 1)})]
    for payloads, want in runs:
        stream = deliver(spark, folder, payloads)
        got = corrections.run_retractions(spark, stream, stream, regions, f"{folder}/work").collect()
        assert {(r.abbr, r.hashtag, r.cnt) for r in got} == {(abbr, *x) for x in want for abbr in ("AA", "BB")}
    assert spark.read.parquet(f"{folder}/work/quarantine").where("reason = 'not_json'").count() == 1


def test_a_load_reads_only_new_batches(spark):
    work = tempfile.mkdtemp(prefix="tagtrends-load-")
    now = dt.datetime(2020, 4, 10)

    def stage(batch_id, rows):
        spark.createDataFrame([(a, now, now, tag, n, now) for a, tag, n in rows],
                              "abbr string, window_start timestamp, window_end timestamp, hashtag string, cnt long, written_at timestamp"
                              ).write.mode("overwrite").parquet(f"{work}/region_counts/batch_id={batch_id}/abbr={rows[0][0]}")

    def loaded():
        return {(r.abbr, r.hashtag, r.cnt) for r in regional.load_streamed_counts(spark, work).collect()}

    stage(0, [("AA", "#a", 2)])
    assert loaded() == loaded() == {("AA", "#a", 2)}
    stage(0, [("AA", "#a", 900)])  # batches already loaded aren't read again
    stage(1, [("BB", "#a", 1)])
    stage(2, [("AA", "#a", -2)])
    assert loaded() == {("BB", "#a", 1)}
    os.rename(f"{work}/loaded", f"{work}/lost")  # as if the load had stopped before its end
    assert loaded() == {("BB", "#a", 1)}


def test_late_and_early_messages_close_a_gap(spark):
    folder = tempfile.mkdtemp(prefix="tagtrends-gaps-")
    at = dt.datetime(2020, 4, 10, 0, 8)
    rows = [(1, at), (2, at + dt.timedelta(hours=6)), (3, at - dt.timedelta(hours=6, microseconds=1)), (7, at)]
    for i, ids in enumerate(([1, 3], [2, 3, 4])):
        spark.createDataFrame(rows[2 * i:2 * i + 2], "post_id long, ts timestamp").write.mode("append").parquet(f"{folder}/posts")
        messages = deliver(spark, folder, [post(n) for n in ids])
        archive = spark.readStream.schema("post_id long, ts timestamp").parquet(f"{folder}/posts")
        got = {(r.post_id, r.archived_ts, r.received_at) for r in
               corrections.run_archive_gaps(spark, archive, messages, f"{folder}/work").collect()}
    local = {r.post_id: r.ts for r in spark.createDataFrame(rows, "post_id long, ts timestamp").collect()}
    received = spark.sql("select timestamp'2020-04-10 00:08:00' as x").first().x
    assert {n for n, *_ in got} == {3, 4, 7}
    assert got >= {(4, None, received), (7, local[7], None)}


def test_a_payload_is_parsed_three_times_at_most(spark, sf_small):
    for read in (feed.decode_feed_messages, feed.feed_message_quarantine, regional.countable_posts):
        messages = t.feed_messages(spark, sf_small)
        df = read(feed.feed_posts(messages)) if read is regional.countable_posts else read(messages)
        plan = df._jdf.queryExecution().optimizedPlan().toString().lower()
        assert 0 < plan.count("parse_json") + plan.count("parsejson") <= 3, plan


def test_of_features_with_one_name_the_first_in_the_files_answers(spark):
    features = spark.createDataFrame([("b.js", 1, "01", "Tibel"), ("a.js", 2, "02", "Tibel"), ("a.js", 10, "00", "Tibel")],
                                     "file_name string, feature_no int, id string, name string")
    regions = spark.createDataFrame([("00", "AA"), ("01", "BB"), ("02", "CC")], "region_id string, abbr string")
    latest = spark.createDataFrame([("AA", 1, 1), ("BB", 2, 2), ("CC", 3, 3)], "state string, confirmed_cases long, deaths long")
    asked = spark.createDataFrame([(1, "Tibel")], "request_id long, region_name string")
    assert region_detail_lookup(asked, features, regions, latest).select(F.col("confirmed_cases")).first()[0] == "3"
