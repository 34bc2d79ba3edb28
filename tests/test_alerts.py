"""Alerts raised over several runs, held against a plain loop over the hours; logs that remove what they replaced."""

import os
import random
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtrends import schemas
from tagtrends.streaming import alerts
from tagtrends.streaming.common import BatchLog

START = 1586476800  # 2020-04-10 00:00 UTC


def plain_alerts(counts, first, min_cnt=5, factor=3):
    """counts: {hour: cnt} of one tag."""
    armed, found = True, []
    for h in range(min(counts), max(counts) + 1):
        cnt, total = counts.get(h, 0), sum(counts.get(h - i, 0) for i in range(1, 25))
        if armed and cnt >= min_cnt and cnt * 24 > factor * total and h >= first + 24:
            found.append((h, cnt, total / 24))
            armed = False
        elif cnt * 24 <= total:
            armed = True
    return found


def test_alerts_equal_a_plain_loop(spark):
    rng = random.Random(4)
    tags = {f"#t{i}": {h: rng.choice([1, 2, 6, 9, 30]) for h in range(100) if rng.random() < 0.15 + i / 14} for i in range(12)}
    rows = [("AA", tag, h, n) for tag, hours in tags.items() for h, n in hours.items()]
    hourly = spark.createDataFrame(rows, "abbr string, hashtag string, h long, cnt long").select(
        "abbr", "hashtag", F.timestamp_seconds(F.col("h") * 3600 + START).alias("hour_start"), "cnt")
    first = spark.range(1).select(F.timestamp_seconds(F.lit(START + 59)).alias("ts"))
    got = alerts.topic_alerts(hourly, first).select("hashtag", ((F.unix_seconds("hour_start") - START) / 3600).cast("int"), "cnt", "usual")
    want = [(tag, *x) for tag, hours in tags.items() for x in plain_alerts(hours, 0)]
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 12


def test_each_alert_is_raised_once_across_restarts(spark):
    folder = tempfile.mkdtemp(prefix="tagtrends-alerts-")
    regions = spark.createDataFrame([("AA", 0.0, 0.0, 9.0, 9.0)], "abbr string, south double, west double, north double, east double")

    def run(posts):
        """posts: (first id, hour, number); the posts are made up for the test."""
        rows = [(first + i, hour) for first, hour, n in posts for i in range(n)]
        values = {"ts": F.timestamp_seconds(F.col("h") * 3600 + START), "lang": F.lit("en"), "lat": F.lit(5.0), "lon": F.lit(5.0),
                  "text": F.lit("#mask"), "user_id": F.lit(1)}
        frame = spark.createDataFrame(rows, "post_id long, h long")
        frame.select(*[values.get(f.name, F.col("post_id") if f.name == "post_id" else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schemas.POSTS.fields]).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(schemas.POSTS).parquet(f"{folder}/in")
        final = alerts.run_topic_alerts(spark, stream, regions, f"{folder}/work", compact_every=2)
        raised = spark.read.parquet(f"{folder}/work/raised")
        return [[(r[0] - START) // 3600 for r in x.select(F.unix_seconds("hour_start")).orderBy(F.unix_seconds("hour_start")).collect()]
                for x in (final, raised)]

    assert run([(0, 0, 1), (100, 30, 6)]) == [[30], [30]]
    assert run([(100, 30, 6), (200, 31, 9)]) == [[30], [30]]  # copies, and a tag that is still high
    assert run([(300, 33, 8)]) == [[30, 33], [30, 33]]  # calm in hour 32
    assert run([(400, 20, 70)]) == [[], [30, 33]]  # late posts make hours 30 and 33 usual


def test_folded_batches_are_removed_once_unread(spark):
    folder = tempfile.mkdtemp(prefix="tagtrends-log-")
    schema = T.StructType.fromDDL("n long, batch_id long")
    log = BatchLog(spark, folder, schema, lambda rows: rows.agg(F.sum("n").alias("n"), F.max("batch_id").alias("batch_id")), every=2)
    for batch in range(7):
        log.write(spark.range(1).select(F.lit(10 ** batch).alias("n")), batch)
        assert log.read().first().n == int("1" * (batch + 1))
    assert sorted(x for x in os.listdir(f"{folder}/batches") if x.startswith("batch_id")) == ["batch_id=4", "batch_id=5", "batch_id=6"]
    assert sorted(x for x in os.listdir(f"{folder}/folds") if x.startswith("version")) == ["version=3", "version=5"]
    again = BatchLog(spark, folder, schema, log._combine, every=2)
    again.write(spark.range(1).select(F.lit(10 ** 7).alias("n")), 7)
    assert again.read().first().n == 11111111
    assert os.path.exists(f"{folder}/batches/batch_id=4")  # written by an earlier run
