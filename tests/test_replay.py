"""Replaying a micro-batch replaces its own output instead of adding to it."""

import datetime as dt
import tempfile

from tagtrends.streaming.common import read_batches, write_batch
from tagtrends.streaming.counts import WINDOW_COUNT_SCHEMA, summed_increments
from tagtrends.streaming.regional import REGION_WINDOW_SCHEMA, latest_window_update

TS = dt.datetime(2020, 4, 10, 12, 0, 0)
END = TS + dt.timedelta(seconds=10)


def test_rewriting_a_batch_keeps_one_copy(spark):
    out = tempfile.mkdtemp(prefix="tagtrends-replay-") + "/inc"
    rows = spark.createDataFrame([(TS, END, "#a", 2)],
                                 "window_start timestamp, window_end timestamp, hashtag string, "
                                 "cnt long")
    write_batch(rows, out, 0)
    write_batch(rows, out, 1)
    write_batch(rows, out, 1)
    total = summed_increments(read_batches(spark, out, WINDOW_COUNT_SCHEMA))
    assert [r.cnt for r in total.collect()] == [4]


def test_snapshot_update_skips_regions_already_written_by_the_batch(spark):
    schema = REGION_WINDOW_SCHEMA
    later = TS + dt.timedelta(seconds=10)
    previous = spark.createDataFrame([("AA", TS, END, "#a", 3, 4), ("BB", TS, END, "#b", 1, 5)],
                                     schema)
    inc = spark.createDataFrame([("AA", TS, END, "#a", 2, None), ("BB", later, later, "#c", 1, None),
                                 ("CC", TS, END, "#z", 1, None)], schema).drop("batch_id")
    got = sorted((r.abbr, r.hashtag, r.cnt, r.batch_id)
                 for r in latest_window_update(previous, inc, 5).collect())
    # AA adds to its current window; BB was already written by batch 5 (a
    # replay), so it is left alone; CC starts its snapshot.
    assert got == [("AA", "#a", 5, 5), ("CC", "#z", 1, 5)]
