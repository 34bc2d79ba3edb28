"""Readers for raw formats: text folders (batch and stream), whole map files,
and the region-partitioned count table."""

import os
import re
import tempfile

from pyspark.sql import functions as F

from tagtrends import schemas
from tagtrends.operators.stored import sum_stored_counts
from tagtrends.plans.corpus import batch_top_tags, corpus_hashtag_counts
from tagtrends.sinks import files
from tagtrends.sources import lines, maps
from tagtrends.sources import tables as t
from tagtrends.streaming.regional import run_line_tag_windows


def _write_relay_text(spark, base, folder, parts=1):
    # Lines are written exactly as stored, one per text line.
    relay = t.relay_lines(spark, base).where(~F.col("line").rlike("[\\r\\n]"))
    relay.select("line").repartition(parts).write.text(folder)
    return relay


def test_text_corpus_reader_matches_table(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="tagtrends-text-") + "/lines"
    relay = _write_relay_text(spark, sf_small, folder)
    from_text = batch_top_tags(lines.read_text_lines(spark, folder), "fused").collect()
    from_table = batch_top_tags(relay, "fused").collect()
    assert from_text == from_table


def test_text_folder_stream_counts_every_line_once(spark, sf_small):
    base = tempfile.mkdtemp(prefix="tagtrends-textstream-")
    staged, incoming, work = f"{base}/staged", f"{base}/incoming", f"{base}/work"
    relay = _write_relay_text(spark, sf_small, staged, parts=3)
    os.makedirs(incoming)
    names = sorted(n for n in os.listdir(staged) if n.startswith("part-"))
    for n in names:
        os.link(os.path.join(staged, n), os.path.join(incoming, n))
        stream = lines.read_text_line_stream(spark, incoming)
        result = run_line_tag_windows(spark, stream, "HQ", work)
    total = result.agg(F.sum("cnt")).first()[0]
    want = corpus_hashtag_counts(relay, "standard").agg(F.sum("cnt")).first()[0]
    assert total == want


def test_whole_map_files_reader(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="tagtrends-maps-")
    for r in t.map_files(spark, sf_small).collect():
        with open(os.path.join(folder, r.file_name), "w", encoding="utf-8") as fh:
            fh.write(r.content)
    got = maps.map_features(maps.read_map_files(spark, folder)).drop("feature")
    want = maps.map_features(t.map_files(spark, sf_small)).drop("feature")
    assert sorted(got.collect()) == sorted(want.collect())


def test_region_filter_prunes_partitions(spark, sf_small):
    table = tempfile.mkdtemp(prefix="tagtrends-part-") + "/counts"
    stage = files.CountStage.create(spark, schemas.TAG_WINDOW_COUNTS)
    stage.write(t.tag_window_counts(spark, sf_small))
    stage.load_into(table)
    counts = spark.read.parquet(table)
    chosen = sum_stored_counts(counts, ["HQ", "LH"])
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[abbr#\d+ IN \(HQ,LH\)\]", plan), plan
    assert {r.abbr for r in chosen.collect()} <= {"HQ", "LH"}


def test_feed_payload_must_be_one_object(spark):
    from tagtrends.session import apply_runtime_conf
    from tagtrends.sources import feed
    apply_runtime_conf(spark)
    # made-up messages, some deliberately broken
    good = ['{"text": "a"}', ' {"text": "a", "text": "b"} ']
    bad = ['{"text": "a"} trailing', '{"text": "a"}{"text": "b"}', '{"text": "a"}, 1', '{"text": "a"}]', '[{"text": "a"}]']
    rows = spark.createDataFrame([(p,) for p in good + bad], "payload string").selectExpr(
        "timestamp'2020-04-10' as received_at", "payload")
    assert sorted(r.text for r in feed.decode_feed_messages(rows).collect()) == ["a", "b"]
    assert {r.payload for r in feed.feed_message_quarantine(rows).collect()} == set(bad)
