"""Writers and publication: GeoJSON, versions, count-table loads, CSV lines."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from tagtrends import schemas
from tagtrends.operators.stored import counts_as_csv_lines
from tagtrends.plans import jobs
from tagtrends.sinks import files
from tagtrends.sinks.publish import published_versions
from tagtrends.sources import maps, region_list
from tagtrends.sources import tables as t


def _read_text(spark, path):
    rows = spark.read.text(path, wholetext=True).collect()
    return "".join(r.value for r in rows if r.value.strip())


def test_feature_collection_is_valid_and_keeps_order(spark, sf_small):
    frame = jobs.regional_report_frame(spark, sf_small).persist()
    root = tempfile.mkdtemp(prefix="tagtrends-geo-")
    path = jobs.publish_report(spark, frame, root, 3)
    assert published_versions(spark, root) == [3]
    doc = json.loads(_read_text(spark, f"{path}/report.geojson"))
    assert doc["type"] == "FeatureCollection"
    rows = {r.region_id: r for r in frame.collect()}
    assert len(doc["features"]) == len(rows)
    originals = {}
    for f in maps.map_features(t.map_files(spark, sf_small)).collect():
        originals[f.id] = json.loads(f.geometry)
    for feat in doc["features"]:
        row = rows[feat["id"]]
        props = feat["properties"]
        assert feat["geometry"] == originals[feat["id"]]
        if row.topics is None:
            assert "topics" not in props
        else:
            assert list(props["topics"].items()) == [(x.hashtag, x.cnt) for x in row.topics]
        assert ("confirmed_cases" in props) == (row.confirmed_cases is not None)
        assert ("tweets_id" in props) == (row.example_ids is not None)
    # Publishing the same version again is a no-op.
    assert jobs.publish_report(spark, frame, root, 3) == path


def test_count_table_load_replaces_only_staged_regions(spark):
    table = tempfile.mkdtemp(prefix="tagtrends-table-") + "/t"
    import datetime as dt
    ts = dt.datetime(2020, 4, 10)
    row = lambda abbr, tag, n, b: (abbr, ts, ts, tag, n, b, ts)
    first = files.CountStage.create(spark, schemas.TAG_WINDOW_COUNTS)
    first.write(spark.createDataFrame([row("AA", "#a", 1, 1), row("BB", "#b", 2, 2)],
                                      schemas.TAG_WINDOW_COUNTS))
    assert first.load_into(table)
    assert not os.path.exists(first.path)
    second = files.CountStage.create(spark, schemas.TAG_WINDOW_COUNTS)
    second.write(spark.createDataFrame([row("AA", "#z", 5, 3), row("AA", "#z", 5, 3)],
                                       schemas.TAG_WINDOW_COUNTS))
    assert second.load_into(table)
    got = sorted((r.abbr, r.hashtag, r.cnt) for r in spark.read.parquet(table).collect())
    assert got == [("AA", "#z", 5), ("BB", "#b", 2)]
    empty = files.CountStage.create(spark, schemas.TAG_WINDOW_COUNTS)
    empty.write(spark.createDataFrame([], schemas.TAG_WINDOW_COUNTS))
    assert not empty.load_into(table)
    assert spark.read.parquet(table).count() == 2


def test_region_list_csv_keeps_leading_zero(spark, sf_small):
    out = tempfile.mkdtemp(prefix="tagtrends-csv-") + "/regions"
    region_list.write_region_list_csv(t.regions(spark, sf_small), out)
    back = region_list.read_region_list_csv(spark, out)
    assert back.where(F.col("region_id") == "01").count() == 1
    assert sorted(back.collect()) == sorted(t.regions(spark, sf_small).collect())


def test_csv_lines_write_none_for_null(spark):
    df = spark.createDataFrame([("AA", "#a,b", 3), (None, "#x", None)],
                               "abbr string, hashtag string, cnt long")
    assert [r.line for r in counts_as_csv_lines(df).collect()] == ["AA,#a,b,3", "None,#x,None"]


def test_decode_and_quarantine_split_every_row(spark, sf_small):
    msgs = t.feed_messages(spark, sf_small)
    from tagtrends.sources import feed
    assert (feed.decode_feed_messages(msgs).count() + feed.feed_message_quarantine(msgs).count()
            == msgs.count())


def test_parse_box_text_reorders(spark):
    df = spark.createDataFrame([("24.5,-125.0,30.0,-118.0",), ("1,x,3,4",)], "s string")
    got = [r.b for r in df.select(region_list.parse_box_text(F.col("s")).alias("b")).collect()]
    assert got == [[-125.0, 24.5, -118.0, 30.0], [None, 1.0, 4.0, 3.0]]


def test_malformed_field_nulls_only_itself(spark):
    from tagtrends.sources import feed
    # Made-up feed messages for the test: bad coordinates and user id; a
    # truncated message; a delete notice; a JSON array.
    rows = [
        '{"id_str":"12","created_at":"Fri Apr 10 00:07:14 +0000 2020","lang":"en",'
        '"text":"#a b","user":{"id_str":"x7"},"coordinates":{"type":"Point",'
        '"coordinates":["a","b"]}}',
        '{"id_str":"13","text":"cut',
        '{"delete":{"status":{"id_str":"1"}}}',
        '[{"text":"x"}]',
    ]
    df = spark.createDataFrame([(r,) for r in rows], "payload string").select(
        F.current_timestamp().alias("received_at"), "payload")
    good = feed.decode_feed_messages(df).collect()
    assert [(r.post_id, r.user_id, r.lat, r.lon, r.text) for r in good] == [
        (12, None, None, None, "#a b")]
    bad = sorted(r.reason for r in feed.feed_message_quarantine(df).collect())
    assert bad == ["no_text", "not_json", "not_json"]


def test_staged_counts_keep_microseconds(spark, sf_small):
    from tagtrends import schemas
    from tagtrends.session import scratch_path
    from tagtrends.sinks.files import CountStage
    from tagtrends.sources import tables as t
    rows = t.tag_window_counts(spark, sf_small)
    stage, table = CountStage.create(spark, schemas.TAG_WINDOW_COUNTS), scratch_path(spark, "micro")
    stage.write(rows)
    assert stage.load_into(table)
    loaded = spark.read.schema(schemas.TAG_WINDOW_COUNTS).parquet(table).select(rows.columns)
    assert loaded.exceptAll(rows.distinct()).count() == 0 and loaded.count() == rows.distinct().count()


def test_csv_lines_keep_tags_with_line_breaks(spark, tmp_path):
    from tagtrends import schemas
    from tagtrends.plans import jobs
    spark.createDataFrame([("AA", None, None, "#a\rb", 1, 1, None)], schemas.TAG_WINDOW_COUNTS).write.parquet(
        str(tmp_path / "tag_window_counts.parquet"))
    assert jobs.export_counts_csv(spark, str(tmp_path)).count() == 1


def test_readers_get_the_newest_complete_report(spark, sf_small):
    from tagtrends.sinks.publish import latest_version_path
    root = tempfile.mkdtemp(prefix="tagtrends-versions-")
    frame = jobs.regional_report_frame(spark, sf_small)
    jobs.publish_report(spark, frame, root, 1)
    jobs.publish_report(spark, frame.where("abbr is not null").limit(2), root, 2)
    os.makedirs(os.path.join(root, "version=3", "rows"))  # left by a run that broke off
    newest = latest_version_path(spark, root)
    assert newest.endswith("version=2")
    assert spark.read.parquet(f"{newest}/rows").count() == 2
