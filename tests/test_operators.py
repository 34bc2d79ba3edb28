"""Boundary cases of region assignment, ranking, cases, examples and windows."""

import datetime as dt

from pyspark.sql import functions as F

from tagtrends.functions.severity import severity_level
from tagtrends.operators import cases, regions
from tagtrends.operators.counts import subtopics
from tagtrends.operators.examples import example_posts, rotating_sample
from tagtrends.operators.ranking import global_position
from tagtrends.plans.corpus import top_tags
from tagtrends.streaming.counts import window_counts

REGION_SCHEMA = "name string, abbr string, south double, west double, north double, " \
                "east double, region_id string"
POST_SCHEMA = "post_id long, ts timestamp, user_id long, lang string, lat double, lon double, " \
              "text string"
TS = dt.datetime(2020, 4, 10, 12, 0, 0)


def _regions(spark):
    return spark.createDataFrame([
        ("West", "AA", 0.0, 0.0, 10.0, 10.0, "01"),
        ("East", "BB", 0.0, 10.0, 10.0, 20.0, "02"),
    ], REGION_SCHEMA)


def test_shared_edge_counts_in_both_and_null_in_none(spark):
    pts = spark.createDataFrame([(1, 5.0, 10.0), (2, None, 5.0), (3, 5.0, 25.0), (4, 0.0, 0.0)],
                                "post_id long, lat double, lon double")
    for cell in (1.0, 7.5):
        got = sorted((r.post_id, r.abbr) for r in regions.assign_regions(
            pts, _regions(spark), cell_degrees=cell).collect())
        assert got == [(1, "AA"), (1, "BB"), (4, "AA")]


def test_outside_regions_needs_both_coordinates(spark):
    pts = spark.createDataFrame([(1, 5.0, 10.0), (2, None, 50.0), (3, 5.0, 25.0)],
                                "post_id long, lat double, lon double")
    got = [r.post_id for r in regions.outside_all_regions(pts, _regions(spark)).collect()]
    assert got == [3]


def test_subtopics_row_counts(spark):
    rows = []
    for abbr, n in (("A", 1), ("B", 5), ("C", 12)):
        rows += [(abbr, f"#t{i:02d}", 100 - i) for i in range(n)]
    counts = spark.createDataFrame(rows, "abbr string, hashtag string, cnt long")
    got = {r.abbr: r.n for r in subtopics(counts).groupBy("abbr").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert got == {"B": 4, "C": 10}


def test_ties_break_by_tag(spark):
    counts = spark.createDataFrame([("X", "#b", 3), ("X", "#a", 3), ("X", "#c", 9)],
                                   "abbr string, hashtag string, cnt long")
    ranked = [r.hashtag for r in subtopics(counts, skip=0).orderBy("rank").collect()]
    assert ranked == ["#c", "#a", "#b"]
    top = [r.hashtag for r in top_tags(counts.drop("abbr")).orderBy("rank").collect()]
    assert top == ["#c", "#b", "#a"]


def test_latest_day_is_global(spark):
    d1, d2 = dt.date(2020, 4, 15), dt.date(2020, 4, 16)
    rows = [(1, "a", "AA", d2, 10, 1), (1, "a", "AA", d2, 10, 1), (2, "b", "AA", d2, 5, None),
            (3, "c", "BB", d1, 99, 9)]
    reports = spark.createDataFrame(rows, "county_id long, county_name string, state string, "
                                          "date date, confirmed_cases long, deaths long")
    latest = cases.latest_case_totals(reports)
    got = {r.abbr: (r.confirmed_cases, r.deaths)
           for r in cases.region_case_join(_regions(spark), latest).collect()}
    assert got == {"AA": (15, 1), "BB": (None, None)}


def test_severity_levels(spark):
    df = spark.createDataFrame([(None,), (100,), (101,), (100000,), (100001,)], "c long")
    assert [r.lv for r in df.select(severity_level("c").alias("lv")).collect()] == [0, 0, 1, 6, 7]


def test_example_post_counts_once(spark):
    # Made-up posts for the test: post 1 repeats the tag and is delivered twice.
    posts = spark.createDataFrame([
        (1, TS, 1, "en", None, None, "#Lead #lead"),
        (1, TS, 1, "en", None, None, "#Lead #lead"),
        (2, TS + dt.timedelta(seconds=1), 2, "fr", None, None, "#LEAD."),
        (3, TS, 3, "en", None, None, "#other"),
    ], POST_SCHEMA)
    leads = spark.createDataFrame([("AA", "#lead"), ("BB", None)], "abbr string, lead_hashtag string")
    got = {r.abbr: r.example_ids for r in example_posts(posts, leads).collect()}
    assert got == {"AA": ["2", "1"]}


def test_rotating_sample_wraps(spark):
    ex = spark.createDataFrame([("AA", ["x", "y", "z"]), ("BB", [])],
                               "abbr string, example_ids array<string>")
    got = [(r.slot, r.pos, r.post_id) for r in rotating_sample(ex, 2).orderBy("slot").collect()]
    assert got == [(0, 2, "z"), (1, 0, "x"), (2, 1, "y"), (3, 2, "z")]


def test_window_edges(spark):
    tags = spark.createDataFrame([(TS.replace(second=9, microsecond=999000), "#a"),
                                  (TS.replace(second=10), "#a")], "ts timestamp, hashtag string")
    got = sorted((r.window_start.second, r.cnt) for r in window_counts(tags).collect())
    assert got == [(0, 1), (10, 1)]


def test_sliding_window_counts_three_times(spark):
    tags = spark.createDataFrame([(TS.replace(second=15), "#a")], "ts timestamp, hashtag string")
    got = window_counts(tags, "30 seconds", "10 seconds").agg(F.sum("cnt")).first()[0]
    assert got == 3


def test_global_position_is_dense_and_ordered(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("cnt"),
                                    F.format_string("#t%03d", "id").alias("hashtag")).repartition(7)
    got = global_position(df, [F.col("cnt").asc(), F.col("hashtag").asc()]).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 501))
    keys = [(r.cnt, r.hashtag) for r in got]
    assert keys == sorted(keys)


def test_example_index_gives_the_same_examples(spark, sf_small):
    from tagtrends.operators.examples import examples_from_index, tag_example_index
    from tagtrends.operators.stored import lead_topics, region_topics_ordered
    from tagtrends.sources import tables as t
    posts = t.posts(spark, sf_small)
    leads = lead_topics(t.regions(spark, sf_small),
                        region_topics_ordered(t.tag_window_counts(spark, sf_small)))
    direct = sorted(example_posts(posts, leads).collect())
    indexed = sorted(examples_from_index(tag_example_index(posts), leads).collect())
    assert direct == indexed


def test_cell_join_equals_a_test_of_every_box(spark, sf_small):
    from tagtrends.sources import tables as t
    posts = t.posts(spark, sf_small).select("post_id", "lat", "lon").distinct()
    regs = t.regions(spark, sf_small)
    boxes = regs.collect()
    want = sorted((p.post_id, r.abbr) for p in posts.collect() for r in boxes
                  if p.lat is not None and p.lon is not None
                  and r.south <= p.lat <= r.north and r.west <= p.lon <= r.east)
    for cell in (1.0, 7.5):
        got = regions.assign_regions(posts, regs, cell_degrees=cell)
        assert sorted((r.post_id, r.abbr) for r in got.collect()) == want


def test_features_with_one_name_answer_once(spark):
    from tagtrends.operators.cases import region_detail_lookup
    features = spark.createDataFrame([("a.js", 2, "02", "West"), ("a.js", 1, "01", "West")],
                                     "file_name string, feature_no int, id string, name string")
    latest = spark.createDataFrame([("AA", 5, 1)], "state string, confirmed_cases long, deaths long")
    asked = spark.createDataFrame([(1, "West")], "request_id long, region_name string")
    got = region_detail_lookup(asked, features, _regions(spark), latest).collect()
    assert [tuple(r) for r in got] == [(1, "West", "5", "1")]
