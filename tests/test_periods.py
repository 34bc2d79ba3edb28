"""Reach of any period and nearest regions against exact values."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from tagtrends.operators import periods, places
from tagtrends.operators.counts import tag_distinct_posters
from tagtrends.plans import jobs
from tagtrends.sources import tables as t


def test_reach_of_any_days_comes_from_stored_summaries(spark, sf_medium, tmp_path):
    posts, regions, path = t.posts(spark, sf_medium), t.regions(spark, sf_medium), f"{tmp_path}/reach"
    days = [dt.date(2020, 4, d) for d in range(11, 14)]
    for day in days:  # each day is added by itself
        periods.store_daily_reach(posts, regions, path, [day])
    for first, last in [(days[0], days[2]), (days[1], days[1]), (None, days[1]), (dt.date(2021, 1, 1), None)]:
        got = {(r.abbr, r.hashtag): r.est_posters for r in periods.reach_of_period(spark, path, first, last).collect()}
        own = posts.where(F.to_date("ts").between(max(first or days[0], days[0]), min(last or days[2], days[2])))
        want = {(r.abbr, r.hashtag): r.posters for r in tag_distinct_posters(own, regions).collect()}
        assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def globe_km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    return 6371 * 2 * math.asin(math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2))


def test_nearest_regions_match_a_walk_around_every_box(spark, tmp_path):
    boxes = [("AA", 10.0, 10.0, 30.0, 40.0), ("BB", -20.0, 170.0, -5.0, 180.0), ("CC", 60.0, -170.0, 80.0, -60.0), ("DD", 50.0, 60.0, 51.0, 60.5)]
    points = [(i, lat, lon) for i, (lat, lon) in enumerate(
        [(lat, lon) for lat in (-90.0, -60.3, -12.2, 0.0, 33.3, 55.5, 89.0, 90.0) for lon in (-180.0, -179.5, -101.1, -3.3, 41.0, 99.9, 180.0)])]
    regions = spark.createDataFrame(boxes, "abbr string, south double, west double, north double, east double")
    posts = spark.createDataFrame([*points, (900, 95.0, 0.0), (901, None, 1.0), (902, 20.0, 20.0)], "post_id long, lat double, lon double")
    got = {r.post_id: r for r in places.nearest_regions(posts, regions).collect()}
    inside = {i for i, lat, lon in points if any(s <= lat <= n and w <= lon <= e for _, s, w, n, e in boxes)}
    assert got.keys() == {i for i, *_ in points} - inside
    for i, lat, lon in points:
        if i not in got:
            continue
        walked = {}
        for abbr, s, w, n, e in boxes:
            steps = [k / 400 for k in range(401)]
            edge = [(s + (n - s) * k, x) for k in steps for x in (w, e)] + [(y, w + (e - w) * k) for k in steps for y in (s, n)]
            walked[abbr] = min(globe_km(lat, lon, y, x) for y, x in edge)
        assert -1e-6 <= min(walked.values()) - got[i].distance_km < 2 and walked[got[i].abbr] - min(walked.values()) < 2


def test_every_stray_post_has_one_region(spark, sf_small):
    for base in (sf_small, os.path.join(os.path.dirname(sf_small), "odd")):
        got = jobs.nearest_region_for_stray_posts(spark, base)
        stray = jobs.posts_outside_regions(spark, base).where("lat between -90 and 90 and lon between -180 and 180")
        assert got.count() == got.select("post_id").distinct().count() == stray.select("post_id").distinct().count()
