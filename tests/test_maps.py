"""Map features against a plain-Python parse of the same files."""

import json
import os
from fractions import Fraction

import pyarrow.parquet as pq

from tagtrends.operators.shapes import posts_to_region_shapes
from tagtrends.plans import jobs
from tagtrends.sources import maps
from tests.conftest import data_root


def _python_features(base):
    out = []
    table = pq.read_table(os.path.join(base, "map_files.parquet")).to_pylist()
    for row in table:
        text = row["content"]
        body = text[text.index("{"): text.rindex("}") + 1]
        for i, f in enumerate(json.loads(body)["features"]):
            out.append((row["file_name"], i, str(f["id"]), f["properties"]["name"],
                        float(f["properties"]["density"]), f["geometry"]["type"], f["geometry"]))
    return sorted(out, key=lambda r: (r[0], r[1]))


def test_map_features_equal_python_parse(spark):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_root(), folder)
        got = sorted(((r.file_name, r.feature_no, r.id, r.name, r.density, r.geom_type,
                       json.loads(r.geometry)) for r in jobs.map_features(spark, base).collect()),
                     key=lambda r: (r[0], r[1]))
        assert got == _python_features(base)


def _holds(rings, x, y):
    """Point in polygon with exact fractions of the numbers as written."""
    x, y = Fraction(repr(x)), Fraction(repr(y))
    inside = []
    for ring in rings:
        corners = [(Fraction(repr(a)), Fraction(repr(b))) for a, b in ring]
        odd = False
        for (x1, y1), (x2, y2) in zip(corners, corners[1:] + corners[:1]):
            side = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
            if not side and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return True
            if (y1 > y) != (y2 > y):
                odd ^= x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        inside.append(odd)
    return inside[0] and not any(inside[1:])


def _shapes_by_search(features, points):
    polygons = [(i, rings) for i, g in features
                for rings in (g["coordinates"] if g["type"] == "MultiPolygon" else [g["coordinates"]])]
    return {(n, i) for n, y, x in points if None not in (x, y) for i, rings in polygons if _holds(rings, x, y)}


def test_posts_in_map_outlines_equal_a_plain_search(spark):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_root(), folder)
        posts = pq.read_table(os.path.join(base, "posts.parquet"), columns=["post_id", "lat", "lon"]).to_pylist()
        want = _shapes_by_search([(f[2], f[6]) for f in _python_features(base)],
                                 {tuple(p.values()) for p in posts[:3000]})
        got = [tuple(r) for r in jobs.posts_to_region_shapes(spark, base).collect()]
        ids = {p["post_id"] for p in posts[:3000]} - {p["post_id"] for p in posts[3000:]}
        assert len(got) == len(set(got)) > 0
        assert {r for r in got if r[0] in ids} == {r for r in want if r[0] in ids}


def test_holes_slanted_edges_and_shared_ids(spark):
    # Made-up shapes: a slanted ring with a hole, two parts, a shared id, a ring that runs back on itself.
    shapes = [("a", {"type": "Polygon", "coordinates": [
                  [[0.1, 0.1], [3.1, 0.4], [3.4, 3.4], [0.4, 3.1], [0.1, 0.1]],
                  [[1.0, 1.0], [1.0, 2.0], [2.0, 2.0], [2.0, 1.0], [1.0, 1.0]]]}),
              ("b", {"type": "MultiPolygon", "coordinates": [
                  [[[-1.0, -1.0], [0.0, -1.0], [0.0, 0.0], [-1.0, -1.0]]],
                  [[[5.0, 0.0], [6.0, 3.0], [7.0, 0.0], [5.0, 0.0]]]]}),
              ("a", {"type": "Polygon", "coordinates": [
                  [[3.0, 3.0], [5.0, 3.0], [5.0, 5.0], [6.0, 5.0], [5.0, 5.0], [3.0, 5.0], [3.0, 3.0]]]})]
    content = json.dumps({"type": "FeatureCollection", "features": [
        {"type": "Feature", "id": i, "properties": {"name": i, "density": 1.0}, "geometry": g} for i, g in shapes]})
    points = [(k * 1000 + j, k / 10, j / 10) for k in range(-11, 53) for j in range(-11, 73)]
    points += [(900001, None, 1.0), (900002, 1.0, None), (900003, 89.0, 179.0)]
    features = maps.map_features(spark.createDataFrame([("made.json", content)], "file_name string, content string"))
    got = posts_to_region_shapes(spark.createDataFrame(points, "post_id long, lat double, lon double"), features)
    ids = [p[0] for p in points]
    assert len(ids) == len(set(ids))
    assert {tuple(r) for r in got.collect()} == _shapes_by_search(shapes, points)
