"""Assigning posts to the map's regions by their true outlines.

The map is cut into strips of latitude.  A strip of a polygon carries the few edges
that touch it, which is all that tells whether a point at that latitude lies inside.
Strips have boxes, so posts meet them as they meet region boxes, by grid cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrends.operators.regions import GRID_CELL_DEGREES, assign_regions

# Nearer to an edge than this (degrees squared), rounding could decide a double's sign.
_UNSURE = 1e-9
# Exact for coordinates as written: differences and products fit in 38 digits.
_EXACT = "decimal(17,14)"


def outline_strips(features: DataFrame) -> DataFrame:
    """Polygons of map features, one row per strip of latitude that they touch.

    Columns: region_id, the strip's box (south, west, north, east) and ``rings``:
    per ring whether it is a hole, and its edges that touch the strip.  Features
    without an id, and geometries that aren't polygons, have no rows.
    """
    def coordinates(kind: str) -> Column:
        return F.from_json("geometry", f"coordinates {kind}")["coordinates"]
    polygon = "array<array<array<double>>>"
    polygons = (F.when(F.col("geom_type") == "Polygon", F.array(coordinates(polygon)))
                .when(F.col("geom_type") == "MultiPolygon", coordinates(f"array<{polygon}>")))
    part = ["file_name", "feature_no", "part", "region_id"]
    rings = (features.where(F.col("id").isNotNull())
             .select("file_name", "feature_no", F.col("id").alias("region_id"),
                     F.posexplode(polygons).alias("part", "rings"))
             .select(*part, F.posexplode("rings").alias("ring", "corners")))
    edges = rings.select(*part, "ring", F.expr(
        "inline(transform(corners, (c, i) -> struct(c[0] as x1, c[1] as y1, "
        "corners[(i + 1) % size(corners)][0] as x2, corners[(i + 1) % size(corners)][1] as y2)))"))
    cell = F.lit(GRID_CELL_DEGREES)
    strips = edges.withColumn("strip", F.explode(F.sequence(
        F.ceil(F.least("y1", "y2") / cell) - 1, F.floor(F.greatest("y1", "y2") / cell))))
    per_ring = strips.groupBy(*part, "strip", "ring").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
        F.min(F.least("x1", "x2")).alias("west"), F.max(F.greatest("x1", "x2")).alias("east"))
    return per_ring.groupBy(*part, "strip").agg(
        F.collect_list(F.struct((F.col("ring") > 0).alias("hole"), "edges")).alias("rings"),
        F.min("west").alias("west"), F.max("east").alias("east")).select(
        "region_id", (F.col("strip") * cell).alias("south"), "west",
        ((F.col("strip") + 1) * cell).alias("north"), "east", "rings")


def _side(lon: Column, lat: Column, edge: Column) -> Column:
    """1 if the point is left of the edge, -1 if right, 0 if in line with it."""
    def product(kind: str) -> Column:
        x, y, x1, y1, x2, y2 = (c.cast(kind) for c in (
            lon, lat, edge["x1"], edge["y1"], edge["x2"], edge["y2"]))
        return (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
    rough = product("double")
    return F.when(F.abs(rough) > _UNSURE, F.signum(rough)).otherwise(
        F.signum(product(_EXACT).cast("double")))


def _in_rings(lon: Column, lat: Column, rings: Column) -> Column:
    """Whether a polygon holds the point: on a ring, or in the outline and in no hole."""
    def on(edge: Column) -> Column:
        return (lat.between(F.least(edge["y1"], edge["y2"]), F.greatest(edge["y1"], edge["y2"]))
                & lon.between(F.least(edge["x1"], edge["x2"]), F.greatest(edge["x1"], edge["x2"]))
                & (_side(lon, lat, edge) == 0))

    def east_of_point(edge: Column) -> Column:
        rises = edge["y2"] > edge["y1"]
        return ((edge["y1"] > lat) != (edge["y2"] > lat)) & ((_side(lon, lat, edge) > 0) == rises)

    def surrounds(ring: Column) -> Column:
        return F.size(F.filter(ring["edges"], east_of_point)) % 2 == 1
    return (F.exists(rings, lambda r: F.exists(r["edges"], on))
            | (F.exists(rings, lambda r: ~r["hole"] & surrounds(r))
               & ~F.exists(rings, lambda r: r["hole"] & surrounds(r))))


def posts_to_region_shapes(posts: DataFrame, features: DataFrame) -> DataFrame:
    """(post_id, region_id) for every post and map feature whose outline holds it.

    Points on a ring belong.  Repeated posts, and features that share an id, give
    one row; posts with a null coordinate, or in no feature, give none.
    """
    near = assign_regions(posts.select("post_id", "lat", "lon"), outline_strips(features),
                          ("region_id", "rings"))
    return near.where(_in_rings(F.col("lon"), F.col("lat"), F.col("rings"))).select(
        "post_id", "region_id").distinct()
