"""Assigning posts to regions by bounding box, and checks on the region list.

A post belongs to every region whose box holds it, edges included, so
overlapping boxes both count it.  Every box is expanded to the grid cells that it
touches, and every point lies in one cell, so posts meet only the boxes of their
cell in an equi-join.  Spark broadcasts the cells while they are small and
otherwise shuffles on the cell and can split a hot one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrends.config import DEFAULT_RULES, CleanerRules
from tagtrends.functions.hashtags import keyword_match, post_token_array

GRID_CELL_DEGREES = 1.0

_BOX = ("south", "west", "north", "east")


def _cells(regions: DataFrame, region_cols: Sequence[str], cell: float) -> DataFrame:
    """The boxes, one row per grid cell that they touch."""
    def span(low, high):
        return F.explode(F.sequence(F.floor(F.col(low) / cell), F.floor(F.col(high) / cell)))
    boxes = regions.where(F.col("south") <= F.col("north")).where(F.col("west") <= F.col("east")).select(
        *region_cols, *[F.col(c).alias(f"_r_{c}") for c in _BOX])
    return boxes.select("*", span("_r_south", "_r_north").alias("_cy")).select(
        "*", span("_r_west", "_r_east").alias("_cx"))


def _holds(lat: Column, lon: Column, cell: float) -> Column:
    """Whether a row of ``_cells`` is the point's cell and its box holds the point."""
    return ((F.floor(lat / cell) == F.col("_cy")) & (F.floor(lon / cell) == F.col("_cx"))
            & lat.between(F.col("_r_south"), F.col("_r_north"))
            & lon.between(F.col("_r_west"), F.col("_r_east")))


def assign_regions(points: DataFrame, regions: DataFrame,
                   region_cols: Sequence[str] = ("abbr",),
                   lat: str = "lat", lon: str = "lon",
                   cell_degrees: float = GRID_CELL_DEGREES) -> DataFrame:
    """Rows of ``points`` paired with each region whose box holds them.

    Adds ``region_cols`` to each row; rows in no box, or with a null
    coordinate, are dropped.
    """
    cells = _cells(regions, region_cols, cell_degrees)
    joined = points.join(cells, _holds(F.col(lat), F.col(lon), cell_degrees))
    return joined.drop("_cy", "_cx", *[f"_r_{c}" for c in _BOX])


def in_any_region(points: DataFrame, regions: DataFrame, lat: str = "lat",
                  lon: str = "lon") -> DataFrame:
    """Rows of ``points`` lying in at least one box (each row once)."""
    return points.join(_cells(regions, (), GRID_CELL_DEGREES),
                       _holds(F.col(lat), F.col(lon), GRID_CELL_DEGREES), "left_semi")


def outside_all_regions(points: DataFrame, regions: DataFrame, lat: str = "lat",
                        lon: str = "lon") -> DataFrame:
    """Rows of ``points`` with both coordinates and in no box."""
    located = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    return located.join(_cells(regions, (), GRID_CELL_DEGREES),
                        _holds(F.col(lat), F.col(lon), GRID_CELL_DEGREES), "left_anti")


def keyword_or_boxed_posts(posts: DataFrame, regions: DataFrame, combine: str = "any",
                           rules: CleanerRules = DEFAULT_RULES) -> DataFrame:
    """post_id of the posts that mention a keyword or lie in a region's box, or both with ``combine="all"``.

    One pass over the posts: of each post's tokens, the first and those that are keywords
    go on, and meet the boxes once.
    """
    if combine not in ("any", "all"):
        raise ValueError(f"combine must be 'any' or 'all', not {combine!r}")
    tokens = posts.select("post_id", "lat", "lon", F.posexplode_outer(post_token_array("text")).alias("_pos", "_token"))
    keyword = F.coalesce(keyword_match(F.col("_token"), rules), F.lit(False))
    kept = tokens.select("post_id", "lat", "lon", keyword.alias("_keyword"), F.coalesce("_pos", F.lit(0)).alias("_pos"))
    if combine == "all":
        return in_any_region(kept.where("_keyword"), regions).select("post_id").distinct()
    met = kept.where("_keyword or _pos = 0").join(
        _cells(regions, (), GRID_CELL_DEGREES), _holds(F.col("lat"), F.col("lon"), GRID_CELL_DEGREES), "left")
    return met.where("_keyword or _cy is not null").select("post_id").distinct()


def posts_to_regions(posts: DataFrame, regions: DataFrame, mode: str = "box",
                     keyword_ids: DataFrame | None = None) -> DataFrame:
    """(post_id, abbr) for every post and region it belongs to.

    ``mode``: ``box`` (box holds the point) or ``box_and_keyword`` (keyword posts
    only, by box).  ``keyword_ids`` is the one-column post_id frame of keyword
    posts, needed by the second.
    """
    located = posts.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "post_id", "lat", "lon").distinct()
    if mode == "box":
        return assign_regions(located, regions).select("post_id", "abbr")
    if keyword_ids is None:
        raise ValueError(f"mode {mode!r} needs keyword_ids")
    if mode == "box_and_keyword":
        kw_located = located.join(keyword_ids, "post_id", "left_semi")
        return assign_regions(kw_located, regions).select("post_id", "abbr")
    raise ValueError(f"unknown mode {mode!r}")


def overlapping_region_boxes(regions: DataFrame) -> DataFrame:
    """Unordered pairs of regions whose boxes overlap with positive area.

    Columns: abbr_a, abbr_b, overlap_deg2.  Only boxes that share a grid cell meet.
    """
    cells = _cells(regions, ("abbr",), GRID_CELL_DEGREES)
    a = cells.select(*[F.col(c).alias(f"a{c}") for c in cells.columns])
    b = cells.select(*[F.col(c).alias(f"b{c}") for c in cells.columns])
    height = F.least("a_r_north", "b_r_north") - F.greatest("a_r_south", "b_r_south")
    width = F.least("a_r_east", "b_r_east") - F.greatest("a_r_west", "b_r_west")
    met = a.join(b, (F.col("a_cy") == F.col("b_cy")) & (F.col("a_cx") == F.col("b_cx"))
                 & (F.col("aabbr") < F.col("babbr")) & (height > 0) & (width > 0))
    return met.select(F.col("aabbr").alias("abbr_a"), F.col("babbr").alias("abbr_b"),
                      (height * width).alias("overlap_deg2")).distinct()
