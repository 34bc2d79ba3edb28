"""Tags and posts by place: totals at every level, home regions, and regions near stray posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.operators.posts import post_hashtags
from tagtrends.operators.regions import assign_regions, in_any_region, outside_all_regions

EARTH_KM = 6371.0
CELL_DEGREES = 1.0
# No point of a one-degree cell is farther from its middle.
CELL_REACH_KM = EARTH_KM * 0.0124


def tag_totals_every_level(posts: DataFrame, regions: DataFrame) -> DataFrame:
    """Tag counts by region, day and language with all subtotals.

    Columns: hashtag, abbr (null: all regions), day (null: all days), lang, all_langs, cnt.  Posts
    of several regions count in each but once in the total, so regions are left out of the grouping
    sets and counted beside them; both read the same tag rows.
    """
    tags = post_hashtags(posts.where("lat is not null and lon is not null"), keep=("lat", "lon", "ts", "lang"))
    total = in_any_region(tags, regions).withColumn("abbr", F.lit(None).cast("string"))
    keys = ["hashtag", "abbr", F.to_date("ts").alias("day"), "lang"]
    counted = assign_regions(tags, regions).select(*keys).unionByName(total.select(*keys)).groupBy("hashtag", "abbr", "day", "lang").agg(
        F.count("*").alias("cnt"))
    place = [F.col("hashtag"), F.col("abbr")]
    levels = [[*place, F.col("day"), F.col("lang")], [*place, F.col("day")], [*place, F.col("lang")], place]
    summed = counted.groupingSets(levels, *place, F.col("day"), F.col("lang")).agg(
        F.sum("cnt").alias("cnt"), (F.grouping("lang") == 1).alias("all_langs"))
    return summed.select("hashtag", "abbr", "day", "lang", "all_langs", "cnt")


def posts_to_home_regions(posts: DataFrame, regions: DataFrame) -> DataFrame:
    """Posts without a full point, placed in their author's home region.

    The home region holds over half of the author's located posts; of several the one with most,
    then the first code.  Columns: post_id, user_id, abbr, home_posts, located_posts.
    """
    distinct = posts.select("post_id", "user_id", "lat", "lon").distinct()
    located = distinct.where("lat is not null and lon is not null")
    whole = in_any_region(located, regions).groupBy("user_id").agg(F.count("*").alias("located_posts"))
    own = assign_regions(located, regions).groupBy("user_id", "abbr").agg(F.count("*").alias("home_posts"))
    homes = own.join(whole, "user_id").where("home_posts * 2 > located_posts").groupBy("user_id").agg(
        F.min(F.struct((-F.col("home_posts")).alias("order"), "abbr", "home_posts", "located_posts")).alias("home"))
    return distinct.where("lat is null or lon is null").join(homes, "user_id").select(
        "post_id", "user_id", "home.abbr", "home.home_posts", "home.located_posts")


def _way(lat: Column, turn: Column, other: Column) -> Column:
    """Kilometres over the globe between two latitudes at longitudes ``turn`` apart, all in radians."""
    h = F.pow(F.sin((other - lat) / 2), 2) + F.cos(lat) * F.cos(other) * F.pow(F.sin(turn / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def distance_to_box(lat: Column, lon: Column) -> Column:
    """Shortest way from a point to the box ``south``, ``west``, ``north``, ``east``, in kilometres.

    Within the box's longitudes it follows the meridian.  Elsewhere it ends on the nearer side
    edge, where the great circle meets it squarely or else at a corner.
    """
    lat, south, north = (F.radians(c) for c in (lat, F.col("south"), F.col("north")))
    inside = F.pmod(lon - F.col("west"), F.lit(360.0)) <= F.col("east") - F.col("west")
    straight = EARTH_KM * F.greatest(south - lat, lat - north, F.lit(0.0))
    ways = []
    for edge in ("west", "east"):
        turn = F.radians(lon - F.col(edge))
        foot = F.greatest(south, F.least(north, F.atan2(F.sin(lat), F.cos(lat) * F.cos(turn))))
        ways += [_way(lat, turn, other) for other in (foot, south, north)]
    return F.when(inside, straight).otherwise(F.least(*ways))


def nearest_regions(posts: DataFrame, regions: DataFrame) -> DataFrame:
    """The nearest region of every post that lies in none: post_id, abbr, distance_km.

    Distances equal in whole metres go to the first code.  Regions are compared once with each
    one-degree cell that has stray posts, of which the globe has 64,800; posts then meet
    only the regions that can be nearest somewhere in their cell.
    """
    boxes = regions.where("south <= north and west <= east").select("abbr", "south", "west", "north", "east")
    stray = outside_all_regions(posts.select("post_id", "lat", "lon").distinct(), regions).where(
        "lat between -90 and 90 and lon between -180 and 180")
    placed = stray.withColumns({c: F.floor(F.col(x) / CELL_DEGREES) for c, x in (("_cy", "lat"), ("_cx", "lon"))})
    middle = [(F.col(c) + 0.5) * CELL_DEGREES for c in ("_cy", "_cx")]
    near = placed.select("_cy", "_cx").distinct().crossJoin(F.broadcast(boxes)).withColumn(
        "_km", distance_to_box(F.least(middle[0], F.lit(90.0)), middle[1]))
    least = F.min("_km").over(Window.partitionBy("_cy", "_cx"))
    near = near.withColumn("_least", least).where(F.col("_km") <= F.col("_least") + 2 * CELL_REACH_KM + 0.01).drop("_km", "_least")
    met = placed.join(near, ["_cy", "_cx"]).withColumn("distance_km", distance_to_box(F.col("lat"), F.col("lon")))
    best = F.min(F.struct(F.round(F.col("distance_km") * 1000).alias("metres"), "abbr", "distance_km")).alias("best")
    return met.groupBy("post_id").agg(best).select("post_id", "best.abbr", "best.distance_km")
