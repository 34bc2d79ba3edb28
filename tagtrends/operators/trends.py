"""How a region's tags differ from day to day, from other regions and between severity classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.operators.counts import region_hashtag_counts, regional_tag_rows
from tagtrends.operators.ranking import by_count_then_tag, rank_within
from tagtrends.operators.stored import sum_stored_counts
from tagtrends.session import materialize


def place_among(df: DataFrame, groups: Sequence[str], value: Column, place_col: str) -> DataFrame:
    """``df`` with 1 plus the number of rows of the group that have a greater value.

    Rows are first counted per value, and only these few counts are sorted, so a
    large group is never ranked row by row in one task.
    """
    df = df.withColumn("_value", value)
    greater = Window.partitionBy(*groups).orderBy(F.desc("_value")).rowsBetween(Window.unboundedPreceding, -1)
    places = df.groupBy(*groups, "_value").agg(F.count("*").alias("_n")).select(
        *groups, "_value", (F.coalesce(F.sum("_n").over(greater), F.lit(0)) + 1).cast("int").alias(place_col))
    return df.join(places, [*groups, "_value"]).drop("_value")


def tag_trend_changes(posts: DataFrame, regions: DataFrame) -> DataFrame:
    """Each tag's rank in a region beside its rank the day before.

    Tags with equal counts share a rank, and an unused tag ranks behind all used
    ones.  Days are compared if the region has tags on both.  Columns: abbr, day,
    hashtag, prev_cnt, cnt, prev_rank, rank, move (above 0 when rising) and place, the
    rank by the size of the move.
    """
    rows = regional_tag_rows(posts, regions, keep=("ts",)).where("ts is not null")
    daily = rows.groupBy("abbr", F.to_date("ts").alias("day"), "hashtag").agg(F.count("*").alias("cnt"))
    ranked = materialize(place_among(daily, ["abbr", "day"], F.col("cnt"), "rank"))
    used = ranked.groupBy("abbr", "day").agg(F.count("*").alias("used"))
    next_day = F.date_add("day", 1).alias("day")
    days = used.join(used.select("abbr", next_day, F.col("used").alias("prev_used")), ["abbr", "day"])
    before = ranked.select("abbr", next_day, "hashtag", F.col("cnt").alias("prev_cnt"),
                           F.col("rank").alias("prev_rank"))
    both = ranked.join(before, ["abbr", "day", "hashtag"], "full").join(days, ["abbr", "day"]).select(
        "abbr", "day", "hashtag", F.coalesce("prev_cnt", F.lit(0)).cast("bigint").alias("prev_cnt"),
        F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"),
        F.coalesce("prev_rank", F.col("prev_used") + 1).cast("int").alias("prev_rank"),
        F.coalesce("rank", F.col("used") + 1).cast("int").alias("rank"))
    moves = both.withColumn("move", F.col("prev_rank") - F.col("rank"))
    return place_among(moves, ["abbr", "day"], F.abs("move"), "place").select(*moves.columns, "place")


def distinctive_tags_per_region(posts: DataFrame, regions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags that a region uses most above what all regions' usage suggests.

    ``expected`` is the tag's share of all occurrences times the region's
    occurrences, and ``excess`` what the count has beyond it.  Ranks compare whole
    numbers, so rounding never decides.  Columns: abbr, rank, hashtag, cnt, expected, excess.
    """
    counts = materialize(region_hashtag_counts(posts, regions))
    in_region = counts.groupBy("abbr").agg(F.sum("cnt").alias("region_total"))
    of_tag = counts.groupBy("hashtag").agg(F.sum("cnt").alias("tag_total"))
    overall = counts.agg(F.sum("cnt").alias("total"))  # one row
    joined = counts.join(of_tag, "hashtag").join(in_region, "abbr").crossJoin(F.broadcast(overall))

    def product(a: str, b: str) -> Column:
        return F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")

    scaled = joined.withColumn("_excess", product("cnt", "total") - product("region_total", "tag_total"))
    ranked = rank_within(scaled.where("_excess > 0"), ["abbr"], [F.desc("_excess"), F.asc("hashtag")], "rank", 1, k)
    return ranked.select(
        "abbr", "rank", "hashtag", "cnt",
        (product("region_total", "tag_total").cast("double") / F.col("total")).alias("expected"),
        (F.col("_excess").cast("double") / F.col("total")).alias("excess"))


def topics_by_severity_class(stored: DataFrame, classes: DataFrame, skip: int = 1, k: int = 10) -> DataFrame:
    """Sub-topics of the regions of each severity class taken together.

    ``classes`` has abbr, level and label.  The leading tag is passed over, as in the
    regional report.  Columns: level, label, rank, hashtag, cnt and regions, the number
    of the level's regions that use the tag.
    """
    levels = classes.select("abbr", "level", "label").distinct()
    counts = sum_stored_counts(stored).join(levels, "abbr").groupBy("level", "label", "hashtag").agg(
        F.sum("cnt").alias("cnt"), F.count_if(F.col("cnt") > 0).alias("regions"))
    return rank_within(counts, ["level"], by_count_then_tag(), "rank", skip + 1, skip + k).select(
        "level", "label", "rank", "hashtag", "cnt", "regions")


def missing_windows(stored: DataFrame, posts: DataFrame, regions: DataFrame,
                    length: str = "10 seconds") -> DataFrame:
    """Counts, made from posts, of the region windows that ``stored`` has no row of."""
    rows = regional_tag_rows(posts, regions, keep=("ts",)).where("ts is not null")
    counts = rows.groupBy("abbr", F.window("ts", length).alias("w"), "hashtag").agg(F.count("*").alias("cnt"))
    known = stored.select("abbr", "window_start").distinct()
    return counts.select("abbr", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "hashtag", "cnt").join(known, ["abbr", "window_start"], "left_anti")
