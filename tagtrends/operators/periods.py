"""Regional tags and cases over time: bursts, known cases, smoothed curves, any period, day by day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrends.functions.severity import severity_level
from tagtrends.operators.cases import daily_new_cases, daily_state_cases
from tagtrends.operators.counts import regional_tag_rows
from tagtrends.operators.posts import language_filter
from tagtrends.operators.ranking import by_count_then_tag, rank_within
from tagtrends.operators.regions import assign_regions
from tagtrends.operators.stored import distinct_stored, topics_from_ranked
from tagtrends.streaming.common import path_exists


def _bursts(df: DataFrame, groups: Sequence[str], pause_us: int) -> DataFrame:
    """Neighbouring spans (first, last, cnt, in microseconds) of a group joined unless over ``pause_us`` apart."""
    along = Window.partitionBy(*groups).orderBy("first")
    new = F.coalesce(F.col("first") - F.lag("last").over(along) > pause_us, F.lit(True)).cast("int")
    return (df.withColumn("_new", new).withColumn("_burst", F.sum("_new").over(along)).groupBy(*groups, "_burst")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("cnt").alias("cnt")).drop("_burst"))


def topic_bursts(posts: DataFrame, regions: DataFrame, pause_s: int = 1800,
                 languages: Sequence[str] = ("en",)) -> DataFrame:
    """Periods in which a region uses a tag without a pause of over ``pause_s`` seconds.

    Columns: abbr, hashtag, first_ts, last_ts, cnt.  Bursts are found within every hour first
    and then joined across hours, so a tag that is always in use is never sorted whole.
    """
    rows = regional_tag_rows(posts, regions, languages, keep=("ts",)).where("ts is not null")
    at = F.unix_micros("ts")
    times = rows.groupBy("abbr", "hashtag", at.alias("first")).agg(F.count("*").alias("cnt")).withColumn("last", F.col("first"))
    hours = _bursts(times.withColumn("_hour", F.expr("first div 3600000000")), ["abbr", "hashtag", "_hour"], pause_s * 1_000_000)
    found = _bursts(hours.drop("_hour"), ["abbr", "hashtag"], pause_s * 1_000_000)
    return found.select("abbr", "hashtag", F.timestamp_micros("first").alias("first_ts"), F.timestamp_micros("last").alias("last_ts"), "cnt")


def cases_known_at_post_time(posts: DataFrame, regions: DataFrame, cases: DataFrame,
                             languages: Sequence[str] = ("en",)) -> DataFrame:
    """Posts per region and UTC hour, beside the region's latest case report of that day or before.

    Columns: abbr, hour_start, posts, report_date, confirmed_cases, deaths.  A report holds for
    the days until the region's next one, so hours meet their report in an equi-join on the day.
    """
    located = posts.where(language_filter(languages)).where("lat is not null and lon is not null and ts is not null")
    placed = assign_regions(located.select("post_id", "ts", "lat", "lon").distinct(), regions)
    hours = placed.groupBy("abbr", F.date_trunc("hour", "ts").alias("hour_start")).agg(F.count_distinct("post_id").alias("posts"))
    day = F.to_date("hour_start")
    last = posts.agg(F.to_date(F.max("ts")).alias("_last"))
    until = F.coalesce(F.date_sub(F.lead("date").over(Window.partitionBy("state").orderBy("date")), 1), F.col("_last"))
    known = (daily_state_cases(cases).crossJoin(F.broadcast(last)).withColumn("_until", until).where("date <= _last")
             .select(F.col("state").alias("abbr"), F.col("date").alias("report_date"), "confirmed_cases", "deaths",
                     F.explode(F.sequence("date", F.least("_until", "_last"))).alias("_day")))
    return hours.withColumn("_day", day).join(known, ["abbr", "_day"], "left").drop("_day")


def smoothed_case_curves(cases: DataFrame, days: int = 7) -> DataFrame:
    """Each state's new cases and their mean over the last ``days`` calendar days.

    Columns: state, date, new_cases, smoothed, days (the number of values in the mean).  Days
    without a report, or without one the day before, add nothing, and no older day takes their place.
    """
    week = Window.partitionBy("state").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    return daily_new_cases(cases).select(
        "state", "date", "new_cases", F.avg("new_cases").over(week).alias("smoothed"),
        F.count("new_cases").over(week).cast("int").alias("days"))


def store_daily_reach(posts: DataFrame, regions: DataFrame, path: str, days: Sequence[dt.date] | None = None,
                      languages: Sequence[str] = ("en",), lg_k: int = 14) -> None:
    """Write one sketch of authors per day, region and tag below ``path``, partitioned by day.

    Days that are there already are replaced, and others stay, so a new day needs only its own
    posts.  With ``days`` only these are read.
    """
    if days is not None:
        posts = posts.where(F.to_date("ts").isin(*days))
    rows = regional_tag_rows(posts, regions, languages, keep=("user_id", "ts"))
    sketches = rows.groupBy(F.to_date("ts").alias("day"), "abbr", "hashtag").agg(F.hll_sketch_agg("user_id", lg_k).alias("authors"))
    (sketches.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def reach_of_period(spark: SparkSession, path: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Estimated authors per region and tag from one day to another, both included, from stored sketches.

    Columns: abbr, hashtag, est_posters.  An author of several days counts once.
    """
    schema = "abbr string, hashtag string, authors binary, day date"
    stored = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    if first_day is not None:
        stored = stored.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        stored = stored.where(F.col("day") <= F.lit(last_day))
    return stored.groupBy("abbr", "hashtag").agg(
        F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("est_posters"))


def report_time_lapse(counts: DataFrame, cases: DataFrame, regions: DataFrame, skip: int = 1, k: int = 10) -> DataFrame:
    """Every region's topics, cases and severity as they stood at the end of each day.

    Columns: abbr, day, topics, confirmed_cases, deaths, severity.  Days run from the first stored
    window to the last.  A tag's daily sums count on their day and every later one.
    """
    daily = distinct_stored(counts).groupBy("abbr", "hashtag", F.to_date("window_start").alias("_from")).agg(F.sum("cnt").alias("cnt"))
    span = counts.agg(F.to_date(F.min("window_start")).alias("_first"), F.to_date(F.max("window_start")).alias("_last")).where("_first is not null")
    days = span.select(F.explode(F.sequence("_first", "_last")).alias("day"))
    grown = (daily.crossJoin(F.broadcast(span)).select("abbr", "hashtag", "cnt", F.explode(F.sequence("_from", "_last")).alias("day"))
             .groupBy("day", "abbr", "hashtag").agg(F.sum("cnt").alias("cnt")))
    ranked = rank_within(grown, ["day", "abbr"], by_count_then_tag(), "rank", skip + 1, skip + k)
    topics = topics_from_ranked(ranked.withColumn("abbr", F.struct("abbr", "day"))).select("abbr.abbr", "abbr.day", "topics")
    reported = cases.select("date").distinct()
    newest = days.join(F.broadcast(reported), F.col("date") <= F.col("day")).groupBy("day").agg(F.max("date").alias("date"))
    totals = daily_state_cases(cases).join(newest, "date").select(F.col("state").alias("abbr"), "day", "confirmed_cases", "deaths")
    return (regions.select("abbr").crossJoin(F.broadcast(days)).join(topics, ["abbr", "day"], "left").join(totals, ["abbr", "day"], "left")
            .select("abbr", "day", "topics", "confirmed_cases", "deaths", severity_level("confirmed_cases").alias("severity")))
