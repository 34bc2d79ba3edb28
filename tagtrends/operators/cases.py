"""Case-report totals and their joins to regions.

Case reports hold several county rows per state and day.  Exact repeated
rows are one report; two different rows for one county-day both count, as
the table keeps corrections beside the original.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.config import NO_DATA
from tagtrends.functions.severity import severity_colour, severity_label, severity_level

CASE_COLUMNS = ("county_id", "county_name", "state", "date", "confirmed_cases", "deaths")


def distinct_reports(cases: DataFrame) -> DataFrame:
    return cases.select(*CASE_COLUMNS).distinct()


def daily_state_cases(cases: DataFrame) -> DataFrame:
    """Confirmed cases and deaths summed per state and day."""
    return distinct_reports(cases).groupBy("state", "date").agg(
        F.sum("confirmed_cases").alias("confirmed_cases"), F.sum("deaths").alias("deaths"))


def latest_case_totals(cases: DataFrame) -> DataFrame:
    """Each state's totals on the latest day of the whole table.

    The latest day is one value, so the table is cut to that day with a
    semi-join against a one-row aggregate before anything is summed.
    """
    latest = cases.agg(F.max("date").alias("date"))
    on_latest = cases.join(F.broadcast(latest), "date", "left_semi")
    return daily_state_cases(on_latest).select("state", "date", "confirmed_cases", "deaths")


def daily_new_cases(cases: DataFrame) -> DataFrame:
    """Each state's daily totals beside the day before, and the change.

    Totals are cumulative, so the change is the day's new cases and deaths.
    The previous day is the calendar day before; when the state did not
    report that day the change is null rather than bridged over the gap.
    Columns: state, date, confirmed_cases, deaths, new_cases, new_deaths.
    """
    daily = daily_state_cases(cases)
    before = daily.select("state", F.date_add("date", 1).alias("date"),
                          F.col("confirmed_cases").alias("_prev_cases"),
                          F.col("deaths").alias("_prev_deaths"))
    joined = daily.join(before, ["state", "date"], "left")
    return joined.select("state", "date", "confirmed_cases", "deaths",
                         (F.col("confirmed_cases") - F.col("_prev_cases")).alias("new_cases"),
                         (F.col("deaths") - F.col("_prev_deaths")).alias("new_deaths"))


def case_report_conflicts(cases: DataFrame) -> DataFrame:
    """County-days reported with two or more different versions."""
    versions = distinct_reports(cases).groupBy("state", "county_id", "date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("confirmed_cases").alias("min_cases"),
        F.max("confirmed_cases").alias("max_cases"))
    return versions.where(F.col("versions") >= 2)


def region_case_join(regions: DataFrame, latest: DataFrame) -> DataFrame:
    """Latest totals for every region by code; regions without a row get nulls."""
    totals = latest.select(F.col("state").alias("abbr"), "confirmed_cases", "deaths")
    return regions.select("abbr", "region_id").join(totals, "abbr", "left")


def severity_classes(regions: DataFrame, latest: DataFrame) -> DataFrame:
    """Map class of each region's latest confirmed cases: abbr, cases, level, colour, label."""
    joined = region_case_join(regions, latest)
    level = severity_level("confirmed_cases")
    return joined.select("abbr", F.col("confirmed_cases").alias("cases"),
                         level.alias("level")).select(
        "abbr", "cases", "level", severity_colour(F.col("level")).alias("colour"),
        severity_label(F.col("level")).alias("label"))


def stale_case_states(cases: DataFrame, regions: DataFrame) -> DataFrame:
    """Codes whose reports stop before the latest day, or that never report."""
    latest = cases.agg(F.max("date").alias("_latest"))
    last = cases.groupBy("state").agg(F.max("date").alias("last_date"))
    codes = regions.select(F.col("abbr").alias("state"), F.lit(True).alias("_region")).distinct()
    both = codes.join(last, "state", "full_outer").crossJoin(F.broadcast(latest))
    out = both.select(
        "state", "last_date",
        F.datediff("_latest", "last_date").cast("int").alias("days_behind"),
        F.coalesce(F.col("_region"), F.lit(False)).alias("is_region"))
    return out.where((F.col("days_behind") > 0) | F.col("last_date").isNull())


def region_detail_lookup(requests: DataFrame, features: DataFrame, regions: DataFrame,
                         latest: DataFrame) -> DataFrame:
    """Typed region names answered with latest cases and deaths, or 'No Data'.

    A name matches a map feature by exact equality; the feature's region is
    the one with ``region_id = id``; of features with one name the first counts, by
    file name and then by place in the file.  Everything missing becomes 'No Data'.
    """
    names = features.groupBy(F.col("name").alias("region_name")).agg(
        F.min_by("id", F.struct("file_name", "feature_no")).alias("region_id"))
    by_name = names.join(regions.select("region_id", "abbr"), "region_id", "left")
    totals = latest.select(F.col("state").alias("abbr"), "confirmed_cases", "deaths")
    answers = by_name.join(totals, "abbr", "left").select("region_name", "confirmed_cases",
                                                          "deaths")
    joined = requests.join(answers, "region_name", "left")

    def text(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(NO_DATA)).alias(c)
    return joined.select("request_id", "region_name", text("confirmed_cases"), text("deaths"))
