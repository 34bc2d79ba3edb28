"""Ready-to-run batch jobs: each reads the tables of one folder and returns
its result as a DataFrame.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds the
Parquet tables (``posts.parquet``, ``regions.parquet`` and so on).  Jobs that
must write (exports, publication, table loads) write below the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends import schemas
from tagtrends.operators import cases as case_ops
from tagtrends.operators import counts as count_ops
from tagtrends.operators import posts as post_ops
from tagtrends.operators import regions as region_ops
from tagtrends.operators import stored as stored_ops
from tagtrends.operators import periods, places, shapes, themes, trends
from tagtrends.operators.examples import example_posts, rotating_sample
from tagtrends.plans import corpus, regional, report
from tagtrends.session import apply_runtime_conf, materialize, scratch_path
from tagtrends.sinks import files as file_sinks
from tagtrends.sources import feed, maps, region_list
from tagtrends.sources import tables as t

# The main region box used when posts_in_box is run without parameters.
DEFAULT_BOX = (24.0, -125.0, 50.0, -65.0)
DEFAULT_RENAMES = {"#COVID__19": "#covid19"}


def _prep(spark: SparkSession) -> None:
    apply_runtime_conf(spark)


# --- posts: tokens, hashtags, filters ---------------------------------------

def post_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every space-separated token of each post, with its 0-based position."""
    _prep(spark)
    return post_ops.post_tokens(t.posts(spark, base_dir))


def post_hashtags_standard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's hashtags under the standard cleaner."""
    _prep(spark)
    return post_ops.post_hashtags(t.posts(spark, base_dir), "standard")


def post_hashtags_fused(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's hashtags under the fused cleaner (fold or strip, never both)."""
    _prep(spark)
    return post_ops.post_hashtags(t.posts(spark, base_dir), "fused")


def post_hashtags_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's hashtags under the lenient cleaner (no suffix test, exact stop list)."""
    _prep(spark)
    return post_ops.post_hashtags(t.posts(spark, base_dir), "lenient")


def hashtag_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The '#' tokens the standard cleaner drops, with the first rule each breaks."""
    _prep(spark)
    return post_ops.hashtag_rejections(t.posts(spark, base_dir))


def cleaner_profile_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct '#' tokens on which the three cleaners disagree, with occurrences."""
    _prep(spark)
    return post_ops.cleaner_profile_differences(t.posts(spark, base_dir))


def tag_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which raw tokens become each standard tag, and how often; audits folding."""
    _prep(spark)
    return post_ops.tag_spelling_variants(t.posts(spark, base_dir))


def hashtag_counts_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every standard tag over all posts."""
    _prep(spark)
    return post_ops.hashtag_counts_global(t.posts(spark, base_dir))


def posts_by_language(spark: SparkSession, base_dir: str, languages=("en",)) -> DataFrame:
    """Rows whose language is one of ``languages`` (English by default)."""
    _prep(spark)
    return post_ops.posts_by_language(t.posts(spark, base_dir), languages)


def keyword_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts mentioning a tracked keyword, as the feed's keyword filter keeps them."""
    _prep(spark)
    return post_ops.keyword_posts(t.posts(spark, base_dir))


def posts_in_box(spark: SparkSession, base_dir: str, box=DEFAULT_BOX) -> DataFrame:
    """Rows whose point lies in one box, edges included."""
    _prep(spark)
    south, west, north, east = box
    return post_ops.posts_in_box(t.posts(spark, base_dir), south, west, north, east)


def feed_filter_posts(spark: SparkSession, base_dir: str, languages=("en",),
                      combine: str = "any") -> DataFrame:
    """Language AND (keyword OR box) - or AND, with ``combine='all'``."""
    _prep(spark)
    posts = t.posts(spark, base_dir).where(post_ops.language_filter(languages))
    return region_ops.keyword_or_boxed_posts(posts, t.regions(spark, base_dir), combine)


def duplicate_post_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts delivered more than once, with the number of deliveries."""
    _prep(spark)
    return post_ops.duplicate_post_report(t.posts(spark, base_dir))


# --- regions ----------------------------------------------------------------

def posts_to_regions_box(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post paired with every region whose box holds it."""
    _prep(spark)
    return region_ops.posts_to_regions(t.posts(spark, base_dir), t.regions(spark, base_dir))


def posts_to_region_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post paired with each map feature whose outline holds it."""
    _prep(spark)
    return shapes.posts_to_region_shapes(t.posts(spark, base_dir),
                                         maps.map_features(t.map_files(spark, base_dir)))


def posts_to_regions_box_and_keyword(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword posts paired with the regions whose boxes hold them."""
    _prep(spark)
    posts = t.posts(spark, base_dir)
    return region_ops.posts_to_regions(posts, t.regions(spark, base_dir), "box_and_keyword",
                                       post_ops.keyword_posts(posts))


def posts_outside_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geotagged posts in no region box: located traffic the list misses."""
    _prep(spark)
    located = t.posts(spark, base_dir).select("post_id", "lat", "lon")
    return region_ops.outside_all_regions(located, t.regions(spark, base_dir)).distinct()


def overlapping_region_boxes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of regions whose boxes overlap, with the overlap's area."""
    _prep(spark)
    return region_ops.overlapping_region_boxes(t.regions(spark, base_dir))


def region_list_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region ids as text, codes, names and feed boxes (west, south, east, north)."""
    _prep(spark)
    return region_list.region_list_parse(t.regions(spark, base_dir))


def map_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per feature of each map file, geometry as JSON text."""
    _prep(spark)
    return maps.map_features(t.map_files(spark, base_dir)).drop("feature")


def map_region_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map features without a region, regions without a feature, differing names."""
    _prep(spark)
    return maps.map_region_mismatch(maps.map_features(t.map_files(spark, base_dir)),
                                    t.regions(spark, base_dir))


# --- regional counts --------------------------------------------------------

def region_hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard tag occurrences of English posts per region."""
    _prep(spark)
    return count_ops.region_hashtag_counts(t.posts(spark, base_dir), t.regions(spark, base_dir))


def regional_subtopics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranks 2 to 11 of each region's tags from posts: the flagship job."""
    _prep(spark)
    return regional.regional_subtopics(t.posts(spark, base_dir), t.regions(spark, base_dir))


def regional_subtopics_keyword_or_box(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional sub-topics when keyword posts count in every region."""
    _prep(spark)
    return count_ops.regional_subtopics_keyword_or_box(t.posts(spark, base_dir),
                                                       t.regions(spark, base_dir))


def tag_distinct_posters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct authors and occurrences per region and tag."""
    _prep(spark)
    return count_ops.tag_distinct_posters(t.posts(spark, base_dir), t.regions(spark, base_dir))


def tags_alongside_covid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, posts carrying each other tag together with the main tag."""
    _prep(spark)
    return count_ops.tags_alongside_covid(t.posts(spark, base_dir), t.regions(spark, base_dir))


def tag_cooccurrence_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts holding each unordered pair of different tags."""
    _prep(spark)
    return count_ops.tag_cooccurrence_pairs(t.posts(spark, base_dir))


def hourly_top_tags_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most used tags of each region in every UTC hour."""
    _prep(spark)
    return count_ops.hourly_top_tags_per_region(t.posts(spark, base_dir),
                                                t.regions(spark, base_dir))


def tag_first_seen_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last appearance and occurrences of each tag per region."""
    _prep(spark)
    return count_ops.tag_first_seen_per_region(t.posts(spark, base_dir),
                                               t.regions(spark, base_dir))


def region_post_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """English posts, tagged posts and authors per region and UTC day."""
    _prep(spark)
    return count_ops.region_post_volume(t.posts(spark, base_dir), t.regions(spark, base_dir))


def rising_tags_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tag's daily count per region beside the previous day's."""
    _prep(spark)
    return count_ops.rising_tags_per_region(t.posts(spark, base_dir), t.regions(spark, base_dir))


def tag_trend_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each tag's rank in a region moved since the day before."""
    _prep(spark)
    return trends.tag_trend_changes(t.posts(spark, base_dir), t.regions(spark, base_dir))


def distinctive_tags_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten tags that set each region apart from the others."""
    _prep(spark)
    return trends.distinctive_tags_per_region(t.posts(spark, base_dir), t.regions(spark, base_dir))


# --- stored window counts ---------------------------------------------------

def sum_stored_counts(spark: SparkSession, base_dir: str, regions=None) -> DataFrame:
    """Stored window counts summed per region and tag, all regions or chosen ones."""
    _prep(spark)
    return stored_ops.sum_stored_counts(t.tag_window_counts(spark, base_dir), regions)


def top11_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eleven tags of each region with the largest stored sums."""
    _prep(spark)
    return stored_ops.top_per_region(t.tag_window_counts(spark, base_dir), 11)


def region_topics_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranks 2 to 11 of stored sums packed as an ordered topic list per region."""
    _prep(spark)
    return stored_ops.region_topics_ordered(t.tag_window_counts(spark, base_dir))


def lead_topic_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's lead sub-topic (overall rank 2), or nulls."""
    _prep(spark)
    topics = stored_ops.region_topics_ordered(t.tag_window_counts(spark, base_dir))
    return stored_ops.lead_topics(t.regions(spark, base_dir), topics)


def top5_topic_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five sub-topics of each region, numbered from 1."""
    _prep(spark)
    topics = stored_ops.region_topics_ordered(t.tag_window_counts(spark, base_dir))
    return stored_ops.top_topic_labels(topics, 5)


def window_counts_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored region window's tags ranked by summed count."""
    _prep(spark)
    return stored_ops.window_counts_sorted(t.tag_window_counts(spark, base_dir))


def window_preview_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest counts of each stored batch, as a console preview."""
    _prep(spark)
    return stored_ops.window_preview(t.tag_window_counts(spark, base_dir), 10)


def replayed_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored batches written more than once, which naive sums would double."""
    _prep(spark)
    return stored_ops.replayed_batches(t.tag_window_counts(spark, base_dir))


def rename_stored_tags(spark: SparkSession, base_dir: str, mapping=None) -> DataFrame:
    """Rename tags and write the renamed copy to a new location."""
    _prep(spark)
    renamed = stored_ops.rename_stored_tags(t.tag_window_counts(spark, base_dir),
                                            DEFAULT_RENAMES if mapping is None else mapping)
    out = scratch_path(spark, "renamed_counts")
    renamed.write.parquet(out)
    return spark.read.schema(schemas.TAG_WINDOW_COUNTS).parquet(out)


def export_counts_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write stored counts as comma-joined text lines and return the lines."""
    _prep(spark)
    lines = stored_ops.counts_as_csv_lines(t.tag_window_counts(spark, base_dir))
    out = scratch_path(spark, "counts_csv")
    file_sinks.write_lines(lines, out)
    return lines.toDF("line")  # a tag may hold a line break, so the file can't be read back row by row


# --- case reports -----------------------------------------------------------

def daily_state_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed cases and deaths per state and reporting day."""
    _prep(spark)
    return case_ops.daily_state_cases(t.case_reports(spark, base_dir))


def latest_case_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's totals on the latest reporting day of the whole table."""
    _prep(spark)
    return case_ops.latest_case_totals(t.case_reports(spark, base_dir))


def daily_new_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's daily totals beside the day before, with the day's change."""
    _prep(spark)
    return case_ops.daily_new_cases(t.case_reports(spark, base_dir))


def case_report_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """County-days reported with different numbers, for review."""
    _prep(spark)
    return case_ops.case_report_conflicts(t.case_reports(spark, base_dir))


def region_case_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest totals attached to every region by code; unmatched regions empty."""
    _prep(spark)
    latest = case_ops.latest_case_totals(t.case_reports(spark, base_dir))
    return case_ops.region_case_join(t.regions(spark, base_dir), latest)


def severity_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's map class, colour and range label from its latest cases."""
    _prep(spark)
    latest = case_ops.latest_case_totals(t.case_reports(spark, base_dir))
    return case_ops.severity_classes(t.regions(spark, base_dir), latest)


def topics_by_severity_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sub-topics of each severity class, to compare hard-hit and lightly hit regions."""
    return trends.topics_by_severity_class(t.tag_window_counts(spark, base_dir), severity_classes(spark, base_dir))


def stale_case_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regions and states whose reports stop early or never start."""
    _prep(spark)
    return case_ops.stale_case_states(t.case_reports(spark, base_dir), t.regions(spark, base_dir))


def region_detail_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed region names answered with latest cases and deaths, or 'No Data'."""
    _prep(spark)
    latest = case_ops.latest_case_totals(t.case_reports(spark, base_dir))
    features = maps.map_features(t.map_files(spark, base_dir))
    return case_ops.region_detail_lookup(t.detail_requests(spark, base_dir), features,
                                         t.regions(spark, base_dir), latest)


# --- feed messages ----------------------------------------------------------

def decode_feed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw feed messages decoded into typed posts; unusable ones dropped."""
    _prep(spark)
    return feed.decode_feed_messages(t.feed_messages(spark, base_dir))


def feed_coverage_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour by hour, how completely the feed delivered."""
    _prep(spark)
    return feed.feed_coverage_hours(t.feed_messages(spark, base_dir))


def feed_message_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined messages, written to their own table and read back."""
    _prep(spark)
    bad = feed.feed_message_quarantine(t.feed_messages(spark, base_dir))
    out = scratch_path(spark, "feed_quarantine")
    bad.write.parquet(out)
    return spark.read.parquet(out)


# --- text corpus ------------------------------------------------------------

def batch_top10_standard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten tags of the relayed-line corpus under the standard cleaner."""
    _prep(spark)
    return corpus.batch_top_tags(t.relay_lines(spark, base_dir), "standard")


def batch_top10_fused(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten tags of the relayed-line corpus under the fused cleaner."""
    _prep(spark)
    return corpus.batch_top_tags(t.relay_lines(spark, base_dir), "fused")


def batch_top10_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten tags of the relayed-line corpus under the lenient cleaner."""
    _prep(spark)
    return corpus.batch_top_tags(t.relay_lines(spark, base_dir), "lenient")


def counts_ascending(spark: SparkSession, base_dir: str) -> DataFrame:
    """All fused-cleaner tag counts of the corpus, least frequent first."""
    _prep(spark)
    return corpus.counts_ascending(t.relay_lines(spark, base_dir), "fused")


# --- examples and the report ------------------------------------------------

def _stored_topics(spark, base_dir):
    # Read several times per job (topics, lead tags, their examples), so it
    # is computed once.
    return materialize(stored_ops.region_topics_ordered(t.tag_window_counts(spark, base_dir)))


def example_posts_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten newest posts carrying each region's lead sub-topic."""
    _prep(spark)
    regions = t.regions(spark, base_dir)
    leads = stored_ops.lead_topics(regions, _stored_topics(spark, base_dir))
    return example_posts(t.posts(spark, base_dir), leads, 10)


def example_posts_with_covid_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to twenty newest posts with the lead sub-topic and the main tag."""
    _prep(spark)
    regions = t.regions(spark, base_dir)
    leads = stored_ops.lead_topics(regions, _stored_topics(spark, base_dir))
    return example_posts(t.posts(spark, base_dir), leads, 20, require_tag="#covid19")


def rotating_example_sample(spark: SparkSession, base_dir: str, start: int = 0) -> DataFrame:
    """Four consecutive example ids per region from ``start``, wrapping round."""
    return rotating_sample(example_posts_per_region(spark, base_dir), start)


def _features(spark, base_dir):
    return maps.map_features(t.map_files(spark, base_dir))


def _latest(spark, base_dir):
    return case_ops.latest_case_totals(t.case_reports(spark, base_dir))


def regional_report_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report with the parsed map feature kept (for the GeoJSON writer)."""
    _prep(spark)
    return report.regional_report(_features(spark, base_dir), t.regions(spark, base_dir),
                                  _stored_topics(spark, base_dir), _latest(spark, base_dir),
                                  t.posts(spark, base_dir))


def regional_report_from_posts_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report with topics straight from posts, feature kept."""
    _prep(spark)
    posts = t.posts(spark, base_dir)
    regions = t.regions(spark, base_dir)
    ranked = regional.regional_subtopics(posts, regions)
    return report.regional_report_from_posts(_features(spark, base_dir), regions, ranked,
                                             _latest(spark, base_dir), posts)


def publish_report(spark: SparkSession, report_frame: DataFrame, root: str,
                   version: int) -> str:
    """Write the report (rows, feature JSON and one GeoJSON FeatureCollection)
    and publish it as ``root/version=N``; returns the published folder."""
    return report.write_report_version(report_frame, root, version)


def regional_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build, write and publish the report; return the published rows."""
    path = publish_report(spark, regional_report_frame(spark, base_dir),
                          scratch_path(spark, "regional_report"), 1)
    return spark.read.parquet(f"{path}/rows")


def regional_report_from_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build, write and publish the report with topics from posts."""
    path = publish_report(spark, regional_report_from_posts_frame(spark, base_dir),
                          scratch_path(spark, "regional_report_from_posts"), 1)
    return spark.read.parquet(f"{path}/rows")


def export_report_geojson(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report's GeoJSON features, written and published with the report."""
    path = publish_report(spark, regional_report_frame(spark, base_dir),
                          scratch_path(spark, "report_geojson"), 1)
    return spark.read.parquet(f"{path}/features")


def publish_report_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish a new report version atomically and read the newest complete one."""
    from tagtrends.sinks.publish import latest_version_path, published_versions
    root = scratch_path(spark, "report_snapshots")
    version = (published_versions(spark, root) or [0])[-1] + 1
    publish_report(spark, regional_report_frame(spark, base_dir), root, version)
    newest = latest_version_path(spark, root)
    return spark.read.parquet(f"{newest}/rows").select(F.lit(version).alias("version"), "*")


# --- table loads ------------------------------------------------------------

def load_region_count_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the stored window counts, load them into a region-partitioned
    count table (which starts empty) and return the table's rows.

    The staging folder is made by this job and removed after the load.
    """
    _prep(spark)
    stage = file_sinks.CountStage.create(spark, schemas.TAG_WINDOW_COUNTS)
    stage.write(t.tag_window_counts(spark, base_dir))
    table = scratch_path(spark, "count_table")
    stage.load_into(table)
    loaded = spark.read.schema(schemas.TAG_WINDOW_COUNTS).parquet(table)
    return loaded.select("abbr", "window_start", "window_end", "hashtag", "cnt", "batch_id")


def backfill_missing_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored window counts with the gaps of a stopped stream filled from posts.

    Stored rows go into the region-partitioned count table as they are (replays once),
    and the filled windows are added to it.
    """
    _prep(spark)
    stored = stored_ops.distinct_stored(t.tag_window_counts(spark, base_dir))
    filled = trends.missing_windows(stored, t.posts(spark, base_dir), t.regions(spark, base_dir))
    rows = stored.withColumn("filled", F.lit(False)).unionByName(
        filled.withColumns({"filled": F.lit(True), "written_at": F.current_timestamp()}), allowMissingColumns=True)
    table = scratch_path(spark, "backfilled_counts")
    file_sinks.write_count_table(rows, table)
    return spark.read.schema(rows.schema).parquet(table).select(
        "abbr", "window_start", "window_end", "hashtag", "cnt", "filled")


# --- estimates --------------------------------------------------------------

def approx_distinct_posters_per_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct authors per region and tag (HyperLogLog++)."""
    from tagtrends.operators.approx import approx_distinct_posters
    _prep(spark)
    return approx_distinct_posters(t.posts(spark, base_dir), t.regions(spark, base_dir))


def approx_top_hashtags_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's ten most used tags, within the stated error."""
    from tagtrends.operators.approx import approx_top_hashtags
    _prep(spark)
    return approx_top_hashtags(t.posts(spark, base_dir), t.regions(spark, base_dir))


# --- over time and place ----------------------------------------------------

def topic_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which a region uses a tag without a pause of over half an hour."""
    _prep(spark)
    return periods.topic_bursts(t.posts(spark, base_dir), t.regions(spark, base_dir))


def cases_known_at_post_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's hourly posts beside the case numbers known at that time."""
    _prep(spark)
    return periods.cases_known_at_post_time(t.posts(spark, base_dir), t.regions(spark, base_dir), t.case_reports(spark, base_dir))


def smoothed_case_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's new cases, smoothed over seven calendar days."""
    _prep(spark)
    return periods.smoothed_case_curves(t.case_reports(spark, base_dir))


def report_time_lapse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's topics and cases as they stood at the end of every day."""
    _prep(spark)
    return periods.report_time_lapse(t.tag_window_counts(spark, base_dir), t.case_reports(spark, base_dir), t.regions(spark, base_dir))


def tag_reach_any_period(spark: SparkSession, base_dir: str, first_day: date | None = None, last_day: date | None = None) -> DataFrame:
    """Estimated authors per region and tag over any days, from summaries stored per day."""
    _prep(spark)
    path = scratch_path(spark, "daily_reach")
    periods.store_daily_reach(t.posts(spark, base_dir), t.regions(spark, base_dir), path)
    return periods.reach_of_period(spark, path, first_day, last_day)


def tag_totals_every_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag counts by region, day and language with all subtotals."""
    _prep(spark)
    return places.tag_totals_every_level(t.posts(spark, base_dir), t.regions(spark, base_dir))


def posts_to_home_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts without a point, placed in their author's home region."""
    _prep(spark)
    return places.posts_to_home_regions(t.posts(spark, base_dir), t.regions(spark, base_dir))


def nearest_region_for_stray_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest region of every post that lies in none."""
    _prep(spark)
    return places.nearest_regions(t.posts(spark, base_dir), t.regions(spark, base_dir))


# --- themes -----------------------------------------------------------------

def topic_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags grouped into themes by the posts that use them together."""
    _prep(spark)
    return themes.topic_groups(count_ops.tag_cooccurrence_pairs(t.posts(spark, base_dir)))
