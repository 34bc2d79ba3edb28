"""Each job's result equals the DuckDB statement of what it returns."""

import os

import pytest

from tagtrends.operators import (
    cases_sql,
    counts_sql,
    examples_sql,
    periods_sql,
    posts_sql,
    regions_sql,
    stored_sql,
    trends_sql,
)
from tagtrends.plans import corpus_sql, jobs, regional_sql, report_sql
from tagtrends.sources import feed_sql
from tests.conftest import data_root
from tests.oracle import diff, duck, duck_rows, spark_rows

CASES = {
    "post_tokens": posts_sql.POST_TOKENS,
    "post_hashtags_standard": posts_sql.POST_HASHTAGS_STANDARD,
    "post_hashtags_fused": posts_sql.POST_HASHTAGS_FUSED,
    "post_hashtags_lenient": posts_sql.POST_HASHTAGS_LENIENT,
    "hashtag_counts_global": posts_sql.HASHTAG_COUNTS_GLOBAL,
    "hashtag_rejections": posts_sql.HASHTAG_REJECTIONS,
    "cleaner_profile_differences": posts_sql.CLEANER_PROFILE_DIFFERENCES,
    "tag_spelling_variants": posts_sql.TAG_SPELLING_VARIANTS,
    "posts_by_language": posts_sql.POSTS_BY_LANGUAGE,
    "posts_in_box": posts_sql.POSTS_IN_BOX,
    "keyword_posts": posts_sql.KEYWORD_POSTS,
    "feed_filter_posts": posts_sql.FEED_FILTER_POSTS,
    "duplicate_post_report": posts_sql.DUPLICATE_POST_REPORT,
    "posts_to_regions_box": regions_sql.POSTS_TO_REGIONS_BOX,
    "posts_to_regions_box_and_keyword": regions_sql.POSTS_TO_REGIONS_BOX_AND_KEYWORD,
    "posts_outside_regions": regions_sql.POSTS_OUTSIDE_REGIONS,
    "overlapping_region_boxes": regions_sql.OVERLAPPING_REGION_BOXES,
    "region_list_parse": regions_sql.REGION_LIST_PARSE,
    "region_hashtag_counts": counts_sql.REGION_HASHTAG_COUNTS,
    "tag_distinct_posters": counts_sql.TAG_DISTINCT_POSTERS,
    "tag_first_seen_per_region": counts_sql.TAG_FIRST_SEEN_PER_REGION,
    "hourly_top_tags_per_region": counts_sql.HOURLY_TOP_TAGS_PER_REGION,
    "tags_alongside_covid": counts_sql.TAGS_ALONGSIDE_COVID,
    "tag_cooccurrence_pairs": counts_sql.TAG_COOCCURRENCE_PAIRS,
    "region_post_volume": counts_sql.REGION_POST_VOLUME,
    "rising_tags_per_region": counts_sql.RISING_TAGS_PER_REGION,
    "regional_subtopics": regional_sql.REGIONAL_SUBTOPICS,
    "regional_subtopics_keyword_or_box": regional_sql.REGIONAL_SUBTOPICS_KEYWORD_OR_BOX,
    "sum_stored_counts": stored_sql.SUM_STORED_COUNTS,
    "top11_per_region": stored_sql.TOP11_PER_REGION,
    "region_topics_ordered": stored_sql.REGION_TOPICS_ORDERED,
    "lead_topic_per_region": stored_sql.LEAD_TOPIC_PER_REGION,
    "top5_topic_labels": stored_sql.TOP5_TOPIC_LABELS,
    "window_counts_sorted": stored_sql.WINDOW_COUNTS_SORTED,
    "window_preview_top10": stored_sql.WINDOW_PREVIEW_TOP10,
    "replayed_batches": stored_sql.REPLAYED_BATCHES,
    "rename_stored_tags": stored_sql.RENAME_STORED_TAGS,
    "export_counts_csv": stored_sql.EXPORT_COUNTS_CSV,
    "daily_state_cases": cases_sql.DAILY_STATE_CASES,
    "daily_new_cases": cases_sql.DAILY_NEW_CASES,
    "latest_case_totals": cases_sql.LATEST_CASE_TOTALS,
    "case_report_conflicts": cases_sql.CASE_REPORT_CONFLICTS,
    "region_case_join": cases_sql.REGION_CASE_JOIN,
    "severity_classes": cases_sql.SEVERITY_CLASSES,
    "stale_case_states": cases_sql.STALE_CASE_STATES,
    "batch_top10_standard": corpus_sql.BATCH_TOP10_STANDARD,
    "batch_top10_fused": corpus_sql.BATCH_TOP10_FUSED,
    "batch_top10_lenient": corpus_sql.BATCH_TOP10_LENIENT,
    "counts_ascending": corpus_sql.COUNTS_ASCENDING,
    "example_posts_per_region": examples_sql.EXAMPLE_POSTS_PER_REGION,
    "example_posts_with_covid_tag": examples_sql.EXAMPLE_POSTS_WITH_COVID_TAG,
    "rotating_example_sample": examples_sql.ROTATING_EXAMPLE_SAMPLE,
    "map_region_mismatch": report_sql.MAP_REGION_MISMATCH,
    "region_detail_lookup": report_sql.REGION_DETAIL_LOOKUP,
    "regional_report": report_sql.REGIONAL_REPORT,
    "regional_report_from_posts": report_sql.REGIONAL_REPORT_FROM_POSTS,
    "decode_feed_messages": feed_sql.DECODE_FEED_MESSAGES,
    "feed_message_quarantine": feed_sql.FEED_MESSAGE_QUARANTINE,
    "feed_coverage_hours": feed_sql.FEED_COVERAGE_HOURS,
    "tag_trend_changes": trends_sql.TAG_TREND_CHANGES,
    "distinctive_tags_per_region": trends_sql.DISTINCTIVE_TAGS_PER_REGION,
    "topics_by_severity_class": trends_sql.TOPICS_BY_SEVERITY_CLASS,
    "backfill_missing_windows": trends_sql.BACKFILL_MISSING_WINDOWS,
    "topic_bursts": periods_sql.TOPIC_BURSTS,
    "cases_known_at_post_time": periods_sql.CASES_KNOWN_AT_POST_TIME,
    "smoothed_case_curves": periods_sql.SMOOTHED_CASE_CURVES,
    "report_time_lapse": periods_sql.REPORT_TIME_LAPSE,
    "tag_totals_every_level": periods_sql.TAG_TOTALS_EVERY_LEVEL,
    "posts_to_home_regions": periods_sql.POSTS_TO_HOME_REGIONS,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    got = spark_rows(getattr(jobs, name)(spark, base))
    want = duck_rows(duck(base), CASES[name])
    assert got == want, diff(got, want)
