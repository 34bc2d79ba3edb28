"""From posts to each region's ranked sub-topics.

Plan: English posts with coordinates and a '#' -> hashtag rows (one
occurrence per row, copies of a post removed) -> broadcast box join ->
count per region and tag with partial aggregation -> rank within region with
a ``WindowGroupLimit`` -> keep ranks 2..11, the leader dropped by position.
Two shuffles in all, and neither carries post text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tagtrends.config import DEFAULT_RULES, CleanerRules
from tagtrends.operators.counts import region_hashtag_counts, subtopics


def regional_subtopics(posts: DataFrame, regions: DataFrame,
                       languages: Sequence[str] = ("en",), skip: int = 1, k: int = 10,
                       profile: str = "standard",
                       rules: CleanerRules = DEFAULT_RULES) -> DataFrame:
    """Ranks ``skip+1..skip+k`` of each region: abbr, rank, hashtag, cnt."""
    counts = region_hashtag_counts(posts, regions, languages, profile, rules)
    return subtopics(counts, skip, k)
