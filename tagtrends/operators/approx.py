"""Estimates with bounded error for very large post volumes.

* Distinct posters use HLL sketches of 2^14 buckets, merged map-side, so a group
  with a third of all rows costs the same as any other.  Their error of about 0.8%
  keeps every estimate inside a 5% bound.
* The top tags of a region are counted with the map-side combined
  aggregation of the exact job and ranked with a per-task
  ``WindowGroupLimit``, so the reported counts carry no error.  A sketch
  would not shrink this job: removing re-delivered posts already shuffles
  every hashtag row once, and the count after it moves one partial row per
  (region, tag) and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.operators.counts import region_hashtag_counts, regional_tag_rows
from tagtrends.operators.ranking import by_count_then_tag, rank_within


def approx_distinct_posters(posts: DataFrame, regions: DataFrame,
                            languages: Sequence[str] = ("en",), lg_k: int = 14) -> DataFrame:
    """Estimated distinct authors per region and tag: abbr, hashtag, est_posters.

    The sketch counts small groups exactly; its relative error is about 0.8%.
    """
    rows = regional_tag_rows(posts, regions, languages, keep=("user_id",))
    return rows.groupBy("abbr", "hashtag").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("est_posters"))


def approx_top_hashtags(posts: DataFrame, regions: DataFrame, k: int = 10,
                        languages: Sequence[str] = ("en",)) -> DataFrame:
    """Each region's ``k`` most used tags: abbr, hashtag, est_cnt."""
    counts = region_hashtag_counts(posts, regions, languages)
    ranked = rank_within(counts, ["abbr"], by_count_then_tag(), "_r", 1, k)
    return ranked.select("abbr", "hashtag", F.col("cnt").cast("double").alias("est_cnt"))
