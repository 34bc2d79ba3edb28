"""Batch hashtag counts of a plain text corpus (one row per line).

Lines are split on single spaces only, with nothing removed first, and every
line counts, repeated lines too.  The top ten ranks ``(cnt, hashtag)`` pairs
as tuples, largest first, so ties break by hashtag *descending*; Spark plans
``orderBy(...).limit(10)`` as a ``TakeOrderedAndProject``, a per-task top ten
merged on the driver, with no global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.config import DEFAULT_RULES, CleanerRules
from tagtrends.functions.hashtags import is_valid_hashtag, normalise_hashtag, split_tokens
from tagtrends.operators.ranking import global_position


def corpus_hashtag_counts(lines: DataFrame, profile: str = "standard",
                          rules: CleanerRules = DEFAULT_RULES, line_col: str = "line") -> DataFrame:
    """Occurrences of each cleaned tag over all lines: hashtag, cnt."""
    tokens = lines.where(F.col(line_col).contains("#")).select(
        F.explode(split_tokens(line_col)).alias("token"))
    tags = tokens.where(is_valid_hashtag(F.col("token"), profile, rules)).select(
        normalise_hashtag(F.col("token"), profile, rules).alias("hashtag"))
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("cnt"))


def top_tags(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest (cnt, hashtag) tuples: rank, hashtag, cnt."""
    order = [F.col("cnt").desc(), F.col("hashtag").desc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "hashtag", "cnt")


def batch_top_tags(lines: DataFrame, profile: str = "standard", n: int = 10,
                   rules: CleanerRules = DEFAULT_RULES) -> DataFrame:
    return top_tags(corpus_hashtag_counts(lines, profile, rules), n)


def counts_ascending(lines: DataFrame, profile: str = "fused",
                     rules: CleanerRules = DEFAULT_RULES) -> DataFrame:
    """All (cnt, hashtag) pairs from least to most frequent with a 1-based position."""
    counts = corpus_hashtag_counts(lines, profile, rules)
    positioned = global_position(counts, [F.col("cnt").asc(), F.col("hashtag").asc()], "pos")
    return positioned.select("pos", "cnt", "hashtag")
