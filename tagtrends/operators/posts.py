"""Per-post operators: de-duplication, tokens, hashtags and feed filters.

The feed re-delivers some posts.  Copies share a ``post_id`` and are equal
row for row, so de-duplication is a ``distinct`` over the columns a job needs.
It is applied as late as possible: after the row filters (which give the
same answer on every copy) and, for hashtag jobs, after exploding to the
few hashtag rows of a post, so post text is never shuffled.  ``distinct``
plans as a hash aggregate with a map-side partial step, which merges copies
that land in the same input split before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrends.config import DEFAULT_RULES, CleanerRules
from tagtrends.functions.hashtags import (
    clean_hashtag,
    is_valid_hashtag,
    keyword_match,
    normalise_hashtag,
    post_token_array,
    rejection_reason,
)


def unique_posts(posts: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per post, keeping ``columns`` (all columns by default)."""
    cols = list(columns) if columns else posts.columns
    if "post_id" not in cols:
        cols = ["post_id", *cols]
    return posts.select(*cols).distinct()


def post_tokens(posts: DataFrame) -> DataFrame:
    """Every space-separated token of every post with its 0-based position.

    Columns: post_id, pos, token.  Null text gives no tokens; empty text gives
    one empty token.
    """
    texts = unique_posts(posts.where(F.col("text").isNotNull()), ["post_id", "text"])
    return texts.select("post_id", F.posexplode(post_token_array("text")).alias("pos", "token"))


def _hash_tokens(posts: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Exploded tokens that start with '#', with ``keep`` columns carried along."""
    with_tags = posts.where(F.col("text").contains("#"))
    tokens = with_tags.select("post_id", *keep,
                              F.posexplode(post_token_array("text")).alias("pos", "token"))
    return tokens.where(F.col("token").startswith("#"))


def post_hashtags(posts: DataFrame, profile: str = "standard",
                  rules: CleanerRules = DEFAULT_RULES,
                  keep: Sequence[str] = (), dedup: bool = True) -> DataFrame:
    """Each kept hashtag of each post under ``profile``, one row per occurrence.

    Columns: post_id, pos, hashtag and the ``keep`` columns.  Copies of a post
    count once; with ``dedup=False`` they are left in, for callers that drop
    them later on far fewer rows.
    """
    tokens = _hash_tokens(posts, keep)
    kept = tokens.where(is_valid_hashtag(F.col("token"), profile, rules)).select(
        "post_id", "pos", normalise_hashtag(F.col("token"), profile, rules).alias("hashtag"),
        *keep)
    return kept.distinct() if dedup else kept


def post_tag_sets(posts: DataFrame, profile: str = "standard",
                  rules: CleanerRules = DEFAULT_RULES,
                  keep: Sequence[str] = ()) -> DataFrame:
    """One row per post with its distinct cleaned hashtags as a sorted array.

    Posts without hashtags are dropped.  Columns: post_id, ``keep``, tags.
    Built from the exploded hashtag rows (generated code) and grouped on
    ``post_id``; a post's set is bounded by its own text.
    """
    rows = post_hashtags(posts, profile, rules, keep=keep)
    return rows.groupBy("post_id", *keep).agg(
        F.array_sort(F.collect_set("hashtag")).alias("tags"))


def hashtag_rejections(posts: DataFrame, rules: CleanerRules = DEFAULT_RULES) -> DataFrame:
    """The '#' tokens the standard cleaner drops, with the first failed test.

    Columns: post_id, pos, token, reason.
    """
    tokens = _hash_tokens(posts, ())
    rejected = tokens.select("post_id", "pos", "token",
                             rejection_reason(F.col("token"), rules).alias("reason"))
    return rejected.where(F.col("reason").isNotNull()).distinct()


def cleaner_profile_differences(posts: DataFrame, rules: CleanerRules = DEFAULT_RULES) -> DataFrame:
    """Distinct '#' tokens on which the three cleaners disagree.

    Tokens are counted first (one shuffle, with partial aggregation), and the
    cleaners run once per distinct token.  Columns: token, standard, fused,
    lenient, n.
    """
    tokens = _hash_tokens(posts, ()).select("post_id", "pos", "token").distinct()
    counted = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    tok = F.col("token")
    out = counted.select(
        "token",
        clean_hashtag(tok, "standard", rules).alias("standard"),
        clean_hashtag(tok, "fused", rules).alias("fused"),
        clean_hashtag(tok, "lenient", rules).alias("lenient"),
        "n")
    same = (F.col("standard").eqNullSafe(F.col("fused"))
            & F.col("fused").eqNullSafe(F.col("lenient")))
    return out.where(~same)


def tag_spelling_variants(posts: DataFrame, rules: CleanerRules = DEFAULT_RULES) -> DataFrame:
    """Which raw tokens the standard cleaner turns into each tag, and how often.

    Columns: hashtag, raw_token, n.
    """
    tokens = _hash_tokens(posts, ()).where(is_valid_hashtag(F.col("token"), "standard", rules))
    rows = tokens.select("post_id", "pos", "token").distinct()
    counted = rows.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return counted.select(normalise_hashtag(F.col("token"), "standard", rules).alias("hashtag"),
                          F.col("token").alias("raw_token"), "n")


def hashtag_counts(tag_rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences per ``keys`` and hashtag (a tag used twice counts twice)."""
    return tag_rows.groupBy(*keys, "hashtag").agg(F.count(F.lit(1)).alias("cnt"))


def hashtag_counts_global(posts: DataFrame, profile: str = "standard",
                          rules: CleanerRules = DEFAULT_RULES) -> DataFrame:
    """Every hashtag over all posts, no language or place filter."""
    return hashtag_counts(post_hashtags(posts, profile, rules))


def language_filter(languages: Sequence[str] = ("en",)) -> Column:
    """Exact, case-sensitive language match for ``where``; null never matches.

    Written as a plain ``IN`` so that it reaches the Parquet scan as a
    pushed filter.
    """
    return F.col("lang").isin(*languages)


def posts_by_language(posts: DataFrame, languages: Sequence[str] = ("en",)) -> DataFrame:
    """Rows whose language is one of ``languages``; repeats stay."""
    return posts.where(language_filter(languages)).select("post_id", "lang")


def box_filter(south: float, west: float, north: float, east: float) -> Column:
    """Point inside a box, edges included; null coordinates never match."""
    return (F.col("lat").between(F.lit(south), F.lit(north))
            & F.col("lon").between(F.lit(west), F.lit(east)))


def posts_in_box(posts: DataFrame, south: float, west: float, north: float,
                 east: float) -> DataFrame:
    """Rows whose point lies in one box; repeats stay.  Columns: post_id, lat, lon."""
    return posts.where(box_filter(south, west, north, east)).select("post_id", "lat", "lon")


def keyword_posts(posts: DataFrame, rules: CleanerRules = DEFAULT_RULES) -> DataFrame:
    """Posts that mention a tracked keyword, one row per post_id.

    Tokens are exploded and matched in generated code (faster than one regex
    over long texts); only the ids of matching tokens reach the
    de-duplicating shuffle.
    """
    tokens = posts.where(F.col("text").isNotNull()).select(
        "post_id", F.explode(post_token_array("text")).alias("token"))
    return tokens.where(keyword_match(F.col("token"), rules)).select("post_id").distinct()


def duplicate_post_report(posts: DataFrame) -> DataFrame:
    """Posts delivered more than once: post_id, deliveries, user_id."""
    grouped = posts.groupBy("post_id").agg(F.count(F.lit(1)).alias("deliveries"),
                                           F.max("user_id").alias("user_id"))
    return grouped.where(F.col("deliveries") >= 2)
