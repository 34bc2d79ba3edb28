"""Regional hashtag counts and the measures built beside them.

All jobs here start from the same input: English posts (by default), each
post once, assigned to every region whose box holds them, with standard
hashtags.  Counting uses ``groupBy`` with partial aggregation, so a hot tag
or a hot region is combined on the map side and shuffles one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.config import DEFAULT_RULES, CleanerRules
from tagtrends.functions.hashtags import (
    clean_hashtag,
    is_valid_hashtag,
    keyword_match,
    post_token_array,
)
from tagtrends.operators.posts import language_filter, post_hashtags, post_tag_sets
from tagtrends.operators.ranking import by_count_then_tag, rank_within
from tagtrends.operators.regions import assign_regions
from tagtrends.session import materialize


def _located(posts: DataFrame, languages: Sequence[str] | None) -> DataFrame:
    located = posts.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    if languages is not None:
        located = located.where(language_filter(languages))
    return located


def regional_tag_rows(posts: DataFrame, regions: DataFrame,
                      languages: Sequence[str] | None = ("en",),
                      profile: str = "standard", rules: CleanerRules = DEFAULT_RULES,
                      keep: Sequence[str] = ()) -> DataFrame:
    """One row per hashtag occurrence and region: post_id, pos, hashtag, abbr, ``keep``.

    Filters run first, then the hashtag rows are de-duplicated, then the
    broadcast box join adds the region.
    """
    tags = post_hashtags(_located(posts, languages), profile, rules,
                         keep=("lat", "lon", *keep))
    return assign_regions(tags, regions).drop("lat", "lon")


def region_hashtag_counts(posts: DataFrame, regions: DataFrame,
                          languages: Sequence[str] | None = ("en",),
                          profile: str = "standard",
                          rules: CleanerRules = DEFAULT_RULES) -> DataFrame:
    """Occurrences per region and hashtag: abbr, hashtag, cnt."""
    rows = regional_tag_rows(posts, regions, languages, profile, rules)
    return rows.groupBy("abbr", "hashtag").agg(F.count(F.lit(1)).alias("cnt"))


def subtopics(counts: DataFrame, skip: int = 1, k: int = 10) -> DataFrame:
    """Ranks ``skip+1 .. skip+k`` of each region: abbr, rank, hashtag, cnt."""
    ranked = rank_within(counts, ["abbr"], by_count_then_tag(), "rank", skip + 1, skip + k)
    return ranked.select("abbr", "rank", "hashtag", "cnt")


def regional_subtopics_keyword_or_box(posts: DataFrame, regions: DataFrame,
                                      languages: Sequence[str] = ("en",),
                                      skip: int = 1, k: int = 10,
                                      rules: CleanerRules = DEFAULT_RULES) -> DataFrame:
    """Sub-topics when keyword posts count in every region and others by box.

    Rather than copying each keyword post to every region, keyword posts are
    counted once (``K``) and other posts per region by box (``B``); a
    region's count is ``B + K``.  Each post's tokens are exploded once, giving its
    hashtags and whether it is a keyword post; no shuffle carries post text.

    A region's top ``skip+k`` can only hold tags it has in ``B`` or tags among
    the overall top ``skip+k`` of ``K``: any other tag has at least ``skip+k``
    tags ranked above it in ``K``, and each of those counts at least as much
    in the region.  So the candidates are ``B`` joined to ``K`` plus the small
    top of ``K`` for every region.
    """
    rows = _tag_rows_with_keyword_flag(posts.where(language_filter(languages)), rules)
    by_box = assign_regions(rows.where(~F.col("_kw")), regions).select("abbr", "hashtag")
    everywhere = rows.where("_kw").select(F.lit(None).cast("string").alias("abbr"), "hashtag")
    counts = materialize(by_box.unionByName(everywhere).groupBy("abbr", "hashtag").agg(
        F.count(F.lit(1)).alias("cnt")))
    k_counts = counts.where(F.col("abbr").isNull()).select(
        "hashtag", F.col("cnt").alias("k_cnt"))
    b_counts = counts.where(F.col("abbr").isNotNull())
    depth = skip + k
    top_k = rank_within(k_counts, [], by_count_then_tag("k_cnt"), "_r", 1, depth).drop("_r")
    in_b = b_counts.join(k_counts, "hashtag", "left").select(
        "abbr", "hashtag", (F.col("cnt") + F.coalesce(F.col("k_cnt"), F.lit(0))).alias("cnt"))
    # Regions x the top of K: both sides are bounded (region list, depth rows).
    # A tag present in B already carries B + K there, which is at least K, so
    # the larger of the two candidates per (region, tag) is its count.
    top_everywhere = regions.select("abbr").join(F.broadcast(top_k), how="cross").select(
        "abbr", "hashtag", F.col("k_cnt").alias("cnt"))
    candidates = in_b.unionByName(top_everywhere).groupBy("abbr", "hashtag").agg(
        F.max("cnt").alias("cnt"))
    return subtopics(candidates, skip, k)


def _tag_rows_with_keyword_flag(posts: DataFrame, rules: CleanerRules) -> DataFrame:
    """Hashtag rows (post_id, lat, lon, _kw, pos, hashtag) with each post's
    keyword flag.

    Tokens are exploded once; those that are hashtags or keywords are grouped
    per post, which also merges re-delivered copies.  A post's group is
    bounded by its own text.
    """
    tokens = posts.where(F.col("text").contains("#")).select(
        "post_id", "lat", "lon", F.posexplode(post_token_array("text")).alias("pos", "token"))
    tok = F.col("token")
    marked = tokens.select(
        "post_id", "lat", "lon", "pos",
        clean_hashtag(tok, "standard", rules).alias("hashtag"),
        keyword_match(tok, rules).alias("_kw_token"))
    relevant = marked.where(F.col("hashtag").isNotNull() | F.col("_kw_token"))
    per_post = relevant.groupBy("post_id", "lat", "lon").agg(
        F.max("_kw_token").alias("_kw"),
        F.collect_set(F.when(F.col("hashtag").isNotNull(),
                             F.struct("pos", "hashtag"))).alias("_tags"))
    exploded = per_post.select("post_id", "lat", "lon", "_kw", F.explode("_tags").alias("_t"))
    return exploded.select("post_id", "lat", "lon", "_kw", F.col("_t.pos").alias("pos"),
                           F.col("_t.hashtag").alias("hashtag"))


def tag_distinct_posters(posts: DataFrame, regions: DataFrame,
                         languages: Sequence[str] = ("en",)) -> DataFrame:
    """Distinct authors and occurrences per region and hashtag.

    Written as two aggregations - per (region, tag, author), then per
    (region, tag) - so the busy news account is combined map-side instead
    of forming one large distinct set.
    """
    rows = regional_tag_rows(posts, regions, languages, keep=("user_id",))
    per_author = rows.groupBy("abbr", "hashtag", "user_id").agg(
        F.count(F.lit(1)).alias("_occ"))
    return per_author.groupBy("abbr", "hashtag").agg(
        F.count("user_id").alias("posters"), F.sum("_occ").alias("cnt"))


def tags_alongside_covid(posts: DataFrame, regions: DataFrame,
                         languages: Sequence[str] = ("en",),
                         rules: CleanerRules = DEFAULT_RULES) -> DataFrame:
    """Per region, posts carrying each other tag together with the main tag."""
    sets = post_tag_sets(_located(posts, languages), "standard", rules, keep=("lat", "lon"))
    qualifying = sets.where(F.array_contains("tags", rules.canonical))
    others = qualifying.select("post_id", "lat", "lon",
                               F.explode(F.array_remove("tags", rules.canonical))
                               .alias("hashtag"))
    assigned = assign_regions(others, regions)
    return assigned.groupBy("abbr", "hashtag").agg(F.count(F.lit(1)).alias("posts"))


def tag_cooccurrence_pairs(posts: DataFrame, rules: CleanerRules = DEFAULT_RULES) -> DataFrame:
    """Posts holding each unordered pair of different tags: tag_a, tag_b, posts.

    Pairs are generated inside each post's own sorted tag set (bounded by the
    post's length), then counted with partial aggregation.
    """
    sets = post_tag_sets(posts, "standard", rules).where(F.size("tags") >= 2)
    firsts = sets.select("tags", F.posexplode("tags").alias("_i", "tag_a"))
    pairs = firsts.select(
        "tag_a", F.explode(F.slice("tags", F.col("_i") + 2, F.size("tags"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))


def hourly_top_tags_per_region(posts: DataFrame, regions: DataFrame,
                               languages: Sequence[str] = ("en",), k: int = 10) -> DataFrame:
    """The ``k`` most used tags of each region in every UTC hour."""
    rows = regional_tag_rows(posts, regions, languages, keep=("ts",))
    counts = rows.groupBy("abbr", F.date_trunc("hour", "ts").alias("hour_start"),
                          "hashtag").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = rank_within(counts, ["abbr", "hour_start"], by_count_then_tag(), "rank", 1, k)
    return ranked.select("abbr", "hour_start", "rank", "hashtag", "cnt")


def tag_first_seen_per_region(posts: DataFrame, regions: DataFrame,
                              languages: Sequence[str] = ("en",)) -> DataFrame:
    """First and last event time and occurrences of each tag in each region."""
    rows = regional_tag_rows(posts, regions, languages, keep=("ts",))
    return rows.groupBy("abbr", "hashtag").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("cnt"))


def region_post_volume(posts: DataFrame, regions: DataFrame,
                       languages: Sequence[str] = ("en",),
                       rules: CleanerRules = DEFAULT_RULES) -> DataFrame:
    """English posts, tagged posts and authors per region and UTC day."""
    located = _located(posts, languages).select(
        "post_id", "user_id", "lat", "lon", F.to_date("ts").alias("day"),
        F.coalesce(F.exists(post_token_array("text"),
                            lambda tok: is_valid_hashtag(tok, "standard", rules)),
                   F.lit(False)).cast("int").alias("_tagged"))
    assigned = assign_regions(located.distinct(), regions)
    per_author = assigned.groupBy("abbr", "day", "user_id").agg(
        F.count(F.lit(1)).alias("_posts"), F.sum("_tagged").alias("_tagged"))
    return per_author.groupBy("abbr", "day").agg(
        F.sum("_posts").alias("posts"), F.sum("_tagged").alias("tagged_posts"),
        F.count("user_id").alias("posters"))


def rising_tags_per_region(posts: DataFrame, regions: DataFrame,
                           languages: Sequence[str] = ("en",)) -> DataFrame:
    """Each tag's count per region and UTC day beside the previous day's.

    Columns: abbr, day, hashtag, cnt, prev_cnt (0 when the tag was not used
    the day before), change.  The previous day is the calendar day before,
    joined on the aggregated counts, so gaps are not bridged.
    """
    rows = regional_tag_rows(posts, regions, languages, keep=("ts",))
    daily = rows.groupBy("abbr", F.to_date("ts").alias("day"), "hashtag").agg(
        F.count(F.lit(1)).alias("cnt"))
    before = daily.select("abbr", "hashtag", F.date_add("day", 1).alias("day"),
                          F.col("cnt").alias("prev_cnt"))
    joined = daily.join(before, ["abbr", "day", "hashtag"], "left")
    prev = F.coalesce(F.col("prev_cnt"), F.lit(0)).cast("bigint")
    return joined.select("abbr", "day", "hashtag", "cnt", prev.alias("prev_cnt"),
                         (F.col("cnt") - prev).alias("change"))
