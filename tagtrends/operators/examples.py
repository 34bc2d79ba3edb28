"""Example posts for each region's lead topic, and the rotating sample.

A region's lead tag is searched over all posts, ignoring case, so regions
that share a lead tag share examples.  Hashtag rows are not de-duplicated up
front: the join to the lead tags keeps only a sliver of them, and copies of
a post tie in the ranking and are dropped after it.  The lead tags are one per region, so
they are a small broadcast side (counted before it is broadcast); the post
side never shuffles before the per-tag top-n, which runs as a ``WindowGroupLimit``: each task keeps its
own newest n posts per tag and only those move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.config import DEFAULT_RULES, CleanerRules
from tagtrends.operators.posts import post_hashtags


def example_posts(posts: DataFrame, leads: DataFrame, n: int = 10,
                  require_tag: str | None = None, rules: CleanerRules = DEFAULT_RULES,
                  differing_copies: bool = False) -> DataFrame:
    """Up to ``n`` newest posts carrying each region's lead tag.

    ``leads`` has abbr and lead_hashtag.  A post matches when one of its
    standard tags equals the lead tag in lower case; it counts once however
    often it repeats the tag or was delivered.  With ``require_tag`` a match
    must also carry that tag (compared in lower case).  Order is ts then
    post_id, both descending.  If copies of a post may differ in ``ts``, say so with
    ``differing_copies``; the latest match then counts.  Columns: abbr, example_ids
    (decimal strings).
    """
    keys = leads.where(F.col("lead_hashtag").isNotNull()).select(
        "abbr", F.lower("lead_hashtag").alias("_key"))
    distinct_keys = keys.select("_key").distinct()
    rows = post_hashtags(posts, "standard", rules, keep=("ts",), dedup=False).select(
        "post_id", "ts", F.lower("hashtag").alias("_key"))
    if require_tag is None:
        hits = rows.join(distinct_keys, "_key", "inner")
    else:
        # Keep only rows of a lead tag or the required tag (a key set bounded
        # by the region count), then decide per post in one grouped pass.
        required = require_tag.lower()
        wanted = keys.select("_key").unionByName(
            keys.sparkSession.createDataFrame([(required,)], "_key string")).distinct()
        candidates = rows.join(wanted, "_key", "inner")
        per_post = candidates.groupBy("post_id", "ts").agg(
            F.collect_set("_key").alias("_keys"),
            F.max(F.col("_key") == F.lit(required)).alias("_has_required"))
        hits = per_post.where("_has_required").select(
            "post_id", "ts", F.explode("_keys").alias("_key")).join(
            distinct_keys, "_key", "inner")
    if differing_copies:
        hits = hits.groupBy("_key", "post_id").agg(F.max("ts").alias("ts"))
    # Copies of one post tie on (ts, post_id), so dense_rank keeps n distinct
    # posts; the distinct below drops the copies.
    w = Window.partitionBy("_key").orderBy(F.col("ts").desc(), F.col("post_id").desc())
    newest = hits.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= n)
    per_key = newest.select("_key", "_r", "post_id").distinct().groupBy("_key").agg(
        F.array_sort(F.collect_list(F.struct("_r", "post_id"))).alias("_ids"))
    ids = F.transform("_ids", lambda x: x["post_id"].cast("string"))
    return keys.join(per_key, "_key").select("abbr", ids.alias("example_ids"))


def rotating_sample(examples: DataFrame, start: int = 0, slots: int = 4) -> DataFrame:
    """``slots`` consecutive ids per region from ``start``, wrapping round.

    Columns: abbr, slot, pos, post_id.  Regions without ids give no rows.
    """
    n = F.size("example_ids")
    with_ids = examples.where(n > 0)
    slot = F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot")
    exploded = with_ids.select("abbr", "example_ids", slot)
    pos = F.pmod(F.lit(start) + F.col("slot"), F.size("example_ids"))
    return exploded.select(
        "abbr", F.col("slot").cast("int").alias("slot"), pos.cast("int").alias("pos"),
        F.element_at("example_ids", pos + 1).alias("post_id"))


def tag_example_index(posts: DataFrame, n: int = 10,
                      rules: CleanerRules = DEFAULT_RULES) -> DataFrame:
    """The ``n`` newest posts of every tag (lower case): _key, _r, post_id.

    Built once for jobs that look up changing lead tags against posts that do
    not change, so each lookup reads this index instead of all posts.  The
    per-tag top-n runs as a ``WindowGroupLimit``, so the busiest tag sends at
    most n rows per task.
    """
    rows = post_hashtags(posts, "standard", rules, keep=("ts",), dedup=False).select(
        "post_id", "ts", F.lower("hashtag").alias("_key"))
    w = Window.partitionBy("_key").orderBy(F.col("ts").desc(), F.col("post_id").desc())
    newest = rows.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= n)
    return newest.select("_key", "_r", "post_id").distinct()


def examples_from_index(index: DataFrame, leads: DataFrame) -> DataFrame:
    """Example ids per region from a ``tag_example_index``: abbr, example_ids."""
    keys = leads.where(F.col("lead_hashtag").isNotNull()).select(
        "abbr", F.lower("lead_hashtag").alias("_key"))
    wanted = keys.select("_key").distinct()
    per_key = index.join(wanted, "_key").groupBy("_key").agg(
        F.array_sort(F.collect_list(F.struct("_r", "post_id"))).alias("_ids"))
    ids = F.transform("_ids", lambda x: x["post_id"].cast("string"))
    return keys.join(per_key, "_key").select("abbr", ids.alias("example_ids"))
