"""Jobs over stored window counts (the ``tag_window_counts`` table).

Each stored row is the count of one hashtag in one region window, written
by one batch.  Replayed batches are stored twice, row for row, so every job
first drops exact repeats; summing without that would double them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.operators.ranking import by_count_then_tag, rank_within

STORED_COLUMNS = ("abbr", "window_start", "window_end", "hashtag", "cnt", "batch_id",
                  "written_at")


def distinct_stored(counts: DataFrame) -> DataFrame:
    """Stored rows with exact repeats removed."""
    return counts.select(*STORED_COLUMNS).distinct()


def sum_stored_counts(counts: DataFrame, regions: Sequence[str] | None = None) -> DataFrame:
    """Total count per region and tag over all windows: abbr, hashtag, cnt.

    The region filter runs before de-duplication and reaches the scan, so on a
    table partitioned by ``abbr`` only the chosen partitions are read.
    """
    if regions is not None:
        counts = counts.where(F.col("abbr").isin(*regions))
    return distinct_stored(counts).groupBy("abbr", "hashtag").agg(F.sum("cnt").alias("cnt"))


def top_per_region(counts: DataFrame, k: int = 11) -> DataFrame:
    """The ``k`` tags of each region with the largest summed count."""
    ranked = rank_within(sum_stored_counts(counts), ["abbr"], by_count_then_tag(), "rank", 1, k)
    return ranked.select("abbr", "rank", "hashtag", "cnt")


def region_topics_ordered(counts: DataFrame, skip: int = 1, k: int = 10) -> DataFrame:
    """Ranks ``skip+1..skip+k`` of each region packed in rank order.

    Columns: abbr, topics (array of (hashtag, cnt)), n_topics.  The array is
    built from (rank, hashtag, cnt) structs sorted by rank, so its order never
    depends on how rows arrived.
    """
    ranked = rank_within(sum_stored_counts(counts), ["abbr"], by_count_then_tag(), "rank",
                         skip + 1, skip + k)
    return topics_from_ranked(ranked)


def topics_from_ranked(ranked: DataFrame) -> DataFrame:
    """Pack (abbr, rank, hashtag, cnt) rows into one ordered topic array per region."""
    packed = ranked.groupBy("abbr").agg(
        F.array_sort(F.collect_list(F.struct("rank", "hashtag", "cnt"))).alias("_t"))
    topics = F.transform("_t", lambda t: F.struct(t["hashtag"].alias("hashtag"),
                                                  t["cnt"].alias("cnt")))
    return packed.select("abbr", topics.alias("topics"),
                         F.size("_t").cast("int").alias("n_topics"))


def lead_topics(regions: DataFrame, topics: DataFrame) -> DataFrame:
    """First entry of each region's topics: abbr, lead_hashtag, lead_cnt."""
    first = F.try_element_at("topics", F.lit(1))
    per_region = topics.select("abbr", first["hashtag"].alias("lead_hashtag"),
                               first["cnt"].alias("lead_cnt"))
    return regions.select("abbr").join(per_region, "abbr", "left")


def top_topic_labels(topics: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` topics of each region numbered from 1."""
    exploded = topics.select("abbr", F.posexplode(F.slice("topics", 1, k)).alias("_p", "_t"))
    return exploded.select("abbr", (F.col("_p") + 1).cast("int").alias("label_no"),
                           F.col("_t.hashtag").alias("hashtag"), F.col("_t.cnt").alias("cnt"))


def rename_stored_tags(counts: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Replace tags equal to a key of ``mapping`` by its value; nothing merges."""
    if mapping:
        pairs = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        hashtag = F.coalesce(F.try_element_at(pairs, F.col("hashtag")), F.col("hashtag"))
    else:
        hashtag = F.col("hashtag")
    return counts.select("abbr", "window_start", "window_end", hashtag.alias("hashtag"), "cnt",
                         "batch_id", "written_at")


def replayed_batches(counts: DataFrame) -> DataFrame:
    """Batches stored more than once: batch_id, abbr, window_start, copies, rows."""
    per_row = counts.groupBy(*STORED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_batch = per_row.groupBy("batch_id").agg(
        F.min("abbr").alias("abbr"), F.min("window_start").alias("window_start"),
        F.max("_copies").alias("copies"), F.count(F.lit(1)).alias("rows"))
    return per_batch.where(F.col("copies") >= 2)


def window_counts_sorted(counts: DataFrame) -> DataFrame:
    """Each region window's tags ranked by summed count."""
    summed = distinct_stored(counts).groupBy("abbr", "window_start", "hashtag").agg(
        F.sum("cnt").alias("cnt"))
    ranked = rank_within(summed, ["abbr", "window_start"], by_count_then_tag(), "rank")
    return ranked.select("abbr", "window_start", "rank", "hashtag", "cnt")


def window_preview(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest counts of each stored batch, as a console preview shows."""
    ranked = rank_within(distinct_stored(counts), ["batch_id"], by_count_then_tag(), "pos", 1, n)
    return ranked.select("batch_id", "abbr", "window_start", "pos", "hashtag", "cnt")


def counts_as_csv_lines(counts: DataFrame) -> DataFrame:
    """abbr, hashtag and cnt joined by commas, unquoted; null fields as 'None'."""
    def field(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("None"))
    return counts.select(F.concat_ws(",", field("abbr"), field("hashtag"), field("cnt"))
                         .alias("line"))
