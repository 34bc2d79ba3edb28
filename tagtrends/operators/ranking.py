"""Ranking helpers: per-group top-k and global positions.

Per-group top-k filters ``row_number() <= k``, which Spark plans as a
``WindowGroupLimit``: every map task keeps only its local top k per group
before the shuffle, so a group holding a third of all rows still sends at
most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_count_then_tag(cnt: str = "cnt", tag: str = "hashtag") -> list[Column]:
    """Count descending, then tag ascending in binary (code point) order."""
    return [F.col(cnt).desc(), F.col(tag).asc()]


def rank_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank", first: int = 1, last: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3 within each group and keep ranks ``first..last``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if last is not None:
        ranked = ranked.where(F.col(rank_col).between(first, last))
    elif first > 1:
        ranked = ranked.where(F.col(rank_col) >= first)
    return ranked


def global_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them to one task.

    The frame is range-partitioned and sorted on ``order`` and written out
    with a reliable checkpoint, so partition contents are fixed.  Each row's
    position is its partition's offset (the sizes of all earlier partitions,
    a table with one row per partition) plus its row number inside the
    partition.
    """
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    fixed = sorted_df.checkpoint(eager=True)
    sizes = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    local = Window.partitionBy("_part").orderBy(*order)
    numbered = fixed.withColumn("_local", F.row_number().over(local))
    out = numbered.join(F.broadcast(offsets), "_part").withColumn(
        pos_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint"))
    return out.drop("_part", "_local", "_offset")
