"""Deal rows out to weighted shards by rendezvous hashing.

Each shard draws a number for each record key, scaled by the shard's weight, and
the smallest draw wins.  A further shard only takes the rows that it wins; no row
moves between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 256


def _draw(key: Column, shard: int, weight: float) -> Column:
    """An exponential draw with the weight as its rate, and the shard's number."""
    even = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(2**53)
    return F.struct((-F.log(even) / weight).alias("draw"), F.lit(shard).alias("shard"))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard, from 0, that a key belongs to.

    A shard gets rows in proportion to its weight.  A null key is a key too.
    """
    draws = [_draw(key, i, w) for i, w in enumerate(weights)]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_rows(df: DataFrame, group_col: str, order_cols: Sequence[str], name: str, blocks: int = BLOCKS) -> DataFrame:
    """``df`` with a number per row, from 0 without gaps in each group.

    A group may be far too large for one task.  Its rows are dealt to ``blocks`` by
    hash, counted per block, and numbered inside the blocks from where the blocks
    before them end.  The counts, groups x blocks rows, are broadcast.
    """
    df = df.withColumn("_block", F.pmod(F.xxhash64(*order_cols), F.lit(blocks)).cast("int"))
    before = Window.partitionBy(group_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    begins = df.groupBy(group_col, "_block").agg(F.count("*").alias("_rows")).select(
        group_col, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_begin"))
    inside = Window.partitionBy(group_col, "_block").orderBy(*order_cols)
    return (df.withColumn("_place", F.row_number().over(inside) - 1)
            .join(F.broadcast(begins), [group_col, "_block"])
            .withColumn(name, F.col("_begin") + F.col("_place")).drop("_block", "_place", "_begin"))


def assign_shards(df: DataFrame, weights: Sequence[float], key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Key, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    The size is the text's UTF-8 bytes plus 16 for the record around it; a null
    text has no bytes.  Rows with equal keys, null keys among them, share a shard.
    Slots number the rows of a shard from 0 without gaps.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = df.select(F.col(key_col), (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
                     F.crc32(text.cast("binary")).alias("text_crc32"), shard_of(F.col(key_col), weights).alias("shard"))
    return number_rows(rows, "shard", [key_col, "text_crc32", "size"], "slot")
