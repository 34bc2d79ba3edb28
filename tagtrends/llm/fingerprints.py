"""Sketches of texts that keep a fixed fraction of their shingle hashes.

Every five-word shingle has a 48-bit hash; a sketch keeps those below a fixed
limit, and the smallest in any case, so that no text with a word has an empty
sketch.  Sketches grow with their texts.  The union of two sketches describes both
texts together, and shared hashes estimate how much of one text another contains,
however much their lengths differ.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tagtrends.llm.arrow import SLICE_BYTES, text_bytes
from tagtrends.llm.words import shingles, split_words

SCALE = 8  # one shingle in so many is kept
HASH_BITS = 48
ROWS_PER_RANGE = 5_000
MOST_RANGES_PER_PARTITION = 4


def sketches(texts: pa.Array) -> pa.ListArray:
    hashes, first = shingles(split_words(texts))
    hashes = hashes >> np.uint64(64 - HASH_BITS)
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    kept = hashes < np.uint64(2**HASH_BITS // SCALE)
    if len(hashes):
        filled = count > 0
        smallest = np.zeros(len(count), np.uint64)
        smallest[filled] = np.minimum.reduceat(hashes, first[:-1][filled])
        kept |= hashes == smallest[text]
    text, hashes = text[kept], hashes[kept]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    ends = np.searchsorted(text[new], np.arange(len(count) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, hashes[new].astype(np.int64))


@F.arrow_udf(ArrayType(LongType()))
def sketch(texts: pa.Array) -> pa.Array:
    """The sketch of each text: its kept hashes, sorted.  Null and empty texts,
    and texts without a word, have an empty one."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends, parts, start = text_bytes(texts)[1], [], 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SLICE_BYTES, side="right")) - 1)
        parts.append(sketches(texts.slice(start, stop - start)))
        start = stop
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


def resemblance(a: Column, b: Column) -> Column:
    """Shared hashes over all hashes of two sketches; 1 if both are empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(a: Column, b: Column) -> Column:
    """How much of the first sketch's text the second one's contains; 1 if the first is empty."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def as_text(a: Column) -> Column:
    """A sketch as hexadecimal digits, 12 per hash."""
    return F.array_join(F.transform(a, lambda x: F.lower(F.lpad(F.hex(x), HASH_BITS // 4, "0"))), "")


def with_next(df: DataFrame, id_col: str, text_col: str, next_col: str) -> DataFrame:
    """``df`` (these two columns) with the text that follows in descending order of id.

    After the last row comes the first.  Null ids are last, equal ids in order of
    their texts.  The ids are cut into ranges of about 5,000 rows, or more where that would
    make over four ranges to a shuffle partition, and a range
    also gets a copy of the next one's first row, so each range is worked on
    alone and every text is shuffled once.
    """
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ids = rows.select("id").where("id is not null")
    most = MOST_RANGES_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = min(ids.count() // ROWS_PER_RANGE + 1, most)  # the driver holds one id for each
    heads = (ids.repartitionByRange(ranges, F.desc("id")).groupBy(F.spark_partition_id())
             .agg(F.max("id").alias("head")).select("head").distinct().collect())
    starts = np.sort(np.array([r.head for r in heads], np.int64))  # the first id of every range
    last, top = len(starts), int(starts[-1]) if len(starts) else None

    @F.pandas_udf("array<struct<range:int,turn:int>>")
    def places(ids: pd.Series) -> pd.Series:
        out = []
        for i, missing in zip(ids.fillna(0).astype("int64"), ids.isna()):
            # ranges are numbered by rising id; 0 also holds the null ids
            own = 0 if missing or not last else int(np.searchsorted(starts, i))
            spots = [{"range": own, "turn": 0}]
            if not missing and own < last and starts[own] == i or top is None:
                spots.append({"range": 0 if top is None or i == top else own + 1, "turn": 1})
            out.append(spots)
        return pd.Series(out)

    order = Window.partitionBy("range").orderBy("turn", F.desc_nulls_last("id"), "text")
    return (rows.select("id", "text", F.inline(places("id")))
            .withColumn(next_col, F.lead("text").over(order)).where("turn = 0")
            .select(F.col("id").alias(id_col), F.col("text").alias(text_col), next_col))
