"""Judge URLs by a list of canonical URLs, with a blocked Bloom filter in front.

A listed URL is a host and the start of a path, and covers the host's subdomains.
Every URL has a few keys that a list entry could have: each ending of its host
with each path start of a listed length.  The filter keeps one 512-bit block per
key, so a test reads one place; keys that pass are joined with the list, which
removes the false ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tagtrends.llm.storage import unused_name

WORDS = 8            # 64-bit words of a block; a key sets one bit in each
BITS_PER_KEY = 16
MOST_BLOCKS = 1 << 20  # 64 MB; a longer list only lets more false keys through


def host_of(url: Column) -> Column:
    """From the first "://" to the next "/", "?" or "#", in ASCII lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to "?" or "#"; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _bits(key: Column) -> list[Column]:
    places = F.xxhash64(key, F.lit(1))
    return [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftright(places, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(WORDS)]


def build_filter(keys: DataFrame, key_col: str = "key") -> np.ndarray:
    """The filter's blocks, 64 bytes each, made where the keys are and then gathered."""
    n = keys.count()
    blocks = min(MOST_BLOCKS, n * BITS_PER_KEY // (64 * WORDS) + 1)
    key = F.col(key_col)
    rows = (keys.select(F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"),
                        *(b.alias(f"w{i}") for i, b in enumerate(_bits(key))))
            .groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS))).collect())
    table = np.zeros((blocks, WORDS), np.int64)
    for r in rows:
        table[r.block] = r[1:]
    return table


def may_be_listed(spark: SparkSession, key: Column, table: np.ndarray) -> Column:
    """False only for keys that the filter was not built from."""
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf(BooleanType())
    def test(block: pa.Array, second: pa.Array) -> pa.Array:
        block, second = (x.to_numpy(zero_copy_only=False) for x in (block, second))
        bits = np.int64(1) << (second[:, None] >> (6 * np.arange(WORDS)) & 63)
        return pa.array((shared.value[block] & bits == bits).all(1))

    return test(F.pmod(F.xxhash64(key), F.lit(len(table))), F.xxhash64(key, F.lit(1)))


def judge(df: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict`` of every URL.

    ``rules`` has the columns host, path and verdict.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest fitting rule
    decides, and of equal rules with different verdicts the one last in the
    alphabet ("block" before "allow").  URLs that no rule fits, null URLs and those
    without "://" get ``default`` and a null rule.  Repeated rows are each judged.
    Columns with the new names are replaced.
    """
    rules = rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("rule"), F.concat_ws("\n", "host", "path").alias("key"), "verdict",
        F.length("host").alias("host_length"), F.length("path").alias("path_length")).distinct()
    lengths = sorted(r[0] for r in rules.select("path_length").distinct().collect())
    table = build_filter(rules.select("key").distinct())
    # no longer ending than the listed host of most labels can match
    most = rules.agg(F.max(F.size(F.split(F.substring_index("key", "\n", 1), r"\.")))).first()[0] or 1
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))),
                          lambda i: F.array_join(F.slice(labels, -i, i), "."))
    starts = F.array_compact(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths))) \
        if lengths else F.array().cast("array<string>")
    keys = (df.select(F.col(url_col).alias("judged")).where("judged is not null").distinct()
            .select("judged", host_of(F.col("judged")).alias("host"), path_of(F.col("judged")).alias("path"))
            .select("judged", F.explode(endings).alias("ending"), starts.alias("starts"))
            .select("judged", "ending", F.explode("starts").alias("start"))
            .select("judged", F.concat_ws("\n", "ending", "start").alias("key")))
    hits = keys.where(may_be_listed(df.sparkSession, F.col("key"), table)).join(rules, "key")
    decided = hits.groupBy("judged").agg(F.max(F.struct(
        (F.col("host_length") + F.col("path_length")).alias("length"), "host_length", "rule", "verdict")).alias("found"))
    kept = [c for c in df.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    url, found = unused_name("judged", df), unused_name("found", df)
    return (df.select(*(F.col(f"`{c}`") for c in kept), F.col(url_col).alias(url))
            .join(decided.select(F.col("judged").alias(url), F.col("found").alias(found)), url, "left")
            .select(*(F.col(f"`{c}`") for c in kept), host_of(F.col(url)).alias("host"),
                    path_of(F.col(url)).alias("path"), F.col(f"{found}.rule").alias("rule"),
                    F.coalesce(f"{found}.verdict", F.lit(default)).alias("verdict")))
