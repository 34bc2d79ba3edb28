"""Text quality scores from boosted trees over document statistics.

The trees are grown here, on histograms of binned statistics, from a bounded
sample of labelled texts.  Each tree is stored as flat arrays, so that a batch of
texts walks down all trees with numpy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from tagtrends.llm.arrow import text_bytes, with_columns
from tagtrends.llm.words import shingles, split_words

SAMPLE_ROWS = 20_000
TREES, DEPTH, RATE, BINS = 60, 4, 0.2, 64

# Groups of characters whose share of a text is a statistic.
CHARACTERS = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": "0123456789",
    "line": "\n",
    "blank": " \t\r",
    "stop": ".?",
    "loud": "!",
    "comma": ",;:",
    "bar": "|",
    "symbol": "#$%&*+/<=>@\\^_`{}~[]",
    "quote": "'\"()-",
}


def _distinct_share(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Distinct values over all values, per text."""
    count = np.diff(first)
    text = np.repeat(np.arange(len(count), dtype=np.uint64), count)
    keys = np.sort(text << np.uint64(40) | values >> np.uint64(24))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=len(count))
    return distinct / np.maximum(count, 1)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; an empty text has zeros."""
    data, offsets = text_bytes(texts)
    words = split_words(texts)
    size, count = np.diff(offsets), np.diff(words.first)
    text = np.repeat(np.arange(len(texts)), size)
    kind = np.zeros(256, np.int64)
    for i, letters in enumerate(CHARACTERS.values(), 1):
        kind[[ord(c) for c in letters]] = i
    kinds = len(CHARACTERS) + 1
    shares = np.bincount(text * kinds + kind[data], minlength=len(texts) * kinds).reshape(-1, kinds)
    owner, length = np.repeat(np.arange(len(texts)), count), words.end - words.start
    per_word = np.maximum(count, 1)
    mean = np.bincount(owner, length, len(texts)) / per_word
    spread = np.sqrt(np.maximum(np.bincount(owner, length**2, len(texts)) / per_word - mean**2, 0))
    short = np.bincount(owner, length <= 3, len(texts)) / per_word
    runs, first = shingles(words)
    return np.column_stack([
        np.log1p(size), np.log1p(count), mean, spread, short, _distinct_share(words.hashes, words.first),
        _distinct_share(runs, first), shares[:, 1:] / np.maximum(size, 1)[:, None],
        shares[:, 5] / per_word])


class Forest(NamedTuple):
    start: float
    feature: np.ndarray  # trees x inner nodes; node i has the children 2i + 1 and 2i + 2
    limit: np.ndarray    # a row goes right if its statistic is above this
    leaf: np.ndarray     # trees x leaves


def grow(x: np.ndarray, y: np.ndarray) -> Forest:
    """Gradient-boosted trees for labels ``y`` between 0 and 1."""
    n, features = x.shape
    mean = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if n else 0.5
    start = float(np.log(mean / (1 - mean)))
    inner = 2**DEPTH - 1
    feature, limit = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    leaf = np.zeros((TREES, 2**DEPTH))
    if not n:
        return Forest(start, feature, limit, leaf)
    edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0)
    binned = np.column_stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(features)])
    places = binned + np.arange(features) * BINS
    margin = np.full(n, start)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        slope, weight, node = y - p, p * (1 - p), np.zeros(n, np.int64)
        for level in range(DEPTH):
            nodes, before = 2**level, 2**level - 1
            at = ((node - before)[:, None] * features * BINS + places).ravel()
            g, h = (np.bincount(at, np.repeat(v, features), nodes * features * BINS)
                    .reshape(nodes, features, BINS).cumsum(2) for v in (slope, weight))
            gain = g**2 / (h + 1) + (g[..., -1:] - g)**2 / (h[..., -1:] - h + 1) - g[..., -1:]**2 / (h[..., -1:] + 1)
            gain[(h < 1) | (h[..., -1:] - h < 1)] = 0
            gain[..., -1] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            split = gain.reshape(nodes, -1).max(1) > 1e-6
            f, b = best // BINS, np.minimum(best % BINS, BINS - 2)
            feature[tree, before:before + nodes] = f
            limit[tree, before:before + nodes] = np.where(split, edges[b, f], np.inf)
            node = 2 * node + 1 + (x[np.arange(n), feature[tree, node]] > limit[tree, node])
        last = node - inner
        leaf[tree] = RATE * np.bincount(last, slope, 2**DEPTH) / (np.bincount(last, weight, 2**DEPTH) + 1)
        margin += leaf[tree, last]
    return Forest(start, feature, limit, leaf)


def predict(forest: Forest, x: np.ndarray) -> np.ndarray:
    rows, margin = np.arange(len(x)), np.full(len(x), forest.start)
    for feature, limit, leaf in zip(forest.feature, forest.limit, forest.leaf):
        node = np.zeros(len(x), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
        margin += leaf[node - len(feature)]
    return 1 / (1 + np.exp(-margin))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
          text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> Forest:
    """Grow trees from the labelled texts of ``docs``.

    At most ``sample_rows`` labelled ids are used, those with the smallest hashes,
    which bounds what the driver holds.  Several labels of one id are averaged;
    null ids and labels are passed over.  Without labels every score is 0.5.
    """
    sample = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.avg(label_col).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    rows = with_columns(texts, "text", {"x": ArrayType(DoubleType())}, lambda t: [statistics(t).tolist()]) \
        .select("id", "label", "x").collect()
    rows.sort(key=lambda r: (r.id, r.x))
    features = statistics(pa.array([""], pa.large_string())).shape[1]
    return grow(np.array([r.x for r in rows]).reshape(-1, features), np.array([r.label for r in rows]))


def score(df: DataFrame, forest: Forest, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """``df`` with ``score``, from 0 to 1, and ``predicted``, 1 from ``threshold`` on.

    Null and empty texts are scored alike, by statistics of zero.  Columns with
    the new names are replaced.
    """
    def compute(texts: pa.Array) -> list:
        scores = predict(forest, statistics(texts))
        return [scores, (scores >= threshold).astype(np.int32)]

    return with_columns(df, text_col, {"score": DoubleType(), "predicted": IntegerType()}, compute)
