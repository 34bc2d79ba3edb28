"""Near-duplicate texts by order MinHash and banded alignment.

A text's five-word shingles are labelled with their occurrence (first, second, ...).
Each of several random orders picks the text's two smallest labelled shingles and
keeps them in the order in which the text has them; texts that agree in one such
pair are candidates.  That finds texts with few edits and not those that only share
words.  Candidates are aligned word by word, and linked if at least 80% of the words
stay.  Linked texts and exact copies form classes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from tagtrends.llm.arrow import with_columns
from tagtrends.llm.components import connected
from tagtrends.llm.storage import row_key, store, text_key, unused_name
from tagtrends.llm.words import mix, shingles, split_words

ORDERS = 12
MORE_CENTRES = 6
PART = 128  # texts of a key that a task compares with as many others
BUCKETS = 512
LEAST_SIMILARITY = 0.8
_LAST = np.uint64(2**64 - 1)


def _occurrences(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How many equal values of the same text come before each value."""
    order = np.lexsort((values, text))
    v, t = values[order], text[order]
    new = np.ones(len(v), bool)
    new[1:] = (v[1:] != v[:-1]) | (t[1:] != t[:-1])
    place = np.arange(len(v))
    out = np.empty(len(v), np.uint64)
    out[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return out


def order_sketches(texts: pa.Array) -> pa.ListArray:
    """One key per random order for each text; texts without a word have none."""
    hashes, first = shingles(split_words(texts))
    count = np.diff(first)
    filled = np.flatnonzero(count)
    text = np.repeat(np.arange(len(filled)), count[filled])
    begin = first[filled]
    labelled = mix(hashes + _occurrences(hashes, text) * np.uint64(0x9E3779B97F4A7C15), 3)
    keys = np.zeros((len(filled), ORDERS), np.uint64)
    for k in range(ORDERS if len(filled) else 0):
        drawn = mix(labelled, 100 + k)
        places = []
        for _ in range(2):
            hit = np.flatnonzero(drawn == np.minimum.reduceat(drawn, begin)[text])
            places.append(hit[np.searchsorted(text[hit], np.arange(len(filled)))])
            drawn[places[-1]] = _LAST
        early, late = np.minimum(*places), np.maximum(*places)
        keys[:, k] = mix(labelled[early] * np.uint64(3) + labelled[late], 200 + k)
    ends = np.concatenate(([0], np.cumsum(np.where(count > 0, ORDERS, 0)))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, keys.ravel().view(np.int64))


def word_counts(texts: pa.Array) -> pa.Array:
    """How many words of each text fall into each of ``BUCKETS`` buckets, a byte each, 255 if more."""
    words = split_words(texts)
    bucket = (words.hashes % np.uint64(BUCKETS)).astype(np.int64)
    counts = [np.minimum(np.bincount(bucket[i:j], minlength=BUCKETS), 255).astype(np.uint8).tobytes()
              for i, j in zip(words.first[:-1], words.first[1:])]
    return pa.array(counts, pa.binary())


def edit_distance(a: list[int], b: list[int], most: int) -> int | None:
    """Words to insert, delete or replace to make ``b`` from ``a``; None if over ``most``.

    For each number of edits it keeps, per diagonal of the alignment, how far the
    texts can be aligned.  Only diagonals within that number are in the band.
    """
    n, m = len(a), len(b)
    if abs(n - m) > most:
        return None
    reached = {0: 0}
    for edits in range(most + 1):
        now = {}
        for d in range(max(-edits, -n), min(edits, m) + 1):
            i = 0 if not edits else max(reached.get(d, -2) + 1, reached.get(d - 1, -2), reached.get(d + 1, -2) + 1)
            i = min(i, n, m - d)
            while i < n and i + d < m and a[i] == b[i + d]:
                i += 1
            now[d] = i
        if now.get(m - n) == n:
            return edits
        reached = now
    return None


def whole_distance(a: np.ndarray, b: np.ndarray) -> int:
    """Words to insert, delete or replace to make ``b`` from ``a``, however many.

    The bits of two numbers say where a column of the alignment's table rises or falls by one,
    so that a step takes a whole column.  Equal words at both ends need no table.
    """
    for _ in range(2):
        shorter = min(len(a), len(b))
        unlike = np.flatnonzero(a[:shorter] != b[:shorter])
        begin = unlike[0] if len(unlike) else shorter
        a, b = a[begin:][::-1], b[begin:][::-1]
    if not len(a) or not len(b):
        return max(len(a), len(b))
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every, last, edits = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    rise, fall = every, 0
    for word in b.tolist():
        equal = places.get(word, 0)
        across = ((equal & rise) + rise ^ rise) | equal
        up, down = fall | every & ~(across | rise), rise & across
        edits += bool(up & last) - bool(down & last)
        up, down, equal = up << 1 | 1, down << 1, equal | fall
        rise, fall = (down | ~(equal | up)) & every, up & equal & every
    return edits


def similarity(a: np.ndarray, b: np.ndarray, least: float = LEAST_SIMILARITY) -> float:
    """Share of the longer text's words that an alignment leaves alone, or 0 if below ``least``."""
    longer = max(len(a), len(b))
    if not longer:
        return 1.0
    most = int((1 - least) * longer + 1e-9)
    edits = edit_distance(a.tolist(), b.tolist(), min(most, 24))
    if edits is None and most > 24:
        words, counts = np.unique(a, return_counts=True)
        others, theirs = np.unique(b, return_counts=True)
        _, i, j = np.intersect1d(words, others, assume_unique=True, return_indices=True)
        if longer - np.minimum(counts[i], theirs[j]).sum() <= most:  # else too few words are shared in any order
            edits = whole_distance(a, b)
    return 0.0 if edits is None or edits > most else 1 - edits / longer


@F.arrow_udf(DoubleType())
def aligned(a: pa.Array, b: pa.Array) -> pa.Array:
    """Similarity of two texts, 0 if below the least that counts."""
    out = []
    for i in range(0, len(a), 64):
        x, y = (split_words(t.slice(i, 64).cast(pa.large_string())) for t in (a, b))
        out += [similarity(x.hashes[x.first[k]:x.first[k + 1]], y.hashes[y.first[k]:y.first[k + 1]])
                for k in range(len(x.first) - 1)]
    return pa.array(out, pa.float64())


def _divided(shared: DataFrame, found: DataFrame) -> DataFrame:
    """The texts of keys that hold several classes, with their own class, the key's largest and its number of texts."""
    member = shared.join(found, F.col("text_key") == F.col("node"), "left").select(
        "key", "text_key", F.coalesce("component", "text_key").alias("class"))
    largest = (member.groupBy("key", "class").agg(F.count("*").alias("n")).groupBy("key")
               .agg(F.max(F.struct("n", "class")).alias("largest"), F.count("*").alias("classes"), F.sum("n").alias("texts"))
               .where("classes > 1"))
    return store(member.join(largest, "key").select("key", "text_key", "class", F.col("largest.class").alias("largest"), "texts"))


def _close(block: pa.Table) -> pa.Table:
    """Pairs of texts of different classes that have enough words in common to be alike.

    ``block`` holds two parts of a key's texts, or one; texts of two parts are compared with each other.
    Texts that share several keys are compared for the smallest.
    """
    key, low, high = (block.column(c)[0].as_py() for c in ("key", "low", "high"))
    part, length = (block.column(c).to_numpy() for c in ("part", "length"))
    counts = np.frombuffer(b"".join(block.column("counts").to_pylist()), np.uint8).reshape(-1, BUCKETS)
    _, own = np.unique(np.array([c.hex() for c in block.column("class").to_pylist()]), return_inverse=True)
    keys = [set(k) for k in block.column("keys").to_pylist()]
    found = []
    for i in np.flatnonzero(part == low):
        others = np.flatnonzero((part == high) & (own != own[i]) & (
            np.minimum(length, length[i]) >= LEAST_SIMILARITY * np.maximum(length, length[i]) - 1e-6))
        if low == high:
            others = others[others > i]
        common = np.minimum(counts[others], counts[i])
        lost = np.maximum((counts[others] - common).sum(1, dtype=np.int64), (counts[i] - common).sum(1, dtype=np.int64))
        near = others[lost <= (1 - LEAST_SIMILARITY) * np.maximum(length[others], length[i]) + 1e-6]
        found += [(i, j) for j in near.tolist() if min(keys[i] & keys[j]) == key]
    a, b = (pa.array([x[k] for x in found], pa.int64()) for k in range(2))
    return pa.table({
        **{c: pa.repeat(block.column(c)[0], len(found)) for c in ("key", "low", "high")},
        **{c + end: block.column(c).take(x) for end, x in (("_a", a), ("_b", b)) for c in ("text_key", "class")}})


def _links(pairs: pa.Table, texts: pa.Table) -> pa.Table:
    """Links between the texts of ``pairs`` that are alike, but none within what other links already join."""
    words = split_words(texts.column("text").combine_chunks().cast(pa.large_string()))
    place = {k: i for i, k in enumerate(texts.column("text_key").to_pylist())}
    joined: dict[bytes, bytes] = {}

    def top(x: bytes) -> bytes:
        while x in joined:
            x = joined[x]
        return x

    found = []
    for a, b, *own in zip(*(pairs.column(c).to_pylist() for c in ("text_key_a", "text_key_b", "class_a", "class_b"))):
        one, other = map(top, own)
        if one != other:
            x, y = (words.hashes[words.first[i]:words.first[i + 1]] for i in (place[a], place[b]))
            if similarity(x, y) >= LEAST_SIMILARITY:
                joined[one] = other
                found.append((a, b))
    return pa.table({c: pa.array([x[i] for x in found], pa.binary()) for i, c in enumerate("ab")})


def _links_of_the_rest(rest: DataFrame, counts: Callable[[DataFrame], DataFrame], texts_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links between all texts of different classes that share a key.

    A key's texts are dealt into parts of about ``PART`` texts, and each task compares two parts, so that
    none holds a whole key.  Word counts rule out most pairs, and only texts of the others are read.
    """
    known = store(counts(rest.select("text_key").distinct())).join(
        rest.groupBy("text_key").agg(F.collect_set("key").alias("keys")), "text_key")
    parts = F.ceil(F.col("texts") / PART)
    dealt = (rest.join(known, "text_key").withColumn("part", F.pmod(F.xxhash64("text_key"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
    block = ["key", "low", "high"]
    pairs = store(dealt.select(*block, "part", "text_key", "class", "keys", "length", "counts").groupBy(*block).applyInArrow(
        _close, "key long, low long, high long, text_key_a binary, class_a binary, text_key_b binary, class_b binary"))
    wanted = store(pairs.select(*block, F.explode(F.array("text_key_a", "text_key_b")).alias("text_key")).distinct())
    texts = wanted.join(texts_of(wanted.select("text_key").distinct()).dropDuplicates(["text_key"]), "text_key")
    return store(pairs.groupBy(*block).cogroup(texts.groupBy(*block)).applyInArrow(_links, "a binary, b binary"))


def _linked_classes(shared: DataFrame, linked: Callable[[DataFrame], DataFrame],
                    links_of_the_rest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Classes of the texts that share keys, as ``connected`` returns them.

    First every text is compared with its keys' centres.  Then texts outside the largest
    class of a key are compared with ``MORE_CENTRES`` others of that key, chosen by an order
    of its own.  Keys with more texts that still hold several classes are searched in full.
    """
    def ordered(a: str, b: str) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    pairs = store(shared.where("centre != text_key").select(*ordered("centre", "text_key")).distinct())
    links = linked(pairs)
    found = connected(links)
    member = _divided(shared, found)
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("key", "text_key"), "text_key"))
    centres = (member.withColumn("place", place).where(F.col("place") <= MORE_CENTRES)
               .select("key", F.col("text_key").alias("centre"), F.col("class").alias("own")))
    more = store(member.where("class != largest").join(centres, "key").where("class != own")
                 .select(*ordered("centre", "text_key")).distinct().join(pairs, ["a", "b"], "left_anti"))
    if not more.isEmpty():
        links = links.union(linked(more))
        found = connected(links)
    large = member.where(F.col("texts") > MORE_CENTRES).select("key", "text_key")
    if large.isEmpty():
        return found
    rest = _divided(large, found)
    if rest.isEmpty():
        return found
    last = links_of_the_rest(rest)
    return found if last.isEmpty() else connected(links.union(last))


def classes(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of near duplicates that every row of ``df`` belongs to.

    Returns ``row_key``, the id, ``class_id`` (the smallest id in the class),
    ``class_size`` in rows, and ``kept``: true for the rows that stand for their class.
    Null texts count as empty, and all empty texts are copies of each other.  Texts
    without a word are alike only if equal.  Rows equal in id and text are the same
    document: all are returned, with equal values.  Null ids come last when a class
    picks its smallest.

    A key's texts are each compared with one of them, its centre, and those that this leaves
    outside the key's largest class with a few more.  So a group of near duplicates costs in
    proportion to its size.  Texts of a key that are still apart are compared with each other, by
    their word counts and, where these allow a link, word by word, so none between texts of one key
    is missed.  That part grows with the square of their number.  Copies are compared once.
    """
    own = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                    row_key(id_col, text_col).alias("row_key"), text_key(text_col).alias("text_key"))
    rows = store(with_columns(own, "text", {"keys": ArrayType(LongType())}, lambda t: [order_sketches(t)]).drop("text"))
    distinct = rows.groupBy("text_key").agg(F.min("row_key").alias("row_key"), F.first("keys").alias("keys"))
    keyed = distinct.select("text_key", F.explode("keys").alias("key"))
    centres = keyed.groupBy("key").agg(F.min("text_key").alias("centre"), F.count("*").alias("n")).where("n > 1")
    shared = store(keyed.join(centres, "key").select("key", "text_key", "centre"))

    def texts_of(keys: DataFrame) -> DataFrame:
        wanted = distinct.select("text_key", "row_key").join(keys, "text_key", "left_semi")
        return own.select("row_key", "text").join(wanted, "row_key").select("text_key", "text")

    def linked(pairs: DataFrame) -> DataFrame:
        texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct())
        return store(pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                     .where(aligned("text_a", "text_b") >= LEAST_SIMILARITY).select("a", "b"))

    def counts(keys: DataFrame) -> DataFrame:
        return with_columns(texts_of(keys), "text", {"counts": BinaryType(), "length": LongType()}, lambda t: [
            word_counts(t), pa.array(np.diff(split_words(t).first))]).select("text_key", "counts", "length").dropDuplicates(["text_key"])

    found = _linked_classes(shared, linked, lambda rest: _links_of_the_rest(rest, counts, texts_of))
    member = rows.select("id", "row_key", "text_key").join(found, F.col("text_key") == F.col("node"), "left").select(
        "id", "row_key", F.coalesce("component", "text_key").alias("class"))
    first = F.struct(F.col("id").isNull().alias("missing"), "id", "row_key")
    tops = member.groupBy("class").agg(F.min(first).alias("top"), F.count("*").alias("class_size"))
    return member.join(tops, "class").select(
        "row_key", F.col("id").alias(id_col), F.col("top.id").alias("class_id"), "class_size",
        (F.col("row_key") == F.col("top.row_key")).alias("kept"))


def keep_one(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with one row of each class of near duplicates, the one with the smallest id."""
    key = unused_name("row_key", df)
    kept = classes(df, id_col, text_col).where("kept").select(F.col("row_key").alias(key)).distinct()
    return (df.withColumn(key, row_key(id_col, text_col)).join(kept, key, "left_semi")
            .dropDuplicates([key]).drop(key))
