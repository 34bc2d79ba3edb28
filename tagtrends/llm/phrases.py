"""Phrases whose words go together more often than chance, by group of texts.

Texts are parsed into chunks.  A chunk begins where two words in a row have a certain
hash, so equal passages have equal chunks, and it goes on for a few words into the next
one.  Every distinct chunk is kept once with its number of occurrences, and phrases are
counted in the distinct chunks, weighted by that number.  A phrase belongs to the chunk that it
begins in, so none is counted twice.

A frequent phrase has only frequent parts.  A filter of bounded size over the frequent phrases
of one length tells which longer ones are worth counting; what it lets through by mistake is
counted and then dropped.  Phrases are counted by 64-bit codes, and the frequent ones get their
words from one chunk each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.llm.arrow import slices, text_bytes
from tagtrends.llm.storage import store
from tagtrends.llm.words import mix, split_words

LONGEST = 5
LEAST_COUNT = 100
MOST_PHRASES = 2_000
CHUNK_WORDS = 32        # on average
SLICE_BYTES = 1 << 18   # working arrays of this size stay in the processor's cache
MERGED_CODES = 1 << 21  # codes of phrases that a task adds up at a time
MOST_BLOCK_BITS = 18    # 16 MB; more phrases only let more rare ones through to the count
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BORDER = ord("\n")

BLANKS, BORDERS = " \t", ".,;:!?\n\v\f\r"


def _letters() -> np.ndarray:
    """A random value per byte, equal for both ASCII cases, 0 for blanks and borders."""
    values = mix(np.arange(256, dtype=np.uint64), 11)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[[ord(c) for c in BLANKS + BORDERS]] = 0
    return values


LETTERS = _letters()
_IS_BORDER = np.isin(np.arange(256), [ord(c) for c in BORDERS])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def cut_out(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """Strings from the given byte ranges."""
    size = end - begin
    ends = np.concatenate(([0], np.cumsum(size)))
    taken = data[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)]
    return pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(taken.tobytes())])


def chunks(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Chunks of all texts: text number, the chunk's words, and how many of them are its own.

    Words are in ASCII lower case, with a space between them or a line break where a
    punctuation mark or a line's end parts them.
    """
    words, data = split_words(texts, LETTERS), text_bytes(texts)[0]
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.int64), pa.array([], pa.string()), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    size = words.end - words.start + 1
    at = np.cumsum(size) - size
    clean = _LOWER[data[np.minimum(np.arange(int(size.sum())) + np.repeat(words.start - at, size), len(data) - 1)]]
    border = np.concatenate(([0], np.cumsum(_IS_BORDER[data])))[words.start]
    clean[at + size - 1] = np.where(np.append(border[1:] != border[:-1], False), _BORDER, ord(" "))
    trigger = mix(words.hashes * _BASE + np.roll(words.hashes, -1), 5) % np.uint64(CHUNK_WORDS) == 0
    trigger[words.first[:-1][np.diff(words.first) > 0]] = True
    first = np.flatnonzero(trigger)
    after = np.append(first[1:], n)
    last = np.minimum(after + LONGEST - 1, words.first[text[first] + 1]) - 1
    return text[first], cut_out(clean, at[first], at[last] + size[last] - 1), after - first


def parse(df: DataFrame, text_col: str, group_col: str) -> DataFrame:
    """The dictionary of distinct chunks per group, with their number of ``times``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text", SLICE_BYTES):
                text, chunk, own = chunks(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text)), chunk, pa.array(own.astype(np.int32))], names=["group", "chunk", "own"])

    rows = df.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("group"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(run, "group string, chunk string, own int")
            .groupBy("group", "chunk", "own").agg(F.count("*").alias("times")))


def phrase_codes(hashes: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit code of the phrase of so many words at each place; the last places have none."""
    n = max(len(hashes) - length + 1, 0)
    rolled = group[:n].copy()
    for k in range(length):
        rolled = rolled * _BASE + hashes[k:n + k]
    return mix(rolled, length)


def listed(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """False only for codes that the filter was not built from."""
    block = codes >> np.uint64(64 - int(len(table)).bit_length() + 1) if len(table) > 1 else np.zeros(len(codes), np.int64)
    at, flat, hit = block.astype(np.int64) * 8, table.ravel(), np.ones(len(codes), bool)
    for i in range(8):
        hit &= (flat[at + i] >> (codes >> np.uint64(6 * i) & np.uint64(63)) & np.uint64(1)).astype(bool)
    return hit


def build_filter(phrases: DataFrame) -> np.ndarray:
    """A blocked Bloom filter of the phrases' codes: blocks of 64 bytes, a bit in every eighth."""
    bits = min(MOST_BLOCK_BITS, (phrases.count() // 32).bit_length())
    block = F.shiftrightunsigned("code", 64 - bits) if bits else F.lit(0).cast("long")
    ones = [F.expr(f"bit_or(shiftleft(1L, cast(shiftright(code, {6 * i}) & 63 as int)))").alias(f"w{i}") for i in range(8)]
    rows = phrases.groupBy(block.alias("block")).agg(*ones).toArrow()
    table = np.zeros((1 << bits, 8), np.uint64)
    table[rows.column("block").to_numpy()] = np.column_stack([rows.column(f"w{i}").to_numpy() for i in range(8)]).view(np.uint64)
    return table


class Chunks:
    """The words of some dictionary rows, and the codes of their phrases."""

    def __init__(self, part: pa.RecordBatch, texts: pa.Array):
        self.words, self.data = split_words(texts, LETTERS), text_bytes(texts)[0]
        self.chunk = np.repeat(np.arange(len(texts)), np.diff(self.words.first))
        names = part.column(0).dictionary_encode()
        self.group = np.array([int.from_bytes(blake2b(g.encode(), digest_size=8).digest(), "little")
                               for g in names.dictionary.to_pylist()], np.uint64)[names.indices.to_numpy()][self.chunk]
        self.border = np.concatenate(([0], np.cumsum(self.data == _BORDER)))[self.words.start]
        self.own = np.arange(len(self.chunk)) - self.words.first[self.chunk] < part.column(2).to_numpy()[self.chunk]

    def codes(self, length: int) -> np.ndarray:
        return phrase_codes(self.words.hashes, self.group, length)

    def places(self, length: int) -> np.ndarray:
        """Where a phrase of so many words begins in the chunk's own part."""
        n = max(len(self.chunk) - length + 1, 0)
        return np.flatnonzero(self.own[:n] & (self.chunk[:n] == self.chunk[length - 1:]) & (self.border[:n] == self.border[length - 1:]))


def added_up(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Each code once, with the sum of its numbers ``n`` and its least ``id``."""
    codes, times, ids = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(codes)
    codes = codes[order]
    new = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    return pa.RecordBatch.from_arrays([pa.array(codes[new].view(np.int64)), pa.array(np.add.reduceat(times[order], new)),
                                       pa.array(np.minimum.reduceat(ids[order], new))], names=["code", "n", "id"])


def count(dictionary: DataFrame, length: int, parts: np.ndarray | None) -> DataFrame:
    """Occurrences ``n`` of the phrases of so many words by their codes, and the ``id`` of a chunk with each.

    Only phrases whose both shorter parts pass the filter ``parts``.
    """
    shared = dictionary.sparkSession.sparkContext.broadcast(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for part, texts in slices(batch, "chunk", SLICE_BYTES):
                rows = Chunks(part, texts)
                at = rows.places(length)
                if length > 1:
                    known = listed(rows.codes(length - 1), shared.value)
                    at = at[known[at] & known[at + 1]]
                if len(at):
                    found.append((rows.codes(length)[at], *(part.column(i).to_numpy()[rows.chunk[at]] for i in (3, 4))))
                    size += len(at)
                if size >= MERGED_CODES:
                    yield added_up(found)
                    found, size = [], 0
        if found:
            yield added_up(found)

    return dictionary.mapInArrow(run, "code long, n long, id long").groupBy("code").agg(F.sum("n").alias("n"), F.min("id").alias("id"))


def with_words(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The counted phrases with their ``group`` and words, each read from the one chunk that ``id`` names."""
    shared = dictionary.sparkSession.sparkContext.broadcast(build_filter(counts.select(F.col("code").bitwiseXOR(F.col("id")).alias("code"))))
    named = dictionary.join(store(counts.select("id").distinct()), "id", "left_semi").select(dictionary.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "chunk", SLICE_BYTES):
                rows, ids = Chunks(part, texts), part.column(4).to_numpy()
                for length in range(1, LONGEST + 1):
                    codes, at = rows.codes(length), rows.places(length)
                    at = at[listed(codes[at] ^ ids[rows.chunk[at]].view(np.uint64), shared.value)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(codes[at].view(np.int64)), pa.array(ids[rows.chunk[at]]), part.column(0).take(pa.array(rows.chunk[at])),
                        cut_out(rows.data, rows.words.start[at], rows.words.end[at + length - 1])], names=["code", "id", "group", "phrase"])

    return counts.join(named.mapInArrow(run, "code long, id long, group string, phrase string"), ["code", "id"]).distinct()


def collocations(df: DataFrame, text_col: str = "text", group_col: str = "lang",
                 least_count: int = LEAST_COUNT, most: int = MOST_PHRASES) -> DataFrame:
    """The phrases of two to five words that stand out most in each group of texts.

    Words are what blanks and the marks ``.,;:!?`` and line ends leave, in ASCII lower case; no phrase
    goes across a mark or line end.  ``a`` is how often a phrase of ``least_count``
    occurrences or more occurs and ``n`` the group's number of words.  A phrase is cut in two
    where 1000 * a * n / (l * r) is lowest, ``l`` and ``r`` being the counts of both parts; that is its
    ``score``.  Phrases that only occur inside one longer phrase are left out.  Each group has its
    ``most`` best, by score, count and phrase, from rank 1.

    Null and empty texts have no words, repeated rows count each time, and a null group is
    named ``und``.  Other columns are not read.
    """
    dictionary = store(parse(df, text_col, group_col).withColumn("id", F.monotonically_increasing_id()))
    totals = dictionary.groupBy("group").agg(F.sum(F.col("own") * F.col("times")).alias("total"))
    known, levels = None, []
    for length in range(1, LONGEST + 1):
        frequent = store(count(dictionary, length, known).where(F.col("n") >= least_count))
        known = build_filter(frequent)
        levels.append(frequent.withColumn("size", F.lit(length)))
    counts = store(with_words(reduce(DataFrame.union, levels), dictionary).drop("code", "id"))
    longer = counts.where("size > 2").select("group", "n", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    found = counts.where("size > 1").join(longer, ["group", "phrase", "n"], "left_anti")
    cut = (found.select("group", "phrase", F.col("n").alias("a"), "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
           .withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - size)"))
           .join(counts.select("group", F.col("phrase").alias("left"), F.col("n").alias("l")), ["group", "left"])
           .join(counts.select("group", F.col("phrase").alias("right"), F.col("n").alias("r")), ["group", "right"])
           .join(totals, "group"))
    wide = "cast({} as decimal(19, 0))".format
    score = F.expr(f"({wide('a')} * {wide('1000 * total')}) div ({wide('l')} * {wide('r')})")
    best = (cut.groupBy("group", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select(F.col("group").alias(group_col), "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
