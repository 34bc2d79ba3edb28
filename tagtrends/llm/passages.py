"""Find and remove long passages that repeat within or between texts.

Every 50 words in a row are a paragraph, wherever they start, and two paragraphs are
alike if their five-word shingles have a Jaccard similarity of 0.8.  Candidates come from
MinHash bands: each 25 words in a row have a signature of their smallest shingle hashes,
and texts that agree in a band are compared.  Alike paragraphs differ by one edit at most,
so that they have 25 equal words in a row, whose signatures are equal: no such pair is missed.
Where many texts agree in a band, each is compared with a few of them, and then with the first
text that has the same 50 words but for one edit, for all words not yet known to be repeats.
Candidates are verified word by word.  Passages that share bands form classes; the
first text keeps its copy and the others lose theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType

from tagtrends.llm.arrow import text_bytes, with_columns
from tagtrends.llm.components import connected
from tagtrends.llm.storage import row_key, store, text_key, unused_name
from tagtrends.llm.words import SHINGLE, mix, powers, shingles, split_words

LEAST_WORDS = 50
# Alike paragraphs have at least 41 of their 46 shingles in common: 41 / (46 + 46 - 41) > 0.8.
LEAST_COMMON = 41
BAND_WORDS = LEAST_WORDS // 2
BANDS = 1  # more would find nothing new, since equal words agree in every band
REACH = LEAST_WORDS + 2  # words to either side of a band's place that can belong to its passage
CENTRES = 3  # texts that each text of a key is compared with at first
GAP = 10  # words of a paragraph left out at first, when texts that share the others are sought
FLAT_WORDS = 1 << 20
_NONE = np.uint64(2**64 - 1)
INNER = "array<struct<start:int,end:int,low:bigint,high:bigint>>"


def two_smallest(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The two smallest of every ``width`` values in a row; no two values are equal."""
    least, second, size = values, np.full(len(values), _NONE), 1
    while size < width:
        step = min(size, width - size)
        a, b, c, d = least[:-step], least[step:], second[:-step], second[step:]
        least = np.minimum(a, b)
        second = np.minimum(np.where(a == b, _NONE, np.maximum(a, b)), np.minimum(c, d))
        size += step
    return least, second


def band_keys(hashes: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Band keys of all texts, with their text and the shingle where they are.

    ``hashes`` are the shingles of texts of ``length`` words, and ``first`` parts them.
    """
    width, n = BAND_WORDS - SHINGLE + 1, len(hashes)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = []
    for band in range(BANDS if n >= width else 0):
        bits = np.uint64(n.bit_length())
        least, second = two_smallest(mix(hashes, 300 + band) >> bits << bits | np.arange(n, dtype=np.uint64), width)
        inside = (text[:n - width + 1] == text[width - 1:]) & (length[text[:n - width + 1]] >= LEAST_WORDS)
        least, second = ((x[inside] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64) for x in (least, second))
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (second[1:] != second[:-1])
        place, other = least[new], second[new]
        found.append((mix(hashes[place] * np.uint64(3) + hashes[other], 400 + band).view(np.int64), text[place], place - first[text[place]]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    key, text, place = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(text, kind="stable")
    return key[order], text[order], place[order]


def alike_ranges(equal: list[np.ndarray], row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words belong to paragraphs alike to their partners: first words and ends.

    ``equal`` says for each word whether it equals its partner, once per way to place the two texts;
    ``row`` says which comparison a word belongs to, with a gap of -1 between two.
    Ranges begin and end with a common shingle, or with two common words where an edit leaves no room for one.
    """
    n = len(row)
    if n < LEAST_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = [e[:-1] & e[1:] for e in equal]
    runs = [p[:-3] & p[2:-1] & e[4:] for p, e in zip(pairs, equal)]
    common = np.logical_or.reduce(runs)
    total = np.concatenate(([0], np.cumsum(common, dtype=np.int32)))
    count = LEAST_WORDS - SHINGLE + 1
    good = np.flatnonzero((total[count:] - total[:-count] >= LEAST_COMMON) & (row[:n - LEAST_WORDS + 1] == row[LEAST_WORDS - 1:]))
    if not len(good):
        return good, good
    breaks = np.flatnonzero(np.diff(good) > LEAST_WORDS)
    begin, end = good[np.concatenate(([0], breaks + 1))], good[np.concatenate((breaks, [len(good) - 1]))] + LEAST_WORDS

    def trimmed(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        return places[np.searchsorted(places, begin)], places[np.searchsorted(places, end - size, "right") - 1] + size

    start, stop = trimmed(np.flatnonzero(common), SHINGLE)
    wide = trimmed(np.flatnonzero(np.logical_or.reduce(pairs)), 2)
    short = stop - start < LEAST_WORDS
    start, stop = np.where(short, wide[0], start), np.where(short, wide[1], stop)
    kept = stop - start >= LEAST_WORDS
    return start[kept], stop[kept]


def compare(a: np.ndarray, b: np.ndarray, first: np.ndarray, size: np.ndarray, move: np.ndarray,
            low: np.ndarray, high: np.ndarray, same: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated ranges in many pieces of text: piece number, first word and end within the piece.

    Piece i is ``a[first[i]:first[i] + size[i]]``, and its word j is set beside ``b[first[i] + j + move[i]]``
    and the words next to that, as far as they lie in ``b[low[i]:high[i]]``.  In the ``same`` text
    words are only compared with earlier ones.
    """
    found = []
    cut = np.concatenate(([0], np.flatnonzero(np.diff((np.cumsum(size + 1)) // FLAT_WORDS)) + 1, [len(size)]))
    for i, j in zip(cut[:-1], cut[1:]):
        length = size[i:j] + 1  # one more for the gap
        ends = np.cumsum(length)
        row = np.repeat(np.arange(i, j), length)
        at = np.arange(len(row)) - np.repeat(ends - length, length)
        gap = at == size[row]
        here = np.where(gap, 0, at + first[row])
        equal = []
        for shift in (0, -1, 1):
            there = here + move[row] + shift
            inside = ~gap & (there >= low[row]) & (there < high[row])
            if same:
                inside &= there < here
            equal.append(inside & (a[here] == b[np.where(inside, there, 0)]))
        start, end = alike_ranges(equal, np.where(gap, -1, row))
        found.append((row[start], at[start], at[start] + end - start))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def _grouped(columns: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal rows together, and where each group begins in it."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[order][1:] != c[order][:-1] for c in columns])
    return order, np.flatnonzero(new)


def inner_repeats(words: np.ndarray, first: np.ndarray, key: np.ndarray, text: np.ndarray, place: np.ndarray) -> tuple:
    """Ranges that repeat earlier words of the same text: text, first word, end and two band keys."""
    order = np.lexsort((place, key, text))
    k, t, p = key[order], text[order], place[order]
    again = np.flatnonzero((k[1:] == k[:-1]) & (t[1:] == t[:-1]))
    k, t, distance, p = k[again], t[again], p[again + 1] - p[again], p[again + 1]
    if not len(k):
        return (np.zeros(0, np.int64),) * 5
    # one comparison for all keys at the same distance, unless they lie far apart
    order, _ = _grouped((t, distance, p))
    k, t, distance, p = k[order], t[order], distance[order], p[order]
    new = np.ones(len(t), bool)
    new[1:] = (t[1:] != t[:-1]) | (distance[1:] != distance[:-1]) | (p[1:] - p[:-1] > 2 * REACH)
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(t)) - 1
    begin = np.maximum(p[at] - REACH, 0) + first[t[at]]
    end = np.minimum(p[last] + REACH + first[t[at]], first[t[at] + 1])
    piece, start, stop = compare(words, words, begin, end - begin, -distance[at], first[t[at]], first[t[at] + 1], same=True)
    owner, move = t[at][piece], begin[piece] - first[t[at]][piece]
    return (owner, start + move, stop + move, np.minimum.reduceat(k, at)[piece], np.maximum.reduceat(k, at)[piece])


def _merged(text: np.ndarray, start: np.ndarray, end: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple:
    """Overlapping ranges of a text as one."""
    if not len(text):
        return text, start, end, low, high
    order = np.lexsort((start, text))
    text, start, end, low, high = (x[order] for x in (text, start, end, low, high))
    reach = np.maximum.accumulate(end + text * (int(end.max()) + 1)) - text * (int(end.max()) + 1)
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (start[1:] >= reach[:-1])
    at = np.flatnonzero(new)
    return (text[at], start[at], np.maximum.reduceat(end, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at))


def read_texts(texts: pa.Array) -> list[pa.Array]:
    """Per text: its band keys, the words where they are, 32-bit hashes of all words, and
    the ranges that repeat earlier ones of the text, whose own keys are left out."""
    words = split_words(texts)
    length = np.diff(words.first)
    runs, begins = shingles(words)
    key, text, place = band_keys(runs, begins, length)
    inner = _merged(*inner_repeats(words.hashes, words.first, key, text, place))
    if len(inner[0]):
        step = int(length.max()) + 1
        at = np.searchsorted(inner[0] * step + inner[1], text * step + place, "right") - 1
        covered = (at >= 0) & (inner[0][at] == text) & (place >= inner[1][at] + BAND_WORDS - SHINGLE) & (place <= inner[2][at] - BAND_WORDS)
        key, text, place = key[~covered], text[~covered], place[~covered]

    def lists(owner: np.ndarray, values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32), values)

    ranges = pa.StructArray.from_arrays(
        [pa.array(x.astype(t)) for x, t in zip(inner[1:], (np.int32, np.int32, np.int64, np.int64))], ["start", "end", "low", "high"])
    short = (words.hashes >> np.uint64(32)).astype("<u4")
    return [lists(text, pa.array(key)), lists(text, pa.array(place.astype(np.int32))),
            pa.Array.from_buffers(pa.binary(), len(texts), [
                None, pa.py_buffer((words.first * 4).astype(np.int32).tobytes()), pa.py_buffer(short.tobytes())]),
            lists(inner[0], ranges)]


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare candidate pieces and return the ranges of ``doc`` that ``first_doc`` has too."""
    for batch in batches:
        column = {c: batch.column(c) for c in batch.schema.names}
        (x, a), (y, b) = (text_bytes(column[c].cast(pa.large_binary())) for c in ("piece", "partner"))
        a, b, begin, partner, shift = a // 4, b // 4, *(column[c].to_numpy().astype(np.int64) for c in ("begin", "partner_begin", "shift"))
        if not len(x) or not len(y):
            continue
        # word j of the piece is word begin + j of its text, beside word begin + j - shift of the other
        move = b[:-1] - partner + begin - shift - a[:-1]
        piece, start, end = compare(x.view("<u4"), y.view("<u4"), a[:-1], np.diff(a), move, b[:-1], b[1:])
        taken = pa.array(piece)
        yield pa.RecordBatch.from_arrays([
            column["doc"].take(taken), column["first_doc"].take(taken), pa.array((start + begin[piece]).astype(np.int32)),
            pa.array((end + begin[piece]).astype(np.int32)), column["low"].take(taken), column["high"].take(taken)],
            names=["doc", "first_doc", "start", "end", "low", "high"])


def outlines(words: np.ndarray, at: np.ndarray, gap: np.ndarray, left_out: np.ndarray, kept: int) -> np.ndarray:
    """Hashes of ``kept`` words from ``at`` on, passing over ``left_out`` words after the first ``gap``."""
    n = len(words) + 1
    power, back = powers(n), powers(n, inverse=True)
    total = np.zeros(n, np.uint64)
    np.cumsum(mix(words.astype(np.uint64)) * power[:-1], out=total[1:])
    middle, again, end = at + gap, at + gap + left_out, at + kept + left_out
    return mix((total[middle] - total[at]) * back[at] + (total[end] - total[again]) * back[again] * power[gap], kept)


def open_paragraphs(length: np.ndarray, first: np.ndarray, spots: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """First words of the paragraphs that hold one of ``spots`` and lie in no range from ``begin`` to ``end``.

    All places count through the words of all texts; ``first`` and ``length`` say for each word where its text lies.
    """
    n = len(first) + 1

    def within(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        some = low <= high
        return np.cumsum(np.bincount(low[some], minlength=n + 1) - np.bincount(high[some] + 1, minlength=n + 1)) > 0

    last = first[spots] + length[spots] - LEAST_WORDS
    near = within(np.maximum(spots - LEAST_WORDS + SHINGLE, first[spots]), np.minimum(spots, last))
    return np.flatnonzero(near & ~within(begin, end - LEAST_WORDS))


def _word_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit word hashes of all rows in one array, and the n + 1 offsets that part them."""
    data, at = text_bytes(column.cast(pa.large_binary()))
    return data.view("<u4"), at // 4


def _list_places(lists: pa.Array, begins: np.ndarray, field: str | None = None) -> np.ndarray:
    """Places within each row's words as places within the words of all rows."""
    values = lists.flatten() if field is None else lists.flatten().field(field)
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return values.to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(begins[:-1], counts)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of open paragraphs; those that begin one word after the other make one stretch."""
    for batch in batches:
        column = {c: batch.column(c) for c in batch.schema.names}
        words, begins = _word_lists(column["words"])
        if not len(words):
            continue
        size = np.diff(begins)
        start = open_paragraphs(np.repeat(size, size), np.repeat(begins[:-1], size), _list_places(column["spots"], begins),
                                _list_places(column["known"], begins, "start"), _list_places(column["known"], begins, "end"))
        first = start[np.diff(start, prepend=-2) > 1]
        end = start[np.diff(start, append=len(words) + 1) > 1] + LEAST_WORDS
        text = np.searchsorted(begins, first, "right") - 1
        yield pa.RecordBatch.from_arrays([
            column["doc"].take(pa.array(text)), column["rank"].take(pa.array(text)), pa.array((first - begins[text]).astype(np.int32)),
            pa.array([words[i:j].tobytes() for i, j in zip(first, end)], pa.binary())], names=["doc", "rank", "begin", "words"])


def _halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of every half paragraph, that is ``BAND_WORDS`` words in a row."""
    for batch in batches:
        words, begins = _word_lists(batch.column("words"))
        row = np.repeat(np.arange(len(batch)), np.diff(begins))
        at = np.flatnonzero(np.arange(len(words)) + BAND_WORDS <= begins[row + 1])
        none, row = np.zeros(len(at), np.int64), row[at]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc").take(pa.array(row)), batch.column("begin").take(pa.array(row)), pa.array((at - begins[row]).astype(np.int32)),
            pa.array(outlines(words, at, none, none, BAND_WORDS).view(np.int64))], names=["doc", "begin", "at", "half"])


def _outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outlines of the paragraphs with a half in ``halves``: whole ones, and those without a part of ``GAP`` words.

    An inserted word makes a part longer than its partner's, so each part is also left out with a word less.
    ``form`` is 0 for whole paragraphs, or tells the part and what is left out.
    """
    for batch in batches:
        column = {c: batch.column(c) for c in batch.schema.names}
        words, begins = _word_lists(column["words"])
        half = np.zeros(len(words), bool)
        half[_list_places(column["halves"], begins)] = True
        row = np.repeat(np.arange(len(batch)), np.diff(begins))
        start = np.flatnonzero(np.arange(len(words)) + LEAST_WORDS <= begins[row + 1])
        # the last half begins a word earlier beside a text that has a word more before it
        start = start[half[start] | half[start + LEAST_WORDS - BAND_WORDS - 1] | half[start + LEAST_WORDS - BAND_WORDS]]
        row, none = row[start], np.zeros(len(start), np.int64)
        for form in range(1 + 2 * (LEAST_WORDS // GAP)):
            part, less = divmod(form - 1, 2)
            made = (outlines(words, start, none, none, LEAST_WORDS) if not form else
                    outlines(words, start, none + part * GAP, none + GAP - less, LEAST_WORDS - GAP))
            yield pa.RecordBatch.from_arrays([
                column["doc"].take(pa.array(row)), column["begin"].take(pa.array(row)), pa.array((start - begins[row]).astype(np.int32)),
                pa.array(np.full(len(start), form, np.int32)), pa.array(made.view(np.int64))], names=["doc", "begin", "at", "form", "outline"])


def _narrowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outlines of the given paragraphs that leave out one word of their part, or none."""
    for batch in batches:
        column = {c: batch.column(c) for c in batch.schema.names}
        words, begins = _word_lists(column["words"])
        counts = column["forms"].value_lengths().to_numpy()
        forms = column["forms"].flatten()
        text = np.repeat(np.arange(len(counts)), counts)
        start, form = (forms.field(c).to_numpy().astype(np.int64) for c in ("at", "form"))
        start = start + begins[text]
        part, less = np.divmod(form - 1, 2)
        whole, shorter, cut = (np.flatnonzero(x) for x in (form == 0, (form > 0) & (less == 1), (form > 0) & (less == 0)))
        gap = (part[cut][:, None] * GAP + np.arange(GAP)).ravel()
        cut = np.repeat(cut, GAP)
        inside = (gap >= 2) & (gap < LEAST_WORDS - 2)  # a passage ends with two common words at least
        gap, cut = gap[inside], cut[inside]
        zero = np.zeros(len(start), np.int64)
        for rows, made in (
                (whole, outlines(words, start[whole], zero[whole], zero[whole], LEAST_WORDS)),
                (shorter, outlines(words, start[shorter], zero[shorter], zero[shorter], LEAST_WORDS - 1)),
                (cut, outlines(words, start[cut], gap, zero[cut] + 1, LEAST_WORDS - 1))):
            yield pa.RecordBatch.from_arrays([column["doc"].take(pa.array(text[rows])), column["rank"].take(pa.array(text[rows])),
                                              pa.array(made.view(np.int64))], names=["doc", "rank", "outline"])


def _candidates(hits: DataFrame) -> DataFrame:
    """Texts of a band to compare: each with the band's first and last text, and with one at random.

    These are all pairs of up to three texts.
    """
    place = F.struct("rank", "place", "doc")
    centres = hits.groupBy("key").agg(F.array_distinct(F.array(
        F.min(place), F.max(place), F.min_by(place, F.xxhash64("doc", "place")))).alias("centres"))
    return _placed(hits.join(centres, "key").select("key", "doc", "rank", "place", F.inline("centres").alias(
        "other_rank", "other_place", "other_doc")))


def _placed(met: DataFrame) -> DataFrame:
    """Pairs of texts that agree in a band, with the way to place them side by side."""
    later = F.col("rank") > F.col("other_rank")
    return (met.where("rank != other_rank").select(
        F.when(later, F.col("doc")).otherwise(F.col("other_doc")).alias("doc"),
        F.when(later, F.col("other_doc")).otherwise(F.col("doc")).alias("first_doc"),
        F.when(later, F.col("place")).otherwise(F.col("other_place")).alias("place"),
        F.when(later, F.col("place") - F.col("other_place")).otherwise(F.col("other_place") - F.col("place")).alias("shift"), "key")
        .groupBy("doc", "first_doc", "shift")
        .agg(F.min("place").alias("begin"), F.max("place").alias("end"), F.min("key").alias("low"), F.max("key").alias("high")))


def _in_several(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose value of ``column`` more than one text has."""
    several = rows.groupBy(column).agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a != b").select(column)
    return rows.join(several, column)


def _other_candidates(hits: DataFrame, words: DataFrame, known: DataFrame) -> DataFrame:
    """Further texts to compare where a band has more than ``CENTRES``.

    Every paragraph there that is not in a ``known`` range is looked up among the others.  One edit
    leaves a half as it is, so that only paragraphs with a half that another text has are looked up without
    any ten words, and if another text has the rest, without any single word.  Texts that share
    such an outline have the paragraph in common, so that the first of them is enough.
    """
    crowded = hits.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > CENTRES).select("key")
    spots = hits.join(crowded, "key").groupBy("doc", "rank").agg(F.collect_set("place").alias("spots"))
    ranges = known.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("known"))
    stretches = store(spots.join(ranges, "doc", "left").join(words, "doc").select("doc", "rank", "words", "spots", "known")
                      .mapInArrow(_stretches, "doc long, rank long, begin int, words binary"))
    halves = store(_in_several(stretches.select("doc", "begin", "words").mapInArrow(_halves, "doc long, begin int, at int, half long"), "half")
                   .groupBy("doc", "begin").agg(F.collect_list("at").alias("halves")))
    outlined = store(stretches.join(halves, ["doc", "begin"]).select("doc", "begin", "words", "halves")
                     .mapInArrow(_outlined, "doc long, begin int, at int, form int, outline long"))
    forms = _in_several(outlined, "outline").groupBy("doc", "begin").agg(F.collect_list(F.struct("at", "form")).alias("forms"))
    narrow = store(stretches.join(forms, ["doc", "begin"]).select("doc", "rank", "words", "forms")
                   .mapInArrow(_narrowed, "doc long, rank long, outline long").distinct())
    firsts = narrow.groupBy("outline").agg(F.min(F.struct("rank", "doc")).alias("top"), F.count("*").alias("n")).where("n > 1")
    pairs = (narrow.join(firsts, "outline").where("rank != top.rank")
             .select("doc", F.col("top.doc").alias("other_doc")).distinct())
    others = hits.select("key", F.col("doc").alias("other_doc"), F.col("rank").alias("other_rank"), F.col("place").alias("other_place"))
    return _placed(pairs.join(hits, "doc").join(others, ["other_doc", "key"]))


def _words(column: str, begin: str, end: str) -> F.Column:
    """The 32-bit hashes of a range of words."""
    return F.expr(f"substring({column}, 4 * {begin} + 1, 4 * ({end} - {begin}))")


def _shared(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The ranges of ``doc`` that ``first_doc`` has too, for all candidates."""
    pieces = (pairs.withColumn("begin", F.greatest(F.col("begin") - REACH, F.lit(0))).withColumn("end", F.col("end") + REACH)
              .join(words, "doc").withColumn("piece", _words("words", "begin", "end")).drop("words")
              .withColumn("partner_begin", F.greatest(F.expr("begin - shift - 1"), F.lit(0)))
              .withColumn("partner_end", F.expr("greatest(end - shift + 1, partner_begin)"))
              .withColumnsRenamed({"doc": "later", "first_doc": "doc"}).join(words, "doc")
              .withColumn("partner", _words("words", "partner_begin", "partner_end")).drop("words")
              .withColumnsRenamed({"doc": "first_doc", "later": "doc"}))
    return pieces.mapInArrow(_verify, "doc long, first_doc long, start int, end int, low long, high long")


def repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``df`` that repeat an earlier one, one row each.

    ``start`` and ``end`` count words; ``passage`` is the class of passages that hang
    together, and ``first_id`` the first text of that class.  Earlier means a smaller id, or an
    earlier place in the same text.  Texts under 50 words, null and empty ones have no
    passages.  Copies of a text of 50 words or more repeat it whole.  Rows equal in
    id and text count as one document.  Other columns of ``df`` are not read.
    """
    own = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                    row_key(id_col, text_col).alias("row_key"), text_key(text_col).alias("text_key"))
    rows = store(with_columns(own, "text", {
        "keys": ArrayType(LongType()), "places": ArrayType(IntegerType()), "words": BinaryType(),
        "inner": own.sparkSession.createDataFrame([], f"x {INNER}").schema["x"].dataType}, read_texts)
        .drop("text").withColumn("doc", F.monotonically_increasing_id()).withColumn("length", (F.octet_length("words") / 4).cast("int"))
        .withColumn("low", F.array_min("keys")).withColumn("high", F.array_max("keys")))
    names = rows.where("low is not null").select("doc", "id", "row_key", "text_key")
    order = F.struct(F.col("id").isNull().alias("missing"), "id", "row_key", "doc")
    firsts = store(names.groupBy("text_key").agg(F.min(order).alias("top")).select("text_key", "top.*")
                   .repartitionByRange("missing", "id", "doc").sortWithinPartitions("missing", "id", "doc")
                   .withColumn("rank", F.monotonically_increasing_id()))
    marks = rows.select("doc", F.explode(F.arrays_zip("keys", "places")).alias("mark")).select(
        F.col("mark.keys").alias("key"), "doc", F.col("mark.places").alias("place"))
    common = marks.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    hits = store(marks.join(common, "key").join(firsts.select("doc", "rank"), "doc"))
    words = rows.select("doc", "words")
    inner = rows.join(firsts.select("doc"), "doc", "left_semi").select("doc", F.col("doc").alias("first_doc"), F.inline("inner"))
    known = store(_shared(store(_candidates(hits)), words).union(inner))
    others = _shared(store(_other_candidates(hits, words, known)), words)
    copies = (rows.where("low is not null").select("doc", "text_key", "row_key", "length", "low", "high")
              .join(firsts.select("text_key", F.col("doc").alias("first_doc"), F.col("row_key").alias("first_key")), "text_key")
              .where("row_key != first_key").select("doc", "first_doc", F.lit(0).alias("start"), F.col("length").alias("end"), "low", "high"))
    found = store(known.union(others).union(copies).join(firsts.select(F.col("doc").alias("first_doc"), "rank"), "first_doc")
                  .groupBy("doc", "start", "end").agg(F.min("rank").alias("rank"), F.min("low").alias("low"), F.max("high").alias("high")))
    # ranges found beside several texts are one passage if they overlap
    along = Window.partitionBy("doc").orderBy("start", "end")
    before = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    passages = store(found.withColumn("new", F.coalesce(F.col("start") >= before, F.lit(True)).cast("int"))
                     .withColumn("run", F.sum("new").over(along)).groupBy("doc", "run")
                     .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("rank").alias("rank"),
                          F.min("low").alias("low"), F.max("high").alias("high")).drop("run"))
    classes = connected(passages.select(F.col("low").alias("a"), F.col("high").alias("b")).distinct())
    member = passages.join(classes, F.col("low") == F.col("node"), "left").withColumn("passage", F.coalesce("component", "low"))
    tops = member.groupBy("passage").agg(F.min("rank").alias("rank")).join(firsts.select("rank", F.col("id").alias("first_id")), "rank").drop("rank")
    return (member.select("doc", "start", "end", "passage").join(tops, "passage").join(names.drop("text_key"), "doc")
            .select("row_key", F.col("id").alias(id_col), "start", "end", "passage", "first_id"))


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with every repeated passage cut out of its text but the first.

    Rows and other columns stay as they are; a text that is all repeats becomes empty.
    """
    key, cut = unused_name("row_key", df), unused_name("cuts", df)
    cuts = (repeats(df, id_col, text_col).groupBy(F.col("row_key").alias(key))
            .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias(cut)))
    joined = df.withColumn(key, row_key(id_col, text_col)).join(cuts, key, "left")
    kept = F.when(F.col(cut).isNull(), F.col(text_col)).otherwise(without(text_col, cut))
    return joined.withColumn(text_col, kept).select(*(F.col(f"`{c}`") for c in df.columns))


@F.arrow_udf(StringType())
def without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Texts without the given word ranges, and without the space behind them."""
    out = []
    for text, ranges in zip(texts, cuts):
        if not ranges.is_valid:
            out.append(None)
            continue
        words, data = split_words(pa.array([text.as_py()], pa.large_string())), text.as_py().encode()
        starts, parts, at = [*words.start.tolist(), len(data)], [], 0
        for r in ranges.as_py():
            if starts[r["end"]] > at:
                parts.append(data[at:max(at, starts[r["start"]])])
                at = starts[r["end"]]
        out.append(b"".join([*parts, data[at:]]).decode())
    return pa.array(out, pa.string())
