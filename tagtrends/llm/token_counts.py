"""Token counts of texts under a byte-pair tokenizer, without making tokens."""

from __future__ import annotations

from collections.abc import Iterable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from tagtrends.llm.arrow import with_columns
from tagtrends.llm.tokenizer_files import PieceReader, SharedReader, Tokenizer, read_tokenizer

LONG_PIECE = 32  # bytes; longer pieces are rare and merged one by one


def count_after_merges(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """How many symbols are left when every possible pair is merged.

    A heap gives the adjacent pair of lowest rank, leftmost first, and two lists
    link each symbol to its neighbours.  A pair whose symbols have changed since
    it was pushed is passed over.
    """
    n = len(symbols)
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(merges[pair][0], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    heapify(heap)
    merged = 0
    while heap:
        rank, i = heappop(heap)
        j = right[i]
        if j >= n:
            continue
        found = merges.get((symbols[i], symbols[j]))
        if found is None or found[0] != rank:
            continue
        symbols[i], symbols[j] = found[1], -1
        merged += 1
        after = right[i] = right[j]
        if after < n:
            left[after] = i
            if (pair := merges.get((symbols[i], symbols[after]))) is not None:
                heappush(heap, (pair[0], i))
        if (before := left[i]) >= 0 and (pair := merges.get((symbols[before], symbols[i]))) is not None:
            heappush(heap, (pair[0], before))
    return n - merged


class ShortPieces:
    """Counts the tokens of many pieces at once.

    Pieces with equally many symbols are the rows of a table.  Each row merges its adjacent
    pair of lowest rank, leftmost first, which makes it one symbol shorter, and joins the
    pieces of that length; a row without a pair to merge is done.
    """

    def __init__(self, start: list[int], merges: dict[tuple[int, int], tuple[int, int]]):
        self.start = np.array(start, np.int64)
        pairs = np.array([(a << 32 | b, rank, merged) for (a, b), (rank, merged) in merges.items()], np.int64).reshape(-1, 3)
        self.pairs, self.ranks = pairs[np.argsort(pairs[:, 0]), :2].T.copy()
        self.none = len(merges)
        self.merged = np.zeros(self.none + 1, np.int64)
        self.merged[pairs[:, 1]] = pairs[:, 2]
        self.first_ranks = self.rank(np.repeat(self.start, 256), np.tile(self.start, 256)).reshape(256, 256)

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Ranks of pairs; those that do not merge come after all others."""
        if not self.none:
            return np.zeros(len(a), np.int64)
        pair = a << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, pair), self.none - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], self.none)

    def count(self, pieces: list[bytes]) -> np.ndarray:
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data, begin = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(size) - size
        counts = np.minimum(size, 1)
        longest = int(size.max(initial=0))
        rows, symbols, ranks = np.zeros(0, np.int64), np.zeros((0, longest), np.int64), np.zeros((0, max(longest - 1, 0)), np.int64)
        for width in range(longest, 1, -1):
            new = np.flatnonzero(size == width)
            letters = data[begin[new][:, None] + np.arange(width)]
            rows = np.concatenate((rows, new))
            symbols = np.concatenate((symbols, self.start[letters]))
            ranks = np.concatenate((ranks, self.first_ranks[letters[:, :-1], letters[:, 1:]]))
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            going = best < self.none
            counts[rows[~going]] = width
            rows, symbols, ranks, at, best = rows[going], symbols[going], ranks[going], at[going], best[going]
            row = np.arange(len(rows))
            symbols[row, at] = self.merged[best]
            kept = np.ones(symbols.shape, bool)
            kept[row, at + 1] = False
            symbols = symbols[kept].reshape(len(rows), width - 1)
            kept = np.ones(ranks.shape, bool)
            kept[row, at] = False
            ranks = ranks[kept].reshape(len(rows), width - 2)
            for left in (at - 1, at):  # the pairs that the merged symbol is now in
                inside = np.flatnonzero((left >= 0) & (left < width - 2))
                place = left[inside]
                ranks[inside, place] = self.rank(symbols[inside, place], symbols[inside, place + 1])
        return counts


def piece_counter(tokenizer: Tokenizer) -> PieceReader:
    start = [tokenizer.tokens[bytes([b])] for b in range(256)]
    short = ShortPieces(start, tokenizer.merges)

    def count(pieces: Iterable[bytes]) -> dict[bytes, int]:
        pieces = list(pieces)
        some = [p for p in pieces if len(p) <= LONG_PIECE]
        return dict(zip(some, short.count(some).tolist())) | {
            p: count_after_merges([start[b] for b in p], tokenizer.merges) for p in pieces if len(p) > LONG_PIECE}

    return PieceReader(count, sum, dict.fromkeys(tokenizer.special, 1))


def count_tokens(df: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``df`` with ``n_bytes`` and ``n_tokens`` of every text.

    A special token written in a text counts as one token; no tokens are added.
    A null or empty text has 0 of both.  Repeated rows are each counted.  Columns
    already named ``n_bytes`` or ``n_tokens`` are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(SharedReader(piece_counter, read_tokenizer(tokenizer_path)))

    def compute(texts):
        return [pc.binary_length(texts), np.array(shared.value.reader.read(texts.to_pylist()), np.int64)]

    return with_columns(df, text_col, {"n_bytes": LongType(), "n_tokens": LongType()}, compute)
