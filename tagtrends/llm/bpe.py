"""Byte-pair encoding of texts to token ids, and decoding of ids to texts.

New words of a batch form a trie.  A walk through it, depth first, keeps for
every prefix the last token of its encoding; an encoding is then read backwards
from the word's end.  Words with a common prefix share its states.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from tagtrends.llm.arrow import with_columns
from tagtrends.llm.tokenizer_files import PieceReader, SharedReader, Tokenizer, read_tokenizer

SLICE_BYTES = 4 << 20  # more text at a time has more words that share a trie


class TrieEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self.tokens = tokenizer.tokens
        self.ranks = {pair: rank for pair, (rank, _) in tokenizer.merges.items()}
        #: what a token was merged from, and when
        self.parts = {merged: (rank, *pair) for pair, (rank, merged) in tokenizer.merges.items()}
        self.fitting: dict[tuple[int, int], bool] = {}

    def fits(self, a: int, b: int) -> bool:
        """Whether merging leaves ``a`` and ``b`` apart when they stand side by side.

        Undo the later of the two tokens' merges, again and again.  The symbols
        that face each other across the border must never have a merge that comes
        before the one just undone; of equal merges the left one comes first.
        """
        if (known := self.fitting.get((a, b))) is not None:
            return known
        x, y, result = a, b, True
        until = (len(self.ranks), 0)  # no merge across the border may come before this one
        while True:
            rank = self.ranks.get((x, y))
            if rank is not None and (rank, 1) < until:
                result = False
                break
            left, right = self.parts.get(x), self.parts.get(y)
            if left is None and right is None:
                break
            if right is None or left is not None and left[0] > right[0]:
                until, x = (left[0], 0), left[2]
            else:
                until, y = (right[0], 2), right[1]
        if len(self.fitting) >= 300_000:
            self.fitting.clear()
        self.fitting[a, b] = result
        return result

    def encode(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Token ids of each word.

        Sorted words are the trie in depth-first order: what a word has in common with
        the one before it is the path that both share, and its states stay.
        """
        words = sorted(words)
        token_of, known, fits = self.tokens.get, self.fitting.get, self.fits
        found: dict[bytes, list[int]] = {}
        last: list[int] = []   # per prefix of the word: the last token of its encoding,
        begin: list[int] = []  # and the byte where that token begins
        for word, shared in zip(words, common_prefixes(words)):
            del last[shared:], begin[shared:]
            for end in range(shared + 1, len(word) + 1):
                # Only one token fits.  Often it is the last one, longer by a byte, and
                # else a short one.
                at, shorter = begin[-1] if begin else 0, end
                while True:
                    token = token_of(word[at:end])
                    if token is not None:
                        if not at:
                            break
                        fit = known((last[at - 1], token))
                        if fit or fit is None and fits(last[at - 1], token):
                            break
                    shorter -= 1
                    at = shorter
                    if at < 0:
                        raise ValueError(f"no token ends {word[:end]!r}")
                last.append(token)
                begin.append(at)
            ids, at = [], len(word)
            while at:
                ids.append(last[at - 1])
                at = begin[at - 1]
            found[word] = ids[::-1]
        return found


def common_prefixes(words: list[bytes]) -> list[int]:
    """How many first bytes each word shares with the one before it."""
    data = np.frombuffer(b"".join(words), np.uint8)
    size = np.array([len(w) for w in words], np.int64)
    start, shared = np.cumsum(size) - size, np.zeros(len(words), np.int64)
    going, n = np.arange(1, len(words)), 0
    while len(going):
        going = going[np.minimum(size[going], size[going - 1]) > n]
        going = going[data[start[going] + n] == data[start[going - 1] + n]]
        n += 1
        shared[going] = n
    return shared.tolist()


def text_encoder(tokenizer: Tokenizer) -> PieceReader:
    """Reads texts to ids, as little-endian 32-bit integers in one byte string."""
    trie = TrieEncoder(tokenizer)

    def encode(pieces: Iterable[bytes]) -> dict[bytes, bytes]:
        return {p: pack(f"<{len(ids)}I", *ids) for p, ids in trie.encode(pieces).items()}

    return PieceReader(encode, b"".join,
                       {t: np.array([i], "<u4").tobytes() for t, i in tokenizer.special.items()})


def encode(df: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of every text, as an array of integers.

    Special tokens written in a text get their own id; none are added, and no
    text is cut or padded.  A null or empty text has an empty array.  Repeated
    rows are each encoded.  A column already named ``ids_col`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(SharedReader(text_encoder, read_tokenizer(tokenizer_path)))

    def compute(texts: pa.Array) -> list:
        ids = shared.value.reader.read(texts.to_pylist())
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
        return [pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))]

    return with_columns(df, text_col, {ids_col: ArrayType(IntegerType())}, compute, SLICE_BYTES)


def decode(spark: SparkSession, ids: Column, tokenizer_path: str) -> Column:
    """The text that an array of token ids stands for, special tokens included.

    Bytes that aren't UTF-8 (ids cut inside a character) become U+FFFD.  Null
    gives null, an empty array an empty text; an unknown id is an error.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    shared = spark.sparkContext.broadcast(
        {i: t for t, i in tokenizer.tokens.items()} | {i: t.encode() for t, i in tokenizer.special.items()})

    @F.pandas_udf(StringType())
    def text_of(arrays: pd.Series) -> pd.Series:
        token = shared.value.__getitem__
        return arrays.map(lambda x: None if x is None else b"".join(map(token, x.tolist())).decode(errors="replace"))

    return text_of(ids)


@F.pandas_udf(StringType())
def ids_digest(arrays: pd.Series) -> pd.Series:
    """SHA-256 of ids written as little-endian unsigned 32-bit integers."""
    return arrays.map(lambda x: None if x is None else sha256(x.astype("<u4").tobytes()).hexdigest())
