"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  Three letters in a row are
bound into one vector: each letter's vector is rotated by its place, and the
three are multiplied.  A text's profile is the sum over its letter triples, and
a language's prototype is the sum of its texts' profiles.  A text gets the
language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tagtrends.llm.arrow import slices, with_columns

DIMENSIONS = 512
UNKNOWN = "und"


class Prototypes(NamedTuple):
    languages: list[str]
    vectors: np.ndarray  # languages x dimensions, of length 1


@lru_cache(1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.int64)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


@lru_cache(50_000)
def _letter_vector(letter: int) -> np.ndarray:
    return np.random.default_rng([20, letter]).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


class Triples(NamedTuple):
    text: np.ndarray     # which text,
    triple: np.ndarray   # which row of vectors,
    count: np.ndarray    # and how often
    vectors: np.ndarray


def letter_triples(texts: pa.Array) -> Triples:
    """Letter triples of texts; everything between two words counts as one blank."""
    strings = texts.to_pylist()
    letters = _letters()[np.frombuffer("".join(f" {t} " for t in strings).encode("utf-32-le"), np.uint32)]
    text = np.repeat(np.arange(len(strings)), [len(t) + 2 for t in strings])
    kept = letters > 0
    kept[:-1] |= letters[1:] > 0  # the last blank before a word,
    kept[1:] |= letters[:-1] > 0  # and the first behind it
    letters, text = letters[kept], text[kept]
    doubled = np.flatnonzero((letters[1:] == 0) & (letters[:-1] == 0) & (text[1:] == text[:-1]))
    letters, text = np.delete(letters, doubled), np.delete(text, doubled)
    seen = np.zeros(0x110000, bool)
    seen[letters] = True
    alphabet = np.flatnonzero(seen)
    rank = np.zeros(0x110000, np.int64)
    rank[alphabet] = np.arange(n := len(alphabet))
    r = rank[letters]
    code = ((text[:-2] * n + r[:-2]) * n + r[1:-1]) * n + r[2:]
    code, count = np.unique(code[text[:-2] == text[2:]], return_counts=True)
    triples, triple = np.unique(code % max(n, 1) ** 3, return_inverse=True)
    own = np.array([_letter_vector(int(x)) for x in alphabet], np.int8).reshape(n, DIMENSIONS)
    bound = np.roll(own, 2, 1)[triples // n**2] * np.roll(own, 1, 1)[triples // n % n] * own[triples % n] \
        if n else np.zeros((0, DIMENSIONS), np.int8)
    return Triples(code // max(n, 1) ** 3, triple, count, bound.astype(np.float32))


def learn_prototypes(df: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Prototypes:
    """One prototype per language of ``df``, from all its whole texts.

    Texts count alike, long or short.  Rows without a language or without a
    letter teach nothing.  What reaches the driver is one vector per language.
    """
    rows = df.where(F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, texts in slices(batch, "text"):
                t = letter_triples(texts)
                langs, lang = np.unique(np.array(part.column(1).to_pylist(), object).astype(str), return_inverse=True)
                share = t.count / np.bincount(t.text, t.count, len(texts))[t.text]
                counts = np.zeros((len(langs), len(t.vectors)), np.float32)
                np.add.at(counts, (lang[t.text], t.triple), share)
                for name, vector in zip(langs.tolist(), counts @ t.vectors):
                    total[name] = total.get(name, 0) + vector.astype(float)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array(total.keys(), pa.string()), "vector": pa.array(total.values(), pa.list_(pa.float64()))})

    summed = (rows.mapInArrow(sums, "lang string, vector array<double>")
              .select("lang", F.posexplode("vector").alias("place", "value"))
              .groupBy("lang", "place").agg(F.sum("value").alias("value"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector"))
              .orderBy("lang").collect())
    found = [(r.lang, np.array([x.value for x in r.vector])) for r in summed]
    found = [(lang, v / np.linalg.norm(v)) for lang, v in found if v.any()]
    return Prototypes([x for x, _ in found], np.array([v for _, v in found]).reshape(len(found), DIMENSIONS))


def identify(df: DataFrame, prototypes: Prototypes, text_col: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, the cosine with that language's prototype.

    A text that is null, empty or without a letter gets "und" and 0, and so does
    every text if there are no prototypes.  Of equal cosines the language first
    in the alphabet wins.  Columns with the new names are replaced.
    """
    names = np.array([*prototypes.languages, UNKNOWN], object)

    def compute(texts: pa.Array) -> list:
        t = letter_triples(texts)
        counts = np.zeros((len(texts), len(t.vectors)), np.float32)
        counts[t.text, t.triple] = t.count
        profiles = counts @ t.vectors
        length = np.linalg.norm(profiles, axis=1)
        cosine = profiles @ prototypes.vectors.T / np.maximum(length, 1e-9)[:, None]
        known = (length > 0) & bool(prototypes.languages)
        best = np.where(known, cosine.argmax(1) if prototypes.languages else 0, -1)
        score = np.where(known, cosine.max(1, initial=-1), 0)
        return [names[best].tolist(), np.clip(score, 0, 1).astype(float)]

    return with_columns(df, text_col, {"lang_pred": StringType(), "score": DoubleType()}, compute)
