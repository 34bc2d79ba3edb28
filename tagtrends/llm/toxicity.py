"""Toxicity of texts and of their sentences, learned from labels of whole texts.

A text is toxic if any of its sentences is.  So every sentence has a probability, by the
weights of its words, and the text's is that of at least one toxic sentence (noisy-or).
Training sees only the texts' labels; the gradient finds the sentences that explain them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from tagtrends.llm.arrow import text_bytes, with_columns
from tagtrends.llm.words import Words, mix, split_words

SAMPLE_ROWS = 3_000      # labelled texts of either kind that training takes at most
SAMPLE_SIGNS = 4_000_000  # and their words with their beginnings
SLOTS = 1 << 18          # weights; words share them by hash
KNOWN = 20_000           # words with a weight, those that tell most
STEPS, RATE, SHRINK = 300, 0.05, 1e-4
SENTENCE_ENDS = ".!?\n"
BEGINNINGS = (4, 6)      # in bytes
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_ENDS = np.isin(np.arange(256), [ord(c) for c in SENTENCE_ENDS])
_OUT = ArrayType(StructType([StructField("text", StringType()), StructField("score", DoubleType())]))


class Model(NamedTuple):
    weights: np.ndarray  # per slot
    bias: float          # of a sentence


def sentences(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, the sentence of each word, and the text and first word of each sentence."""
    data, _ = text_bytes(texts)
    words = split_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    mark = np.concatenate(([0], np.cumsum(_ENDS[data])))[words.start]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (mark[1:] != mark[:-1])
    return words, np.cumsum(new) - 1, text[new], np.flatnonzero(new)


def signs(texts: pa.Array, words: Words) -> np.ndarray:
    """The slots of each word: one for the word itself and one for each of its beginnings, which
    other forms of the word share."""
    data, size, out = _LOWER[text_bytes(texts)[0]], words.end - words.start, [words.hashes]
    begun = np.zeros(len(size), np.uint64)
    for k in range(max(BEGINNINGS)):
        there = size > k
        begun[there] = begun[there] * np.uint64(257) + data[words.start[there] + k]
        if k + 1 in BEGINNINGS:
            out.append(mix(begun, k + 1))
    return (np.column_stack(out) % np.uint64(SLOTS)).astype(np.int64)


def noisy_or(z: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores of sentences with the log-odds ``z``, and of their ``n`` texts."""
    clean = -np.logaddexp(0, z)  # log-probability that the sentence is not toxic
    return 1 - np.exp(clean), 1 - np.exp(np.bincount(text, clean, n))


def learn(word: np.ndarray, sentence: np.ndarray, text: np.ndarray, label: np.ndarray) -> Model:
    """Fit word weights to the labels, by gradient steps of adaptive length.

    ``word`` holds slots, ``sentence`` the sentence of each word and ``text`` the text of each sentence.
    Only words get a weight whose share of toxic texts is far from what is usual.
    """
    n, weights = len(label), np.zeros(SLOTS)
    if not n or label.min() == label.max():
        return Model(weights, float(np.log((label.sum() + 0.5) / (n - label.sum() + 0.5)))) if n else Model(weights, 0.0)
    seen = np.unique(word * n + text[sentence])
    slot, owner = seen // n, seen % n
    toxic, all_ = np.bincount(slot, label[owner], SLOTS), np.bincount(slot, minlength=SLOTS)
    share = label.mean()
    signal = np.abs(toxic - all_ * share) / np.sqrt(all_ * share * (1 - share) + 1)
    known = np.argsort(-signal, kind="stable")[:KNOWN]
    known = known[signal[known] > 2]
    place = np.full(SLOTS, -1)
    place[known] = np.arange(len(known))
    kept = place[word] >= 0
    word, sentence = place[word[kept]], sentence[kept]
    value = np.append(np.zeros(len(known)), -5.0)  # the last is the bias
    first, second = np.zeros(len(value)), np.zeros(len(value))
    even = np.where(label == 1, 0.5 / share, 0.5 / (1 - share)) / n  # both labels count alike
    for step in range(1, STEPS + 1):
        z = np.bincount(sentence, value[word], len(text)) + value[-1]
        score, whole = noisy_or(z, text, n)
        whole = np.clip(whole, 1e-9, 1 - 1e-12)
        slope = score * np.where(label == 1, -(1 - whole) / whole, 1)[text] * even[text]
        change = np.append(np.bincount(word, slope[sentence], len(known)) + SHRINK * value[:-1], slope.sum())
        first, second = 0.9 * first + 0.1 * change, 0.999 * second + 0.001 * change**2
        value -= RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights[known] = value[:-1]
    return Model(weights, float(value[-1]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", text_col: str = "text",
          sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from the labelled texts of ``docs``.

    At most ``sample_rows`` ids of either label are used, those with the smallest hashes, and of these as
    many as hold four million signs, three to a word; that bounds what the driver holds.  An id with several labels
    is toxic if one of them says so.  Null ids, labels and texts are passed over.  Without labels of
    both kinds all sentences score alike.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("label")))
    order = [F.xxhash64("id"), F.col("id")]
    sample = known.where("label = 1").orderBy(*order).limit(sample_rows).union(known.where("label = 0").orderBy(*order).limit(sample_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(F.broadcast(sample), "id")

    def read(part: pa.Array) -> list:
        words, sentence, text, _ = sentences(part)
        each = len(BEGINNINGS) + 1
        ends = words.first.astype(np.int32)
        own = sentence - np.searchsorted(text, np.arange(len(part)))[np.repeat(np.arange(len(part)), np.diff(ends))]
        return [pa.ListArray.from_arrays(ends * each, pa.array(signs(part, words).ravel().astype(np.int32))),
                pa.ListArray.from_arrays(ends * each, pa.array(np.repeat(own, each).astype(np.int32)))]

    made = with_columns(texts, "text", {"words": ArrayType(IntegerType()), "own": ArrayType(IntegerType())}, read).drop("text")
    whole = made.select("id", "label", "words", "own", F.size("words").alias("length"))
    rows = whole.toArrow().sort_by([("id", "ascending"), ("length", "ascending")])
    length = rows.column("length").to_numpy()
    order = np.random.default_rng(0).permutation(len(length))
    rows = rows.take(pa.array(np.sort(order[np.cumsum(length[order]) <= SAMPLE_SIGNS])))
    length = rows.column("length").to_numpy()
    word, own = (rows.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("words", "own"))
    owner = np.repeat(np.arange(len(length)), length)
    pair, sentence = np.unique(owner * (int(own.max(initial=0)) + 1) + own, return_inverse=True)
    return learn(word, sentence, pair // (int(own.max(initial=0)) + 1), rows.column("label").to_numpy().astype(np.int64))


def score(df: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``df`` with ``score`` from 0 to 1, ``predicted`` (1 from ``threshold`` on), and ``offending``:
    the sentences that reach the threshold by themselves, with their scores, in the text's order.

    Null and empty texts, and texts without a word, have score 0.  Columns with the new names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        model, data = shared.value, text_bytes(texts)[0]
        words, sentence, text, first = sentences(texts)
        z = np.bincount(sentence, model.weights[signs(texts, words)].sum(1), len(text)) + model.bias
        score, whole = noisy_or(z, text, len(texts))
        bad = np.flatnonzero(score >= threshold)
        last = np.append(first[1:], len(words.end)) - 1
        found = [{"text": data[words.start[first[i]]:words.end[last[i]]].tobytes().decode(), "score": float(score[i])} for i in bad]
        parts = np.searchsorted(text[bad], np.arange(len(texts) + 1))
        return [pa.array(whole), pa.array((whole >= threshold).astype(np.int32)), [found[i:j] for i, j in zip(parts[:-1], parts[1:])]]

    return with_columns(df, text_col, {"score": DoubleType(), "predicted": IntegerType(), "offending": _OUT}, compute)
