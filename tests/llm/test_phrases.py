"""Phrases against a plain count of every phrase."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagtrends.llm import phrases, queries

from .rows import SCHEMA, documents, odd_documents, prose


def plain(rows, least, most):
    """All phrases counted, cut and ranked one by one."""
    counts, total = Counter(), Counter()
    for text, lang in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + 5, len(words)) + 1):
                    counts[lang or "und", tuple(words[i:j])] += 1
    frequent = {k: a for k, a in counts.items() if a >= least}
    covered = {(lang, p[i:j]) for (lang, p), a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) and a >= frequent[lang, p[i:j]]}
    best = defaultdict(list)
    for (lang, p), a in frequent.items():
        if len(p) > 1 and (lang, p) not in covered:
            n = total[lang]
            score, k = min((1000 * a * n // (frequent[lang, p[:k]] * frequent[lang, p[k:]]), k) for k in range(1, len(p)))
            best[lang].append((-score, -a, " ".join(p).encode(), frequent[lang, p[:k]], frequent[lang, p[k:]], n))
    return {(lang, rank, p.decode(), -a, l, r, n, -score) for lang, found in best.items()
            for rank, (score, a, p, l, r, n) in enumerate(sorted(found)[:most], 1)}


def test_phrases_of_the_documents(spark, sf_medium):
    rows = [(r.text, r.lang) for r in queries.table(spark, sf_medium, "documents").collect()]
    got = {tuple(r) for r in queries.document_phrases(spark, sf_medium).collect()}
    assert got == plain(rows, 100, 2000) and len(got) > 50


@pytest.mark.parametrize("most", [3, 1000])
def test_phrases_of_odd_texts(spark, monkeypatch, most):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 500)
    repeated = "New York City, new york city\tNEW  York.\x0b É É\nla la la la la la la la la! a.b,c \x00 \x1c x"
    rows = [(t, lang) for lang in ("en", None, "fr") for t in
            [repeated, repeated, None, "", " \t ", "...", prose(1, 300), prose(1, 300), prose(2, 50) + repeated, "word " * 3000]]
    docs = spark.createDataFrame([(t, lang, "own") for t, lang in rows], "text string, lang string, phrase string")
    got = {tuple(r) for r in phrases.collocations(docs, least_count=2, most=most).collect()}
    assert got == plain(rows, 2, most)


def test_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(odd_documents(spark)).count() == 0
    assert phrases.collocations(documents(spark, ["a b"]), least_count=1).first().phrase == "a b"


def test_codes_of_several_slices_are_added_up_before_they_are_sent():
    slices = [([7, 5, 7], [1, 2, 3], [9, 8, 4]), ([5, 6], [10, 20], [3, 2])]
    batch = phrases.added_up([(np.array(c, np.uint64), np.array(n), np.array(i)) for c, n, i in slices])
    assert batch.to_pydict() == {"code": [5, 6, 7], "n": [12, 20, 4], "id": [3, 2, 4]}
