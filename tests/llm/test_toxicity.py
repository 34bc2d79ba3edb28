"""Toxicity on held-out labels, and on made-up texts with a rude word."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from tagtrends.llm import queries, toxicity

from .rows import SCHEMA, documents, odd_documents, prose


def test_held_out_documents(spark, sf_medium):
    folder = os.path.join(os.path.dirname(sf_medium), "sf0.1")  # smaller tables have too few toxic texts
    rows = queries.document_toxicity(spark, folder).where("held_out").join(
        queries.table(spark, folder, "labels"), "doc_id").collect()
    bad, good = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    assert sum(b > g for b in bad for g in good) >= 0.97 * len(bad) * len(good) > 0
    assert np.mean([r.predicted == r.toxic for r in rows]) >= 0.97
    assert all(r.predicted == (r.score >= 0.5) for r in rows)


def test_offending_sentences_are_located(spark):
    r, texts = random.Random(3), []
    for k in range(300):
        lines = [prose(k * 20 + i, 12) for i in range(12)]
        if k % 3 == 0:
            words = lines[5].split()
            words.insert(r.randrange(12), r.choice(["Dratted", "BLASTED"]))
            lines[5] = " ".join(words)
        texts.append(". ".join(lines) + ".")
    docs = documents(spark, texts).withColumn("Score", F.lit("own"))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    got = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert [x.doc_id for x in got if x.predicted != (x.doc_id % 3 == 0)] == []
    assert all([s.text for s in x.offending] == [x.text.split(". ")[5]] for x in got if x.predicted)


def test_texts_and_labels_that_say_nothing(spark):
    docs = odd_documents(spark)
    for labels in ([], [(None, 1), (6, None), (2, 1)], [(6, 1), (6, 0)], [(5, 0), (6, 1)]):
        got = toxicity.score(docs, toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))).collect()
        assert len(got) == 12 and {r.score for r in got if not (r.text or "").strip(" !?\n")} == {0.0}
    assert toxicity.score(spark.createDataFrame([], SCHEMA), toxicity.Model(np.zeros(toxicity.SLOTS), 0.0)).count() == 0
