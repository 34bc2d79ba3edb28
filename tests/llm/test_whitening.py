"""Whitened vectors against numpy over all rows at once."""

import numpy as np
from pyspark.sql import functions as F

from tagtrends.llm import queries, whitening


def check(rows, vectors):
    """Compare with whole numbers and an eigenvector decomposition in memory."""
    x = np.floor(np.array(list(vectors.values()), np.float64) * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    spread, turned = np.linalg.eigh(centred.T @ centred / n)
    spread, turned = spread[::-1], turned[:, ::-1]
    got = {}
    for r in rows:
        got.setdefault(r.vec_id, {})[r.component] = r
    assert got.keys() == vectors.keys()
    k = min(32, x.shape[1])
    white = np.array([[got[v][c].whitened for c in range(1, k + 1)] for v in vectors])
    want = centred @ turned[:, :k] / np.sqrt(spread[:k])
    assert np.allclose(np.abs((white * want).mean(0)), 1, atol=1e-6)
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-6)
    for i, v in enumerate(vectors):
        assert got[v][1].deviation == sum(int(d) ** 2 for d in n * x[i] - sums) and got[v][1].n == n
    assert np.allclose([got[next(iter(vectors))][c].explained for c in range(1, k + 1)], spread[:k] / spread.sum(), rtol=1e-4)
    assert rows[0].identity_error < 1e-4


def test_embeddings(spark, sf_medium):
    vectors = {r.vec_id: r.embedding for r in queries.table(spark, sf_medium, "embeddings").collect()
               if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)}
    check(queries.white_embeddings(spark, sf_medium).collect(), vectors)


def test_copies_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS", 7)
    r = np.random.default_rng(1)
    good = {i: [float(c) for c in r.normal(size=5) * [1, 2, 3, 4, 5]] for i in range(60)}
    good |= {i: good[0] for i in range(60, 100)}  # copies weigh as much as they are many
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("-inf")] * 5, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "own") for i, v in [*good.items(), *((900 + i, v) for i, v in enumerate(odd))]],
                                  "vec_id long, embedding array<double>, x string")
    check(whitening.whiten(table).collect(), good)
    assert whitening.whiten(table.where("vec_id >= 900 and vec_id < 905")).count() == 0
    same = whitening.whiten(table.where("vec_id >= 60 and vec_id < 100").withColumn("vec_id", F.lit(7))).collect()
    assert len(same) == 200 and {(x.whitened, x.deviation, x.identity_error) for x in same} == {(0.0, 0, 0.0)}
