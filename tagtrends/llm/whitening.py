"""Whiten embeddings: decorrelated directions of equal spread.

Equal vectors are grouped first and stand for all their copies by weight.  Sums and
covariance are added up where the vectors are; only these small results meet on the
driver, which finds the principal directions.  Each distinct vector is projected once and
joined back to its rows.

Entries are taken as whole steps from a far origin.  Their deviation from the mean is exact,
because it is found before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.llm.storage import store

STEPS = 64              # steps in a unit
ORIGIN = 1_000_000
MOST_COMPONENTS = 32
NO_SPREAD = 1e-12       # of the whole variance; such directions can't be scaled
ROWS = 4_096


class Whitener(NamedTuple):
    n: int
    sums: np.ndarray        # per dimension, whole numbers
    directions: np.ndarray  # dimensions x components; projections have unit variance
    explained: np.ndarray   # share of the variance per component
    error: float            # how far the covariance of the projections is from the identity

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x * self.n - self.sums) / self.n @ self.directions


def steps(vector_col: str) -> F.Column:
    """The vector in whole steps; null if it is null or has an entry that is no finite number."""
    vector = F.col(vector_col)
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(vector.isNotNull() & fine, F.transform(
        vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long") + ORIGIN))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows with their vectors as a matrix."""
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS):
            part = batch.slice(i, ROWS)
            yield part, part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)


def _added(vectors: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum over all vectors of what ``part`` gives for a matrix of them and their weights."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for rows, x in _blocks(batches):
            total = total + part(x, rows.column("times").to_numpy())
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    sums = vectors.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size, np.int64 if kind == "long" else np.float64)
    out[sums.column("place").to_numpy()] = sums.column("value").to_numpy()
    return out


def fit(vectors: DataFrame, size: int) -> Whitener:
    """Principal directions of the vectors ``x`` of ``size`` entries, each counted ``times``."""
    n = vectors.agg(F.sum("times")).first()[0]
    sums = _added(vectors, lambda x, w: w @ x, size, "long")

    def products(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = (x * n - sums) / n
        return centred.T @ (centred * w[:, None])

    covariance = _added(vectors, products, size * size, "double").reshape(size, size) / n
    spread, directions = np.linalg.eigh(covariance)
    spread, directions = spread[::-1][:MOST_COMPONENTS], directions[:, ::-1][:, :MOST_COMPONENTS]
    whole = float(np.trace(covariance))
    fine = spread > NO_SPREAD * whole
    made = Whitener(n, sums, np.where(fine, directions / np.sqrt(np.where(fine, spread, 1)), 0),
                    np.maximum(spread, 0) / whole if whole else np.zeros(len(spread)), 0.0)

    def squares(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        white = made.project(x)
        return white.T @ (white * w[:, None])

    k = len(spread)
    off = np.abs(_added(vectors, squares, k * k, "double").reshape(k, k) / n - np.diag(fine.astype(float)))
    return made._replace(error=float(off.max()))


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector's projections on the 32 directions of greatest spread, a row for each.

    An entry c becomes the whole number x = floor(64 * c) + 1000000.  ``component`` counts from
    1 by falling variance, ``whitened`` has mean 0 and variance 1 over all vectors, and
    ``explained`` is the component's share of the variance.  ``n`` vectors took part, with the
    sums S; ``deviation`` is the sum of (n * x - S)^2 over the dimensions, or null where
    that has over 63 bits.  ``identity_error`` is the largest entry of the projections' covariance
    minus the identity.

    Rows whose vector is null, empty, or holds a null or an entry that isn't finite are left out, and so
    are vectors of another length than most have.  Repeated rows are each returned.  Directions
    without any spread give 0.  Other columns are not read.
    """
    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = df.select(F.col(id_col).alias("id"), steps(vector_col).alias("x")).where("size(x) > 0")
    distinct = store(rows.groupBy("x").agg(F.count("*").alias("times")))
    usual = (distinct.groupBy(F.size("x").alias("size")).agg(F.sum("times").alias("times"))
             .orderBy(F.desc("times"), F.desc("size")).first())
    if usual is None:
        return rows.select(F.col("id").alias(id_col), F.from_json(F.lit("[]"), f"array<struct<{columns}>>").alias("none")).select(
            id_col, F.inline("none"))
    vectors = distinct.where(F.size("x") == usual["size"])
    model = fit(vectors, usual["size"])
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part, x in _blocks(batches):
            apart = x * model.n - model.sums
            fits = (apart.astype(float)**2).sum(1) < 2.0**62
            white = model.project(x)
            ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays([
                part.column("x"), pa.array((apart**2).sum(1), mask=~fits),
                pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], names=["x", "deviation", "white"])

    white = vectors.mapInArrow(run, "x array<long>, deviation long, white array<double>")
    explained = F.array(*(F.lit(float(e)) for e in model.explained))
    return (rows.join(white, "x").select("id", "deviation", F.posexplode("white").alias("place", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(model.error).alias("identity_error")))
