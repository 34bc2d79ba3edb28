"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.session import materialize

MOST_ROUNDS = 60


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked with.

    ``links`` holds one undirected link per row; repeated links and links of a
    node with itself do no harm, and links with a null end are passed over.  In
    each round every node's larger neighbours, then its smaller ones, are hung on
    its smallest neighbour, until nothing changes; the number of rounds grows with the
    logarithm of a component's length.  Minima are found by partial aggregation, so a
    node with very many links burdens no single task.
    """
    links = materialize(links.where(f"{a} is not null and {b} is not null").select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    last = None
    for _ in range(MOST_ROUNDS):
        both = links.where("node != low").union(links.where("node != low").select(F.col("low"), F.col("node")))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        hung = (both.join(least, "node").where("low > node")
                .select(F.col("low").alias("node"), F.least("node", "least").alias("low")))
        least = hung.groupBy("node").agg(F.min("low").alias("least"))
        links = materialize(hung.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("low")), F.struct(F.col("low").alias("node"), F.col("least").alias("low")))
        ).alias("x")).select("x.*").where("node != low").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    else:
        raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")
    tops = links.select(F.col("low").alias("node")).distinct()
    return links.select("node", F.col("low").alias("component")).union(tops.select("node", F.col("node").alias("component")))
