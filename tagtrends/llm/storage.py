"""Row identity and stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrends.session import scratch_path

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_key(text_col: str) -> Column:
    """16 bytes that equal texts share; a null text counts as empty."""
    return F.unhex(F.md5(F.coalesce(text_col, F.lit("")).cast("binary")))


def row_key(id_col: str, text_col: str) -> Column:
    """16 bytes that rows share if both id and text are equal, nulls included."""
    name = F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.lit(""))
    return F.unhex(F.md5(F.concat_ws("\n", name, F.coalesce(text_col, F.lit(""))).cast("binary")))


def unused_name(name: str, df: DataFrame) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    What follows starts from these files, so a lost executor doesn't send the job
    back to the texts, and values made while writing, such as row numbers, are fixed.
    The shuffle files behind ``df`` are of no use then, and Spark removes them at once.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, "corpus"), spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
