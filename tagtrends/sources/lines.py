"""Plain text corpora: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: column ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_text_line_stream(spark: SparkSession, path: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files arriving in a folder as a stream of lines, stamped on arrival.

    Columns: line, arrived_at (processing time of the micro-batch).
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(F.col("value").alias("line"),
                                    F.current_timestamp().alias("arrived_at"))


def read_socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines relayed over a TCP socket, stamped on arrival: line, arrived_at.

    The socket source keeps no replayable offsets, so a restart may miss
    lines sent while the query was down; prefer a folder of line files when
    every line must count.
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.col("value").alias("line"), F.current_timestamp().alias("arrived_at"))
