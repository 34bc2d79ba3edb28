"""Plain writers: comma-joined lines, JSON snapshots per region, count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtrends.sinks.publish import remove_own_path


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column ``line`` frame as text files."""
    lines.select("line").write.mode("overwrite").text(path)


def write_region_json_snapshot(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as JSON lines partitioned by ``abbr``.

    With dynamic partition overwrite only the regions present in ``df`` are
    replaced; an empty frame changes nothing.
    """
    (df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
       .partitionBy("abbr").json(path))


def write_count_table(df: DataFrame, path: str) -> None:
    """Replace the staged regions' partitions of a Parquet count table."""
    (df.hint("rebalance", "abbr").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("abbr").parquet(path))


# Keeps the microseconds that the JSON default drops.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class CountStage:
    """A staging folder of window counts that this job creates, fills and,
    once the counts are loaded, removes.

    Stream runs stage their counts as JSON lines; the load moves them into
    the region-partitioned table.  Only a folder made by ``create`` in this
    run is ever removed.
    """

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark, self.path, self.schema = spark, path, schema

    @classmethod
    def create(cls, spark: SparkSession, schema, purpose: str = "count_stage") -> "CountStage":
        from tagtrends.session import scratch_path
        return cls(spark, scratch_path(spark, purpose), schema)

    def write(self, rows: DataFrame) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("append").json(
            self.path, timestampFormat=TIMESTAMP_FORMAT)

    def load_into(self, table_path: str) -> bool:
        """Load the staged rows; repeated rows (a batch stored twice) load once.

        Regions present in the stage replace their partitions, other regions
        keep theirs, and an empty stage leaves the table as it was.  The
        stage is removed after the load has committed.  Returns whether any
        rows were loaded.
        """
        from tagtrends.streaming.common import path_exists
        loaded = False
        if path_exists(self.spark, self.path):
            staged = self.spark.read.schema(self.schema).json(
                self.path, timestampFormat=TIMESTAMP_FORMAT).distinct()
            if not staged.isEmpty():
                write_count_table(staged, table_path)
                loaded = True
            remove_own_path(self.spark, self.path)
        return loaded
