"""Batch and streaming readers for the Parquet tables.

Every reader takes the folder that holds the tables and declares the schema,
so types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtrends import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of ``base_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def read_stream_table(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``base_dir`` as a Parquet file stream.

    A table stored as a folder is streamed as it grows; a table stored as one
    file is picked out of its folder with a file-name filter, since a file
    stream always watches a folder.
    """
    path = table_path(base_dir, name)
    if _is_dir(spark, path):
        return read_stream_folder(spark, path, name, max_files_per_trigger)
    reader = _stream_reader(spark, name, max_files_per_trigger)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def read_stream_folder(spark: SparkSession, folder: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files holding ``name`` rows, as a file stream."""
    return _stream_reader(spark, name, max_files_per_trigger).parquet(folder)


def _stream_reader(spark, name, max_files_per_trigger):
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def posts(spark, base_dir):
    return read_table(spark, base_dir, "posts")


def regions(spark, base_dir):
    return read_table(spark, base_dir, "regions")


def case_reports(spark, base_dir):
    return read_table(spark, base_dir, "case_reports")


def tag_window_counts(spark, base_dir):
    return read_table(spark, base_dir, "tag_window_counts")


def map_files(spark, base_dir):
    return read_table(spark, base_dir, "map_files")


def feed_messages(spark, base_dir):
    return read_table(spark, base_dir, "feed_messages")


def relay_lines(spark, base_dir):
    return read_table(spark, base_dir, "relay_lines")


def detail_requests(spark, base_dir):
    return read_table(spark, base_dir, "detail_requests")
