"""GeoJSON output of the regional report.

Each feature is serialised with ``to_json``: geometry is the parsed variant
and comes out unchanged; report fields are added to ``properties``; null
fields are omitted because ``to_json`` skips nulls.  Topics become a JSON
object built from the rank-ordered array at the very end, so the object keeps
rank order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.sinks.publish import publish_version, staging_path


def feature_json(report: DataFrame) -> DataFrame:
    """One GeoJSON feature text per report row: region_id, feature_json."""
    topics = F.when(F.col("topics").isNotNull(), F.map_from_entries(
        F.transform("topics", lambda t: F.struct(t["hashtag"], t["cnt"]))))
    props = F.struct(
        F.col("feature.properties.name").alias("name"),
        F.col("feature.properties.density").alias("density"),
        topics.alias("topics"),
        F.col("confirmed_cases").alias("confirmed_cases"),
        F.col("deaths").alias("deaths"),
        F.col("example_ids").alias("tweets_id"))
    feature = F.struct(F.col("feature.type").alias("type"), F.col("feature.id").alias("id"),
                       props.alias("properties"),
                       F.col("feature.geometry").alias("geometry"))
    return report.select("region_id", F.to_json(feature).alias("feature_json"))


def collection_lines(features: DataFrame) -> DataFrame:
    """The lines of one FeatureCollection file, in order: a header line, one
    line per feature (comma-separated) and a closing line."""
    numbered = features.select(
        F.row_number().over(_by_region()).alias("_n"), "feature_json")
    body = numbered.select(F.col("_n").cast("long").alias("_n"),
                           F.concat(F.when(F.col("_n") > 1, F.lit(",")).otherwise(F.lit("")),
                                    F.col("feature_json")).alias("value"))
    spark = features.sparkSession
    head = spark.createDataFrame([(0, '{"type":"FeatureCollection","features":[')],
                                 "_n long, value string")
    tail = spark.createDataFrame([(2 ** 62, "]}")], "_n long, value string")
    return head.unionByName(body).unionByName(tail)


def _by_region():
    from pyspark.sql import Window
    return Window.orderBy("region_id")


def write_feature_collection(spark: SparkSession, features: DataFrame, root: str,
                             version: int) -> str:
    """Write one FeatureCollection file and publish it as ``root/version=N``.

    The features of a map are a fixed, small set (one per region), so the
    file is written by a single task streaming the sorted lines.
    """
    stage = staging_path(root, version)
    lines = collection_lines(features)
    lines.repartition(1).sortWithinPartitions("_n").select("value").write.mode(
        "overwrite").text(stage)
    return publish_version(spark, root, version)

