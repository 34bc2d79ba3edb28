"""The per-region map report.

One row per map feature: the feature's region (by id), its ordered
sub-topics, the latest case totals and their map class, and example posts
for the lead topic.  Every side joined to the features is keyed by region,
so the joins are small; the heavy work is the topic counts and the example
search, both aggregated before they meet the features.  Lead tags are one
per region, so the counted region list bounds the broadcast of lead tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.functions.severity import severity_level
from tagtrends.operators.examples import example_posts
from tagtrends.operators.stored import lead_topics, topics_from_ranked
from tagtrends.session import materialize
from tagtrends.sinks import geojson
from tagtrends.sinks.publish import mark_complete, publish_version, staging_path

REPORT_COLUMNS = ("region_id", "name", "abbr", "topics", "confirmed_cases", "deaths",
                  "severity", "example_ids")


def assemble_report(features: DataFrame, regions: DataFrame, topics: DataFrame,
                    latest: DataFrame, examples: DataFrame) -> DataFrame:
    """Join the report's parts onto the map features.

    ``topics``: abbr, topics.  ``latest``: state, confirmed_cases, deaths.
    ``examples``: abbr, example_ids.  The parsed feature is kept as
    ``feature`` for the GeoJSON writer.
    """
    f = features.select(F.col("id").alias("region_id"), "name", "feature")
    r = regions.select("region_id", "abbr")
    totals = latest.select(F.col("state").alias("abbr"), "confirmed_cases", "deaths")
    joined = (f.join(r, "region_id", "left")
              .join(topics.select("abbr", "topics"), "abbr", "left")
              .join(totals, "abbr", "left")
              .join(examples.select("abbr", "example_ids"), "abbr", "left"))
    return joined.select("region_id", "name", "abbr", "topics", "confirmed_cases", "deaths",
                         severity_level("confirmed_cases").alias("severity"), "example_ids",
                         "feature")


def regional_report(features: DataFrame, regions: DataFrame, topics: DataFrame,
                    latest: DataFrame, posts: DataFrame, example_count: int = 10) -> DataFrame:
    """The report with topics from stored counts (``topics`` as region_topics_ordered).

    Topics are read three times, so the caller materializes them.
    """
    leads = lead_topics(regions, topics)
    examples = example_posts(posts, leads, example_count)
    return assemble_report(features, regions, topics, latest, examples)


def regional_report_from_posts(features: DataFrame, regions: DataFrame,
                               ranked_subtopics: DataFrame, latest: DataFrame,
                               posts: DataFrame, example_count: int = 10) -> DataFrame:
    """The report with topics taken straight from posts (regional sub-topics)."""
    topics = materialize(topics_from_ranked(ranked_subtopics))
    leads = lead_topics(regions, topics)
    examples = example_posts(posts, leads, example_count)
    return assemble_report(features, regions, topics, latest, examples)


def write_report_version(report: DataFrame, root: str, version: int) -> str:
    """Write one complete report version and publish it as ``root/version=N``.

    The version folder holds ``rows`` (the report table), ``features``
    (region_id and feature JSON) and ``report.geojson`` (one FeatureCollection
    file).  Everything is written to staging first and renamed into place,
    so readers see either the whole version or none of it.  The frame is
    cached only while its three outputs are written.
    """
    spark = report.sparkSession
    stage = staging_path(root, version)
    frame = report.persist()
    try:
        frame.select(*REPORT_COLUMNS).write.mode("overwrite").parquet(f"{stage}/rows")
        features = geojson.feature_json(frame)
        features.write.mode("overwrite").parquet(f"{stage}/features")
        saved = spark.read.parquet(f"{stage}/features")
        geojson.collection_lines(saved).repartition(1).sortWithinPartitions("_n") \
            .select("value").write.mode("overwrite").text(f"{stage}/report.geojson")
    finally:
        frame.unpersist()
    mark_complete(spark, stage)
    return publish_version(spark, root, version)
