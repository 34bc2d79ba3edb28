"""Keeping the regional report current as stored window counts arrive.

The stored counts are read as a stream.  Replayed stored batches are
dropped by streaming de-duplication on (batch_id, hashtag).  Each
micro-batch adds its counts to running sums per region and tag - a small
table of one row per region and tag, versioned by micro-batch - rebuilds the
report from those sums and an index of the newest posts per tag (built once,
since posts do not change during the run), and publishes the report as ``version=N`` through
a staging folder and an atomic rename.  A replayed micro-batch finds its
version published and does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtrends import schemas
from tagtrends.operators.examples import examples_from_index, tag_example_index
from tagtrends.operators.ranking import by_count_then_tag, rank_within
from tagtrends.operators.stored import lead_topics, topics_from_ranked
from tagtrends.plans.report import assemble_report, write_report_version
from tagtrends.session import materialize
from tagtrends.sinks.publish import published_versions, staging_path, version_path
from tagtrends.streaming.common import path_exists, run_bounded

SUMS_SCHEMA = T.StructType([
    T.StructField("abbr", T.StringType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("cnt", T.LongType()),
])


def topics_from_sums(sums: DataFrame, skip: int = 1, k: int = 10) -> DataFrame:
    ranked = rank_within(sums, ["abbr"], by_count_then_tag(), "rank", skip + 1, skip + k)
    return topics_from_ranked(ranked)


def run_report_refresh(spark: SparkSession, stream: DataFrame, features: DataFrame,
                       regions: DataFrame, latest: DataFrame, posts: DataFrame, work: str) -> DataFrame:
    """Refresh and republish the report after every micro-batch of counts.

    Returns the rows of the newest published report.
    """
    stream = stream.dropDuplicates(["batch_id", "hashtag"])
    root = f"{work}/reports"
    # Posts do not change while the stream runs: index the newest posts of
    # every tag once, so a refresh reads the index, not all posts.
    index_path = f"{work}/example_index"
    if not path_exists(spark, f"{index_path}/_SUCCESS"):  # missing, or left half-made by a crash
        tag_example_index(posts, 10).write.mode("overwrite").parquet(index_path)
    index = spark.read.parquet(index_path)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if path_exists(spark, version_path(root, version)):
            return
        # every earlier batch has published its version
        previous = (spark.read.schema(SUMS_SCHEMA).parquet(f"{version_path(root, version - 1)}/sums")
                    if batch_id else spark.createDataFrame([], SUMS_SCHEMA))
        delta = batch.groupBy("abbr", "hashtag").agg(F.sum("cnt").alias("cnt"))
        sums = previous.unionByName(delta).groupBy("abbr", "hashtag").agg(
            F.sum("cnt").alias("cnt"))
        stage = staging_path(root, version)
        sums.write.mode("overwrite").parquet(f"{stage}/sums")
        saved = spark.read.schema(SUMS_SCHEMA).parquet(f"{stage}/sums")
        topics = materialize(topics_from_sums(saved))
        examples = examples_from_index(index, lead_topics(regions, topics))
        frame = assemble_report(features, regions, topics, latest, examples)
        write_report_version(frame, root, version)

    run_bounded(stream, f"{work}/checkpoint", on_batch)
    versions = published_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], _report_schema())
    return spark.read.parquet(f"{version_path(root, versions[-1])}/rows")


def _report_schema() -> T.StructType:
    return T.StructType([
        T.StructField("region_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("abbr", T.StringType()),
        T.StructField("topics", T.ArrayType(schemas.TOPIC)),
        T.StructField("confirmed_cases", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("severity", T.IntegerType()),
        T.StructField("example_ids", T.ArrayType(T.StringType())),
    ])

