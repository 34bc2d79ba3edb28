"""Region map files: GeoJSON FeatureCollections, possibly wrapped in a script."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends import schemas

# From the first '{' to the last '}' inclusive: drops a script wrapper such as
# ``var regionData = {...};`` and keeps plain JSON unchanged.
_JSON_BODY = r"(?s)\{.*\}"


def read_map_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole map files from a folder as (file_name, content) rows."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.regexp_extract(F.input_file_name(), r"[^/]*$", 0).alias("file_name"),
                      F.col("value").alias("content"))


def map_features(files: DataFrame) -> DataFrame:
    """One row per feature of each map file.

    Columns: file_name, feature_no, id, name, density, geom_type, geometry
    (JSON text), and ``feature`` (the parsed feature, geometry as a variant)
    for writers that need the whole object.
    """
    parsed = files.select(
        "file_name",
        F.from_json(F.regexp_extract("content", _JSON_BODY, 0),
                    schemas.MAP_COLLECTION_JSON).alias("_fc"))
    exploded = parsed.select("file_name", F.posexplode("_fc.features").alias("feature_no", "f"))
    return exploded.select(
        "file_name",
        F.col("feature_no").cast("int").alias("feature_no"),
        F.col("f.id").alias("id"),
        F.col("f.properties.name").alias("name"),
        F.col("f.properties.density").alias("density"),
        F.variant_get("f.geometry", "$.type", "string").alias("geom_type"),
        F.to_json("f.geometry").alias("geometry"),
        F.col("f").alias("feature"))


def map_region_mismatch(features: DataFrame, regions: DataFrame) -> DataFrame:
    """Features without a region, regions without a feature, and differing names.

    Matched on feature id = region_id, never on name.  Columns: region_id,
    kind, region_name, map_name.
    """
    f = features.select(F.col("id").alias("region_id"), F.col("name").alias("map_name"),
                        F.lit(True).alias("_f"))
    r = regions.select("region_id", F.col("name").alias("region_name"), F.lit(True).alias("_r"))
    both = f.join(r, "region_id", "full_outer")
    kind = (F.when(F.col("_r").isNull(), F.lit("feature_only"))
            .when(F.col("_f").isNull(), F.lit("region_only"))
            .when(F.col("map_name") != F.col("region_name"), F.lit("name_differs")))
    return both.select("region_id", kind.alias("kind"), "region_name", "map_name").where(
        F.col("kind").isNotNull())
