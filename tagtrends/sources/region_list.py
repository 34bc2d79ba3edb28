"""The region list: name, code, bounding box and map id per region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends import schemas


def read_region_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless seven-column region list with its declared schema.

    Columns in file order: name, abbr, south, west, north, east, region_id.
    ``region_id`` is declared as text so ``01`` keeps its leading zero.
    """
    return spark.read.schema(schemas.REGIONS).option("header", "false").csv(path)


def write_region_list_csv(regions: DataFrame, path: str) -> None:
    """Write regions as the headerless seven-column list."""
    regions.select(*schemas.REGIONS.fieldNames()).write.mode("overwrite").option(
        "header", "false").csv(path)


def feed_box(regions: DataFrame) -> Column:
    """A region's box in the feed's order: west, south, east, north."""
    return F.array(F.col("west"), F.col("south"), F.col("east"), F.col("north"))


def parse_box_text(text: Column) -> Column:
    """Parse ``"south,west,north,east"`` into the feed's [west, south, east, north].

    A part that is not a number becomes null.
    """
    parts = F.split(text, ",", -1)

    def part(i):
        return F.try_element_at(parts, F.lit(i)).try_cast("double")
    return F.array(part(2), part(1), part(4), part(3))


def region_list_parse(regions: DataFrame) -> DataFrame:
    """Each region's id, code, name, feed box and whether the box is proper."""
    return regions.select(
        "region_id", "abbr", "name",
        feed_box(regions).alias("bbox"),
        F.coalesce((F.col("south") < F.col("north")) & (F.col("west") < F.col("east")),
                   F.lit(False)).alias("box_ok"))


def region_codes(regions: DataFrame) -> DataFrame:
    """The id-to-code mapping: region_id, abbr."""
    return regions.select("region_id", "abbr")
