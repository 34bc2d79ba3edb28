"""Declared schemas of every input table.

Schemas are declared once so that reads never infer types; in particular
``region_id`` stays text and keeps its leading zero.
"""

from pyspark.sql import types as T

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("text", T.StringType()),
])

FEED_MESSAGES = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

RELAY_LINES = T.StructType([
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

REGIONS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("abbr", T.StringType()),
    T.StructField("south", T.DoubleType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("north", T.DoubleType()),
    T.StructField("east", T.DoubleType()),
    T.StructField("region_id", T.StringType()),
])

MAP_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
])

CASE_REPORTS = T.StructType([
    T.StructField("county_id", T.LongType()),
    T.StructField("county_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("confirmed_cases", T.LongType()),
    T.StructField("deaths", T.LongType()),
])

TAG_WINDOW_COUNTS = T.StructType([
    T.StructField("abbr", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

DETAIL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("region_name", T.StringType()),
])

# One feed message as the feed sends it.  Only the fields the jobs use are
# declared; anything else in the payload is ignored.
FEED_MESSAGE_JSON = T.StructType([
    T.StructField("id_str", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id_str", T.StringType()),
        T.StructField("handle", T.StringType()),
    ])),
    T.StructField("coordinates", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
])

# A map feature.  Polygon and MultiPolygon coordinates nest to different
# depths, so the geometry is kept as a variant and passed through unchanged.
MAP_FEATURE_JSON = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("properties", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("density", T.DoubleType()),
    ])),
    T.StructField("geometry", T.VariantType()),
])

MAP_COLLECTION_JSON = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(MAP_FEATURE_JSON)),
])

TOPIC = T.StructType([
    T.StructField("hashtag", T.StringType()),
    T.StructField("cnt", T.LongType()),
])

TABLES = {
    "posts": POSTS,
    "feed_messages": FEED_MESSAGES,
    "relay_lines": RELAY_LINES,
    "regions": REGIONS,
    "map_files": MAP_FILES,
    "case_reports": CASE_REPORTS,
    "tag_window_counts": TAG_WINDOW_COUNTS,
    "detail_requests": DETAIL_REQUESTS,
}
