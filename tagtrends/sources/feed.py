"""Raw feed messages: decoding into typed posts and quarantine of the rest.

Each payload is parsed once with ``try_parse_json``, which yields null for
anything that is not complete JSON (blank, truncated or free text) instead of
failing the job.  Usable messages are JSON objects whose ``text`` is a string;
their fields are then read with the types of the declared message schema,
each field on its own so that one malformed field does not hide the others.  Decode and
quarantine are two filters over the same parsed column, so every input row
lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrends import schemas

# Feed time stamps look like ``Fri Apr 10 00:07:14 +0000 2020``.  Spark's
# parser does not accept a weekday, so the first word is dropped first.
_CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def _leaf_types(schema, prefix=""):
    out = {}
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if hasattr(f.dataType, "fields"):
            out.update(_leaf_types(f.dataType, path + "."))
        else:
            out[path] = f.dataType.simpleString()
    return out


# Declared type of every message field, by JSON path.
_MESSAGE_TYPES = _leaf_types(schemas.FEED_MESSAGE_JSON)


def parse_created_at(text: Column) -> Column:
    """Feed time text as a UTC timestamp, null when it does not parse."""
    return F.try_to_timestamp(F.regexp_replace(text, r"^\S+ ", ""),
                              F.lit(_CREATED_AT_PATTERN))


def _classified(messages: DataFrame) -> DataFrame:
    # ``inline`` keeps filters on what is parsed from moving below it, which would parse again.
    parsed = messages.select("*", F.inline(F.array(F.struct(
        F.try_parse_json("payload").alias("_v"),
        F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]"))).isNotNull().alias("_in_array"),
        F.try_parse_json(F.concat(F.lit('{"m":'), "payload", F.lit("}"))).isNotNull().alias("_in_object")))))
    v = F.col("_v")
    # The parser stops at the end of the first value.  Text behind it shows when the
    # payload stands inside an array and inside an object: one of the two then breaks.
    is_object = v.isNotNull() & F.col("payload").rlike(r"^\s*\{") & F.col("_in_array") & F.col("_in_object")
    text_type = F.schema_of_variant(F.variant_get(v, "$.text", "variant"))
    reason = (F.when(~F.coalesce(is_object, F.lit(False)), F.lit("not_json"))
              .when(F.coalesce(text_type, F.lit("VOID")) != F.lit("STRING"), F.lit("no_text")))
    return parsed.select(*messages.columns, "_v", reason.alias("_reason"))


def _field(path: str) -> Column:
    """One message field read with its declared type; a field that does not
    fit its type becomes null on its own, leaving the other fields intact."""
    return F.try_variant_get("_v", f"$.{path}", _MESSAGE_TYPES[path])


def decode_feed_messages(messages: DataFrame) -> DataFrame:
    """Typed posts from the messages that carry text; repeats stay repeated.

    Columns: received_at, post_id, user_id, created_at, lang, lat, lon, text.
    """
    ok = _classified(messages).where(F.col("_reason").isNull())
    coords = _field("coordinates.coordinates")
    return ok.select(
        "received_at",
        _field("id_str").try_cast("bigint").alias("post_id"),
        _field("user.id_str").try_cast("bigint").alias("user_id"),
        parse_created_at(_field("created_at")).alias("created_at"),
        _field("lang").alias("lang"),
        F.try_element_at(coords, F.lit(2)).alias("lat"),
        F.try_element_at(coords, F.lit(1)).alias("lon"),
        _field("text").alias("text"))


def feed_message_quarantine(messages: DataFrame) -> DataFrame:
    """The messages decode drops, with the reason: received_at, payload, reason."""
    bad = _classified(messages).where(F.col("_reason").isNotNull())
    return bad.select("received_at", "payload", F.col("_reason").alias("reason"))


def feed_posts(messages: DataFrame) -> DataFrame:
    """Messages with text in the posts layout: post_id, ts, lang, lat, lon, text.

    The id stays text as the feed sends it, and is null for messages without one.
    """
    coords = _field("coordinates.coordinates")
    return _classified(messages).where(F.col("_reason").isNull()).select(
        _field("id_str").alias("post_id"), parse_created_at(_field("created_at")).alias("ts"),
        _field("lang").alias("lang"), F.try_element_at(coords, F.lit(2)).alias("lat"),
        F.try_element_at(coords, F.lit(1)).alias("lon"), _field("text").alias("text"))


def feed_posts_and_deletions(messages: DataFrame) -> DataFrame:
    """Messages with text in the posts layout, and delete notices: the same columns with ``deleted``.

    A notice names its post in ``post_id`` and has no other values.  A message may be both.
    """
    coords, gone = _field("coordinates.coordinates"), F.try_variant_get("_v", "$.delete.status.id_str", "string")
    post = F.struct(
        F.lit(False).alias("deleted"), _field("id_str").alias("post_id"), parse_created_at(_field("created_at")).alias("ts"),
        _field("lang").alias("lang"), F.try_element_at(coords, F.lit(2)).alias("lat"),
        F.try_element_at(coords, F.lit(1)).alias("lon"), _field("text").alias("text"))
    missing = {"ts": "timestamp", "lang": "string", "lat": "double", "lon": "double", "text": "string"}
    notice = F.struct(F.lit(True).alias("deleted"), gone.alias("post_id"), *(F.lit(None).cast(t).alias(c) for c, t in missing.items()))
    events = F.array(F.when(F.col("_reason").isNull(), post), F.when(gone.isNotNull(), notice))
    return (_classified(messages).where("_reason is null or _reason = 'no_text'")
            .select(F.explode(events).alias("event")).where("event is not null").select("event.*"))


def feed_coverage_hours(messages: DataFrame) -> DataFrame:
    """What the feed delivered in each hour, from its first message's to its last one's.

    Columns: hour_start, messages, posts, limit_notices (messages by which the feed says
    that it withheld posts), unreadable, and longest_silence, the longest stretch of the
    hour without a message, in seconds.  Gaps are measured within each second first, then between
    seconds, so a busy hour is never sorted whole.
    """
    limit = F.schema_of_variant(F.variant_get("_v", "$.limit", "variant"))
    parts = {"messages": F.lit(True), "posts": F.col("_reason").isNull(),
             "limit_notices": (F.col("_reason") == "no_text") & (F.coalesce(limit, F.lit("VOID")) != "VOID"),
             "unreadable": F.col("_reason") == "not_json"}
    sums = [F.sum(c).alias(c) for c in parts]
    at = F.unix_micros("received_at")
    stamps = _classified(messages).where("received_at is not null").groupBy(at.alias("at")).agg(
        *(F.count_if(test).alias(c) for c, test in parts.items()))
    second = Window.partitionBy("second").orderBy("at")
    seconds = (stamps.withColumn("second", F.expr("at div 1000000"))
               .withColumn("gap", F.col("at") - F.lag("at").over(second))
               .groupBy("second").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap"), *sums))
    hour = Window.partitionBy("hour").orderBy("second")
    hours = (seconds.withColumn("hour", F.expr("second div 3600"))
             .withColumn("gap", F.greatest("gap", F.col("first") - F.lag("last").over(hour)))
             .groupBy("hour").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("gap").alias("gap"), *sums))
    every = hours.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("hour"))
    start = F.col("hour") * 3_600_000_000
    silence = F.greatest("gap", F.col("first") - start, start + 3_600_000_000 - F.col("last")) / 1e6
    return every.join(hours, "hour", "left").select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in parts),
        F.coalesce(silence, F.lit(3600.0)).alias("longest_silence"))
