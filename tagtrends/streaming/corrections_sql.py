"""DuckDB SQL stating the final results of retractions and of the archive check."""

from tagtrends.sources.feed_sql import DECODE_FEED_MESSAGES
from tagtrends.streaming.streaming_sql import STREAM_REGION_TAG_WINDOWS

_DELETED = """SELECT TRY_CAST(payload->>'$.delete.status.id_str' AS BIGINT) FROM feed_messages
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND TRY_CAST(payload->>'$.delete.status.id_str' AS BIGINT) IS NOT NULL"""

RETRACT_DELETED_POSTS = STREAM_REGION_TAG_WINDOWS.replace(
    "FROM feed_posts)", f"FROM feed_posts WHERE post_id NOT IN ({_DELETED}))")

FEED_ARCHIVE_GAPS = f"""WITH f AS (SELECT DISTINCT post_id, received_at FROM ({DECODE_FEED_MESSAGES}) WHERE post_id IS NOT NULL),
a AS (SELECT DISTINCT post_id, ts FROM posts)
SELECT coalesce(a.post_id, f.post_id) AS post_id, any_value(ts) AS archived_ts, min(received_at) AS received_at
FROM a FULL JOIN f ON a.post_id = f.post_id GROUP BY ALL
HAVING NOT coalesce(bool_or(abs(epoch_us(ts) - epoch_us(received_at)) <= 21600000000), false)"""
