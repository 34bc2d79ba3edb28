"""DuckDB SQL stating the final results of the streaming jobs.

A stream that has consumed a whole table must end with these rows.
"""

from tagtrends.functions.hashtags_sql import clean_sql, tag_rows_ctes
from tagtrends.operators.examples_sql import examples_sql
from tagtrends.operators.posts_sql import HASHTAG_COUNTS_GLOBAL
from tagtrends.plans.report_sql import report_sql
from tagtrends.sources.feed_sql import DECODE_FEED_MESSAGES

_BUCKET = "(epoch_us(ts) // 10000000) * 10000000"

STREAM_TUMBLING_TAG_COUNTS = f"""WITH {tag_rows_ctes('post_id, ts, text')}
SELECT make_timestamptz({_BUCKET}) AS window_start,
       make_timestamptz({_BUCKET} + 10000000) AS window_end, hashtag, count(*)::BIGINT AS cnt
FROM tags GROUP BY ALL"""

STREAM_SLIDING_TAG_COUNTS = f"""WITH {tag_rows_ctes('post_id, ts, text')},
w AS (SELECT {_BUCKET} - k * 10000000 AS s, hashtag FROM tags, range(0, 3) r(k))
SELECT make_timestamptz(s) AS window_start, make_timestamptz(s + 30000000) AS window_end,
       hashtag, count(*)::BIGINT AS cnt FROM w GROUP BY ALL"""

STREAM_RUNNING_TAG_TOTALS = HASHTAG_COUNTS_GLOBAL

STREAM_DEDUP_POSTS = "SELECT DISTINCT post_id, ts, user_id, lang, lat, lon, text FROM posts"

_REGIONAL = f"""{tag_rows_ctes('post_id, ts, lat, lon, text', "lang IN ('en') AND lat IS NOT NULL AND lon IS NOT NULL")},
counts AS (
  SELECT r.abbr, make_timestamptz({_BUCKET}) AS window_start,
         make_timestamptz({_BUCKET} + 10000000) AS window_end, t.hashtag, count(*)::BIGINT AS cnt
  FROM tags t JOIN regions r ON t.lat BETWEEN r.south AND r.north AND t.lon BETWEEN r.west AND r.east
  GROUP BY ALL)"""

STREAM_LATEST_REGION_SNAPSHOT = f"""WITH {_REGIONAL},
latest AS (SELECT abbr, max(window_start) AS ws FROM counts GROUP BY abbr)
SELECT c.abbr, c.window_start, c.window_end, c.hashtag, c.cnt
FROM counts c JOIN latest l ON c.abbr = l.abbr AND c.window_start = l.ws"""

STREAM_LINE_TAG_WINDOWS = f"""WITH toks AS (
  SELECT arrived_at AS ts, unnest(string_split(line, ' ')) AS token FROM relay_lines),
tags AS (SELECT ts, {clean_sql('token', 'standard')} AS hashtag FROM toks
         WHERE {clean_sql('token', 'standard')} IS NOT NULL)
SELECT 'HQ' AS region, make_timestamptz({_BUCKET}) AS window_start,
       make_timestamptz({_BUCKET} + 10000000) AS window_end, hashtag, count(*)::BIGINT AS cnt
FROM tags GROUP BY ALL"""

_FEED_POSTS = """feed_ok AS (
  SELECT payload FROM feed_messages
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.text') = 'VARCHAR'),
feed_posts AS (
  SELECT DISTINCT ON (post_id) TRY_CAST(payload->>'$.id_str' AS BIGINT) AS post_id,
    try_strptime(payload->>'$.created_at', '%a %b %d %H:%M:%S %z %Y') AS ts,
    payload->>'$.lang' AS lang,
    TRY_CAST(payload->'$.coordinates.coordinates'->>1 AS DOUBLE) AS lat,
    TRY_CAST(payload->'$.coordinates.coordinates'->>0 AS DOUBLE) AS lon,
    payload->>'$.text' AS text
  FROM feed_ok WHERE TRY_CAST(payload->>'$.id_str' AS BIGINT) IS NOT NULL
  ORDER BY post_id)"""

STREAM_REGION_TAG_WINDOWS = f"""WITH {_FEED_POSTS},
posts AS (SELECT post_id, ts, CAST(NULL AS BIGINT) AS user_id, lang, lat, lon, text FROM feed_posts),
{_REGIONAL}
SELECT abbr, window_start, window_end, hashtag, cnt FROM counts WHERE window_start IS NOT NULL"""

_FEED_RANKED = f"""SELECT abbr, hashtag, sum(cnt)::BIGINT AS cnt,
  row_number() OVER (PARTITION BY abbr ORDER BY sum(cnt) DESC, hashtag) AS rank
FROM ({STREAM_REGION_TAG_WINDOWS}) GROUP BY abbr, hashtag"""

_FEED_TOPICS = f"""SELECT abbr, list({{'hashtag': hashtag, 'cnt': cnt}} ORDER BY rank) AS topics
FROM ({_FEED_RANKED}) WHERE rank BETWEEN 2 AND 11 GROUP BY abbr"""

_FEED_LEADS = f"SELECT abbr, hashtag AS lead_hashtag FROM ({_FEED_RANKED}) WHERE rank = 2"

STREAM_FEED_TO_REPORT = report_sql(_FEED_TOPICS, f"""WITH posts AS (
  SELECT post_id, created_at AS ts, text FROM ({DECODE_FEED_MESSAGES}) WHERE post_id IS NOT NULL)
SELECT * FROM ({examples_sql(10, None, _FEED_LEADS)})""")

# A tag is still disarmed if an earlier hour was high and every hour since has stayed above usual.
STREAM_TOPIC_ALERTS = f"""WITH {tag_rows_ctes('post_id, ts, lat, lon, text', "lang IN ('en') AND lat IS NOT NULL AND lon IS NOT NULL")},
c AS (SELECT r.abbr, t.hashtag, epoch_us(t.ts) // 3600000000 AS h, count(*)::BIGINT AS cnt
      FROM tags t JOIN regions r ON t.lat BETWEEN r.south AND r.north AND t.lon BETWEEN r.west AND r.east GROUP BY ALL),
u AS (SELECT *, coalesce(sum(cnt) OVER (PARTITION BY abbr, hashtag ORDER BY h RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) / 24 AS usual
      FROM c),
e AS (SELECT *, cnt > usual AS above, cnt >= 5 AND cnt > 3 * usual
        AND h >= (SELECT epoch_us(min(ts)) // 3600000000 FROM posts) + 24 AS high FROM u),
disarmed AS (SELECT a.abbr, a.hashtag, a.h FROM e a JOIN e b ON a.abbr = b.abbr AND a.hashtag = b.hashtag AND b.h < a.h
             LEFT JOIN e m ON m.abbr = a.abbr AND m.hashtag = a.hashtag AND m.h > b.h AND m.h < a.h AND m.above
             WHERE a.high AND b.high GROUP BY a.abbr, a.hashtag, a.h, b.h HAVING count(m.h) = a.h - b.h - 1)
SELECT abbr, hashtag, make_timestamptz(h * 3600000000) AS hour_start, cnt, usual::DOUBLE AS usual
FROM e ANTI JOIN disarmed USING (abbr, hashtag, h) WHERE high"""
