"""DuckDB SQL stating what the regional count jobs return."""

from tagtrends.functions.hashtags_sql import IN_BOX, tag_rows_ctes

_EN = "lang IN ('en') AND lat IS NOT NULL AND lon IS NOT NULL"


def regional_ctes(columns: str) -> str:
    return f"""{tag_rows_ctes(columns, _EN)},
rtags AS (SELECT t.*, r.abbr FROM tags t JOIN regions r
          ON t.lat BETWEEN r.south AND r.north AND t.lon BETWEEN r.west AND r.east)"""


REGION_HASHTAG_COUNTS = f"""WITH {regional_ctes('post_id, lat, lon, text')}
SELECT abbr, hashtag, count(*)::BIGINT AS cnt FROM rtags GROUP BY abbr, hashtag"""

TAG_DISTINCT_POSTERS = f"""WITH {regional_ctes('post_id, user_id, lat, lon, text')}
SELECT abbr, hashtag, count(DISTINCT user_id)::BIGINT AS posters, count(*)::BIGINT AS cnt
FROM rtags GROUP BY abbr, hashtag"""

TAG_FIRST_SEEN_PER_REGION = f"""WITH {regional_ctes('post_id, ts, lat, lon, text')}
SELECT abbr, hashtag, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::BIGINT AS cnt
FROM rtags GROUP BY abbr, hashtag"""

HOURLY_TOP_TAGS_PER_REGION = f"""WITH {regional_ctes('post_id, ts, lat, lon, text')},
c AS (SELECT abbr, date_trunc('hour', ts) AS hour_start, hashtag, count(*)::BIGINT AS cnt
      FROM rtags GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY abbr, hour_start
                ORDER BY cnt DESC, hashtag ASC) AS INTEGER) AS rank FROM c)
SELECT abbr, hour_start, rank, hashtag, cnt FROM r WHERE rank <= 10"""

TAGS_ALONGSIDE_COVID = f"""WITH {regional_ctes('post_id, lat, lon, text')},
q AS (SELECT DISTINCT post_id FROM tags WHERE hashtag = '#covid19')
SELECT abbr, hashtag, count(DISTINCT post_id)::BIGINT AS posts FROM rtags
WHERE post_id IN (SELECT post_id FROM q) AND hashtag <> '#covid19'
GROUP BY abbr, hashtag"""

TAG_COOCCURRENCE_PAIRS = f"""WITH {tag_rows_ctes()},
d AS (SELECT DISTINCT post_id, hashtag FROM tags)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*)::BIGINT AS posts
FROM d a JOIN d b ON a.post_id = b.post_id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag"""

REGION_POST_VOLUME = f"""WITH {tag_rows_ctes('post_id, lat, lon, text', _EN)},
p AS (SELECT DISTINCT post_id, user_id, ts, lat, lon FROM posts WHERE {_EN}),
tagged AS (SELECT DISTINCT post_id FROM tags),
rp AS (SELECT p.*, r.abbr FROM p JOIN regions r ON {IN_BOX})
SELECT abbr, CAST(ts AS DATE) AS day, count(DISTINCT post_id)::BIGINT AS posts,
  count(DISTINCT CASE WHEN post_id IN (SELECT post_id FROM tagged) THEN post_id END)::BIGINT
    AS tagged_posts,
  count(DISTINCT user_id)::BIGINT AS posters
FROM rp GROUP BY abbr, CAST(ts AS DATE)"""

RISING_TAGS_PER_REGION = f"""WITH {regional_ctes('post_id, ts, lat, lon, text')},
d AS (SELECT abbr, CAST(ts AS DATE) AS day, hashtag, count(*)::BIGINT AS cnt FROM rtags GROUP BY ALL)
SELECT a.abbr, a.day, a.hashtag, a.cnt, coalesce(b.cnt, 0)::BIGINT AS prev_cnt,
  (a.cnt - coalesce(b.cnt, 0))::BIGINT AS change
FROM d a LEFT JOIN d b ON a.abbr = b.abbr AND a.hashtag = b.hashtag AND b.day = a.day - 1"""
