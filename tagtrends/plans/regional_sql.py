"""DuckDB SQL stating what the regional sub-topic jobs return."""

from tagtrends.functions.hashtags_sql import keyword_sql, tag_rows_ctes
from tagtrends.operators.counts_sql import REGION_HASHTAG_COUNTS

REGIONAL_SUBTOPICS = f"""WITH counts AS ({REGION_HASHTAG_COUNTS}),
ranked AS (SELECT abbr, hashtag, cnt,
  CAST(row_number() OVER (PARTITION BY abbr ORDER BY cnt DESC, hashtag ASC) AS INTEGER) AS rank
  FROM counts)
SELECT abbr, rank, hashtag, cnt FROM ranked WHERE rank BETWEEN 2 AND 11"""

REGIONAL_SUBTOPICS_KEYWORD_OR_BOX = f"""WITH {tag_rows_ctes('post_id, lang, lat, lon, text', "lang IN ('en')")},
kw AS (SELECT DISTINCT post_id FROM tokens WHERE {keyword_sql('token')}),
assigned AS (
  SELECT DISTINCT p.post_id, r.abbr FROM posts_once p JOIN regions r
    ON p.lat BETWEEN r.south AND r.north AND p.lon BETWEEN r.west AND r.east
  UNION
  SELECT kw.post_id, r.abbr FROM kw CROSS JOIN regions r),
counts AS (SELECT a.abbr, t.hashtag, count(*)::BIGINT AS cnt
           FROM tags t JOIN assigned a ON t.post_id = a.post_id GROUP BY a.abbr, t.hashtag),
ranked AS (SELECT abbr, hashtag, cnt,
  CAST(row_number() OVER (PARTITION BY abbr ORDER BY cnt DESC, hashtag ASC) AS INTEGER) AS rank
  FROM counts)
SELECT abbr, rank, hashtag, cnt FROM ranked WHERE rank BETWEEN 2 AND 11"""

