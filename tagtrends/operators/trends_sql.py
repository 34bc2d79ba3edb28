"""DuckDB SQL stating what the trend and backfill jobs return."""

from tagtrends.operators.cases_sql import SEVERITY_CLASSES
from tagtrends.operators.counts_sql import REGION_HASHTAG_COUNTS, regional_ctes
from tagtrends.operators.stored_sql import SUM_STORED_COUNTS

TAG_TREND_CHANGES = f"""WITH {regional_ctes('post_id, ts, lat, lon, text')},
d AS (SELECT abbr, CAST(ts AS DATE) AS day, hashtag, count(*)::BIGINT AS cnt FROM rtags GROUP BY ALL),
days AS (SELECT DISTINCT abbr, day FROM d),
u AS (SELECT DISTINCT a.abbr, a.day, d.hashtag
      FROM days a JOIN days b ON a.abbr = b.abbr AND b.day = a.day - 1
      JOIN d ON d.abbr = a.abbr AND d.day IN (a.day, a.day - 1)),
x AS (SELECT u.*, coalesce(p.cnt, 0) AS prev_cnt, coalesce(c.cnt, 0) AS cnt FROM u
      LEFT JOIN d c ON c.abbr = u.abbr AND c.day = u.day AND c.hashtag = u.hashtag
      LEFT JOIN d p ON p.abbr = u.abbr AND p.day = u.day - 1 AND p.hashtag = u.hashtag),
r AS (SELECT *, rank() OVER (PARTITION BY abbr, day ORDER BY prev_cnt DESC) AS prev_rank,
        rank() OVER (PARTITION BY abbr, day ORDER BY cnt DESC) AS rank FROM x)
SELECT *, prev_rank - rank AS move,
  rank() OVER (PARTITION BY abbr, day ORDER BY abs(prev_rank - rank) DESC) AS place FROM r"""

DISTINCTIVE_TAGS_PER_REGION = f"""WITH c AS ({REGION_HASHTAG_COUNTS}),
s AS (SELECT *, sum(cnt) OVER (PARTITION BY abbr) * sum(cnt) OVER (PARTITION BY hashtag) AS product,
        sum(cnt) OVER () AS total FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY abbr ORDER BY cnt * total - product DESC, hashtag) AS rank
      FROM s WHERE cnt * total > product)
SELECT abbr, rank, hashtag, cnt, product / total AS expected, (cnt * total - product) / total AS excess
FROM r WHERE rank <= 10"""

TOPICS_BY_SEVERITY_CLASS = f"""WITH l AS (SELECT DISTINCT abbr, level, label FROM ({SEVERITY_CLASSES})),
c AS (SELECT level, label, hashtag, sum(cnt)::BIGINT AS cnt, count(*) FILTER (cnt > 0) AS regions
      FROM ({SUM_STORED_COUNTS}) JOIN l USING (abbr) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY level ORDER BY cnt DESC, hashtag) AS rank FROM c)
SELECT level, label, rank, hashtag, cnt, regions FROM r WHERE rank BETWEEN 2 AND 11"""

BACKFILL_MISSING_WINDOWS = f"""WITH {regional_ctes('post_id, ts, lat, lon, text')},
d AS (SELECT DISTINCT * FROM tag_window_counts),
n AS (SELECT abbr, time_bucket(INTERVAL 10 SECOND, ts) AS window_start, hashtag, count(*)::BIGINT AS cnt
      FROM rtags WHERE ts IS NOT NULL GROUP BY ALL)
SELECT abbr, window_start, window_end, hashtag, cnt, false AS filled FROM d
UNION ALL
SELECT abbr, window_start, window_start + INTERVAL 10 SECOND, hashtag, cnt, true FROM n
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.abbr = n.abbr AND d.window_start = n.window_start)"""
