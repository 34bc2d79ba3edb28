"""DuckDB SQL stating what the jobs over time and place return."""

from tagtrends.functions.hashtags_sql import IN_BOX, tag_rows_ctes
from tagtrends.operators.cases_sql import DAILY_STATE_CASES
from tagtrends.operators.counts_sql import regional_ctes

TOPIC_BURSTS = f"""WITH {regional_ctes('post_id, ts, lat, lon, text')},
g AS (SELECT abbr, hashtag, ts, coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER w > 1800000000, true) AS new
      FROM rtags WINDOW w AS (PARTITION BY abbr, hashtag ORDER BY ts)),
b AS (SELECT *, sum(new::INT) OVER (PARTITION BY abbr, hashtag ORDER BY ts RANGE UNBOUNDED PRECEDING) AS burst FROM g)
SELECT abbr, hashtag, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::BIGINT AS cnt FROM b GROUP BY abbr, hashtag, burst"""

CASES_KNOWN_AT_POST_TIME = f"""WITH p AS (
  SELECT r.abbr, date_trunc('hour', ts) AS hour_start, count(DISTINCT post_id) AS posts
  FROM posts t JOIN regions r ON t.lat BETWEEN r.south AND r.north AND t.lon BETWEEN r.west AND r.east
  WHERE lang = 'en' GROUP BY ALL),
c AS ({DAILY_STATE_CASES})
SELECT p.abbr, hour_start, posts, c.date AS report_date, confirmed_cases, deaths
FROM p ASOF LEFT JOIN c ON p.abbr = c.state AND hour_start::DATE >= c.date"""

SMOOTHED_CASE_CURVES = f"""WITH c AS ({DAILY_STATE_CASES}),
n AS (SELECT a.state, a.date, a.confirmed_cases - b.confirmed_cases AS new_cases
      FROM c a LEFT JOIN c b ON a.state = b.state AND b.date = a.date - 1)
SELECT a.state, a.date, any_value(a.new_cases) AS new_cases, avg(b.new_cases) AS smoothed, count(b.new_cases)::INT AS days
FROM n a JOIN n b ON a.state = b.state AND b.date BETWEEN a.date - 6 AND a.date GROUP BY a.state, a.date"""

REPORT_TIME_LAPSE = f"""WITH d AS (SELECT DISTINCT * FROM tag_window_counts),
days AS (SELECT unnest(generate_series(min(window_start)::DATE, max(window_start)::DATE, INTERVAL 1 DAY))::DATE AS day FROM d),
s AS (SELECT day, abbr, hashtag, sum(cnt)::BIGINT AS cnt FROM days JOIN d ON window_start::DATE <= day GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day, abbr ORDER BY cnt DESC, hashtag) AS rank FROM s),
t AS (SELECT day, abbr, list({{'hashtag': hashtag, 'cnt': cnt}} ORDER BY rank) AS topics FROM r WHERE rank BETWEEN 2 AND 11 GROUP BY ALL),
c AS ({DAILY_STATE_CASES}),
l AS (SELECT day, max(date) AS date FROM days JOIN c ON date <= day GROUP BY day)
SELECT g.abbr, days.day, topics, confirmed_cases, deaths,
  (SELECT count(*) FROM (VALUES (100), (500), (2000), (5000), (15000), (50000), (100000)) v(x) WHERE confirmed_cases > x)::INT AS severity
FROM regions g CROSS JOIN days LEFT JOIN t ON t.abbr = g.abbr AND t.day = days.day LEFT JOIN l ON l.day = days.day
LEFT JOIN c ON c.state = g.abbr AND c.date = l.date"""

TAG_TOTALS_EVERY_LEVEL = f"""WITH {tag_rows_ctes('post_id, ts, lang, lat, lon, text')},
r AS (SELECT hashtag, r.abbr, ts::DATE AS day, lang FROM tags p JOIN regions r ON {IN_BOX}
      UNION ALL SELECT hashtag, NULL, ts::DATE, lang FROM tags p WHERE EXISTS (SELECT 1 FROM regions r WHERE {IN_BOX}))
SELECT hashtag, abbr, day, lang, grouping(lang) = 1 AS all_langs, count(*)::BIGINT AS cnt FROM r
GROUP BY GROUPING SETS ((hashtag, abbr, day, lang), (hashtag, abbr, day), (hashtag, abbr, lang), (hashtag, abbr))"""

POSTS_TO_HOME_REGIONS = f"""WITH p AS (SELECT DISTINCT post_id, user_id, lat, lon FROM posts),
b AS (SELECT p.post_id, p.user_id, r.abbr FROM p JOIN regions r ON {IN_BOX}),
a AS (SELECT user_id, count(DISTINCT post_id) AS located_posts FROM b GROUP BY user_id),
h AS (SELECT user_id, abbr, count(*) AS home_posts, located_posts FROM b JOIN a USING (user_id) GROUP BY ALL HAVING 2 * count(*) > located_posts),
o AS (SELECT DISTINCT ON (user_id) * FROM h ORDER BY user_id, home_posts DESC, abbr)
SELECT post_id, user_id, abbr, home_posts, located_posts FROM p JOIN o USING (user_id) WHERE lat IS NULL OR lon IS NULL"""
