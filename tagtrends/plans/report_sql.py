"""DuckDB SQL stating what the map and report jobs return."""

from tagtrends.operators.cases_sql import LATEST_CASE_TOTALS
from tagtrends.operators.examples_sql import EXAMPLE_POSTS_PER_REGION, examples_sql
from tagtrends.operators.stored_sql import REGION_TOPICS_ORDERED
from tagtrends.plans.regional_sql import REGIONAL_SUBTOPICS

MAP_FEATURE_ROWS = """features AS (
  SELECT file_name, f->>'$.id' AS id, f->'$.properties'->>'$.name' AS name
  FROM (SELECT file_name,
          unnest(from_json(json(regexp_extract(content, '(?s)\\{.*\\}')) -> '$.features',
                           '["JSON"]')) AS f
        FROM map_files))"""

MAP_REGION_MISMATCH = f"""WITH {MAP_FEATURE_ROWS},
j AS (SELECT coalesce(f.id, r.region_id) AS region_id, r.name AS region_name, f.name AS map_name,
        f.id IS NOT NULL AS has_f, r.region_id IS NOT NULL AS has_r
      FROM features f FULL OUTER JOIN regions r ON f.id = r.region_id)
SELECT region_id,
  CASE WHEN NOT has_r THEN 'feature_only' WHEN NOT has_f THEN 'region_only' ELSE 'name_differs' END
    AS kind, region_name, map_name
FROM j WHERE NOT has_r OR NOT has_f OR map_name IS DISTINCT FROM region_name"""

REGION_DETAIL_LOOKUP = f"""WITH {MAP_FEATURE_ROWS},
latest AS ({LATEST_CASE_TOTALS}),
answers AS (SELECT f.name AS region_name, l.confirmed_cases, l.deaths
            FROM features f LEFT JOIN regions r ON r.region_id = f.id
            LEFT JOIN latest l ON l.state = r.abbr)
SELECT q.request_id, q.region_name,
  coalesce(CAST(a.confirmed_cases AS VARCHAR), 'No Data') AS confirmed_cases,
  coalesce(CAST(a.deaths AS VARCHAR), 'No Data') AS deaths
FROM detail_requests q LEFT JOIN answers a ON a.region_name = q.region_name"""


def report_sql(topics_sql: str, examples_sql: str) -> str:
    return f"""WITH {MAP_FEATURE_ROWS},
topics AS ({topics_sql}),
latest AS ({LATEST_CASE_TOTALS}),
examples AS ({examples_sql})
SELECT f.id AS region_id, f.name, r.abbr, t.topics, l.confirmed_cases, l.deaths,
  CAST(CASE WHEN l.confirmed_cases > 100000 THEN 7 WHEN l.confirmed_cases > 50000 THEN 6
    WHEN l.confirmed_cases > 15000 THEN 5 WHEN l.confirmed_cases > 5000 THEN 4
    WHEN l.confirmed_cases > 2000 THEN 3 WHEN l.confirmed_cases > 500 THEN 2
    WHEN l.confirmed_cases > 100 THEN 1 ELSE 0 END AS INTEGER) AS severity,
  e.example_ids
FROM features f LEFT JOIN regions r ON r.region_id = f.id
LEFT JOIN topics t ON t.abbr = r.abbr
LEFT JOIN latest l ON l.state = r.abbr
LEFT JOIN examples e ON e.abbr = r.abbr"""


REGIONAL_REPORT = report_sql(REGION_TOPICS_ORDERED, EXAMPLE_POSTS_PER_REGION)

_POST_TOPICS = f"""SELECT abbr, list({{'hashtag': hashtag, 'cnt': cnt}} ORDER BY rank) AS topics
FROM ({REGIONAL_SUBTOPICS}) GROUP BY abbr"""

_POST_LEADS = f"""SELECT abbr, hashtag AS lead_hashtag FROM ({REGIONAL_SUBTOPICS}) WHERE rank = 2"""

REGIONAL_REPORT_FROM_POSTS = report_sql(_POST_TOPICS, examples_sql(10, None, _POST_LEADS))
