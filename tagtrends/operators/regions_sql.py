"""DuckDB SQL stating what the region-assignment jobs return."""

from tagtrends.functions.hashtags_sql import IN_BOX, keyword_sql, post_tokens_ctes

_KW = f"""{post_tokens_ctes()},
kw AS (SELECT DISTINCT post_id FROM tokens WHERE {keyword_sql('token')})"""

POSTS_TO_REGIONS_BOX = f"""SELECT DISTINCT p.post_id, r.abbr
FROM posts p JOIN regions r ON {IN_BOX}"""

POSTS_TO_REGIONS_BOX_AND_KEYWORD = f"""WITH {_KW}
SELECT DISTINCT p.post_id, r.abbr FROM posts p JOIN regions r ON {IN_BOX}
WHERE p.post_id IN (SELECT post_id FROM kw)"""

POSTS_OUTSIDE_REGIONS = f"""SELECT DISTINCT post_id, lat, lon FROM posts p
WHERE lat IS NOT NULL AND lon IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM regions r WHERE {IN_BOX})"""

OVERLAPPING_REGION_BOXES = """SELECT a.abbr AS abbr_a, b.abbr AS abbr_b,
  (least(a.north, b.north) - greatest(a.south, b.south))
  * (least(a.east, b.east) - greatest(a.west, b.west)) AS overlap_deg2
FROM regions a JOIN regions b ON a.abbr < b.abbr
WHERE greatest(a.south, b.south) < least(a.north, b.north)
  AND greatest(a.west, b.west) < least(a.east, b.east)"""

REGION_LIST_PARSE = """SELECT region_id, abbr, name, [west, south, east, north] AS bbox,
  coalesce(south < north AND west < east, false) AS box_ok FROM regions"""
