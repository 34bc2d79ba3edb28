"""DuckDB SQL stating what the case-report jobs return."""

_D = "d AS (SELECT DISTINCT * FROM case_reports)"
_LATEST = f"""{_D},
latest AS (SELECT state, date, sum(confirmed_cases)::BIGINT AS confirmed_cases,
                  sum(deaths)::BIGINT AS deaths
           FROM d WHERE date = (SELECT max(date) FROM case_reports) GROUP BY state, date)"""

DAILY_STATE_CASES = f"""WITH {_D}
SELECT state, date, sum(confirmed_cases)::BIGINT AS confirmed_cases, sum(deaths)::BIGINT AS deaths
FROM d GROUP BY state, date"""

LATEST_CASE_TOTALS = f"""WITH {_LATEST}
SELECT state, date, confirmed_cases, deaths FROM latest"""

CASE_REPORT_CONFLICTS = f"""WITH {_D}
SELECT state, county_id, date, count(*)::BIGINT AS versions, min(confirmed_cases) AS min_cases,
  max(confirmed_cases) AS max_cases
FROM d GROUP BY state, county_id, date HAVING count(*) >= 2"""

REGION_CASE_JOIN = f"""WITH {_LATEST}
SELECT r.abbr, r.region_id, l.confirmed_cases, l.deaths
FROM regions r LEFT JOIN latest l ON l.state = r.abbr"""

SEVERITY_CLASSES = f"""WITH {_LATEST},
c AS (SELECT r.abbr, l.confirmed_cases AS cases FROM regions r LEFT JOIN latest l ON l.state = r.abbr),
lv AS (SELECT abbr, cases, CAST(CASE WHEN cases > 100000 THEN 7 WHEN cases > 50000 THEN 6
  WHEN cases > 15000 THEN 5 WHEN cases > 5000 THEN 4 WHEN cases > 2000 THEN 3
  WHEN cases > 500 THEN 2 WHEN cases > 100 THEN 1 ELSE 0 END AS INTEGER) AS level FROM c)
SELECT abbr, cases, level,
  ['#FFEDA0', '#FED976', '#FEB24C', '#FD8D3C', '#FC4E2A', '#E31A1C', '#BD0026', '#800026'][level + 1]
    AS colour,
  ['0–100', '100–500', '500–2000', '2000–5000', '5000–15000', '15000–50000', '50000–100000',
   '100000+'][level + 1] AS label
FROM lv"""

STALE_CASE_STATES = """WITH last AS (SELECT state, max(date) AS last_date FROM case_reports GROUP BY state),
codes AS (SELECT abbr AS state FROM regions UNION SELECT state FROM case_reports),
m AS (SELECT max(date) AS latest FROM case_reports)
SELECT c.state, l.last_date, CAST(m.latest - l.last_date AS INTEGER) AS days_behind,
  c.state IN (SELECT abbr FROM regions) AS is_region
FROM codes c LEFT JOIN last l ON l.state = c.state CROSS JOIN m
WHERE l.last_date IS NULL OR m.latest - l.last_date > 0"""

DAILY_NEW_CASES = f"""WITH {_D},
s AS (SELECT state, date, sum(confirmed_cases)::BIGINT AS confirmed_cases, sum(deaths)::BIGINT AS deaths
      FROM d GROUP BY state, date)
SELECT a.state, a.date, a.confirmed_cases, a.deaths,
  (a.confirmed_cases - b.confirmed_cases)::BIGINT AS new_cases, (a.deaths - b.deaths)::BIGINT AS new_deaths
FROM s a LEFT JOIN s b ON a.state = b.state AND b.date = a.date - 1"""
