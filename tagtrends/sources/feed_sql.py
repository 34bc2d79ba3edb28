"""DuckDB SQL stating what feed decoding and quarantine return."""

_CLASSIFIED = """c AS (
  SELECT received_at, payload,
    CASE WHEN NOT coalesce(json_valid(payload), false) OR regexp_matches(payload, '^\\s*\\{') = false
              OR json_type(payload) <> 'OBJECT' THEN 'not_json'
         WHEN coalesce(json_type(payload, '$.text'), 'NULL') <> 'VARCHAR' THEN 'no_text' END AS reason
  FROM feed_messages)"""

DECODE_FEED_MESSAGES = f"""WITH {_CLASSIFIED}
SELECT received_at, TRY_CAST(payload->>'$.id_str' AS BIGINT) AS post_id,
  TRY_CAST(payload->'$.user'->>'$.id_str' AS BIGINT) AS user_id,
  try_strptime(payload->>'$.created_at', '%a %b %d %H:%M:%S %z %Y') AS created_at,
  payload->>'$.lang' AS lang,
  TRY_CAST(payload->'$.coordinates.coordinates'->>1 AS DOUBLE) AS lat,
  TRY_CAST(payload->'$.coordinates.coordinates'->>0 AS DOUBLE) AS lon,
  payload->>'$.text' AS text
FROM c WHERE reason IS NULL"""

FEED_MESSAGE_QUARANTINE = f"""WITH {_CLASSIFIED}
SELECT received_at, payload, reason FROM c WHERE reason IS NOT NULL"""

FEED_COVERAGE_HOURS = f"""WITH {_CLASSIFIED},
h AS (SELECT unnest(generate_series(date_trunc('hour', min(received_at)), date_trunc('hour', max(received_at)),
                                    INTERVAL 1 HOUR)) AS hour_start FROM feed_messages),
s AS (SELECT date_trunc('hour', received_at) AS hour_start, received_at AS heard FROM feed_messages
      UNION ALL SELECT hour_start, hour_start FROM h
      UNION ALL SELECT hour_start, hour_start + INTERVAL 1 HOUR FROM h),
g AS (SELECT hour_start, epoch_us(heard) - lag(epoch_us(heard)) OVER (PARTITION BY hour_start ORDER BY heard) AS gap FROM s),
silence AS (SELECT hour_start, max(gap) / 1e6 AS longest_silence FROM g GROUP BY hour_start)
SELECT hour_start, count(received_at) AS messages, count(*) FILTER (received_at IS NOT NULL AND reason IS NULL) AS posts,
  count(CASE WHEN reason = 'no_text' THEN nullif(json_type(payload, '$.limit'), 'NULL') END) AS limit_notices,
  count(*) FILTER (reason = 'not_json') AS unreadable, any_value(longest_silence) AS longest_silence
FROM silence LEFT JOIN c ON date_trunc('hour', received_at) = hour_start GROUP BY hour_start"""
