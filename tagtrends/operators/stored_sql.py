"""DuckDB SQL stating what the stored-count jobs return."""

_D = "d AS (SELECT DISTINCT * FROM tag_window_counts)"
_SUMS = f"""{_D},
s AS (SELECT abbr, hashtag, sum(cnt)::BIGINT AS cnt FROM d GROUP BY abbr, hashtag),
ranked AS (SELECT abbr, hashtag, cnt,
  CAST(row_number() OVER (PARTITION BY abbr ORDER BY cnt DESC, hashtag ASC) AS INTEGER) AS rank
  FROM s)"""

SUM_STORED_COUNTS = f"""WITH {_D}
SELECT abbr, hashtag, sum(cnt)::BIGINT AS cnt FROM d GROUP BY abbr, hashtag"""

TOP11_PER_REGION = f"""WITH {_SUMS}
SELECT abbr, rank, hashtag, cnt FROM ranked WHERE rank <= 11"""

REGION_TOPICS_ORDERED = f"""WITH {_SUMS}
SELECT abbr, list({{'hashtag': hashtag, 'cnt': cnt}} ORDER BY rank) AS topics,
  CAST(count(*) AS INTEGER) AS n_topics
FROM ranked WHERE rank BETWEEN 2 AND 11 GROUP BY abbr"""

LEAD_TOPIC_PER_REGION = f"""WITH {_SUMS}
SELECT g.abbr, r.hashtag AS lead_hashtag, r.cnt AS lead_cnt
FROM regions g LEFT JOIN ranked r ON r.abbr = g.abbr AND r.rank = 2"""

TOP5_TOPIC_LABELS = f"""WITH {_SUMS}
SELECT abbr, CAST(rank - 1 AS INTEGER) AS label_no, hashtag, cnt FROM ranked
WHERE rank BETWEEN 2 AND 6"""

WINDOW_COUNTS_SORTED = f"""WITH {_D},
s AS (SELECT abbr, window_start, hashtag, sum(cnt)::BIGINT AS cnt FROM d
      GROUP BY abbr, window_start, hashtag)
SELECT abbr, window_start,
  CAST(row_number() OVER (PARTITION BY abbr, window_start ORDER BY cnt DESC, hashtag ASC)
       AS INTEGER) AS rank, hashtag, cnt FROM s"""

WINDOW_PREVIEW_TOP10 = f"""WITH {_D},
r AS (SELECT batch_id, abbr, window_start, hashtag, cnt,
  CAST(row_number() OVER (PARTITION BY batch_id ORDER BY cnt DESC, hashtag ASC) AS INTEGER) AS pos
  FROM d)
SELECT batch_id, abbr, window_start, pos, hashtag, cnt FROM r WHERE pos <= 10"""

REPLAYED_BATCHES = """WITH c AS (SELECT *, count(*) AS copies FROM tag_window_counts GROUP BY ALL)
SELECT batch_id, min(abbr) AS abbr, min(window_start) AS window_start,
  max(copies)::BIGINT AS copies, count(*)::BIGINT AS rows
FROM c GROUP BY batch_id HAVING max(copies) >= 2"""

RENAME_STORED_TAGS = """SELECT abbr, window_start, window_end,
  CASE WHEN hashtag = '#COVID__19' THEN '#covid19' ELSE hashtag END AS hashtag,
  cnt, batch_id, written_at FROM tag_window_counts"""

EXPORT_COUNTS_CSV = """SELECT coalesce(abbr, 'None') || ',' || coalesce(hashtag, 'None') || ','
  || coalesce(CAST(cnt AS VARCHAR), 'None') AS line FROM tag_window_counts"""
