"""DuckDB SQL stating what the example-post jobs return."""

from tagtrends.functions.hashtags_sql import tag_rows_ctes
from tagtrends.operators.stored_sql import LEAD_TOPIC_PER_REGION


def examples_sql(n: int, require: str | None, lead_sql: str = LEAD_TOPIC_PER_REGION) -> str:
    """Examples per region; ``lead_sql`` gives abbr and lead_hashtag."""
    need = "" if require is None else (
        f" AND post_id IN (SELECT post_id FROM tags WHERE lower(hashtag) = '{require}')")
    return f"""WITH {tag_rows_ctes('post_id, ts, text')},
lead AS ({lead_sql}),
keys AS (SELECT DISTINCT lower(lead_hashtag) AS k FROM lead WHERE lead_hashtag IS NOT NULL),
m AS (SELECT lower(hashtag) AS k, post_id, max(ts) AS ts FROM tags
      WHERE lower(hashtag) IN (SELECT k FROM keys){need} GROUP BY ALL),
r AS (SELECT k, post_id, row_number() OVER (PARTITION BY k ORDER BY ts DESC, post_id DESC) AS rn
      FROM m)
SELECT l.abbr, list(CAST(r.post_id AS VARCHAR) ORDER BY r.rn) AS example_ids
FROM lead l JOIN r ON lower(l.lead_hashtag) = r.k
WHERE r.rn <= {n} GROUP BY l.abbr"""


EXAMPLE_POSTS_PER_REGION = examples_sql(10, None)
EXAMPLE_POSTS_WITH_COVID_TAG = examples_sql(20, "#covid19")

ROTATING_EXAMPLE_SAMPLE = f"""WITH e AS ({EXAMPLE_POSTS_PER_REGION})
SELECT abbr, CAST(slot AS INTEGER) AS slot, CAST((0 + slot) % len(example_ids) AS INTEGER) AS pos,
  example_ids[((0 + slot) % len(example_ids)) + 1] AS post_id
FROM e, range(0, 4) s(slot)"""
