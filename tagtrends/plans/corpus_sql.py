"""DuckDB SQL stating what the text-corpus jobs return."""

from tagtrends.functions.hashtags_sql import clean_sql


def _counts(profile: str) -> str:
    return f"""toks AS (SELECT unnest(string_split(line, ' ')) AS token FROM relay_lines),
counts AS (SELECT {clean_sql('token', profile)} AS hashtag, count(*)::BIGINT AS cnt FROM toks
           WHERE {clean_sql('token', profile)} IS NOT NULL GROUP BY 1)"""


def _top10(profile: str) -> str:
    return f"""WITH {_counts(profile)}
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, hashtag DESC) AS INTEGER) AS rank, hashtag, cnt
FROM counts ORDER BY cnt DESC, hashtag DESC LIMIT 10"""


BATCH_TOP10_STANDARD = _top10("standard")
BATCH_TOP10_FUSED = _top10("fused")
BATCH_TOP10_LENIENT = _top10("lenient")

COUNTS_ASCENDING = f"""WITH {_counts('fused')}
SELECT row_number() OVER (ORDER BY cnt ASC, hashtag ASC)::BIGINT AS pos, cnt, hashtag FROM counts"""
