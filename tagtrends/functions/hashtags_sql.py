"""The hashtag cleaners written as DuckDB SQL, for checking the Spark jobs.

These builders produce SQL text that states the same rules as
``tagtrends.functions.hashtags`` independently, so a query's Spark result can
be compared with DuckDB over the same tables.
"""

from __future__ import annotations

from tagtrends.config import DEFAULT_RULES, CleanerRules


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _in_list(values) -> str:
    return "(" + ", ".join(_quote(v) for v in values) + ")"


def strip_sql(tok: str, rules: CleanerRules = DEFAULT_RULES) -> str:
    return (f"(CASE WHEN right({tok}, 1) IN {_in_list(rules.punctuation)} "
            f"THEN left({tok}, length({tok}) - 1) ELSE {tok} END)")


def fold_sql(expr: str, rules: CleanerRules = DEFAULT_RULES) -> str:
    return (f"(CASE WHEN lower({expr}) IN {_in_list(rules.aliases)} "
            f"THEN {_quote(rules.canonical)} ELSE {expr} END)")


def valid_sql(tok: str, profile: str = "standard", rules: CleanerRules = DEFAULT_RULES) -> str:
    base = (f"(starts_with({tok}, '#') AND length({tok}) >= {rules.min_length}"
            + "".join(f" AND strpos({tok}, {_quote(s)}) = 0" for s in rules.reject_substrings))
    if profile == "lenient":
        return base + f" AND {tok} NOT IN {_in_list(rules.stop_tags)})"
    return (base + f" AND NOT ends_with(lower({tok}), {_quote(rules.reject_suffix)})"
            f" AND lower({tok}) NOT IN {_in_list(rules.stop_tags)})")


def clean_sql(tok: str, profile: str = "standard", rules: CleanerRules = DEFAULT_RULES) -> str:
    """SQL for the cleaned tag of ``tok`` under ``profile``, NULL when dropped."""
    if profile == "fused":
        norm = (f"(CASE WHEN lower({tok}) IN {_in_list(rules.aliases)} "
                f"THEN {_quote(rules.canonical)} ELSE {strip_sql(tok, rules)} END)")
    else:
        norm = fold_sql(strip_sql(tok, rules), rules)
    return f"(CASE WHEN {valid_sql(tok, profile, rules)} THEN {norm} END)"


def post_tokens_ctes(columns: str = "post_id, text", where: str = "TRUE") -> str:
    """CTEs ``posts_once`` and ``tokens`` (post_id, pos, token, and ``columns``).

    Posts are de-duplicated on all listed columns; CR and LF become spaces
    and text splits on single spaces.
    """
    extra = ", ".join(c.strip() for c in columns.split(",")
                      if c.strip() not in ("post_id", "text"))
    extra_sel = (extra + ", ") if extra else ""
    return f"""posts_once AS (
  SELECT DISTINCT {columns} FROM posts WHERE text IS NOT NULL AND ({where})
),
split_posts AS (
  SELECT post_id, {extra_sel}string_split(replace(replace(text, chr(13), ' '), chr(10), ' '), ' ') AS toks
  FROM posts_once
),
tokens AS (
  SELECT post_id, {extra_sel}CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
  FROM (SELECT post_id, {extra_sel}toks, unnest(generate_series(1, len(toks))) AS i FROM split_posts)
)"""


def tag_rows_ctes(columns: str = "post_id, text", where: str = "TRUE",
                  profile: str = "standard") -> str:
    """``post_tokens_ctes`` plus ``tags`` (post_id, pos, hashtag, ``columns``)."""
    extra = ", ".join(c.strip() for c in columns.split(",")
                      if c.strip() not in ("post_id", "text"))
    extra_sel = (extra + ", ") if extra else ""
    return post_tokens_ctes(columns, where) + f""",
tags AS (
  SELECT post_id, {extra_sel}pos, {clean_sql('token', profile)} AS hashtag
  FROM tokens WHERE {clean_sql('token', profile)} IS NOT NULL
)"""


IN_BOX = "(p.lat BETWEEN r.south AND r.north AND p.lon BETWEEN r.west AND r.east)"


def keyword_sql(tok: str, rules: CleanerRules = DEFAULT_RULES) -> str:
    return (f"(lower({tok}) IN {_in_list(rules.aliases)} OR "
            f"{strip_sql(f'lower({tok})', rules)} IN {_in_list(rules.aliases)})")
