"""DuckDB SQL stating what the post-level jobs return, for comparison.

Each constant is a query over tables registered as views under their names.
"""

from tagtrends.functions.hashtags_sql import (
    IN_BOX,
    clean_sql,
    keyword_sql,
    post_tokens_ctes,
    tag_rows_ctes,
)

POST_TOKENS = f"""WITH {post_tokens_ctes()}
SELECT post_id, pos, token FROM tokens"""

POST_HASHTAGS_STANDARD = f"""WITH {tag_rows_ctes(profile='standard')}
SELECT post_id, pos, hashtag FROM tags"""

POST_HASHTAGS_FUSED = f"""WITH {tag_rows_ctes(profile='fused')}
SELECT post_id, pos, hashtag FROM tags"""

POST_HASHTAGS_LENIENT = f"""WITH {tag_rows_ctes(profile='lenient')}
SELECT post_id, pos, hashtag FROM tags"""

HASHTAG_COUNTS_GLOBAL = f"""WITH {tag_rows_ctes()}
SELECT hashtag, count(*)::BIGINT AS cnt FROM tags GROUP BY hashtag"""

HASHTAG_REJECTIONS = f"""WITH {post_tokens_ctes()}
SELECT post_id, pos, token,
  CASE WHEN length(token) < 2 THEN 'too_short'
       WHEN strpos(token, '…') > 0 THEN 'ellipsis'
       WHEN strpos(token, '@') > 0 THEN 'mention'
       WHEN ends_with(lower(token), 'rt') THEN 'rt_suffix'
       WHEN lower(token) IN ('#breaking', '#watch') THEN 'stop_word' END AS reason
FROM tokens
WHERE starts_with(token, '#') AND {clean_sql('token', 'standard')} IS NULL"""

CLEANER_PROFILE_DIFFERENCES = f"""WITH {post_tokens_ctes()},
counted AS (SELECT token, count(*)::BIGINT AS n FROM tokens WHERE starts_with(token, '#') GROUP BY token),
cleaned AS (
  SELECT token, {clean_sql('token', 'standard')} AS standard, {clean_sql('token', 'fused')} AS fused,
         {clean_sql('token', 'lenient')} AS lenient, n FROM counted)
SELECT token, standard, fused, lenient, n FROM cleaned
WHERE standard IS DISTINCT FROM fused OR fused IS DISTINCT FROM lenient"""

TAG_SPELLING_VARIANTS = f"""WITH {post_tokens_ctes()}
SELECT {clean_sql('token', 'standard')} AS hashtag, token AS raw_token, count(*)::BIGINT AS n
FROM tokens WHERE {clean_sql('token', 'standard')} IS NOT NULL
GROUP BY token"""

POSTS_BY_LANGUAGE = "SELECT post_id, lang FROM posts WHERE lang IN ('en')"

POSTS_IN_BOX = """SELECT post_id, lat, lon FROM posts
WHERE lat BETWEEN 24.0 AND 50.0 AND lon BETWEEN -125.0 AND -65.0"""

KEYWORD_POSTS = f"""WITH {post_tokens_ctes()}
SELECT DISTINCT post_id FROM tokens WHERE {keyword_sql('token')}"""

FEED_FILTER_POSTS = f"""WITH {post_tokens_ctes('post_id, text', "lang IN ('en')")},
kw AS (SELECT DISTINCT post_id FROM tokens WHERE {keyword_sql('token')}),
boxed AS (SELECT DISTINCT p.post_id FROM posts p JOIN regions r ON {IN_BOX} WHERE p.lang IN ('en'))
SELECT post_id FROM kw UNION SELECT post_id FROM boxed"""

DUPLICATE_POST_REPORT = """SELECT post_id, count(*)::BIGINT AS deliveries, max(user_id) AS user_id
FROM posts GROUP BY post_id HAVING count(*) >= 2"""
