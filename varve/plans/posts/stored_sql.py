"""DuckDB reference queries for the jobs on the stored posts history."""

from varve.plans.posts.shared_sql import (
    OPEN_END_DATE_EXPR,
    VERSION_COLUMNS,
    is_strict_json,
    string_field,
)

POSTS_TARGET_AUDIT_SQL = """
SELECT user_id, count(*) AS row_count, count(DISTINCT post_id) AS post_count,
       count(*) FILTER (current_flag = 'Y') AS current_rows,
       count(*) - count(DISTINCT (post_id, post_message, load_seq)) AS surplus_rows,
       count(DISTINCT post_id) FILTER (current_of_post > 1) AS multi_current_posts
FROM (
    SELECT *, count(*) FILTER (current_flag = 'Y') OVER (PARTITION BY user_id, post_id)
              AS current_of_post
    FROM posts_target WHERE user_id IS NOT NULL AND post_id IS NOT NULL
)
GROUP BY user_id
HAVING current_rows = 0 OR surplus_rows > 0 OR multi_current_posts > 0
"""

POSTS_TARGET_REPAIR_SQL = f"""
WITH loads AS (
    FROM posts_target WHERE user_id IS NOT NULL AND post_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, post_id, load_seq ORDER BY post_message DESC, vendor_date DESC
    ) = 1
), versions AS (
    FROM loads
    WINDOW seen AS (PARTITION BY user_id, post_id ORDER BY load_seq)
    QUALIFY row_number() OVER seen = 1 OR post_message IS DISTINCT FROM lag(post_message) OVER seen
)
SELECT user_id, post_id, post_message, vendor_date, lead('N', 1, 'Y') OVER post AS current_flag,
       lead(vendor_date::DATE, 1, {OPEN_END_DATE_EXPR}) OVER post AS end_date, load_seq
FROM versions
WINDOW post AS (PARTITION BY user_id, post_id ORDER BY load_seq)
"""

STORED_ELEMENTS_SQL = f"""
SELECT *, CASE WHEN {is_strict_json("source_payload")} THEN source_payload END AS element
FROM posts_target
"""

POSTS_FIELD_BACKFILL_SQL = f"""
SELECT {VERSION_COLUMNS}, {string_field("element", "title")} AS title FROM ({STORED_ELEMENTS_SQL})
"""

POSTS_JSON_EXPORT_SQL = """
SELECT user_id, post_id, post_message, current_flag, 4::BIGINT AS key_count,
       json_object(
           'USER_ID', user_id, 'POST_ID', post_id, 'POST_MESSAGE', post_message,
           'CURRENT_FLAG', current_flag
       )::VARCHAR AS json_record
FROM posts_target WHERE current_flag = 'Y'
"""

_LATEST_POSTS_SQL = """
SELECT user_id::BIGINT AS user_id, post_id::BIGINT AS post_id,
       first(post_message ORDER BY load_seq DESC, post_message DESC) AS body
FROM posts_target
WHERE regexp_full_match(user_id, '[0-9]{1,18}') AND regexp_full_match(post_id, '[0-9]{1,18}')
GROUP BY 1, 2
"""
_COUNT_AND_PAYLOAD_EXPRS = """
count(*) AS post_count,
to_json(list({'userId': user_id, 'id': post_id, 'body': body} ORDER BY post_id))::VARCHAR AS payload
"""

POSTS_PAYLOAD_REBUILD_SQL = f"""
SELECT user_id, {_COUNT_AND_PAYLOAD_EXPRS} FROM ({_LATEST_POSTS_SQL}) GROUP BY user_id
"""

POSTS_PAYLOAD_PAGES_SQL = f"""
SELECT user_id, page_no, {_COUNT_AND_PAYLOAD_EXPRS}
FROM (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY post_id) + 199) // 200 AS page_no
    FROM ({_LATEST_POSTS_SQL})
)
GROUP BY user_id, page_no
"""
