"""DuckDB reference queries for the posts pipeline steps."""

from varve.plans.posts import history_sql
from varve.plans.posts.lookup_sql import USER_NUMBER_EXPR
from varve.plans.posts.shared_sql import (
    LOCAL_FETCH_TIME_EXPR,
    OPEN_END_DATE_EXPR,
    documents,
    build_elements_sql,
    integer_field,
    posts,
    string_field,
    json_type_name,
)
from varve.plans.posts.stored_sql import STORED_ELEMENTS_SQL

_FLATTENED_POSTS = f"""
SELECT user_id, post_id, unique_number, position, post_message, insert_ts FROM ({posts()})
"""
_FLATTENED_POSTS_WITH_STRING_IDS = f"""
SELECT * REPLACE (user_id::VARCHAR AS user_id, post_id::VARCHAR AS post_id) FROM ({_FLATTENED_POSTS})
"""
_USER_POSTS_WINDOW = "PARTITION BY user_id ORDER BY post_id, unique_number, position"

LOCAL_FETCH_TIMES_SQL = f"""
SELECT response_id, fetched_at, {LOCAL_FETCH_TIME_EXPR} AS local_time FROM posts_responses
"""

BODIES_ON_ONE_LINE_SQL = r"""
SELECT response_id, replace(response_body, chr(10), '\n') AS response_body FROM posts_responses
"""

PAYLOAD_TYPES_SQL = f"""
SELECT unique_number, {json_type_name("json_type(document)")} AS json_type FROM ({documents()})
"""

ELEMENT_TYPES_SQL = f"""
SELECT unique_number, element_key, {json_type_name("json_type(element)")} AS json_type
FROM ({build_elements_sql()})
"""

STORED_PAYLOAD_FIELDS_SQL = f"""
SELECT load_seq, {integer_field("element", "userId")} AS user_id,
       {integer_field("element", "id")} AS post_id, {string_field("element", "body")} AS body
FROM ({STORED_ELEMENTS_SQL})
"""

SERIALIZED_VERSIONS_SQL = """
SELECT load_seq, to_json(struct_pack(user_id, post_id, post_message))::VARCHAR AS document
FROM posts_target
"""

SIGHTINGS_MARKED_CURRENT_SQL = f"""
SELECT *, 'Y' AS current_flag, {OPEN_END_DATE_EXPR} AS end_date FROM ({_FLATTENED_POSTS})
"""

CURRENT_POSTS_SQL = "SELECT * FROM posts_target WHERE current_flag = 'Y'"

POSTS_OF_BUSIEST_USER_SQL = f"""
WITH busiest AS (
    SELECT {USER_NUMBER_EXPR} AS number FROM posts_target WHERE number IS NOT NULL
    GROUP BY number ORDER BY count(*) DESC, number LIMIT 1
)
FROM posts_target WHERE {USER_NUMBER_EXPR} = (FROM busiest) OR NOT EXISTS (FROM busiest)
"""

LATEST_POSTS_OF_ALL_USERS_SQL = f"""
SELECT user_id, post_id, post_message, current_flag FROM ({CURRENT_POSTS_SQL})
"""

POSTS_CURRENT_FIRST_SQL = "FROM posts_target ORDER BY current_flag DESC"

POSTS_CLUSTERED_BY_ID_SQL = """
FROM posts_target ORDER BY try_cast(user_id AS BIGINT), try_cast(post_id AS BIGINT), load_seq
"""

CURRENT_ROWS_OF_SIGHTED_USERS_SQL = f"""
FROM ({CURRENT_POSTS_SQL}) SEMI JOIN ({_FLATTENED_POSTS_WITH_STRING_IDS}) USING (user_id)
"""

CLOSING_DATES_SQL = f"""
SELECT user_id, post_id, load_seq, (SELECT max(insert_ts)::DATE FROM posts_raw) AS closing_date
FROM ({CURRENT_POSTS_SQL})
"""

EDITED_SIGHTINGS_SQL = f"""
SELECT s.*, t.post_message AS stored_message
FROM ({_FLATTENED_POSTS_WITH_STRING_IDS}) s JOIN posts_target t USING (user_id, post_id)
WHERE s.post_message <> t.post_message
"""

UNSEEN_SIGHTINGS_SQL = f"FROM ({_FLATTENED_POSTS_WITH_STRING_IDS}) ANTI JOIN posts_target USING (user_id, post_id)"

SIGHTINGS_WITH_FLAGS_SQL = f"""
SELECT *, lead('N', 1, 'Y') OVER ({_USER_POSTS_WINDOW}) AS current_flag FROM ({_FLATTENED_POSTS})
"""

SIGHTINGS_WITH_END_DATES_SQL = f"""
SELECT *, lead(insert_ts::DATE, 1, {OPEN_END_DATE_EXPR}) OVER ({_USER_POSTS_WINDOW}) AS end_date FROM ({_FLATTENED_POSTS})
"""

POSTS_AFTER_EXPIRY_SQL = f"""
SELECT t.* REPLACE (
    if(s.day IS NULL, current_flag, 'N') AS current_flag, coalesce(s.day, end_date) AS end_date
)
FROM posts_target t
LEFT JOIN (SELECT user_id, min(insert_ts)::DATE AS day FROM ({_FLATTENED_POSTS_WITH_STRING_IDS}) GROUP BY ALL) s
    ON s.user_id = t.user_id AND t.current_flag = 'Y'
"""

POSTS_HISTORY_PREVIEW_SQL = history_sql.POSTS_HISTORY_APPLY_SQL
