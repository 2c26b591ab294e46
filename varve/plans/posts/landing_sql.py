"""DuckDB SQL for the expected results of the jobs that process API responses."""

from varve.plans.posts.shared_sql import LOCAL_FETCH_TIME_EXPR, CLASSIFIED_RESPONSES_SQL

_ELEMENT_COUNT_EXPR = """
CASE json_type(json_payload) WHEN 'ARRAY' THEN json_array_length(json_payload)::BIGINT END
"""

POSTS_API_LANDING_SQL = f"""
SELECT response_id, user_id, row_number() OVER (ORDER BY fetched_at, response_id) AS unique_number,
       json_payload, {LOCAL_FETCH_TIME_EXPR} AS insert_ts, {_ELEMENT_COUNT_EXPR} AS element_count
FROM ({CLASSIFIED_RESPONSES_SQL}) WHERE json_payload IS NOT NULL
"""

POSTS_RESPONSE_TRIAGE_SQL = f"""
SELECT response_id, outcome,
       CASE WHEN json_type(json_payload) IN ('ARRAY', 'OBJECT') THEN lower(json_type(json_payload))
            WHEN json_payload IS NOT NULL THEN 'scalar' END AS json_kind,
       {_ELEMENT_COUNT_EXPR} AS element_count
FROM ({CLASSIFIED_RESPONSES_SQL})
"""

POSTS_REFETCH_LIST_SQL = """
SELECT user_id, count(*) AS failed_attempts, min(fetched_at) AS failing_since,
       last(http_status ORDER BY fetched_at, response_id) AS last_status,
       max(succeeded_at) AS last_success_at
FROM (
    SELECT *, max(fetched_at) FILTER (http_status = 200) OVER (PARTITION BY user_id) AS succeeded_at
    FROM posts_responses
    QUALIFY count(*) FILTER (http_status = 200)
        OVER (PARTITION BY user_id ORDER BY fetched_at DESC, response_id DESC) = 0
)
GROUP BY user_id
"""
