"""DuckDB SQL for the expected results of the lookup requests."""

_IS_INTEGER_EXPR = "regexp_full_match(user_id, ' *[+-]?[0-9]+ *')"
USER_NUMBER_EXPR = f"CASE WHEN {_IS_INTEGER_EXPR} THEN try_cast(user_id AS BIGINT) END"

_LOOKUP_CTES = f"""
WITH requests AS (
    SELECT request_id, coalesce(user_id, '') = '' AS wants_all, {USER_NUMBER_EXPR} AS number,
           lower(extract_type) IS NOT DISTINCT FROM 'latest' AS latest_only,
           CASE WHEN http_method <> 'GET' THEN 'unhandled'
                WHEN coalesce(user_id, '') = '' OR {_IS_INTEGER_EXPR} THEN 'ok'
                ELSE 'invalid' END AS outcome
    FROM posts_requests
), answers AS (
    SELECT request_id, user_id, post_id, post_message, current_flag
    FROM requests r JOIN (SELECT *, {USER_NUMBER_EXPR} AS number FROM posts_target) t
        ON (wants_all OR r.number = t.number) AND (NOT latest_only OR current_flag = 'Y')
    WHERE outcome = 'ok'
)
"""

POSTS_LOOKUP_SQL = f"{_LOOKUP_CTES} SELECT * FROM answers"

POSTS_LOOKUP_STATUS_SQL = f"""
{_LOOKUP_CTES}
SELECT request_id, outcome, CASE outcome WHEN 'ok' THEN count(current_flag) END AS row_count,
       CASE outcome WHEN 'ok' THEN count(*) FILTER (current_flag = 'Y') END AS current_rows
FROM requests LEFT JOIN answers USING (request_id) GROUP BY request_id, outcome
"""
