"""DuckDB SQL for the SCD Type 2 posts history, applying the refreshes sequentially."""

from varve.plans.posts.shared_sql import (
    LOCAL_FETCH_TIME_EXPR,
    OPEN_END_DATE_EXPR,
    CLASSIFIED_RESPONSES_SQL,
    VERSION_COLUMNS,
    posts,
)

# Each policy reads the CTEs "stored" (existing rows) and "sighted" (the posts in one refresh), and
# defines "appended" (rows to insert) and "touched" (users whose current rows expire).
_CHANGES_ONLY_CTES = """
offered AS (
    FROM sighted QUALIFY row_number()
        OVER (PARTITION BY user_id, post_id ORDER BY unique_number DESC, position DESC) = 1
), newest AS (
    FROM stored QUALIFY row_number() OVER (
        PARTITION BY user_id, post_id ORDER BY added DESC, load_seq DESC, post_message DESC
    ) = 1
), appended AS (
    SELECT o.*, n.step IS NULL AS is_new
    FROM offered o
    LEFT JOIN newest n ON n.user_id = o.user_id::VARCHAR AND n.post_id = o.post_id::VARCHAR
    WHERE n.step IS NULL OR n.post_message IS DISTINCT FROM o.post_message
), touched AS (SELECT user_id::VARCHAR FROM appended)
"""
_AS_WRITTEN_CTES = """
appended AS (
    SELECT o.*, s.step IS NULL AS is_new
    FROM sighted o
    LEFT JOIN stored s ON s.user_id = o.user_id::VARCHAR AND s.post_id = o.post_id::VARCHAR
    WHERE s.step IS NULL OR s.post_message <> o.post_message
), touched AS (SELECT user_id::VARCHAR FROM sighted)
"""


def _build_refresh_sql(target_table: str, raw_table: str, policy_ctes: str) -> str:
    """Build a recursive query that applies one refresh per iteration.

    A sentinel row with a null ``current_flag`` keeps the recursion going if the target is empty.
    """
    return f"""
WITH RECURSIVE sightings AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY window_start) AS step, * FROM ({posts(raw_table)})
), history AS (
    FROM (
        SELECT 0::BIGINT AS step, 0::BIGINT AS added, {VERSION_COLUMNS} FROM {target_table}
        UNION ALL BY NAME SELECT 0 AS step
    )
    UNION ALL (
        WITH stored AS (FROM history),
        sighted AS (FROM sightings WHERE step = (SELECT max(step) + 1 FROM stored)),
        {policy_ctes}
        SELECT r.step, added, user_id, post_id, post_message, vendor_date,
               if(expires, 'N', current_flag), if(expires, r.window_start::DATE, end_date), load_seq
        FROM (SELECT *, current_flag = 'Y' AND user_id IN (FROM touched) AS expires FROM stored),
             (SELECT DISTINCT step, window_start FROM sighted) r
        UNION ALL
        SELECT step, step, user_id::VARCHAR, post_id::VARCHAR, post_message,
               date_trunc('day', window_start), if(is_current, 'Y', 'N'),
               if(is_current, {OPEN_END_DATE_EXPR}, window_start::DATE), unique_number
        FROM (
            SELECT *, NOT is_new OR row_number() OVER (
                PARTITION BY user_id, is_new
                ORDER BY post_id DESC, unique_number DESC, position DESC
            ) = 1 AS is_current
            FROM appended
        )
    )
)
SELECT {VERSION_COLUMNS} FROM history
WHERE step = (SELECT max(step) FROM history) AND current_flag IS NOT NULL
"""


_EMPTY_TARGET_SQL = "(FROM posts_target LIMIT 0)"
_LANDED_SQL = f"""(
SELECT response_id AS unique_number, json_payload, {LOCAL_FETCH_TIME_EXPR} AS insert_ts FROM ({CLASSIFIED_RESPONSES_SQL})
)"""

POSTS_HISTORY_APPLY_SQL = _build_refresh_sql(
    "posts_target", "posts_raw", _CHANGES_ONLY_CTES
)

POSTS_HISTORY_AS_WRITTEN_SQL = _build_refresh_sql(
    "posts_target", "posts_raw", _AS_WRITTEN_CTES
)

POSTS_TASK_STREAM_SQL = _build_refresh_sql(
    _EMPTY_TARGET_SQL, "posts_raw", _CHANGES_ONLY_CTES
)

POSTS_API_TO_HISTORY_SQL = f"""
SELECT * RENAME (load_seq AS response_id) FROM ({_build_refresh_sql(_EMPTY_TARGET_SQL, _LANDED_SQL, _CHANGES_ONLY_CTES)})
"""
