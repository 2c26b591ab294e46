"""DuckDB reference queries for the activity log."""

from varve.plans.posts.shared_sql import is_strict_json, string_field

SENTENCES_SQL = f"""
SELECT response_id, 'Today you will:: ' || {string_field("body", "activity")} AS sentence
FROM (
    SELECT response_id, CASE WHEN {is_strict_json("response_body")} THEN response_body END AS body
    FROM activity_responses
)
"""
LOG_LINES_SQL = rf"""
SELECT unnest(regexp_split_to_array(sentence || chr(13) || chr(10), '\r\n|\n|\r')[:-2]) AS line_text
FROM ({SENTENCES_SQL})
"""

ACTIVITY_LOG_APPEND_SQL = (
    f"SELECT line_text, count(*) AS copies FROM ({LOG_LINES_SQL}) GROUP BY ALL"
)
