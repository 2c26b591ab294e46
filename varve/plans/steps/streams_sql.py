"""DuckDB reference queries for the final results of the streaming steps."""

from varve.plans.posts.shared_sql import posts
from varve.plans.travel.shared_sql import IS_UPLOADED, RAW_VERSIONS, select_latest_state

STREAMED_FILE_LINES_SQL = f"""
SELECT file_name, arrived_at, line_text FROM travel_csv_lines WHERE {IS_UPLOADED}
"""

ARCHIVED_DELIVERIES_SQL = f"""
SELECT file_name, min(arrived_at) AS arrived_at FROM travel_csv_lines WHERE {IS_UPLOADED}
GROUP BY file_name
"""

STREAMED_RAW_ROWS_SQL = "SELECT * FROM travel_raw"

STREAMED_LATEST_STATE_SQL = select_latest_state(RAW_VERSIONS)

STREAMED_SIGHTINGS_SQL = (
    f"SELECT unique_number, user_id, post_id, post_message FROM ({posts()})"
)

PAYLOADS_AFTER_RESUMING_SQL = "SELECT * FROM posts_raw"
