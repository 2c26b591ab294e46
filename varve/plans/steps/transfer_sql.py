"""DuckDB SQL equivalents of the transfer steps."""

from varve.plans.feeds.activity_sql import LOG_LINES_SQL
from varve.plans.posts.shared_sql import CLASSIFIED_RESPONSES_SQL, posts
from varve.plans.travel.shared_sql import (
    FIRST_DELIVERY_LINES,
    FIELDS,
    FILE_VERSIONS,
    IS_INVALID_ROW,
    IS_DATA_LINE,
    IS_LOADABLE,
    IS_UPLOADED,
    NAMED_FIELDS,
    OPEN_END_DATE,
    STATE_COLUMNS,
    chained,
)

DELIVERED_FIELDS_SQL = f"""
SELECT file_name, arrived_at, {FIELDS} FROM travel_csv_lines WHERE {IS_DATA_LINE}
"""

LINES_OF_MATCHING_FILES_SQL = f"""
SELECT file_name, arrived_at, line_text FROM travel_csv_lines WHERE {IS_UPLOADED} AND {IS_LOADABLE}
"""

LINES_WITH_ORIGIN_SQL = "SELECT * FROM travel_csv_lines"

STAGED_LINES_SQL = f"""
SELECT file_name, arrived_at, line_text FROM ({FIRST_DELIVERY_LINES}) WHERE {IS_UPLOADED}
"""

DELIVERY_SIZES_SQL = """
SELECT file_name, arrived_at, sum(strlen(line_text) + 1)::BIGINT AS stored_bytes
FROM travel_csv_lines GROUP BY ALL
"""

FIRST_BULK_LOAD_SQL = f"""
SELECT {NAMED_FIELDS}, try_cast(c6 AS DATE) AS travel_date, file_name AS source_filename,
       arrived_at AS insert_ts
FROM (SELECT *, {FIELDS} FROM ({FIRST_DELIVERY_LINES})) WHERE {IS_LOADABLE} AND {IS_DATA_LINE} AND NOT {IS_INVALID_ROW}
"""

RAW_TABLE_BY_NAME_SQL = "SELECT * FROM posts_raw"

LATEST_TABLE_DECLARED_TWICE_SQL = "SELECT * FROM travel_latest"

HISTORY_WITH_INSERTED_ROWS_SQL = (
    "FROM travel_history UNION ALL SELECT *, NULL FROM travel_raw"
)

FETCHED_RESPONSES_SQL = "SELECT * FROM posts_responses"

PAYLOADS_LANDED_IN_UTC_SQL = f"""
SELECT row_number() OVER (ORDER BY fetched_at, response_id) AS unique_number, json_payload,
       fetched_at AS insert_ts
FROM ({CLASSIFIED_RESPONSES_SQL}) WHERE json_payload IS NOT NULL
"""

FAILED_RUNS_FROM_DATABASE_SQL = (
    "SELECT * FROM task_runs WHERE error_message IS NOT NULL"
)

VERSIONS_AS_JSON_SQL = """
SELECT json_object(
    'USER_ID', user_id, 'POST_ID', post_id, 'POST_MESSAGE', post_message,
    'VENDOR_DATE', strftime(vendor_date, '%Y-%m-%dT%H:%M:%S.%f'), 'SOURCE_PAYLOAD', source_payload,
    'CURRENT_FLAG', current_flag, 'END_DATE', end_date, 'LOAD_SEQ', load_seq
)::VARCHAR AS json_record
FROM posts_target
"""

APPENDED_LOG_LINES_SQL = LOG_LINES_SQL

DELIVERED_TEXT_SQL = r"""
SELECT unnest(regexp_split_to_array(line_text || chr(10), '\r\n|\n|\r')[:-2]) AS line_text
FROM travel_csv_lines
"""

LINES_WITH_LOAD_TIME_SQL = f"""
SELECT {NAMED_FIELDS}, c6 AS travel_date, arrived_at AS insert_ts
FROM (SELECT *, {FIELDS} FROM travel_csv_lines) WHERE {IS_DATA_LINE} AND NOT {IS_INVALID_ROW}
"""

NUMBERED_RESPONSES_SQL = """
SELECT row_number() OVER (ORDER BY fetched_at, response_id) AS unique_number, * FROM posts_responses
"""

SIGHTINGS_PER_USER_AND_WINDOW_SQL = f"""
SELECT user_id, window_start, count(*) AS sightings
FROM ({posts()}) GROUP BY GROUPING SETS (user_id, window_start)
"""

LATEST_AFTER_RELOAD_SQL = f"""
SELECT {STATE_COLUMNS} FROM ({chained(FILE_VERSIONS, chain="person_id")}) WHERE end_dt = {OPEN_END_DATE}
"""
