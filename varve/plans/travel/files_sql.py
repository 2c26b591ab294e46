"""DuckDB reference queries for the travel file ingestion jobs."""

from varve.plans.travel.shared_sql import (
    FIRST_DELIVERY_LINES,
    FIELDS,
    FILE_VERSIONS,
    IS_INVALID_ROW,
    IS_INVALID_DATE,
    IS_DATA_LINE,
    IS_LOADABLE,
    IS_UPLOADED,
    TRIP_COLUMNS,
    UPLOADED_FIELDS,
)

TRAVEL_STAGE_SCAN_SQL = f"""
SELECT {FIELDS}, file_name AS source_filename
FROM ({FIRST_DELIVERY_LINES}) WHERE {IS_LOADABLE} AND {IS_DATA_LINE}
"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_QUOTED_FIELDS = ", ".join(f"nullif(fields[{i}], '') AS c{i}" for i in range(1, 7))

QUOTED_LINES = f"""
SELECT {_QUOTED_FIELDS}, file_name AS source_filename, arrived_at
FROM (
    SELECT file_name, arrived_at, [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)
    ] AS fields
    FROM ({FIRST_DELIVERY_LINES})
    WHERE {IS_UPLOADED} AND {IS_DATA_LINE} AND regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
)
"""

TRAVEL_CSV_QUOTED_SCAN_SQL = f"SELECT * EXCLUDE (arrived_at) FROM ({QUOTED_LINES})"

TRAVEL_CSV_REJECTS_SQL = f"""
SELECT file_name, line_no, column_name, reason, field_text
FROM ({UPLOADED_FIELDS}), LATERAL (VALUES
    ('person_id', 'too_long', c1, length(c1) > 10),
    ('person_name', 'too_long', c2, length(c2) > 255),
    ('flight_id', 'too_long', c3, length(c3) > 10),
    ('source', 'too_long', c4, length(c4) > 10),
    ('destination', 'too_long', c5, length(c5) > 10),
    ('travel_date', 'bad_date', c6, {IS_INVALID_DATE})
) checks (column_name, reason, field_text, is_faulty)
WHERE is_faulty
"""

TRAVEL_CSV_LOAD_SQL = f"""
SELECT {TRIP_COLUMNS}, source_filename, vendor_ts AS insert_ts FROM ({FILE_VERSIONS})
WHERE source_filename NOT IN (SELECT source_filename FROM travel_raw)
"""

TRAVEL_CSV_LOAD_STRICT_SQL = f"""
WITH deliveries AS (
    SELECT file_name, arrived_at, count(*) FILTER ({IS_DATA_LINE}) AS data_lines,
           count(*) FILTER ({IS_DATA_LINE} AND {IS_INVALID_ROW}) AS bad,
           min(line_no) FILTER ({IS_DATA_LINE} AND {IS_INVALID_ROW}) AS first_bad
    FROM (SELECT *, {FIELDS} FROM travel_csv_lines) GROUP BY ALL
), decided AS (
    SELECT *, CASE
        WHEN NOT {IS_UPLOADED} THEN 'ignored'
        WHEN EXISTS (
            FROM deliveries e
            WHERE e.file_name = d.file_name AND e.arrived_at < d.arrived_at AND e.bad = 0
        ) THEN 'skipped'
        WHEN bad > 0 THEN 'failed' ELSE 'loaded' END AS load_status
    FROM deliveries d
)
SELECT file_name, arrived_at, load_status,
       CASE load_status WHEN 'loaded' THEN data_lines ELSE 0 END AS rows_loaded,
       CASE load_status WHEN 'failed' THEN bad END AS bad_lines,
       CASE load_status WHEN 'failed' THEN first_bad END AS first_bad_line
FROM decided
"""

TRAVEL_ARCHIVE_CHECK_SQL = f"""
SELECT *, CASE WHEN matches_upload THEN 'archive' WHEN matches_archive THEN 'hold'
               ELSE 'ignore' END AS disposition
FROM (
    SELECT file_name, count(DISTINCT arrived_at) AS deliveries, {IS_UPLOADED} AS matches_upload,
           {IS_LOADABLE} AS matches_load,
           starts_with(lower(file_name), 'travel_history') AS matches_archive
    FROM travel_csv_lines GROUP BY file_name
)
"""

TRAVEL_DUPLICATE_FILES_SQL = f"""
WITH deliveries AS (
    SELECT file_name, arrived_at, list(line_text ORDER BY line_text) FILTER ({IS_DATA_LINE}) AS content,
           min(arrived_at) OVER (PARTITION BY file_name) AS named_at
    FROM travel_csv_lines GROUP BY file_name, arrived_at
)
SELECT file_name, arrived_at, len(content) AS data_lines,
       first_value(file_name) OVER same AS first_file_name,
       first_value(arrived_at) OVER same AS first_arrived_at,
       CASE WHEN row_number() OVER same > 1 THEN 'duplicate'
            WHEN named_at < arrived_at THEN 'rewritten' ELSE 'original' END AS finding
FROM deliveries WHERE content IS NOT NULL
WINDOW same AS (PARTITION BY content ORDER BY arrived_at, file_name)
"""
