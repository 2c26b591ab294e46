"""DuckDB reference queries for the exact (non-approximate) travel monitoring reports."""

from varve.plans.travel.shared_sql import IS_DATA_LINE, OPEN_END_DATE, TRIP_COLUMNS

TRAVEL_LOAD_VALIDATION_SQL = f"""
SELECT layer, ts::DATE AS load_day, count(*) AS row_count, count(DISTINCT file_name) AS file_count,
       count(DISTINCT id) AS people, count(*) - count(id) AS null_ids,
       sum(is_open::INT)::BIGINT AS open_rows
FROM (
    SELECT 'files' AS layer, arrived_at AS ts, file_name,
           nullif(string_split(line_text, ',')[1], '') AS id, NULL AS is_open
    FROM travel_csv_lines WHERE {IS_DATA_LINE}
    UNION ALL SELECT 'raw', insert_ts, source_filename, person_id, NULL FROM travel_raw
    UNION ALL
    SELECT 'history', vendor_ts, source_filename, person_id, end_dt = {OPEN_END_DATE} FROM travel_history
    UNION ALL SELECT 'latest', vendor_ts, source_filename, person_id, NULL FROM travel_latest
)
GROUP BY ALL
"""

TRAVEL_STREAM_BACKLOG_SQL = """
SELECT source_filename, insert_ts,
       CASE WHEN insert_ts <= (SELECT max(vendor_ts) FROM travel_history) THEN 'missed'
            ELSE 'pending' END AS load_status,
       count(*) AS row_count, count(DISTINCT person_id) AS people
FROM travel_raw r
WHERE NOT EXISTS (
    FROM travel_history h WHERE h.source_filename = r.source_filename AND h.vendor_ts = r.insert_ts
)
GROUP BY source_filename, insert_ts
"""

TRAVEL_BATCH_SUMMARY_SQL = """
SELECT load_day, count(DISTINCT person_id) FILTER (is_known) AS known_people,
       count(DISTINCT person_id) FILTER (NOT is_known) AS new_people,
       count(person_id) FILTER (is_known) AS known_rows,
       count(person_id) FILTER (NOT is_known) AS new_rows,
       count(*) - count(person_id) AS null_id_rows
FROM (
    SELECT person_id, insert_ts::DATE AS load_day,
           EXISTS (FROM travel_history h WHERE h.person_id = r.person_id)
           OR insert_ts::DATE > min(insert_ts::DATE) OVER (PARTITION BY person_id) AS is_known
    FROM travel_raw r
)
GROUP BY load_day
"""

TRAVEL_RAW_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT load_day, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
           count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_count,
           min(cell) AS min_value, max(cell) AS max_value, max(length(cell))::INT AS max_length
    FROM (SELECT insert_ts::DATE AS load_day, {column}::VARCHAR AS cell FROM travel_raw)
    GROUP BY load_day
    """ for column in TRIP_COLUMNS.split(", "))
