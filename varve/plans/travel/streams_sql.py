"""DuckDB reference queries for the final results of the travel streaming jobs."""

from varve.plans.travel.shared_sql import (
    IS_INVALID_ROW,
    OPEN_END_DATE,
    RAW_VERSIONS,
    UPLOADED_FIELDS,
    chained,
    select_latest_state,
)

TRAVEL_FILE_ARRIVAL_STREAM_SQL = f"""
SELECT file_name, arrived_at, count(*) FILTER (NOT {IS_INVALID_ROW}) AS rows_loaded,
       count(*) FILTER ({IS_INVALID_ROW}) AS rows_rejected
FROM ({UPLOADED_FIELDS}) GROUP BY ALL
"""

TRAVEL_CHAINED_STREAM_SQL = f"""
SELECT h.*, l.person_name AS latest_name
FROM ({chained(RAW_VERSIONS)}) h
LEFT JOIN ({select_latest_state(RAW_VERSIONS)}) l
    ON h.end_dt = {OPEN_END_DATE} AND h.person_id IS NOT DISTINCT FROM l.person_id
   AND h.vendor_ts = l.vendor_ts
"""

TRAVEL_STREAM_RESTART_SQL = f"""
SELECT *, 1::BIGINT AS open_versions
FROM ({select_latest_state(RAW_VERSIONS)})
JOIN (SELECT person_id, count(*) AS versions FROM travel_raw GROUP BY ALL) USING (person_id)
"""

TRAVEL_DEDUP_STREAM_SQL = """
FROM travel_raw
QUALIFY person_id IS NULL OR row_number() OVER (
    PARTITION BY person_id, flight_id, source, destination, travel_date
    ORDER BY insert_ts, source_filename, person_name
) = 1
"""

TRAVEL_ROUTE_COUNTS_STREAM_SQL = """
SELECT travel_date, source, destination, count(*) AS trips, max(insert_ts) AS last_loaded_ts,
       (max(insert_ts)::DATE - travel_date)::INT AS max_delay_days
FROM travel_raw
WHERE travel_date IS NOT NULL AND source IS NOT NULL AND destination IS NOT NULL
GROUP BY travel_date, source, destination
"""
