"""DuckDB reference queries for travel table audits and repairs."""

from varve.plans.travel.shared_sql import (
    OPEN_END_DATE,
    RAW_VERSIONS,
    REPAIR_ORDER,
    STATE_COLUMNS,
    TRIP_COLUMNS,
    chained,
)

TRAVEL_HISTORY_AUDIT_SQL = f"""
SELECT person_id, count(*) AS versions, count(*) FILTER (end_dt = {OPEN_END_DATE}) AS open_versions,
       count(*) FILTER (end_dt < vendor_ts::DATE) AS inverted_versions,
       count(*) FILTER (end_dt < next_start) AS gap_count,
       count(*) FILTER (end_dt > next_start) AS overlap_count
FROM (
    SELECT *, lead(vendor_ts::DATE) OVER (PARTITION BY person_id ORDER BY vendor_ts::DATE, end_dt)
              AS next_start
    FROM travel_history WHERE person_id IS NOT NULL
)
GROUP BY person_id
HAVING open_versions <> 1 OR inverted_versions + gap_count + overlap_count > 0
"""

TRAVEL_HISTORY_REPAIR_SQL = f"""
SELECT {STATE_COLUMNS}, end_dt AS old_end_dt,
       lead(vendor_ts::DATE, 1, {OPEN_END_DATE}) OVER (PARTITION BY person_id ORDER BY {REPAIR_ORDER})
       AS new_end_dt
FROM travel_history WHERE person_id IS NOT NULL
QUALIFY old_end_dt <> new_end_dt
"""

TRAVEL_HISTORY_BACKFILL_SQL = f"""
WITH late AS (
    FROM ({RAW_VERSIONS})
    WHERE person_id IS NOT NULL AND vendor_ts < (SELECT max(vendor_ts) FROM travel_history)
      AND source_filename NOT IN (SELECT source_filename FROM travel_history)
), together AS (
    SELECT *, true AS is_late FROM late
    UNION ALL
    SELECT {STATE_COLUMNS}, false FROM travel_history SEMI JOIN late USING (person_id)
)
SELECT {STATE_COLUMNS}, end_dt, is_late FROM ({chained("FROM together")})
"""

TRAVEL_HISTORY_COMPACT_SQL = f"""
WITH reached AS (
    SELECT *, max(end_dt) OVER (
        PARTITION BY {TRIP_COLUMNS} ORDER BY vendor_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM travel_history WHERE person_id IS NOT NULL AND end_dt > vendor_ts::DATE
), numbered AS (
    SELECT *, count(*) FILTER (reach < vendor_ts::DATE)
              OVER (PARTITION BY {TRIP_COLUMNS} ORDER BY vendor_ts) AS period
    FROM reached
)
SELECT {TRIP_COLUMNS}, min(vendor_ts)::DATE AS start_dt, max(end_dt) AS end_dt, count(*) AS versions
FROM numbered GROUP BY {TRIP_COLUMNS}, period
"""

TRAVEL_LATEST_RECONCILE_SQL = f"""
WITH people AS (
    SELECT person_id, count(*) FILTER (is_version) AS open_versions,
           count(*) FILTER (NOT is_version) AS latest_rows,
           count(DISTINCT (flight_id, source, destination, travel_date, source_filename, vendor_ts))
           AS states,
           count(DISTINCT [person_name]) AS names
    FROM (
        SELECT {STATE_COLUMNS}, true AS is_version FROM travel_history WHERE end_dt = {OPEN_END_DATE}
        UNION ALL SELECT *, false FROM travel_latest
    )
    WHERE person_id IS NOT NULL GROUP BY person_id
)
SELECT person_id,
       CASE WHEN latest_rows = 0 THEN 'missing_latest' WHEN open_versions = 0 THEN 'no_open_version'
            WHEN latest_rows > 1 OR open_versions > 1 THEN 'several_rows'
            WHEN states > 1 THEN 'stale' WHEN names > 1 THEN 'name_only' END AS finding,
       open_versions, latest_rows
FROM people WHERE finding IS NOT NULL
"""
