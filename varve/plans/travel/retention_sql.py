"""DuckDB reference query for the retention purge report."""

TRAVEL_RETENTION_PURGE_SQL = """
WITH layers AS (
    SELECT 'history' AS layer, vendor_ts::DATE AS load_day, person_id, end_dt FROM travel_history
    UNION ALL SELECT 'raw', insert_ts::DATE, person_id, NULL FROM travel_raw
    UNION ALL SELECT 'latest', vendor_ts::DATE, person_id, NULL FROM travel_latest
), judged AS (
    SELECT *, max(load_day) OVER () - 90 AS cutoff, CASE
        WHEN load_day >= cutoff THEN 'kept'
        WHEN person_id IS NULL OR max(load_day) OVER (PARTITION BY person_id) < cutoff THEN 'erased'
        WHEN end_dt <= cutoff THEN 'expired'
        ELSE 'kept'
    END AS fate
    FROM layers
)
SELECT layer, load_day, count(*) FILTER (fate = 'erased') AS rows_erased,
       count(*) FILTER (fate = 'expired') AS rows_expired,
       count(*) FILTER (fate = 'kept') AS rows_kept,
       count(DISTINCT person_id) FILTER (fate = 'kept') AS people_kept
FROM judged GROUP BY ALL
"""
