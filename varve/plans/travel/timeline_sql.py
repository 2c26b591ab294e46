"""DuckDB reference queries for point-in-time analysis, change tracking and exports of travel history."""

from varve.plans.travel.shared_sql import (
    VERSION_ORDER,
    LOAD_ORDER_DESC,
    select_state_as_of,
)

_VALUE_COLUMNS = ("person_name", "flight_id", "source", "destination", "travel_date")

TRAVEL_HISTORY_AS_OF_SQL = f"""
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(first_month, last_load, INTERVAL 1 MONTH)))
           AS snapshot_date
    FROM (
        SELECT date_trunc('month', min(vendor_ts)) AS first_month, max(vendor_ts) AS last_load
        FROM travel_history
    )
)
FROM month_ends JOIN travel_history ON vendor_ts::DATE <= snapshot_date AND snapshot_date < end_dt
WHERE person_id IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY snapshot_date, person_id ORDER BY {LOAD_ORDER_DESC}, end_dt DESC) = 1
"""

TRAVEL_POINT_IN_TIME_JOIN_SQL = f"""
SELECT r.person_id, r.flight_id, r.travel_date, r.insert_ts, v.person_name AS known_name,
       v.destination AS known_destination, v.vendor_ts AS known_since
FROM travel_raw r LEFT JOIN LATERAL (
    FROM travel_history h
    WHERE h.person_id = r.person_id AND h.vendor_ts::DATE <= r.travel_date
      AND r.travel_date < h.end_dt
    ORDER BY {LOAD_ORDER_DESC} LIMIT 1
) v ON true
"""

TRAVEL_DAILY_PRESENCE_SQL = """
WITH days AS (
    SELECT unnest(generate_series(min(vendor_ts)::DATE, max(vendor_ts)::DATE, INTERVAL 1 DAY))::DATE
           AS as_of_date
    FROM travel_history
)
SELECT as_of_date, destination, count(*) AS valid_versions,
       count(*) FILTER (vendor_ts::DATE = as_of_date) AS started_versions
FROM days JOIN travel_history ON vendor_ts::DATE <= as_of_date AND as_of_date < end_dt
WHERE person_id IS NOT NULL AND destination IS NOT NULL
GROUP BY ALL
"""

TRAVEL_COLUMN_CHANGES_SQL = " UNION ALL ".join(f"""
    SELECT person_id, row_number() OVER chain AS version_no, '{column}' AS column_name,
           lag({column}::VARCHAR) OVER chain AS old_value, {column}::VARCHAR AS new_value,
           vendor_ts::DATE AS changed_on
    FROM travel_history WHERE person_id IS NOT NULL
    WINDOW chain AS (PARTITION BY person_id ORDER BY {VERSION_ORDER})
    QUALIFY version_no > 1 AND old_value IS DISTINCT FROM new_value
    """ for column in _VALUE_COLUMNS)

_OLD_COLUMNS = ", ".join(f"o.{column} AS old_{column}" for column in _VALUE_COLUMNS)
_NEW_COLUMNS = ", ".join(f"n.{column} AS new_{column}" for column in _VALUE_COLUMNS)
_HAS_CHANGES = " OR ".join(
    f"o.{c} IS DISTINCT FROM n.{c}" for c in ("person_id", *_VALUE_COLUMNS)
)

TRAVEL_SNAPSHOT_DIFF_SQL = f"""
SELECT coalesce(o.person_id, n.person_id) AS person_id,
       CASE WHEN o.person_id IS NULL THEN 'insert' WHEN n.person_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       {_OLD_COLUMNS}, {_NEW_COLUMNS}
FROM ({select_state_as_of("2024-03-31")}) o FULL JOIN ({select_state_as_of("2024-04-30")}) n
    ON o.person_id = n.person_id
WHERE {_HAS_CHANGES}
"""

TRAVEL_HISTORY_SORTED_EXPORT_SQL = """
SELECT row_number() OVER (
    ORDER BY person_id, travel_date DESC NULLS FIRST, person_name, flight_id, source, destination,
             source_filename, vendor_ts, end_dt
) AS row_no, *
FROM travel_history
"""

TRAVEL_DATABASE_ROUNDTRIP_SQL = "SELECT * FROM travel_latest"
