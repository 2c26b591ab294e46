"""DuckDB reference queries for the name, travel-date and bitemporal histories."""

from varve.plans.travel.shared_sql import (
    LOAD_ORDER_DESC,
    OPEN_END_DATE,
    RAW_VERSIONS,
    TRIP_COLUMNS,
    select_last_daily_versions,
)

_VERSIONS_WITH_NAME = (
    f"{RAW_VERSIONS} WHERE person_id IS NOT NULL AND person_name IS NOT NULL"
)
_VERSIONS_WITH_TRAVEL_DATE = (
    f"{RAW_VERSIONS} WHERE person_id IS NOT NULL AND travel_date IS NOT NULL"
)

TRAVEL_NAME_HISTORY_SQL = f"""
WITH days AS (
    SELECT person_id, person_name, vendor_ts::DATE AS day,
           row_number() OVER (PARTITION BY person_id ORDER BY vendor_ts)
           - row_number() OVER (PARTITION BY person_id, person_name ORDER BY vendor_ts) AS stretch
    FROM ({select_last_daily_versions(_VERSIONS_WITH_NAME)})
)
SELECT person_id, min(day) AS start_dt, person_name,
       lead(min(day), 1, {OPEN_END_DATE}) OVER (PARTITION BY person_id ORDER BY min(day)) AS end_dt,
       count(*) AS load_days
FROM days GROUP BY person_id, person_name, stretch
"""

TRAVEL_HISTORY_BY_TRAVEL_DATE_SQL = f"""
SELECT {TRIP_COLUMNS}, source_filename, vendor_ts AS insert_ts,
       lead(travel_date, 1, {OPEN_END_DATE}) OVER (PARTITION BY person_id ORDER BY travel_date) AS valid_to,
       reports
FROM (
    SELECT *, count(*) OVER entry AS reports FROM ({_VERSIONS_WITH_TRAVEL_DATE})
    WINDOW entry AS (PARTITION BY person_id, travel_date)
    QUALIFY row_number() OVER (entry ORDER BY {LOAD_ORDER_DESC}) = 1
)
"""

TRAVEL_BITEMPORAL_HISTORY_SQL = f"""
WITH entries AS (
    SELECT person_id, known_from, travel_date AS valid_from, destination
    FROM (SELECT DISTINCT person_id, vendor_ts::DATE AS known_from FROM ({_VERSIONS_WITH_TRAVEL_DATE}))
    JOIN ({_VERSIONS_WITH_TRAVEL_DATE}) USING (person_id)
    WHERE vendor_ts::DATE <= known_from
    QUALIFY row_number()
        OVER (PARTITION BY person_id, known_from, travel_date ORDER BY {LOAD_ORDER_DESC}) = 1
), timelines AS (
    SELECT *, lead(valid_from, 1, {OPEN_END_DATE})
              OVER (PARTITION BY person_id, known_from ORDER BY valid_from) AS valid_to
    FROM entries
), revisions AS (
    FROM timelines
    WINDOW entry AS (PARTITION BY person_id, valid_from ORDER BY known_from)
    QUALIFY valid_to IS DISTINCT FROM lag(valid_to) OVER entry
         OR destination IS DISTINCT FROM lag(destination) OVER entry
)
SELECT person_id, valid_from, known_from, valid_to,
       lead(known_from, 1, {OPEN_END_DATE}) OVER (PARTITION BY person_id, valid_from ORDER BY known_from)
       AS known_to,
       destination
FROM revisions
"""
