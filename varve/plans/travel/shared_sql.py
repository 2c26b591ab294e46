"""Shared SQL fragments for the travel feed queries. DuckDB sorts nulls last by default."""

OPEN_END_DATE = "DATE '9999-12-31'"
TRIP_COLUMNS = "person_id, person_name, flight_id, source, destination, travel_date"
STATE_COLUMNS = f"{TRIP_COLUMNS}, source_filename, vendor_ts"

_INTRADAY_ORDER = "travel_date, person_name, flight_id, source, destination, source_filename, vendor_ts"
_LOAD_ORDER = "vendor_ts, person_name, flight_id, source, destination, travel_date, source_filename"


def _reverse_sort_order(order: str) -> str:
    return ", ".join(f"{column} DESC NULLS FIRST" for column in order.split(", "))


VERSION_ORDER = f"vendor_ts::DATE, {_INTRADAY_ORDER}"
REPAIR_ORDER = f"vendor_ts::DATE, end_dt, {_INTRADAY_ORDER}"
INTRADAY_ORDER_DESC = _reverse_sort_order(_INTRADAY_ORDER)
LOAD_ORDER_DESC = _reverse_sort_order(_LOAD_ORDER)

RAW_VERSIONS = (
    f"SELECT {TRIP_COLUMNS}, source_filename, insert_ts AS vendor_ts FROM travel_raw"
)

IS_UPLOADED = "file_name GLOB 'travel_history*.csv'"
IS_LOADABLE = "regexp_full_match(file_name, '.*travel_history.*[.]csv.*')"
IS_DATA_LINE = "line_no > 1 AND trim(line_text, ' ') <> ''"
FIELDS = ", ".join(
    f"nullif(string_split(line_text, ',')[{i}], '') AS c{i}" for i in range(1, 7)
)
NAMED_FIELDS = """
c1 AS person_id, c2 AS person_name, c3 AS flight_id, c4 AS source, c5 AS destination
"""
IS_INVALID_DATE = """c6 IS NOT NULL AND NOT (
    regexp_full_match(c6, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND c6 >= '0001'
    AND try_cast(c6 AS DATE) IS NOT NULL)"""
IS_INVALID_ROW = f"""coalesce(
    greatest(length(c1), length(c3), length(c4), length(c5)) > 10 OR length(c2) > 255
    OR ({IS_INVALID_DATE}), false)"""

FIRST_DELIVERY_LINES = """
SELECT * FROM travel_csv_lines QUALIFY arrived_at = min(arrived_at) OVER (PARTITION BY file_name)
"""
UPLOADED_FIELDS = f"SELECT *, {FIELDS} FROM ({FIRST_DELIVERY_LINES}) WHERE {IS_UPLOADED} AND {IS_DATA_LINE}"
FILE_VERSIONS = f"""
SELECT {NAMED_FIELDS}, try_cast(c6 AS DATE) AS travel_date, file_name AS source_filename,
       arrived_at AS vendor_ts
FROM ({UPLOADED_FIELDS}) WHERE NOT {IS_INVALID_ROW}
"""

# Rows with a null person ID form a separate window partition for each load day.
DAILY_VERSION_PARTITION_KEY = (
    "person_id, CASE WHEN person_id IS NULL THEN vendor_ts::DATE END"
)


def chained(versions_sql: str, chain: str = DAILY_VERSION_PARTITION_KEY) -> str:
    """Build a query that adds SCD Type 2 end dates to the versions, partitioned by ``chain``."""
    return f"""
SELECT *, lead(vendor_ts::DATE, 1, {OPEN_END_DATE}) OVER (PARTITION BY {chain} ORDER BY {VERSION_ORDER})
          AS end_dt
FROM ({versions_sql})
"""


def select_last_daily_versions(versions_sql: str) -> str:
    """Build a query for the last version per person and load day."""
    return f"""
SELECT * FROM ({versions_sql})
QUALIFY row_number() OVER (PARTITION BY person_id, vendor_ts::DATE ORDER BY {INTRADAY_ORDER_DESC}) = 1
"""


def select_latest_state(versions_sql: str) -> str:
    """Build a query for the result of upserting the versions into an empty latest-state table."""
    return f"""
SELECT * REPLACE (first_value(person_name) OVER (chain ORDER BY vendor_ts) AS person_name)
FROM ({select_last_daily_versions(versions_sql)})
WINDOW chain AS (PARTITION BY {DAILY_VERSION_PARTITION_KEY})
QUALIFY vendor_ts = max(vendor_ts) OVER chain
"""


def select_state_as_of(as_of_date: str) -> str:
    """Build a query for each person's history version valid on ``as_of_date``."""
    return f"""
SELECT * FROM travel_history
WHERE person_id IS NOT NULL AND vendor_ts::DATE <= DATE '{as_of_date}' AND end_dt > DATE '{as_of_date}'
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY {LOAD_ORDER_DESC}, end_dt DESC) = 1
"""
