"""DuckDB SQL equivalents of the travel steps."""

from varve.plans.travel import dimensions_sql
from varve.plans.travel.shared_sql import (
    FIELDS,
    IS_INVALID_ROW,
    IS_DATA_LINE,
    LOAD_ORDER_DESC,
    NAMED_FIELDS,
    OPEN_END_DATE,
    RAW_VERSIONS,
    STATE_COLUMNS,
    chained,
)

_VALUE_COLUMNS = ["person_name", "flight_id", "source", "destination", "travel_date"]
_STATE_VALUE_COLUMNS = [*_VALUE_COLUMNS, "source_filename", "vendor_ts"]


def _newest(relation: str) -> str:
    return f"""
SELECT {STATE_COLUMNS} FROM {relation} WHERE person_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY {LOAD_ORDER_DESC}) = 1
"""


RAW_ROWS_AS_VERSIONS_SQL = RAW_VERSIONS

RAW_ROWS_WITH_LOAD_DAY_SQL = "SELECT *, insert_ts::DATE AS load_day FROM travel_raw"

TYPED_DELIVERED_ROWS_SQL = f"""
SELECT {NAMED_FIELDS}, try_cast(c6 AS DATE) AS travel_date
FROM (SELECT *, {FIELDS} FROM travel_csv_lines) WHERE {IS_DATA_LINE} AND NOT {IS_INVALID_ROW}
"""

NAMES_WITH_UPLOAD_PREFIX_SQL = """
SELECT DISTINCT file_name, starts_with(lower(file_name), 'travel_history') AS has_prefix
FROM travel_csv_lines
"""

OPEN_TRAVEL_VERSIONS_SQL = (
    f"SELECT * FROM travel_history WHERE end_dt = {OPEN_END_DATE}"
)

STORED_PEOPLE_SQL = "SELECT DISTINCT person_id FROM travel_history"

FIRST_LOAD_DAYS_SQL = """
SELECT person_id, min(insert_ts)::DATE AS first_seen FROM travel_raw GROUP BY person_id
"""

VERSIONS_DUE_TO_CLOSE_SQL = f"""
FROM ({OPEN_TRAVEL_VERSIONS_SQL}) JOIN ({FIRST_LOAD_DAYS_SQL}) USING (person_id)
"""

ROWS_OF_KNOWN_PEOPLE_SQL = "FROM travel_raw SEMI JOIN travel_history USING (person_id)"

ROWS_OF_NEW_PEOPLE_SQL = "FROM travel_raw ANTI JOIN travel_history USING (person_id)"

ROWS_COMPARED_WITH_LATEST_SQL = f"""
SELECT r.*, {" OR ".join(f"r.{c} IS DISTINCT FROM s.{c}" for c in _VALUE_COLUMNS)} AS differs,
       coalesce({" OR ".join(f"r.{c} <> s.{c}" for c in _VALUE_COLUMNS)}, false) AS differs_without_nulls
FROM travel_raw r JOIN ({_newest("travel_latest")}) s USING (person_id)
"""

CHAINED_RAW_ROWS_SQL = chained(RAW_VERSIONS, chain="person_id")

HISTORY_IN_READING_ORDER_SQL = """
FROM travel_history ORDER BY person_id, travel_date DESC NULLS FIRST
"""

HISTORY_AFTER_CLOSING_SQL = dimensions_sql.CLOSED_HISTORY

HISTORY_PREVIEW_SQL = dimensions_sql.TRAVEL_HISTORY_APPLY_SQL

LATEST_PREVIEW_SQL = dimensions_sql.TRAVEL_LATEST_MERGE_SQL

_LATEST_OPEN_VERSIONS = _newest(f"({OPEN_TRAVEL_VERSIONS_SQL})")

LATEST_SYNCED_WITH_HISTORY_SQL = f"""
SELECT v.* REPLACE (if(t.person_id IS NULL, v.person_name, t.person_name) AS person_name)
FROM ({_LATEST_OPEN_VERSIONS}) v LEFT JOIN travel_latest t ON t.person_id = v.person_id
UNION ALL FROM travel_latest ANTI JOIN ({_LATEST_OPEN_VERSIONS}) USING (person_id)
"""

LATEST_DRIFT_SQL = f"""
SELECT coalesce(o.person_id, n.person_id) AS person_id,
       CASE WHEN o.person_id IS NULL THEN 'insert' WHEN n.person_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       {", ".join(f"o.{c} AS old_{c}" for c in _STATE_VALUE_COLUMNS)},
       {", ".join(f"n.{c} AS new_{c}" for c in _STATE_VALUE_COLUMNS)}
FROM ({_newest("travel_latest")}) o FULL JOIN ({_LATEST_OPEN_VERSIONS}) n ON o.person_id = n.person_id
WHERE {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in _STATE_VALUE_COLUMNS)}
"""
