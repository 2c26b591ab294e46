"""DuckDB reference queries for the jobs that apply raw rows to the stored travel tables."""

from varve.plans.travel.shared_sql import (
    OPEN_END_DATE,
    RAW_VERSIONS,
    STATE_COLUMNS,
    chained,
    select_last_daily_versions,
    select_latest_state,
)

CLOSED_HISTORY = f"""
WITH on_time AS (
    FROM ({RAW_VERSIONS}) r
    WHERE NOT EXISTS (
        FROM travel_history h
        WHERE h.person_id = r.person_id AND h.end_dt = {OPEN_END_DATE}
          AND h.vendor_ts::DATE > r.vendor_ts::DATE
    )
)
SELECT {STATE_COLUMNS}, CASE WHEN end_dt = {OPEN_END_DATE} THEN coalesce(first_day, end_dt) ELSE end_dt END AS end_dt
FROM travel_history
LEFT JOIN (SELECT person_id, min(vendor_ts)::DATE AS first_day FROM on_time GROUP BY ALL)
    USING (person_id)
"""

TRAVEL_HISTORY_APPLY_SQL = f"""{CLOSED_HISTORY} UNION ALL {chained("FROM on_time")}"""

_LATE_ROWS = f"""
FROM ({RAW_VERSIONS}) r
SEMI JOIN travel_history h
    ON h.person_id = r.person_id AND h.end_dt = {OPEN_END_DATE} AND h.vendor_ts::DATE > r.vendor_ts::DATE
"""

TRAVEL_LATE_ROWS_BACKFILL_SQL = f"""
WITH applied AS ({TRAVEL_HISTORY_APPLY_SQL}), late AS ({_LATE_ROWS})
FROM applied ANTI JOIN late USING (person_id)
UNION ALL
{chained(f"SELECT {STATE_COLUMNS} FROM applied SEMI JOIN late USING (person_id) UNION ALL FROM late")}
"""

_MERGE_COLUMNS = (
    "flight_id",
    "source",
    "destination",
    "travel_date",
    "source_filename",
    "vendor_ts",
)
_HAS_CHANGES = " OR ".join(f"o.{column} <> t.{column}" for column in _MERGE_COLUMNS)
_UPDATE_EXPRESSIONS = ", ".join(
    f"CASE WHEN {_HAS_CHANGES} THEN o.{c} ELSE t.{c} END" for c in _MERGE_COLUMNS
)

# Each recursive step merges one load day. A sentinel row with a null load time prevents the
# recursion from terminating early.
TRAVEL_LATEST_MERGE_SQL = f"""
WITH RECURSIVE on_time AS (
    FROM ({RAW_VERSIONS}) r
    WHERE NOT EXISTS (
        FROM travel_latest t
        WHERE t.person_id = r.person_id AND t.vendor_ts::DATE > r.vendor_ts::DATE
    )
), offers AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY vendor_ts::DATE) AS step, *
    FROM ({select_last_daily_versions("FROM on_time")})
), merged AS (
    FROM (SELECT 0::BIGINT AS step, * FROM travel_latest UNION ALL BY NAME SELECT 0 AS step)
    UNION ALL (
        SELECT t.step + 1, t.person_id, t.person_name, {_UPDATE_EXPRESSIONS}
        FROM merged t LEFT JOIN offers o ON o.step = t.step + 1 AND o.person_id = t.person_id
        WHERE t.step < (SELECT max(step) FROM offers)
        UNION ALL
        SELECT o.* FROM offers o ANTI JOIN merged t USING (person_id)
        WHERE o.step = (SELECT max(step) + 1 FROM merged)
    )
)
SELECT {STATE_COLUMNS} FROM merged WHERE step = (SELECT max(step) FROM merged) AND vendor_ts IS NOT NULL
"""

_IS_ROLLED_BACK = "vendor_ts::DATE = DATE '2024-04-18'"

TRAVEL_LOAD_ROLLBACK_SQL = f"""
WITH layers AS (
    SELECT 'history' AS layer, * FROM travel_history
    UNION ALL SELECT 'latest', *, NULL FROM travel_latest
), touched AS (
    SELECT person_id FROM layers WHERE {_IS_ROLLED_BACK}
), remaining AS (
    SELECT {STATE_COLUMNS} FROM travel_history SEMI JOIN touched USING (person_id) WHERE NOT {_IS_ROLLED_BACK}
)
FROM layers ANTI JOIN touched USING (person_id) WHERE NOT {_IS_ROLLED_BACK}
UNION ALL SELECT 'history', * FROM ({chained("FROM remaining")})
UNION ALL SELECT 'latest', *, NULL FROM ({select_latest_state("FROM remaining")})
"""

TRAVEL_NAMED_TABLES_SQL = """
WITH per_day AS (
    SELECT person_id, insert_ts::DATE AS vendor_day, count(*) AS versions
    FROM travel_raw GROUP BY ALL
), so_far AS (
    SELECT *, person_id IS NULL
              OR vendor_day = max(vendor_day) OVER (PARTITION BY after_day, person_id) AS is_open
    FROM (SELECT DISTINCT vendor_day AS after_day FROM per_day)
    JOIN per_day ON vendor_day <= after_day
)
SELECT after_day, 'history' AS layer, vendor_day, sum(versions)::BIGINT AS row_count,
       count(person_id) AS people, count(*) FILTER (is_open) AS open_rows
FROM so_far GROUP BY ALL
UNION ALL
SELECT after_day, 'latest', vendor_day, count(*), count(person_id), NULL
FROM so_far WHERE is_open GROUP BY ALL
"""
