"""DuckDB SQL equivalents of the daily run and the full reload."""

from varve.plans.travel.files_sql import QUOTED_LINES
from varve.plans.travel.shared_sql import (
    FIELDS,
    FILE_VERSIONS,
    IS_INVALID_ROW,
    IS_DATA_LINE,
    NAMED_FIELDS,
    chained,
    select_latest_state,
)

TRAVEL_DAILY_ETL_SQL = select_latest_state(FILE_VERSIONS)

TRAVEL_FULL_RELOAD_SQL = chained(FILE_VERSIONS, chain="person_id")

TRAVEL_FORMAT_LOAD_SQL = f"""
SELECT {NAMED_FIELDS}, try_cast(c6 AS DATE) AS travel_date, source_filename, arrived_at AS insert_ts
FROM ({QUOTED_LINES}) WHERE NOT {IS_INVALID_ROW}
"""

TRAVEL_DROP_FOLDER_RUNS_SQL = f"""
WITH deliveries AS (
    SELECT file_name, arrived_at, count(*) AS line_count,
           count(*) FILTER ({IS_DATA_LINE} AND NOT {IS_INVALID_ROW}) AS good_lines
    FROM (SELECT *, {FIELDS} FROM travel_csv_lines) GROUP BY ALL
), seen AS (
    FROM deliveries
    QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY file_name, arrived_at::DATE)
), judged AS (
    SELECT *, arrived_at = max(arrived_at) OVER namesakes AS is_last,
           arrived_at = min(arrived_at) OVER namesakes
               AND file_name GLOB '*travel_history*.csv' AS is_loaded
    FROM seen WINDOW namesakes AS (PARTITION BY file_name)
)
SELECT if(is_loaded, 'processed_datafiles', 'drop') AS folder, file_name, arrived_at, line_count,
       if(is_loaded, good_lines, 0) AS rows_loaded
FROM judged WHERE is_loaded OR is_last
"""
