"""DuckDB reference query for the travel history after file restatement."""

from varve.plans.travel.shared_sql import (
    FIELDS,
    IS_INVALID_ROW,
    IS_DATA_LINE,
    IS_UPLOADED,
    NAMED_FIELDS,
    chained,
)

# The n-th copy of a trip takes its load time from the start of the last run of consecutive
# deliveries that contain it.
_LASTING_COPIES = f"""
WITH lines AS (
    SELECT *, {FIELDS}, dense_rank() OVER (PARTITION BY file_name ORDER BY arrived_at DESC) AS age
    FROM travel_csv_lines WHERE {IS_UPLOADED}
), copies AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, age, c1, c2, c3, c4, c5, c6) AS nth
    FROM lines WHERE {IS_DATA_LINE} AND NOT {IS_INVALID_ROW}
), unbroken AS (
    FROM copies QUALIFY age = row_number() OVER (
        PARTITION BY file_name, c1, c2, c3, c4, c5, c6, nth ORDER BY age
    )
)
SELECT {NAMED_FIELDS}, try_cast(c6 AS DATE) AS travel_date, file_name AS source_filename,
       min(arrived_at) AS vendor_ts
FROM unbroken GROUP BY file_name, c1, c2, c3, c4, c5, c6, nth
"""

TRAVEL_FILE_RESTATEMENT_SQL = chained(_LASTING_COPIES)
