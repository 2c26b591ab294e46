"""DuckDB SQL for profiling the fields of the landed payloads."""

from varve.plans.posts.shared_sql import build_elements_sql, json_type_name

POSTS_SCHEMA_DRIFT_SQL = f"""
WITH objects AS (
    SELECT insert_ts::DATE AS load_day, element,
           count(*) OVER (PARTITION BY insert_ts::DATE) AS day_objects
    FROM ({build_elements_sql()}) WHERE in_array AND json_type(element) = 'OBJECT'
), fields AS (
    SELECT load_day, day_objects, f.key AS field_name, {json_type_name("f.type")} AS json_type
    FROM objects, json_each(element) f
)
SELECT load_day, field_name, json_type, count(*) AS element_count, count(*) / day_objects AS share,
       min(load_day) OVER (PARTITION BY field_name, json_type) AS first_day
FROM fields GROUP BY load_day, field_name, json_type, day_objects
"""
