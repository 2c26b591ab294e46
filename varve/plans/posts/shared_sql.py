"""DuckDB SQL fragments shared by the posts feed queries."""

OPEN_END_DATE_EXPR = "DATE '9999-12-12'"
VERSION_COLUMNS = (
    "user_id, post_id, post_message, vendor_date, current_flag, end_date, load_seq"
)


def is_strict_json(json_expr: str) -> str:
    """Build a predicate that checks for strictly valid JSON.

    Rejects duplicate keys, trailing commas, NaN and Infinity, which DuckDB otherwise accepts.
    """
    strings_masked = rf"""regexp_replace({json_expr}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    return rf"""CASE WHEN json_valid({json_expr}) THEN
    NOT regexp_matches({strings_masked}, '(?i),\s*[\]}}]|nan|inf') AND (
        SELECT count(*) = count(DISTINCT (parent, key))
        FROM json_tree(CASE WHEN json_valid({json_expr}) THEN {json_expr} END)
    ) ELSE false END"""


def integer_field(json_expr: str, field_name: str) -> str:
    """Build an expression for a field's value, or null if it is not a 64-bit JSON integer."""
    return f"""CASE WHEN json_type({json_expr}, '$.{field_name}') IN ('BIGINT', 'UBIGINT')
    THEN try_cast(json_extract_string({json_expr}, '$.{field_name}') AS BIGINT) END"""


def string_field(json_expr: str, field_name: str) -> str:
    """Build an expression for a field's value, or null if it is not a JSON string."""
    return f"""CASE WHEN json_type({json_expr}, '$.{field_name}') = 'VARCHAR'
    THEN json_extract_string({json_expr}, '$.{field_name}') END"""


def json_type_name(duckdb_type: str) -> str:
    """Build an expression that maps a DuckDB ``json_type`` result to its JSON type name."""
    return f"""CASE WHEN {duckdb_type} = 'VARCHAR' THEN 'string'
    WHEN {duckdb_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
    ELSE lower({duckdb_type}) END"""


def documents(raw_table: str = "posts_raw") -> str:
    """Build a query for raw rows with a ``document``, null if the payload is not strict JSON."""
    return f"""
SELECT *, time_bucket(INTERVAL 5 MINUTE, insert_ts) AS window_start,
       CASE WHEN {is_strict_json("json_payload")} THEN json_payload END AS document
FROM {raw_table}
"""


def build_elements_sql(raw_table: str = "posts_raw") -> str:
    """Build a query that flattens the payloads into one row per array element or object field."""
    return f"""
SELECT unique_number, insert_ts, window_start, json_type(document) = 'ARRAY' AS in_array,
       e.key AS element_key, try_cast(e.key AS INT) AS position, e.value AS element,
       {integer_field("e.value", "userId")} AS user_id,
       {integer_field("e.value", "id")} AS post_id,
       {string_field("e.value", "body")} AS post_message
FROM ({documents(raw_table)}), json_each(document) e
WHERE json_type(document) IN ('ARRAY', 'OBJECT')
"""


def posts(raw_table: str = "posts_raw") -> str:
    """Build a query for the elements that are valid posts."""
    return f"FROM ({build_elements_sql(raw_table)}) WHERE in_array AND user_id IS NOT NULL AND post_id IS NOT NULL"


CLASSIFIED_RESPONSES_SQL = rf"""
SELECT *, CASE outcome WHEN 'valid' THEN response_body WHEN 'repaired' THEN mended END
          AS json_payload
FROM (
    SELECT *, CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'http_error'
                   WHEN coalesce(response_body, '') = '' THEN 'empty'
                   WHEN {is_strict_json("response_body")} THEN 'valid'
                   WHEN {is_strict_json("mended")} THEN 'repaired' ELSE 'invalid' END AS outcome
    FROM (SELECT *, replace(response_body, chr(10), '\n') AS mended FROM posts_responses)
)
"""

# India is UTC+05:30 all year, so a fixed offset is safe.
LOCAL_FETCH_TIME_EXPR = "fetched_at + INTERVAL 330 MINUTE"
