"""Extract elements, posts and fields from the landed JSON payloads.

A *post* is an element of an array payload whose ``userId`` and ``id`` are JSON integers.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    when,
)

from varve.functions.compare import expand_struct_once, nulls_last
from varve.functions.dates import tumbling_window_start, load_date
from varve.functions.payloads import (
    is_object,
    json_path,
    json_type,
    object_fields,
    parse_payload,
    serialize_payload,
    extract_raw_json_values,
)
from varve.operators.semistructured import extract_fields, lateral_flatten, widen_schema
from varve.operators.sequence import range_partition_and_sort
from varve.plans.datasets import POSTS_RAW
from varve.schemas import INT, LONG, TEXT, TIME, build_schema
from varve.session import new_scratch_path, write_table
from varve.sources.replay import split_by_time
from varve.sources.tables import SchemaEvolvingTable

REFRESH_MINUTES = 5
REFRESH_INTERVAL = f"{REFRESH_MINUTES} minutes"
POST = ["user_id", "post_id"]
RECORD_LINEAGE_SCHEMA = build_schema(
    unique_number=LONG, position=INT, insert_ts=TIME, source_payload=TEXT
)


def refresh_window() -> Column:
    """Return the start of the refresh window that a raw row belongs to."""
    return tumbling_window_start("insert_ts", REFRESH_MINUTES)


def post_fields() -> list[Column]:
    """Extract ``user_id``, ``post_id`` and ``post_message`` from ``element``, where present."""
    return [
        json_path("element", "$.userId", "bigint").alias("user_id"),
        json_path("element", "$.id", "bigint").alias("post_id"),
        json_path("element", "$.body", "string").alias("post_message"),
    ]


def explode_payloads(raw_df: DataFrame, with_source: bool = False) -> DataFrame:
    """Explode array payloads (``is_array``) into one row per ``position`` and ``element``.

    Non-array payloads and empty arrays yield one row with both columns null. ``with_source`` adds
    ``source_payload``: the element as JSON text, with its original number formatting.
    """
    parsed_columns = {
        "_elements": parse_payload("json_payload", "array<variant>"),
        "_verbatim": (
            extract_raw_json_values("json_payload") if with_source else array()
        ),
    }
    exploded = raw_df.withColumns(parsed_columns).select(
        "unique_number",
        "insert_ts",
        refresh_window().alias("window_start"),
        isnotnull("_elements").alias("is_array"),
        "_verbatim",
        posexplode_outer("_elements").alias("position", "element"),
    )
    if not with_source:
        return exploded.drop("_verbatim")
    return _with_source_payload(
        exploded.withColumn("_verbatim", get("_verbatim", "position"))
    )


def _with_source_payload(elements: DataFrame) -> DataFrame:
    source_json = coalesce("_verbatim", serialize_payload("element"))
    return elements.withColumn("source_payload", source_json).drop("_verbatim")


def validate_elements(raw_df: DataFrame, with_source: bool = False) -> DataFrame:
    """Run :func:`explode_payloads`, adding post fields and a ``problem`` code for invalid posts."""
    rejection_reason = (
        when(~col("is_array"), "no_array")
        .when(isnull("position"), "empty_array")
        .when(isnull("user_id") | isnull("post_id"), "no_ids")
    )
    typed_elements = explode_payloads(raw_df, with_source).select(
        "*", expand_struct_once(struct(*post_fields()))
    )
    return typed_elements.withColumn("problem", rejection_reason)


def sighted_posts(raw_df: DataFrame) -> DataFrame:
    """Return one row for each occurrence of a post in a payload."""
    return validate_elements(raw_df).dropna(subset=POST)


def extract_object_elements(raw_df: DataFrame) -> DataFrame:
    """Return all object elements of array payloads, regardless of fields, with their JSON text."""
    return explode_payloads(raw_df, with_source=True).where(is_object("element"))


def write_flattened(raw_df: DataFrame, path: str) -> DataFrame:
    """Write one typed row per array element or object field, sorted by user and post."""
    payload = col("json_payload")
    parsed = raw_df.withColumns(
        {
            "document": parse_payload(payload),
            "_verbatim": extract_raw_json_values(payload),
        }
    )
    flattened = lateral_flatten(parsed, "document").select(
        "unique_number",
        coalesce("field_name", col("position").cast("string")).alias("element_key"),
        *post_fields(),
        load_date("insert_ts").alias("vendor_date"),
        "element",
        get("_verbatim", "position").alias("_verbatim"),
    )
    # Sorting scans its input twice, so defer the expensive JSON serialization until after the sort.
    sorted_df = range_partition_and_sort(
        flattened, nulls_last([*POST, "unique_number", "element_key"])
    )
    return write_table(_with_source_payload(sorted_df).drop("element"), path)


def profile_field_usage(raw_df: DataFrame) -> DataFrame:
    """Return the object count, share and first-seen date per load day, field and JSON type."""
    fields = posexplode_outer(object_fields("element")).alias(
        "nth", "field_name", "value"
    )
    # The window functions run after aggregation, on one row per day, field and type.
    daily_object_count = F.sum("objects").over(Window.partitionBy("load_day"))
    first_day = F.min("load_day").over(Window.partitionBy("field_name", "json_type"))
    return (
        extract_object_elements(raw_df)
        .select(load_date("insert_ts").alias("load_day"), fields)
        .groupBy("load_day", "field_name", json_type("value").alias("json_type"))
        .agg(
            count("*").alias("element_count"),
            count_if(coalesce("nth", lit(0)) == 0).alias("objects"),
        )
        .withColumns(
            {"share": col("element_count") / daily_object_count, "first_day": first_day}
        )
        .where(isnotnull("field_name"))
        .drop("objects")
    )


def append_widened(
    table: SchemaEvolvingTable, raw_df: DataFrame, batch_id: int
) -> None:
    """Append the payloads' objects with one column per field, widening the schema as needed."""
    if table.has_batch(batch_id):
        return
    records = extract_object_elements(raw_df)
    schema = widen_schema(table.current_schema(), records, "element")
    table.commit(batch_id, extract_fields(records, "element", schema))


def posts_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed row per element of the landed payloads, sorted by user and post."""
    return write_flattened(
        POSTS_RAW.read(spark, data_dir), new_scratch_path(spark, "flattened")
    )


def posts_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and types per day to detect schema drift in the API."""
    return profile_field_usage(POSTS_RAW.read(spark, data_dir))


def posts_auto_widen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payloads in batches, evolving the table schema for new fields and type changes."""
    table = SchemaEvolvingTable(
        spark, new_scratch_path(spark, "wide-posts"), RECORD_LINEAGE_SCHEMA
    )
    for batch_df in split_by_time(POSTS_RAW.read(spark, data_dir), "insert_ts"):
        append_widened(table, batch_df, table.next_batch_id())
    return table.read()
