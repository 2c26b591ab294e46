"""Steps that transform raw travel rows into the history (SCD2) and latest-state (SCD1) tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from varve.functions.compare import any_changed
from varve.functions.dates import load_date
from varve.functions.text import prefix_match
from varve.operators.coerce import coerce_schema, first_validation_error
from varve.operators.end_dated import (
    OPEN_END_DATE,
    close_versions,
    lead_end_date,
    scd2_by_date,
    split_late_arrivals,
)
from varve.operators.merge import merge_upsert, scd1_latest, diff_snapshots
from varve.operators.relational import (
    anti_join_new,
    distinct_keys,
    filter_open,
    first_seen_date,
    join_open_versions,
    semi_join_known,
)
from varve.operators.sequence import last_per_key, sort_history
from varve.operators.skew import salted_join
from varve.plans.datasets import (
    TRAVEL_CSV_LINES,
    TRAVEL_HISTORY,
    TRAVEL_LATEST,
    TRAVEL_RAW,
    TRIP_FIELDS,
)
from varve.plans.travel.dimensions import (
    PERSON_KEY,
    TRIP_VALUE_COLUMNS,
    HISTORY_SPEC,
    raw_to_versions,
    get_last_daily_versions,
)
from varve.plans.travel.files import UPLOAD_GLOB, data_lines
from varve.sources.csv import parse_csv_fields


def raw_rows_as_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw columns to match the dimension tables."""
    return raw_to_versions(TRAVEL_RAW.read(spark, data_dir))


def raw_rows_with_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the load date, which determines the batch each raw row belongs to."""
    return TRAVEL_RAW.read(spark, data_dir).withColumn(
        "load_day", load_date("insert_ts")
    )


def typed_delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast valid CSV rows to the raw table's column types."""
    parsed_df = parse_csv_fields(
        data_lines(TRAVEL_CSV_LINES.read(spark, data_dir)), TRIP_FIELDS.names
    )
    typed_df = coerce_schema(
        parsed_df.where(first_validation_error(TRIP_FIELDS).isNull()), TRIP_FIELDS
    )
    return typed_df.select(*TRIP_FIELDS.names)


def names_with_upload_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each distinct file name starts with the upload glob's prefix, ignoring case."""
    file_names = distinct_keys(TRAVEL_CSV_LINES.read(spark, data_dir), ["file_name"])
    return file_names.withColumn("has_prefix", prefix_match("file_name", UPLOAD_GLOB))


def open_travel_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open versions in the history table."""
    return filter_open(TRAVEL_HISTORY.read(spark, data_dir), "end_dt", OPEN_END_DATE)


def stored_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct person IDs in the history table."""
    return distinct_keys(TRAVEL_HISTORY.read(spark, data_dir), PERSON_KEY)


def first_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's earliest load date among the incoming rows."""
    return first_seen_date(TRAVEL_RAW.read(spark, data_dir), PERSON_KEY, "insert_ts")


def versions_due_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join open versions to each person's earliest incoming load date."""
    history = TRAVEL_HISTORY.read(spark, data_dir)
    return join_open_versions(
        history, first_load_days(spark, data_dir), PERSON_KEY, "end_dt", OPEN_END_DATE
    )


def rows_of_known_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming rows whose person ID exists in the history table."""
    raw = TRAVEL_RAW.read(spark, data_dir)
    history = TRAVEL_HISTORY.read(spark, data_dir)
    return semi_join_known(raw, history, PERSON_KEY)


def rows_of_new_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming rows whose person ID is null or missing from the history table."""
    raw = TRAVEL_RAW.read(spark, data_dir)
    history = TRAVEL_HISTORY.read(spark, data_dir)
    return anti_join_new(raw, history, PERSON_KEY)


def rows_compared_with_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming rows to the latest state and flag changes, with and without null safety."""
    latest = last_per_key(
        TRAVEL_LATEST.read(spark, data_dir), PERSON_KEY, ["vendor_ts"]
    )
    stored = latest.select(*PERSON_KEY, struct(*TRIP_VALUE_COLUMNS).alias("stored"))
    comparison_args = (struct(*TRIP_VALUE_COLUMNS), col("stored"), TRIP_VALUE_COLUMNS)
    return salted_join(TRAVEL_RAW.read(spark, data_dir), stored, PERSON_KEY).select(
        *TRAVEL_RAW.schema.names,
        any_changed(*comparison_args, null_safe=True).alias("differs"),
        any_changed(*comparison_args, null_safe=False).alias("differs_without_nulls"),
    )


def chained_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-date each incoming row with the load date of the same person's next row."""
    return lead_end_date(raw_rows_as_versions(spark, data_dir), HISTORY_SPEC)


def history_in_reading_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the history by person ID, then by travel date descending."""
    return sort_history(TRAVEL_HISTORY.read(spark, data_dir), PERSON_KEY, "travel_date")


def history_after_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the open versions superseded by on-time incoming rows, without inserting new rows."""
    incoming = raw_rows_as_versions(spark, data_dir)
    on_time, _ = split_late_arrivals(
        incoming, open_travel_versions(spark, data_dir), HISTORY_SPEC
    )
    return close_versions(TRAVEL_HISTORY.read(spark, data_dir), on_time, HISTORY_SPEC)


def history_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the SCD2 merge into the history without writing it. Excludes late arrivals."""
    history = TRAVEL_HISTORY.read(spark, data_dir)
    incoming = raw_rows_as_versions(spark, data_dir)
    return scd2_by_date(history, incoming, HISTORY_SPEC).dropna(subset=HISTORY_SPEC.end)


def latest_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the SCD1 merge into the latest state without writing it. Excludes late arrivals."""
    latest = TRAVEL_LATEST.read(spark, data_dir)
    on_time, _ = split_late_arrivals(
        raw_rows_as_versions(spark, data_dir), latest, HISTORY_SPEC
    )
    return scd1_latest(
        latest,
        get_last_daily_versions(on_time),
        PERSON_KEY,
        "vendor_ts",
        ["person_name"],
    )


def _get_latest_open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    open_versions = (
        open_travel_versions(spark, data_dir).drop("end_dt").dropna(subset=PERSON_KEY)
    )
    return last_per_key(open_versions, PERSON_KEY, ["vendor_ts"])


def latest_synced_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each person's most recent open version into the latest state to correct drift."""
    latest = TRAVEL_LATEST.read(spark, data_dir)
    update_columns = [
        name for name in latest.columns if name not in ("person_id", "person_name")
    ]
    return merge_upsert(
        latest, _get_latest_open_versions(spark, data_dir), PERSON_KEY, update_columns
    )


def latest_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes needed to reconcile the latest state with the history's open versions."""
    latest = TRAVEL_LATEST.read(spark, data_dir).dropna(subset=PERSON_KEY)
    old_snapshot = last_per_key(latest, PERSON_KEY, ["vendor_ts"])
    return diff_snapshots(
        old_snapshot, _get_latest_open_versions(spark, data_dir), PERSON_KEY
    )
