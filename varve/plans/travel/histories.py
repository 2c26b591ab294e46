"""Build the name, travel-date and bitemporal histories from raw travel rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, lag, lead, lit, row_number

from varve.functions.compare import any_null
from varve.functions.dates import load_date
from varve.operators.end_dated import OPEN_END_DATE
from varve.operators.sequence import last_per_key, last_per_period
from varve.operators.temporal import bitemporal_history
from varve.plans.datasets import TRAVEL_RAW
from varve.plans.travel.dimensions import PERSON_KEY
from varve.session import materialize, new_scratch_path, write_table

PERSON_DATE_KEY = ["person_id", "travel_date"]


def name_history(raw_df: DataFrame) -> DataFrame:
    """Return one version per run of a person's load days with the same end-of-day name."""
    names_df = raw_df.dropna(subset=[*PERSON_KEY, "person_name"]).select(
        *PERSON_KEY,
        load_date("insert_ts").alias("start_dt"),
        "travel_date",
        "person_name",
    )
    daily_names = last_per_period(
        names_df, PERSON_KEY, ["start_dt"], ["travel_date", "person_name"]
    )
    # At this point there is one row per person and load day.
    person_window = Window.partitionBy(*PERSON_KEY).orderBy("start_dt")
    name = col("person_name")
    days_left = (
        count("*").over(Window.partitionBy(*PERSON_KEY))
        - row_number().over(person_window)
        + 1
    )
    with_previous_name = daily_names.withColumns(
        {"days_left": days_left, "name_before": lag(name).over(person_window)}
    )
    name_changes = with_previous_name.where(~name.eqNullSafe(col("name_before")))
    return name_changes.select(
        *PERSON_KEY,
        "start_dt",
        name,
        coalesce(lead("start_dt").over(person_window), lit(OPEN_END_DATE)).alias(
            "end_dt"
        ),
        (col("days_left") - lead("days_left", default=0).over(person_window)).alias(
            "load_days"
        ),
    )


def build_history_by_travel_date(raw_df: DataFrame) -> DataFrame:
    """Return the latest record per person and travel date, valid until their next travel date."""
    valid_df = raw_df.dropna(subset=PERSON_DATE_KEY)
    latest_records = last_per_key(
        valid_df, PERSON_DATE_KEY, ["insert_ts"], reports=count("*")
    )
    # At this point there is one row per person and calendar date.
    next_date = lead("travel_date").over(
        Window.partitionBy(*PERSON_KEY).orderBy("travel_date")
    )
    valid_to = coalesce(next_date, lit(OPEN_END_DATE)).alias("valid_to")
    return latest_records.select(*raw_df.columns, valid_to, "reports")


def build_bitemporal_history(raw_df: DataFrame) -> DataFrame:
    """Track each person's destination by valid time (travel date) and system time (load day)."""
    valid_df = raw_df.dropna(subset=PERSON_DATE_KEY).withColumn(
        "known_from", load_date("insert_ts")
    )
    daily_records = last_per_key(
        valid_df, [*PERSON_DATE_KEY, "known_from"], ["insert_ts"]
    ).select(
        *PERSON_KEY, col("travel_date").alias("valid_from"), "known_from", "destination"
    )
    return bitemporal_history(
        materialize(daily_records, "reports"), PERSON_KEY, ["destination"]
    )


def travel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of name changes, which the latest-state table does not track."""
    history_df = name_history(TRAVEL_RAW.read(spark, data_dir))
    return write_table(history_df, new_scratch_path(spark, "name-history"))


def travel_history_by_travel_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history by travel date instead of load time, so late arrivals sort correctly."""
    raw_df = TRAVEL_RAW.read(spark, data_dir)
    work_dir = new_scratch_path(spark, "by-travel-date")
    write_table(raw_df.where(any_null(PERSON_DATE_KEY)), f"{work_dir}/undated_rows")
    return write_table(build_history_by_travel_date(raw_df), f"{work_dir}/history")


def travel_bitemporal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bitemporal history of destinations, by travel date and load day."""
    history_df = build_bitemporal_history(TRAVEL_RAW.read(spark, data_dir))
    return write_table(history_df, new_scratch_path(spark, "bitemporal-history"))
