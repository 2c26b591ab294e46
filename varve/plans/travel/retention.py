"""Retention policy enforcement across the raw, history and latest-state tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from varve.functions.dates import load_date
from varve.operators.skew import lookup_join
from varve.plans.datasets import TRAVEL_HISTORY, TRAVEL_LATEST, TRAVEL_RAW
from varve.plans.travel.dimensions import PERSON_KEY, union_layers
from varve.session import materialize, new_scratch_path, write_table

RETENTION_DAYS = 90

_LAYER_DAY_KEY = ["layer", "load_day"]


def purge_expired_rows(
    raw: DataFrame,
    history: DataFrame,
    latest: DataFrame,
    output_dir: str,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write the purged tables to a new ``output_dir`` and return counts per layer and load day.

    The cutoff is ``days`` before the latest load day. People whose rows all predate it are erased
    from every table, as are pre-cutoff rows with a null person ID. Other pre-cutoff versions expire
    if they ended on or before the cutoff. The caller is responsible for deleting the input tables.
    """
    tables = {"raw": raw, "history": history, "latest": latest}
    input_rows = _union_layers_with_load_day(tables)
    max_load_day = input_rows.agg(F.max("load_day")).first()[0]
    cutoff = lit(max_load_day and max_load_day - timedelta(days)).cast("date")
    last_seen = (
        input_rows.dropna(subset=PERSON_KEY)
        .groupBy(*PERSON_KEY)
        .agg(F.max("load_day").alias("seen"))
    )
    inactive_people = materialize(
        last_seen.where(col("seen") < cutoff), "lapsed-people"
    )

    is_before_cutoff = col("load_day") < cutoff
    is_erased = is_before_cutoff & (isnull("person_id") | isnotnull("seen"))
    purge_status = when(is_erased, "erased").when(
        is_before_cutoff & (col("end_dt") <= cutoff), "expired"
    )
    classified_rows = lookup_join(
        input_rows, inactive_people, PERSON_KEY, "left"
    ).withColumn("fate", purge_status)
    output_tables = {}
    for layer, df in tables.items():
        retained_rows = classified_rows.where(isnull("fate") & (col("layer") == layer))
        output_tables[layer] = write_table(
            retained_rows.select(*df.columns), f"{output_dir}/{layer}"
        )

    output_rows = _union_layers_with_load_day(output_tables)
    if not lookup_join(output_rows, inactive_people, PERSON_KEY, "left_semi").isEmpty():
        raise RuntimeError(f"the tables in {output_dir} still hold a lapsed person")
    purged_counts = classified_rows.groupBy(*_LAYER_DAY_KEY).agg(
        count_if(col("fate") == "erased").alias("rows_erased"),
        count_if(col("fate") == "expired").alias("rows_expired"),
    )
    retained_counts = output_rows.groupBy(*_LAYER_DAY_KEY).agg(
        count("*").alias("rows_kept"), count_distinct(*PERSON_KEY).alias("people_kept")
    )
    return materialize(
        purged_counts.join(retained_counts, _LAYER_DAY_KEY, "left").fillna(0),
        "purge-report",
    )


def _union_layers_with_load_day(tables: dict[str, DataFrame]) -> DataFrame:
    load_day = load_date(coalesce("insert_ts", "vendor_ts"))
    return union_layers(**tables).withColumn("load_day", load_day)


def travel_retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge inactive people and closed versions past the 90-day retention period, and report counts."""
    tables = (
        table.read(spark, data_dir)
        for table in (TRAVEL_RAW, TRAVEL_HISTORY, TRAVEL_LATEST)
    )
    return purge_expired_rows(*tables, new_scratch_path(spark, "purged"))
