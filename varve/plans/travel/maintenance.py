"""Audit and repair the stored travel tables after failed or missed runs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    struct,
    when,
)

from varve.functions.compare import any_changed
from varve.functions.dates import timestamp_ntz_literal
from varve.operators.end_dated import lead_end_date, merge_late_arrivals
from varve.operators.relational import distinct_keys
from varve.operators.skew import filter_by_keys
from varve.operators.temporal import audit_version_chains, merge_periods
from varve.plans.datasets import TRAVEL_HISTORY, TRAVEL_LATEST, TRAVEL_RAW
from varve.plans.travel.dimensions import (
    PERSON_KEY,
    TRIP_VALUE_COLUMNS,
    HISTORY_SPEC,
    raw_to_versions,
)
from varve.session import materialize, new_scratch_path, write_table


def audit_history(history_df: DataFrame) -> DataFrame:
    """Find people without exactly one open version, or with inverted versions, gaps or overlaps."""
    audit_df = audit_version_chains(history_df, HISTORY_SPEC)
    return audit_df.where(
        "open_versions <> 1 OR inverted_versions + gap_count + overlap_count > 0"
    )


def repair_history(history_df: DataFrame, path: str) -> DataFrame:
    """Recompute end dates so each person's versions are contiguous; write and return the result.

    Versions within a day are still ordered by their stored end dates, so valid chains are
    unchanged. The stored date is kept as ``old_end_dt``. Rows with a null key are left as is.
    """
    with_old_end = history_df.withColumn("old_end_dt", col("end_dt"))
    repair_spec = replace(HISTORY_SPEC, order=("old_end_dt", *HISTORY_SPEC.order))
    end_dated_df = lead_end_date(
        with_old_end.dropna(subset=PERSON_KEY).drop("end_dt"), repair_spec
    )
    repaired_df = write_table(
        with_old_end.where(isnull("person_id")).unionByName(end_dated_df), path
    )

    open_version_count = count_if(HISTORY_SPEC.is_open()).alias("open_versions")
    counts_df = (
        repaired_df.dropna(subset=PERSON_KEY)
        .groupBy(*PERSON_KEY)
        .agg(open_version_count)
    )
    if invalid_row := counts_df.where("open_versions <> 1").first():
        raise RuntimeError(
            f"the repaired history in {path} is still broken: {invalid_row.asDict()}"
        )
    return repaired_df


def missed_rows(raw_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return raw rows that predate the history's latest load and whose files are missing from it.

    Rows with a null key are excluded.
    """
    high_watermark = history_df.agg(F.max("vendor_ts")).first()[0]
    if high_watermark is None:
        return raw_df.limit(0)
    older_df = raw_df.dropna(subset=PERSON_KEY).where(
        col("insert_ts") < timestamp_ntz_literal(high_watermark)
    )
    file_key = ["source_filename"]
    missed_files = distinct_keys(older_df, file_key).join(
        distinct_keys(history_df, file_key), file_key, "left_anti"
    )
    return filter_by_keys(older_df, missed_files)


def backfill_history(history_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Merge :func:`missed_rows` into the history using :func:`merge_late_arrivals`.

    This is idempotent, since the result contains the files that were missed.
    """
    late_df = materialize(
        raw_to_versions(missed_rows(raw_df, history_df)), "missed-rows"
    )
    return merge_late_arrivals(history_df, late_df, HISTORY_SPEC)


def reconcile_latest(history_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return a ``finding`` for each person whose latest-state rows and open versions differ."""
    state = struct(*TRAVEL_LATEST.schema.names)

    def aggregate_by_person(
        df: DataFrame, count_alias: str, state_alias: str
    ) -> DataFrame:
        grouped = df.dropna(subset=PERSON_KEY).groupBy(*PERSON_KEY)
        return grouped.agg(
            count("*").alias(count_alias), F.max(state).alias(state_alias)
        )

    open_df = aggregate_by_person(
        history_df.where(HISTORY_SPEC.is_open()), "open_versions", "version"
    )
    joined_df = open_df.join(
        aggregate_by_person(latest_df, "latest_rows", "state"), PERSON_KEY, "full"
    ).fillna(0)
    compare_columns = [
        name for name in TRAVEL_LATEST.schema.names if name != "person_name"
    ]
    finding = (
        when(col("latest_rows") == 0, "missing_latest")
        .when(col("open_versions") == 0, "no_open_version")
        .when(greatest("open_versions", "latest_rows") > 1, "several_rows")
        .when(any_changed(col("version"), col("state"), compare_columns), "stale")
        .when(any_changed(col("version"), col("state"), ["person_name"]), "name_only")
    )
    findings = joined_df.select(
        *PERSON_KEY, finding.alias("finding"), "open_versions", "latest_rows"
    )
    return findings.where(isnotnull("finding"))


def travel_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the people whose stored history fails the integrity checks."""
    return audit_history(TRAVEL_HISTORY.read(spark, data_dir))


def travel_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute end dates corrupted by failed runs and list the versions that changed."""
    history_df = TRAVEL_HISTORY.read(spark, data_dir)
    repaired_df = repair_history(
        history_df, new_scratch_path(spark, "repaired-history")
    )
    return repaired_df.where("end_dt <> old_end_dt").select(
        *TRAVEL_LATEST.schema.names, "old_end_dt", col("end_dt").alias("new_end_dt")
    )


def travel_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missed loads into the history and return all versions of the affected people."""
    history_df = TRAVEL_HISTORY.read(spark, data_dir)
    raw_df = TRAVEL_RAW.read(spark, data_dir)
    backfilled_df = write_table(
        backfill_history(history_df, raw_df), new_scratch_path(spark, "backfilled")
    )
    return backfilled_df.where(isnotnull("is_late"))


def travel_history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted history without versions that were never valid or that changed nothing."""
    compacted_df = merge_periods(
        TRAVEL_HISTORY.read(spark, data_dir), HISTORY_SPEC, TRIP_VALUE_COLUMNS
    )
    return write_table(compacted_df, new_scratch_path(spark, "compacted-history"))


def travel_latest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every mismatch between the latest-state table and the history's open versions."""
    history_df = TRAVEL_HISTORY.read(spark, data_dir)
    latest_df = TRAVEL_LATEST.read(spark, data_dir)
    return reconcile_latest(history_df, latest_df)
