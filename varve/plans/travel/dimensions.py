"""Incrementally load the travel history (SCD2) and latest-state (SCD1) tables from raw rows.

Each load day is one logical batch. Every raw row becomes a version, and a later load takes
precedence even if its travel date is older.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, isnull, lit

from varve.functions.dates import load_date
from varve.operators.end_dated import (
    EndDatedLayout,
    lead_end_date,
    scd2_by_date,
    merge_late_arrivals,
    split_late_arrivals,
)
from varve.operators.merge import scd1_latest
from varve.operators.relational import project_rename
from varve.operators.sequence import last_per_key
from varve.operators.skew import filter_by_batch_keys, split_by_keys
from varve.plans.datasets import TRAVEL_HISTORY, TRAVEL_LATEST, TRAVEL_RAW
from varve.schemas import DATE, LONG, TEXT, build_schema
from varve.session import new_scratch_path, temporary_tables
from varve.sources.catalog import derive_namespace, publish_table
from varve.sources.keyed import KeyedTable
from varve.sources.tables import AppendTable, create_empty_df

PERSON_KEY = ["person_id"]
HISTORY_SPEC = EndDatedLayout(
    keys=("person_id",), ts="vendor_ts", end="end_dt", order=("travel_date",)
)
# The business attributes of a version.
TRIP_VALUE_COLUMNS = [
    "person_name",
    "flight_id",
    "source",
    "destination",
    "travel_date",
]

STORED_LATEST_SCHEMA = build_schema(*TRAVEL_LATEST.schema, inserted_on=DATE)
COMBINED_LAYERS_SCHEMA = build_schema(*build_schema(layer=TEXT), *TRAVEL_HISTORY.schema)


@dataclass(frozen=True)
class TableNames:
    """Catalog names of the history and latest-state tables."""

    schema: str
    history: str = "travel_history"
    latest: str = "travel_latest"


def raw_to_versions(raw_df: DataFrame) -> DataFrame:
    """Rename the raw columns to match the dimension tables."""
    return project_rename(
        raw_df, dict(zip(TRAVEL_RAW.schema.names, TRAVEL_LATEST.schema.names))
    )


def get_last_daily_versions(versions: DataFrame) -> DataFrame:
    """Return the last version per person and load day, i.e. the one open at the end of that day."""
    with_load_day = versions.withColumn("load_day", HISTORY_SPEC.start())
    return last_per_key(
        with_load_day, [*PERSON_KEY, "load_day"], HISTORY_SPEC.order
    ).drop("load_day")


def build_latest_state(versions: DataFrame) -> DataFrame:
    """Build the latest state from scratch using end-dated versions."""
    empty_df = create_empty_df(versions.sparkSession, STORED_LATEST_SCHEMA)
    return _upsert_latest(
        empty_df, versions.where(HISTORY_SPEC.has_length()), null_safe=True
    )


def union_layers(**tables: DataFrame) -> DataFrame:
    """Union the tables, tagging each row with its table's name in a ``layer`` column."""
    tagged_dfs = (
        df.select(lit(name).alias("layer"), "*") for name, df in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


class TravelDimensions:
    """Manages the history and latest-state tables and their late-arriving rows in one directory.

    ``added_in`` records the batch that added a version, and ``inserted_on`` the load day that
    inserted a latest-state row. A batch writes only the rows for its own person keys, except for a
    bulk load, which skips the key lookup and writes all live rows. Reapplying a batch id is a
    no-op. If ``names`` is set, each completed batch is published to the catalog.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, names: TableNames | None = None
    ):
        history_schema = build_schema(*TRAVEL_HISTORY.schema, added_in=LONG)
        self.names = names
        self.history = KeyedTable(
            spark,
            f"{base_dir}/history",
            history_schema,
            PERSON_KEY,
            HISTORY_SPEC.is_open(),
        )
        self.latest = KeyedTable(
            spark, f"{base_dir}/latest", STORED_LATEST_SCHEMA, PERSON_KEY
        )
        self.late_rows = AppendTable(
            spark, f"{base_dir}/late_rows", TRAVEL_LATEST.schema
        )
        self.withdrawn = AppendTable(
            spark, f"{base_dir}/withdrawn", COMBINED_LAYERS_SCHEMA
        )

    def publish(self) -> None:
        """Publish the current snapshot of both tables to the catalog, if names are configured."""
        if names := self.names:
            history_name = f"{names.schema}.{names.history}"
            latest_name = f"{names.schema}.{names.latest}"
            publish_table(self.history, history_name, TRAVEL_HISTORY.schema.names)
            publish_table(self.latest, latest_name, TRAVEL_LATEST.schema.names)

    def read_history(self) -> DataFrame:
        """Return all versions."""
        return self.history.read().drop("added_in")

    def read_latest(self) -> DataFrame:
        """Return each person's latest state."""
        return self.latest.read().drop("inserted_on")

    def read_late(self) -> DataFrame:
        """Return the late-arriving rows that have not been backfilled into the history."""
        rollback_ids = self.withdrawn.batch_ids()
        backfill_ids = (
            rewrite_id
            for rewrite_id in self.history.rewrites()
            if rewrite_id not in rollback_ids
        )
        return self.late_rows.read_after(max(backfill_ids, default=0))

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        """Apply a batch to both tables. After a failure, retry with the same arguments."""
        self.update_history(raw_df, batch_id)
        self.update_latest(batch_id)
        self.publish()

    def update_history(self, raw_df: DataFrame, batch_id: int) -> None:
        """Close the open versions for the batch's keys and append the batch as new versions.

        If an earlier batch loaded part of a load day, that day's open versions are end-dated again
        together with the new rows, so the result is independent of how a day is split into batches.
        """
        if not self.history.has_batch(batch_id):
            batch_df = raw_to_versions(raw_df).withColumn(
                "added_in", lit(batch_id).cast(LONG)
            )
            is_bulk = self.history.is_bulk(batch_df)
            target_df = (
                self.history.read_live() if is_bulk else self.history.read_for(batch_df)
            )
            updated_df = scd2_by_date(
                target_df, batch_df, HISTORY_SPEC, provisional=isnotnull("added_in")
            )
            self.history.commit(
                batch_id,
                updated_df,
                set_aside=isnull(HISTORY_SPEC.end),
                complete=is_bulk,
            )
        self.late_rows.take_batch(batch_id, self.history.set_aside_path(batch_id))

    def update_latest(self, batch_id: int) -> None:
        """Upsert the end-of-day versions added by a history batch into the latest state."""
        if self.latest.has_batch(batch_id):
            return
        daily_versions = self.history.read_batch(batch_id).where(
            HISTORY_SPEC.has_length()
        )
        new_versions = daily_versions.where(col("added_in") == batch_id)
        if not self.latest.batch_ids():
            self.latest.commit(
                batch_id,
                _upsert_latest(self.latest.read_live(), new_versions, null_safe=True),
            )
            return
        load_days = new_versions.agg(collect_set(HISTORY_SPEC.start())).first()[0]
        in_load_days = HISTORY_SPEC.start().isin(load_days)
        is_first_day = col("inserted_on").eqNullSafe(HISTORY_SPEC.start())
        load_day_versions = daily_versions.where(isnotnull("added_in") & in_load_days)
        if self.latest.is_bulk(new_versions):
            live_df = self.latest.read_live()
            is_earlier_batch = col("added_in") != batch_id
            if (
                live_df.where(in_load_days).isEmpty()
                and load_day_versions.where(is_earlier_batch).isEmpty()
            ):
                self.latest.commit(
                    batch_id,
                    _upsert_latest(live_df, new_versions, null_safe=True),
                    complete=True,
                )
                return
        # If a load day spans batches, its last version may change. People first inserted on that
        # day are reinserted so that they get the name from that version.
        target_df = self.latest.read_for(new_versions).where(
            ~(is_first_day & in_load_days)
        )
        updates_df = filter_by_batch_keys(load_day_versions, new_versions, PERSON_KEY)
        self.latest.commit(
            batch_id, _upsert_latest(target_df, updates_df, null_safe=True)
        )

    def backfill(self, batch_id: int) -> None:
        """Rewrite the history with the rows from :meth:`read_late` merged in chronological order.

        These rows predate the open versions for their keys, so the latest state is not affected.
        The rewrite also compacts the closed versions of all earlier batches into one directory.
        """
        if self.history.has_batch(batch_id):
            return
        backfilled_df = merge_late_arrivals(
            self.history.read(), self.read_late(), HISTORY_SPEC
        )
        self.history.rewrite(batch_id, backfilled_df)

    def withdraw(self, load_day: date, batch_id: int) -> None:
        """Roll back one load day by moving its rows from both tables to ``withdrawn``.

        All later loads are preserved. End dates and the latest state are recomputed for the
        affected people. After a failure, retry with the same arguments.
        """
        history_df = self.history.read(before=batch_id)
        latest_df = self.latest.read(before=batch_id)
        combined_df = union_layers(history=history_df, latest=latest_df)
        self.withdrawn.commit(
            batch_id, combined_df.where(HISTORY_SPEC.start() == load_day)
        )
        self.finish_withdrawal(batch_id)

    def finish_withdrawal(self, batch_id: int) -> None:
        """Apply the rollback recorded in a batch of ``withdrawn`` to both tables."""
        withdrawn_df = self.withdrawn.read_batch(batch_id)
        is_retained = ~HISTORY_SPEC.start().eqNullSafe(
            withdrawn_df.agg(F.max(HISTORY_SPEC.start())).first()[0]
        )
        affected_keys = withdrawn_df.select(*PERSON_KEY).dropna().distinct()
        if not self.history.has_batch(batch_id):
            affected_df, unaffected_df = split_by_keys(
                self.history.read().where(is_retained), affected_keys
            )
            end_dated_df = lead_end_date(
                affected_df.drop(HISTORY_SPEC.end), HISTORY_SPEC
            )
            self.history.rewrite(batch_id, end_dated_df.unionByName(unaffected_df))
        if not self.latest.has_batch(batch_id):
            versions, _ = split_by_keys(self.history.read(), affected_keys)
            _, unaffected_df = split_by_keys(
                self.latest.read().where(is_retained), affected_keys
            )
            self.latest.rewrite(
                batch_id, build_latest_state(versions).unionByName(unaffected_df)
            )
        self.publish()

    def merge_latest(self, raw_df: DataFrame, batch_id: int) -> None:
        """Upsert complete load days directly into the latest state, for feeds without a history."""
        if self.latest.has_batch(batch_id):
            return
        target_df = self.latest.read_for(raw_df)
        with temporary_tables(raw_df.sparkSession):
            on_time_df, late_df = split_late_arrivals(
                raw_to_versions(raw_df), target_df, HISTORY_SPEC
            )
            self.late_rows.commit(batch_id, late_df)
            self.latest.commit(
                batch_id,
                _upsert_latest(
                    target_df, get_last_daily_versions(on_time_df), null_safe=False
                ),
            )


def _upsert_latest(
    latest_df: DataFrame, daily_versions: DataFrame, null_safe: bool
) -> DataFrame:
    updates_df = daily_versions.withColumn("inserted_on", HISTORY_SPEC.start())
    insert_only_columns = ["person_name", "inserted_on"]
    return scd1_latest(
        latest_df,
        updates_df,
        PERSON_KEY,
        HISTORY_SPEC.ts,
        insert_only_columns,
        null_safe,
    )


def travel_history_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending raw rows to the stored history and return the full updated history."""
    tables = TravelDimensions(spark, new_scratch_path(spark, "travel"))
    tables.history.start_from(TRAVEL_HISTORY.read(spark, data_dir))
    tables.update_history(TRAVEL_RAW.read(spark, data_dir), batch_id=1)
    return tables.read_history()


def travel_late_rows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending raw rows, backfill the late arrivals and return the full history."""
    tables = TravelDimensions(spark, new_scratch_path(spark, "travel"))
    tables.history.start_from(TRAVEL_HISTORY.read(spark, data_dir))
    tables.update_history(TRAVEL_RAW.read(spark, data_dir), batch_id=1)
    tables.backfill(batch_id=2)
    return tables.read_history()


def travel_latest_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's last version into the stored latest state, keeping the original name."""
    tables = TravelDimensions(spark, new_scratch_path(spark, "travel"))
    tables.latest.start_from(TRAVEL_LATEST.read(spark, data_dir))
    tables.merge_latest(TRAVEL_RAW.read(spark, data_dir), batch_id=1)
    return tables.read_latest()


def travel_load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the bad load of 18 April in the stored history and latest state; return both."""
    tables = TravelDimensions(spark, new_scratch_path(spark, "travel"))
    tables.history.start_from(TRAVEL_HISTORY.read(spark, data_dir))
    tables.latest.start_from(TRAVEL_LATEST.read(spark, data_dir))
    tables.withdraw(date(2024, 4, 18), batch_id=1)
    return union_layers(history=tables.read_history(), latest=tables.read_latest())


def count_catalog_tables(spark: SparkSession, names: TableNames) -> DataFrame:
    """Count rows, people and open versions per load day, querying the tables by catalog name."""
    return spark.sql(
        """
        SELECT 'history' AS layer, date(vendor_ts) AS vendor_day, count(*) AS row_count,
               count(DISTINCT person_id) AS people, count_if(end_dt = :open_end) AS open_rows
        FROM IDENTIFIER(:history) GROUP BY ALL
        UNION ALL
        SELECT 'latest', date(vendor_ts), count(*), count(DISTINCT person_id), NULL
        FROM IDENTIFIER(:latest) GROUP BY ALL
        """,
        {
            "open_end": HISTORY_SPEC.open_end,
            "history": f"{names.schema}.{names.history}",
            "latest": f"{names.schema}.{names.latest}",
        },
    )


def travel_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply raw rows day by day, counting the catalog tables from another session after each."""
    work_dir = new_scratch_path(spark, "travel")
    raw_df = TRAVEL_RAW.read(spark, data_dir)
    tables = TravelDimensions(spark, work_dir, TableNames(derive_namespace(work_dir)))
    reader_session = spark.newSession()
    tables.publish()
    counts_schema = build_schema(
        *build_schema(after_day=DATE),
        *count_catalog_tables(reader_session, tables.names).schema,
    )
    counts_table = AppendTable(spark, f"{work_dir}/counts", counts_schema)
    load_day = load_date("insert_ts")
    for batch_id, day in enumerate(
        sorted(raw_df.agg(collect_set(load_day)).first()[0]), start=1
    ):
        tables.apply(raw_df.where(load_day == day), batch_id)
        counts_df = count_catalog_tables(reader_session, tables.names)
        counts_table.commit(batch_id, counts_df.withColumn("after_day", lit(day)))
    return counts_table.read()
