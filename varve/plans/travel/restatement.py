"""Restatement of travel files that senders correct by redelivering under the same file name.

A delivery replaces the file's stored rows using a multiset diff: surplus copies are deleted newest
first, missing copies are inserted with the new arrival time as their load time, and all other rows
are unchanged.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lead, lit, row_number

from varve.operators.copies import repeat_rows
from varve.operators.end_dated import scd2_by_date
from varve.operators.skew import lookup_join, filter_by_batch_keys
from varve.plans.datasets import (
    TRAVEL_CSV_LINES,
    TRAVEL_HISTORY,
    TRAVEL_LATEST,
    TRAVEL_RAW,
    TRIP_FIELDS,
)
from varve.plans.travel.dimensions import (
    PERSON_KEY,
    HISTORY_SPEC,
    raw_to_versions,
    build_latest_state,
)
from varve.plans.travel.files import UPLOAD_GLOB, replay_deliveries
from varve.schemas import LONG, TEXT, build_schema
from varve.session import materialize, new_scratch_path, temporary_tables
from varve.sources.bulk_load import (
    LINEAGE_SCHEMA,
    REJECTED_LINES_SCHEMA,
    classify_lines,
)
from varve.sources.csv import UNQUOTED, CsvFormat
from varve.sources.deliveries import read_lines, list_pending_files
from varve.sources.keyed import KeyedTable
from varve.sources.tables import AppendTable, create_empty_df

_FILE = ["source_filename"]
_DELIVERY = LINEAGE_SCHEMA.names
_FILE_TRIP_KEY = [*_FILE, *TRIP_FIELDS.names]
_VALIDATED_LINES_SCHEMA = build_schema(
    *TRAVEL_RAW.schema, line_text=TEXT, fault=TEXT, outcome=TEXT
)
_APPLIED_DELIVERIES_SCHEMA = build_schema(
    *LINEAGE_SCHEMA, rows_added=LONG, rows_removed=LONG
)


class RestatedTables:
    """Raw, history and latest-state tables for a restated feed, with a per-delivery audit log."""

    def __init__(
        self, spark: SparkSession, base_dir: str, csv_format: CsvFormat = UNQUOTED
    ):
        self.csv_format = csv_format
        self.raw = KeyedTable(spark, f"{base_dir}/raw", TRAVEL_RAW.schema, _FILE)
        self.history = KeyedTable(
            spark, f"{base_dir}/history", TRAVEL_HISTORY.schema, PERSON_KEY
        )
        self.latest = KeyedTable(
            spark, f"{base_dir}/latest", TRAVEL_LATEST.schema, PERSON_KEY
        )
        self.rejected = AppendTable(
            spark, f"{base_dir}/rejected_lines", REJECTED_LINES_SCHEMA
        )
        self.applied = AppendTable(
            spark, f"{base_dir}/applied_deliveries", _APPLIED_DELIVERIES_SCHEMA
        )
        self._lines = AppendTable(
            spark, f"{base_dir}/judged_lines", _VALIDATED_LINES_SCHEMA
        )

    def apply(self, files: DataFrame) -> None:
        """Apply the listed deliveries that are newer than the last one applied for their file name.

        Deliveries are applied oldest first, in a single pass. Any failed run is completed first.
        """
        self._finish()
        last_applied = F.max("insert_ts").alias("last_applied")
        applied_files = (
            self.applied.read()
            .groupBy(col("source_filename").alias("file_name"))
            .agg(last_applied)
        )
        is_new = expr("last_applied IS NULL OR arrived_at > last_applied")
        pending_files = files.join(applied_files, "file_name", "left").where(is_new)
        if not pending_files.isEmpty():
            self._lines.append(
                classify_lines(read_lines(pending_files), TRIP_FIELDS, self.csv_format)
            )
            self._finish()

    def _finish(self) -> None:
        for batch_id in self._lines.batch_ids_ahead_of(self.applied):
            with temporary_tables(self.raw.spark):
                self._restate(self._lines.read_batch(batch_id), batch_id)

    def _restate(self, lines: DataFrame, batch_id: int) -> None:
        self.rejected.commit(batch_id, lines.where("outcome = 'rejected'"))
        deliveries = materialize(lines.select(*_DELIVERY).distinct(), "deliveries")
        existing = self.raw.read_for(deliveries, before=batch_id)
        deltas = _compute_row_count_deltas(
            existing, lines.where("outcome = 'loaded'"), deliveries
        )
        deltas = materialize(deltas, "copy-steps")
        restated_rows = repeat_rows(
            deltas.withColumn("_row", F.hash("*")), col("lasting"), "_row"
        )
        self.raw.commit(batch_id, restated_rows, cleared=deliveries)

        changes = deltas.where("turn > 0 AND change <> 0")
        trips = raw_to_versions(
            filter_by_batch_keys(self.raw.read(), changes, PERSON_KEY)
        )
        versions = scd2_by_date(
            create_empty_df(self.raw.spark, TRAVEL_HISTORY.schema), trips, HISTORY_SPEC
        )
        self.history.commit(batch_id, versions, cleared=changes)
        restated_history = filter_by_batch_keys(
            self.history.read_batch(batch_id), changes, PERSON_KEY
        )
        self.latest.commit(
            batch_id, build_latest_state(restated_history), cleared=changes
        )

        by_delivery = changes.unionByName(deliveries, allowMissingColumns=True).groupBy(
            *_DELIVERY
        )
        added, removed = (
            F.sum(greatest(sign * col("change"), lit(0))) for sign in (1, -1)
        )
        self.applied.commit(
            batch_id,
            by_delivery.agg(added, removed).toDF(*_APPLIED_DELIVERIES_SCHEMA.names),
        )


def _compute_row_count_deltas(
    existing: DataFrame, incoming: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compute the row count delta (``change``) and retained copies (``lasting``) per file, trip and load.

    ``turn`` is a sequence number: a file's new deliveries start at 1 and its existing loads end at 0.
    The newest copies are deleted first, so a load's copies are retained only up to the minimum count
    from that load onward.
    """
    file_window = Window.partitionBy(*_FILE).orderBy("insert_ts")
    ranked_deliveries = materialize(
        deliveries.withColumn("turn", row_number().over(file_window)), "turns"
    )
    incoming_counts = incoming.groupBy(*_FILE_TRIP_KEY, "insert_ts").count()

    trip_window = Window.partitionBy(*_FILE_TRIP_KEY)
    seq_no = col("turn")
    load_window = trip_window.orderBy("insert_ts")
    running_columns = {
        "count": F.sum("count").over(load_window),
        "turn": (row_number().over(load_window) - count("*").over(trip_window)).cast(
            "int"
        ),
    }
    existing_counts = (
        existing.groupBy(*_FILE_TRIP_KEY, "insert_ts")
        .count()
        .withColumns(running_columns)
    )
    nonzero_counts = existing_counts.unionByName(
        lookup_join(incoming_counts, ranked_deliveries, _DELIVERY, "inner")
    )

    # Add a zero count when a delivery omits a trip that was in the previous delivery.
    is_missing_next = (
        ~lead(seq_no).over(trip_window.orderBy(seq_no)).eqNullSafe(seq_no + 1)
    )
    dropped_trips = nonzero_counts.withColumn("_left", is_missing_next).where("_left")
    zero_counts = dropped_trips.select(
        *_FILE_TRIP_KEY, (seq_no + 1).alias("turn"), lit(0).alias("count")
    )
    counts = nonzero_counts.unionByName(
        lookup_join(zero_counts, ranked_deliveries, [*_FILE, "turn"], "inner")
    )

    desc_window = trip_window.orderBy(seq_no.desc())
    prev_count = lead("count", 1, 0).over(desc_window)
    min_count = F.min("count").over(desc_window)
    return counts.withColumns(
        {"change": col("count") - prev_count, "lasting": min_count - prev_count}
    )


def travel_file_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deliveries, replacing the earlier rows of redelivered files, and return the history."""
    work_dir = new_scratch_path(spark, "travel")
    drop_dir = replay_deliveries(
        TRAVEL_CSV_LINES.read(spark, data_dir), f"{work_dir}/drop"
    )
    tables = RestatedTables(spark, work_dir)
    tables.apply(list_pending_files(spark, drop_dir, UPLOAD_GLOB))
    return tables.history.read()
