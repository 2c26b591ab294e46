"""Bulk loading of CSV deliveries into a typed raw table, exactly once per file."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when
from pyspark.sql.types import StructType

from varve.operators.coerce import (
    first_validation_error,
    storage_schema,
    try_coerce_schema,
)
from varve.operators.relational import with_ingest_timestamp
from varve.schemas import LONG, TEXT, TIME, build_schema
from varve.sources.csv import UNQUOTED, CsvFormat, parse_csv_fields, mark_data_lines
from varve.sources.deliveries import (
    DELIVERY_KEY,
    get_earliest_new_deliveries,
    read_lines,
    list_staged_files,
)
from varve.sources.tables import INITIAL_BATCH, AppendTable, create_empty_df

LINEAGE_SCHEMA = build_schema(source_filename=TEXT, insert_ts=TIME)
REJECTED_LINES_SCHEMA = build_schema(*LINEAGE_SCHEMA, line_text=TEXT, fault=TEXT)
LOADED_FILES_SCHEMA = build_schema(
    file_name=TEXT, arrived_at=TIME, rows_loaded=LONG, rows_rejected=LONG
)


def build_raw_schema(feed_schema: StructType) -> StructType:
    """Build a raw table schema: the feed's fields, followed by source file name and load time."""
    return build_schema(*storage_schema(feed_schema), *LINEAGE_SCHEMA)


def with_load_lineage(lines_df: DataFrame) -> DataFrame:
    """Derive the raw table's lineage columns, using the file's arrival time as the load time."""
    renamed_df = lines_df.withColumnRenamed("file_name", "source_filename")
    return with_ingest_timestamp(renamed_df, col("arrived_at"))


def classify_lines(
    lines_df: DataFrame, feed_schema: StructType, csv_format: CsvFormat
) -> DataFrame:
    """Parse scanned lines into raw rows with an ``outcome`` of loaded, rejected or skipped.

    Invalid lines keep their ``line_text``, and ``fault`` holds their first validation error.
    """
    parsed_df = parse_csv_fields(
        mark_data_lines(lines_df, csv_format), feed_schema.names, csv_format
    )
    quoting_error = when(~csv_format.is_well_formed("line_text"), "misused_quotes")
    validated_df = parsed_df.withColumn(
        "fault", coalesce(quoting_error, first_validation_error(feed_schema))
    )
    is_invalid = isnotnull("fault")
    outcome = when(~col("is_data"), "skipped").when(is_invalid, "rejected")
    return with_load_lineage(try_coerce_schema(validated_df, feed_schema)).select(
        *build_raw_schema(feed_schema).names,
        when(is_invalid, col("line_text")).alias("line_text"),
        "fault",
        outcome.otherwise("loaded").alias("outcome"),
    )


class RawLoadTarget:
    """A raw table, its quarantine table for rejected lines, and its file load history."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: StructType,
        csv_format: CsvFormat = UNQUOTED,
    ):
        self.spark = spark
        self.fields = fields
        self.csv_format = csv_format
        self.raw = AppendTable(spark, f"{folder}/raw", build_raw_schema(fields))
        self.rejected = AppendTable(
            spark, f"{folder}/rejected_lines", REJECTED_LINES_SCHEMA
        )
        self.loaded_files = AppendTable(
            spark, f"{folder}/loaded_files", LOADED_FILES_SCHEMA
        )
        self._sorted_out = AppendTable(spark, f"{folder}/sorted_out", LINEAGE_SCHEMA)

    def adopt(self, existing_df: DataFrame) -> None:
        """Import an existing raw table as batch 0 and record its files as loaded."""
        self.raw.commit(INITIAL_BATCH, existing_df)
        initial_df = self.raw.read_batch(INITIAL_BATCH)
        file_counts_df = initial_df.groupBy(*LINEAGE_SCHEMA.names).agg(
            count("*"), lit(None).cast(LONG)
        )
        self.loaded_files.commit(
            INITIAL_BATCH, file_counts_df.toDF(*LOADED_FILES_SCHEMA.names)
        )

    def unloaded(self, files_df: DataFrame) -> DataFrame:
        """Filter a listing to the earliest delivery of each file name not yet loaded."""
        return get_earliest_new_deliveries(files_df, self.loaded_files.read())

    def load_lines(self, lines_df: DataFrame, batch_id: int) -> None:
        """Load valid lines into the raw table and quarantine the invalid ones.

        A single write partitions the lines by outcome. The partitions are then moved to their
        tables, and the load history is derived from the written data. Retrying with the same batch
        ID completes a failed load; files that arrived in between are left for the next load.
        """
        classified_df = classify_lines(lines_df, self.fields, self.csv_format)
        self._sorted_out.save_batch(
            batch_id, classified_df.write.partitionBy("outcome").format("parquet")
        )
        self._publish(batch_id)

    def finish_loads(self) -> None:
        """Complete any load that failed after its lines were written."""
        for batch_id in self._sorted_out.batch_ids_ahead_of(self.loaded_files):
            self._publish(batch_id)

    def reserve_batch(self) -> int:
        """Commit an empty load and return its batch ID for downstream tables to use."""
        batch_id = self.loaded_files.next_batch_id()
        self._sorted_out.commit(batch_id, create_empty_df(self.spark, LINEAGE_SCHEMA))
        self._publish(batch_id)
        return batch_id

    def _publish(self, batch_id: int) -> None:
        batch_path = self._sorted_out.batch_path(batch_id)
        self.raw.take_batch(batch_id, f"{batch_path}/outcome=loaded")
        self.rejected.take_batch(batch_id, f"{batch_path}/outcome=rejected")

        tables_by_outcome = {
            "loaded": self.raw,
            "rejected": self.rejected,
            "skipped": self._sorted_out,
        }
        outcome_dfs = [
            table.read_batch(batch_id).select(
                *LINEAGE_SCHEMA.names, lit(outcome).alias("outcome")
            )
            for outcome, table in tables_by_outcome.items()
        ]
        grouped_by_file = (
            reduce(DataFrame.union, outcome_dfs)
            .toDF(*DELIVERY_KEY, "outcome")
            .groupBy(*DELIVERY_KEY)
        )
        file_counts_df = grouped_by_file.agg(
            count_if(col("outcome") == "loaded").alias("rows_loaded"),
            count_if(col("outcome") == "rejected").alias("rows_rejected"),
        )
        self.loaded_files.commit(batch_id, file_counts_df)


def copy_into(
    target: RawLoadTarget,
    folder: str,
    batch_id: int,
    glob: str = "*",
    regex: str | None = None,
) -> None:
    """Append the folder's matching CSV files to the raw table, skipping file names already loaded."""
    new_files_df = target.unloaded(list_staged_files(target.spark, folder, glob, regex))
    target.load_lines(read_lines(new_files_df), batch_id)
