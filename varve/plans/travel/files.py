"""Stage, scan, validate and load delivered travel files.

The checks take *recorded lines*: ``file_name``, ``arrived_at``, ``line_no`` and ``line_text``.
Use ``number_lines(read_matching_files(...))`` to build such a DataFrame from any directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    conv,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    when,
)

from varve.functions.text import full_match, glob_match, prefix_match
from varve.operators.coerce import coerce_schema, field_faults, first_validation_error
from varve.operators.skew import filter_by_keys, with_key_aggregates
from varve.plans.datasets import TRAVEL_CSV_LINES, TRAVEL_RAW, TRIP_FIELDS
from varve.schemas import LONG, TEXT, TIME, build_schema
from varve.session import materialize, new_scratch_path, temporary_tables, write_table
from varve.sources.bulk_load import RawLoadTarget, copy_into, with_load_lineage
from varve.sources.catalog import derive_namespace, register_table, read_table
from varve.sources.csv import (
    UNQUOTED,
    CsvFormat,
    parse_csv_fields,
    parse_csv_rows,
    is_blank,
)
from varve.sources.deliveries import (
    DELIVERY_KEY,
    read_matching_files,
    get_earliest_new_deliveries,
    read_lines,
    compress_to_stage,
    list_staged_files,
)
from varve.sources.replay import build_delivery_writer
from varve.sources.tables import INITIAL_BATCH, AppendTable, BatchFolder

# File name patterns for uploading from the landing directory and for loading from the stage.
UPLOAD_GLOB = "travel_history*.csv"
LOAD_PATTERN = ".*travel_history.*[.]csv.*"

POSITIONAL_FIELDS = ["c1", "c2", "c3", "c4", "c5", "c6"]
LOAD_HISTORY_SCHEMA = build_schema(
    file_name=TEXT,
    arrived_at=TIME,
    load_status=TEXT,
    rows_loaded=LONG,
    bad_lines=LONG,
    first_bad_line=LONG,
)


def _is_data_line(header_lines: int = 1) -> Column:
    return (col("line_no") > header_lines) & ~is_blank()


def data_lines(recorded_lines: DataFrame, header_lines: int = 1) -> DataFrame:
    """Return the non-blank lines after the header of each delivery."""
    return recorded_lines.where(_is_data_line(header_lines))


def get_first_delivery_lines(recorded_lines: DataFrame, glob: str) -> DataFrame:
    """Return the lines of the earliest delivery of each file name matching ``glob``."""
    first_deliveries = recorded_lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    return filter_by_keys(
        recorded_lines, first_deliveries.where(glob_match("file_name", glob))
    )


def replay_deliveries(
    recorded_lines: DataFrame, output_dir: str, compression: str = "none"
) -> str:
    """Write the recorded deliveries as files to ``output_dir`` in one batch and return its path."""
    batch_folder = BatchFolder(recorded_lines.sparkSession, output_dir)
    batch_folder.save_batch(
        batch_folder.next_batch_id(), build_delivery_writer(recorded_lines, compression)
    )
    return output_dir


def describe_stage(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Return the line count, uncompressed size and stored size for each staged file name."""
    lines_by_name = read_matching_files(spark, stage_dir).groupBy("file_name")
    files_by_name = list_staged_files(spark, stage_dir).groupBy("file_name")
    return lines_by_name.agg(
        count("*").alias("line_count"),
        F.sum(octet_length("line_text") + 1).alias("text_bytes"),
    ).join(files_by_name.agg(F.sum("stored_bytes").alias("staged_bytes")), "file_name")


def scan_quoted(
    spark: SparkSession,
    input_dir: str,
    quarantine_path: str,
    separator: str = ",",
    quote: str = '"',
) -> DataFrame:
    """Parse the earliest delivery of each file name as quoted CSV, returning string fields.

    Lines with malformed quoting are written to ``quarantine_path``.
    """
    csv_format = CsvFormat(separator, quote)
    lines = read_lines(
        get_earliest_new_deliveries(list_staged_files(spark, input_dir, UPLOAD_GLOB))
    )
    parsed_df = parse_csv_rows(lines, POSITIONAL_FIELDS, csv_format)
    is_well_formed = csv_format.is_well_formed("line_text")
    write_table(
        parsed_df.where(~is_well_formed).select(*DELIVERY_KEY, "line_text"),
        quarantine_path,
    )
    return _select_positional_fields(parsed_df.where(is_well_formed))


def scan_stage(files: DataFrame, csv_format: CsvFormat = UNQUOTED) -> DataFrame:
    """Return the untyped fields and file name from the earliest delivery of each listed file."""
    return _select_positional_fields(
        parse_csv_rows(
            read_lines(get_earliest_new_deliveries(files)),
            POSITIONAL_FIELDS,
            csv_format,
        )
    )


def _select_positional_fields(df: DataFrame) -> DataFrame:
    return df.select(*POSITIONAL_FIELDS, col("file_name").alias("source_filename"))


def find_rejects(
    recorded_lines: DataFrame, glob: str = UPLOAD_GLOB, csv_format: CsvFormat = UNQUOTED
) -> DataFrame:
    """Return each field in the files to load that violates the raw schema, along with its line."""
    lines = data_lines(
        get_first_delivery_lines(recorded_lines, glob), csv_format.header_lines
    )
    errors_df = field_faults(
        parse_csv_fields(lines, TRIP_FIELDS.names, csv_format), TRIP_FIELDS
    )
    return errors_df.drop(*TRIP_FIELDS.names, "arrived_at")


class StrictLoader:
    """Loads each file all-or-nothing and records every delivery's status in a load history.

    One invalid value fails the whole file. The sender can then redeliver it under the same name.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.raw = AppendTable(spark, f"{base_dir}/raw", TRAVEL_RAW.schema)
        self.load_history = AppendTable(
            spark, f"{base_dir}/load_history", LOAD_HISTORY_SCHEMA
        )

    def load(self, recorded_lines: DataFrame, batch_id: int) -> None:
        """Validate the deliveries, then append the rows of the files that pass."""
        if self.load_history.has_batch(batch_id):
            return
        with temporary_tables(recorded_lines.sparkSession):
            load_results = materialize(self._decide(recorded_lines), "load-outcomes")
            accepted_keys = load_results.where("load_status = 'loaded'").select(
                *DELIVERY_KEY
            )
            parsed_df = parse_csv_fields(
                filter_by_keys(data_lines(recorded_lines), accepted_keys),
                TRIP_FIELDS.names,
            )
            self.raw.commit(
                batch_id, with_load_lineage(coerce_schema(parsed_df, TRIP_FIELDS))
            )
            self.load_history.commit(batch_id, load_results)

    def _decide(self, recorded_lines: DataFrame) -> DataFrame:
        is_data = _is_data_line()
        bad_line_no = when(
            is_data & first_validation_error(TRIP_FIELDS).isNotNull(), col("line_no")
        )
        validated_df = parse_csv_fields(recorded_lines, TRIP_FIELDS.names).withColumn(
            "bad_line", bad_line_no
        )
        delivery_stats = validated_df.groupBy(*DELIVERY_KEY).agg(
            count_if(is_data).alias("data_lines"),
            count("bad_line").alias("bad_lines"),
            F.min("bad_line").alias("first_bad_line"),
        )
        previous_loads = self.load_history.read().where("load_status = 'loaded'")
        loaded_names = previous_loads.select("file_name", lit(True).alias("is_taken"))
        combined_df = materialize(delivery_stats, "deliveries").unionByName(
            loaded_names, allowMissingColumns=True
        )
        file_name_aggs = {
            "first_clean": F.min(when(col("bad_lines") == 0, col("arrived_at"))),
            "was_loaded": bool_or("is_taken"),
        }
        deliveries = with_key_aggregates(
            combined_df, ["file_name"], file_name_aggs
        ).where(isnull("is_taken"))
        status = col("load_status")
        with_status = deliveries.withColumn(
            "load_status",
            when(~glob_match("file_name", UPLOAD_GLOB), "ignored")
            .when(expr("was_loaded OR first_clean < arrived_at"), "skipped")
            .when(col("bad_lines") > 0, "failed")
            .otherwise("loaded"),
        )
        return with_status.withColumns(
            {
                "rows_loaded": when(status == "loaded", col("data_lines")).otherwise(0),
                "bad_lines": when(status == "failed", col("bad_lines")),
                "first_bad_line": when(status == "failed", col("first_bad_line")),
            }
        )


def classify_file_names(recorded_lines: DataFrame) -> DataFrame:
    """Report which patterns each file name matches and whether it is safe to archive by prefix."""
    delivery_count = count_distinct("arrived_at").alias("deliveries")
    files = recorded_lines.groupBy("file_name").agg(delivery_count)
    disposition = (
        when(col("matches_upload"), "archive")
        .when(col("matches_archive"), "hold")
        .otherwise("ignore")
    )
    return files.withColumns(
        {
            "matches_upload": glob_match("file_name", UPLOAD_GLOB),
            "matches_load": full_match("file_name", LOAD_PATTERN),
            "matches_archive": prefix_match("file_name", UPLOAD_GLOB),
        }
    ).withColumn("disposition", disposition)


def find_duplicate_files(recorded_lines: DataFrame) -> DataFrame:
    """Classify each delivery that has data lines as ``original``, ``duplicate`` or ``rewritten``.

    Content is fingerprinted by summing 180 bits of each line's SHA-256. The sums ignore line order,
    count duplicate lines and allow partial aggregation, so no file is shuffled to a single task.
    """
    digest = when(_is_data_line(), sha2("line_text", 256))
    digest_sums = [
        F.sum(conv(substring("digest", start, 15), 16, 10).cast("decimal(38,0)"))
        for start in (1, 16, 31)
    ]
    fingerprints = (
        recorded_lines.withColumn("digest", digest)
        .groupBy(*DELIVERY_KEY)
        .agg(
            count("digest").alias("data_lines"),
            concat_ws("-", *digest_sums).alias("content"),
        )
    )
    with_first_arrival = with_key_aggregates(
        materialize(fingerprints, "deliveries"),
        ["file_name"],
        {"named_at": F.min("arrived_at")},
    )
    delivery = struct("arrived_at", "file_name")
    with_original_delivery = with_key_aggregates(
        with_first_arrival.where("data_lines > 0"),
        ["content", "data_lines"],
        {"first": F.min(delivery)},
    )
    finding = (
        when(col("first") != delivery, "duplicate")
        .when(col("named_at") < col("arrived_at"), "rewritten")
        .otherwise("original")
    )
    return with_original_delivery.select(
        *DELIVERY_KEY,
        "data_lines",
        col("first.file_name").alias("first_file_name"),
        col("first.arrived_at").alias("first_arrived_at"),
        finding.alias("finding"),
    )


def travel_stage_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the delivered files to a compressed stage and list its contents."""
    work_dir = new_scratch_path(spark, "stage-upload")
    landing_dir = replay_deliveries(
        TRAVEL_CSV_LINES.read(spark, data_dir), f"{work_dir}/drop"
    )
    stage = BatchFolder(spark, f"{work_dir}/stage")
    compress_to_stage(list_staged_files(spark, landing_dir, UPLOAD_GLOB), stage)
    return describe_stage(spark, stage.path)


def travel_stage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query staged files in place, returning untyped fields and the source file name.

    Files matching the upload glob are staged gzipped; all others are staged uncompressed.
    """
    lines = TRAVEL_CSV_LINES.read(spark, data_dir)
    stage_dir = new_scratch_path(spark, "stage")
    is_uploaded = glob_match("file_name", UPLOAD_GLOB)
    replay_deliveries(lines.where(is_uploaded), stage_dir, "gzip")
    replay_deliveries(lines.where(~is_uploaded), stage_dir)
    return scan_stage(list_staged_files(spark, stage_dir, regex=LOAD_PATTERN))


def travel_csv_quoted_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files with quoting enabled, so names containing commas or quotes parse correctly."""
    work_dir = new_scratch_path(spark, "quoted-scan")
    landing_dir = replay_deliveries(
        TRAVEL_CSV_LINES.read(spark, data_dir), f"{work_dir}/drop"
    )
    return scan_quoted(spark, landing_dir, f"{work_dir}/malformed_lines")


def travel_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every invalid field in the delivered files and return a report for the sender."""
    rejects_df = find_rejects(TRAVEL_CSV_LINES.read(spark, data_dir))
    return write_table(rejects_df, new_scratch_path(spark, "field-faults")).drop(
        "line_text"
    )


def travel_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the files not yet loaded to the stored raw table and return the appended rows."""
    work_dir = new_scratch_path(spark, "travel")
    landing_dir = replay_deliveries(
        TRAVEL_CSV_LINES.read(spark, data_dir), f"{work_dir}/drop"
    )
    target = RawLoadTarget(spark, work_dir, TRIP_FIELDS)
    target.adopt(TRAVEL_RAW.read(spark, data_dir))
    copy_into(target, landing_dir, target.loaded_files.next_batch_id(), UPLOAD_GLOB)
    table_name = f"{derive_namespace(work_dir)}.raw"
    register_table(target.raw, table_name)
    return (
        read_table(spark, table_name).where(col("batch") > INITIAL_BATCH).drop("batch")
    )


def travel_csv_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivered file all-or-nothing and return the load history."""
    loader = StrictLoader(spark, new_scratch_path(spark, "strict-load"))
    loader.load(TRAVEL_CSV_LINES.read(spark, data_dir), batch_id=1)
    return loader.load_history.read()


def travel_archive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files that prefix-based archiving would move even though they are never loaded."""
    return classify_file_names(TRAVEL_CSV_LINES.read(spark, data_dir))


def travel_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries that duplicate earlier content or reuse a file name for different content."""
    return find_duplicate_files(TRAVEL_CSV_LINES.read(spark, data_dir))
