"""Steps that move data between files, services, databases and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from varve.operators.coerce import first_validation_error
from varve.operators.relational import with_ingest_timestamp
from varve.operators.sequence import add_surrogate_key
from varve.plans.datasets import (
    ACTIVITY_RESPONSES,
    POSTS_RAW,
    POSTS_RESPONSES,
    POSTS_TARGET,
    TASK_RUNS,
    TRAVEL_CSV_LINES,
    TRAVEL_HISTORY,
    TRAVEL_LATEST,
    TRAVEL_RAW,
    TRIP_FIELDS,
    Dataset,
)
from varve.plans.feeds.activity import with_sentences
from varve.plans.posts.elements import sighted_posts
from varve.plans.posts.landing import (
    LANDED_SCHEMA,
    RECORDED_SERVICE,
    land_json_payloads,
    classify_responses,
)
from varve.plans.travel.daily import full_reload, create_replay_locations
from varve.plans.travel.files import (
    LOAD_PATTERN,
    POSITIONAL_FIELDS,
    UPLOAD_GLOB,
    data_lines,
    replay_deliveries,
)
from varve.session import batch_snapshot, materialize, new_scratch_path
from varve.sources.bulk_load import RawLoadTarget, copy_into
from varve.sources.catalog import (
    ensure_table,
    insert_select,
    derive_namespace,
    read_table,
)
from varve.sources.csv import parse_csv_fields, read_csv
from varve.sources.deliveries import (
    DELIVERY_KEY,
    read_matching_files,
    number_lines,
    compress_to_stage,
    list_staged_files,
)
from varve.sources.jdbc import embedded_database, jdbc_query, jdbc_write
from varve.sources.rest import build_replay_requests
from varve.sources.tables import AppendTable, BatchFolder
from varve.sources.text import to_json_records, append_text, read_text


def _create_drop_folder(
    spark: SparkSession, data_dir: str, compression: str = "none"
) -> str:
    lines = TRAVEL_CSV_LINES.read(spark, data_dir)
    return replay_deliveries(lines, new_scratch_path(spark, "drop"), compression)


def _create_table(spark: SparkSession, dataset: Dataset) -> str:
    catalog_dir = new_scratch_path(spark, "catalog")
    table_name = f"{derive_namespace(catalog_dir)}.{dataset.name}"
    ensure_table(spark, table_name, dataset.schema, f"{catalog_dir}/{dataset.name}")
    return table_name


def delivered_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read gzipped copies of all delivered files as positional string columns."""
    df = read_csv(
        spark, _create_drop_folder(spark, data_dir, "gzip"), POSITIONAL_FIELDS
    )
    return df.drop("line_text")


def lines_of_matching_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines from the files that match both the upload glob and the load regex."""
    lines = read_matching_files(
        spark, _create_drop_folder(spark, data_dir), UPLOAD_GLOB, LOAD_PATTERN
    )
    return lines.select(*DELIVERY_KEY, "line_text")


def lines_with_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every delivered line with its source file name, arrival time and line number."""
    return number_lines(
        read_matching_files(spark, _create_drop_folder(spark, data_dir))
    )


def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress the travel files into a staging folder and read their lines back."""
    stage = BatchFolder(spark, new_scratch_path(spark, "stage"))
    compress_to_stage(
        list_staged_files(spark, _create_drop_folder(spark, data_dir), UPLOAD_GLOB),
        stage,
    )
    return read_matching_files(spark, stage.path).select(*DELIVERY_KEY, "line_text")


def delivery_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered files and their sizes in bytes without reading their contents."""
    files = list_staged_files(spark, _create_drop_folder(spark, data_dir))
    return files.groupBy(*DELIVERY_KEY).agg(F.sum("stored_bytes").alias("stored_bytes"))


def first_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the files matching the load regex into an empty raw table and return it."""
    target = RawLoadTarget(spark, new_scratch_path(spark, "travel"), TRIP_FIELDS)
    copy_into(
        target, _create_drop_folder(spark, data_dir), batch_id=1, regex=LOAD_PATTERN
    )
    return target.raw.read()


def raw_table_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the raw posts into a catalog table and read it back by name."""
    table_name = _create_table(spark, POSTS_RAW)
    insert_select(POSTS_RAW.read(spark, data_dir), table_name)
    return read_table(spark, table_name)


def latest_table_declared_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the latest-state table, then rerun its DDL as each run does. Rows are preserved."""
    table_name = _create_table(spark, TRAVEL_LATEST)
    insert_select(TRAVEL_LATEST.read(spark, data_dir), table_name)
    ensure_table(
        spark, table_name, TRAVEL_LATEST.schema, new_scratch_path(spark, "unused")
    )
    return read_table(spark, table_name)


def history_with_inserted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert history rows by position and raw rows by column list. Raw rows get a null end date."""
    table_name = _create_table(spark, TRAVEL_HISTORY)
    insert_select(TRAVEL_HISTORY.read(spark, data_dir), table_name)
    insert_select(
        TRAVEL_RAW.read(spark, data_dir), table_name, TRAVEL_LATEST.schema.names
    )
    return read_table(spark, table_name)


def fetched_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded requests in parallel and return the responses."""
    return RECORDED_SERVICE.answer(
        build_replay_requests(POSTS_RESPONSES.read(spark, data_dir))
    )


def payloads_landed_in_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the valid responses in a raw table with UTC ingestion timestamps."""
    raw_table = AppendTable(spark, new_scratch_path(spark, "raw-posts"), LANDED_SCHEMA)
    valid_df = classify_responses(POSTS_RESPONSES.read(spark, data_dir)).where(
        isnotnull("json_payload")
    )
    land_json_payloads(valid_df, raw_table, zone="UTC")
    return raw_table.read().select(*POSTS_RAW.schema.names)


def failed_runs_from_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run log over JDBC and read back failed runs, pushing the filter to the database."""
    query = 'SELECT * FROM task_runs WHERE "error_message" IS NOT NULL'
    with embedded_database(spark) as database:
        jdbc_write(TASK_RUNS.read(spark, data_dir), database, "task_runs")
        return materialize(
            jdbc_query(spark, database, query, split_by="run_id"), "failed-runs"
        )


def versions_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored post version as a JSON record keyed by column name."""
    return to_json_records(POSTS_TARGET.read(spark, data_dir))


def appended_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the activity sentences to a text log and return the log's lines."""
    log_path = new_scratch_path(spark, "log")
    sentences = with_sentences(ACTIVITY_RESPONSES.read(spark, data_dir)).select(
        "sentence"
    )
    append_text(sentences.dropna(), log_path)
    return read_text(spark, log_path)


def delivered_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered files as plain text, including headers and blank lines."""
    return read_text(spark, _create_drop_folder(spark, data_dir))


def lines_with_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid CSV rows with their file's arrival time as the ingestion timestamp."""
    parsed_df = parse_csv_fields(
        data_lines(TRAVEL_CSV_LINES.read(spark, data_dir)), TRIP_FIELDS.names
    )
    timestamped_df = with_ingest_timestamp(
        parsed_df.where(first_validation_error(TRIP_FIELDS).isNull()), col("arrived_at")
    )
    return timestamped_df.select(*TRIP_FIELDS.names, "insert_ts")


def numbered_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each response a surrogate key that increases with fetch time."""
    responses = POSTS_RESPONSES.read(spark, data_dir)
    return add_surrogate_key(responses, ["fetched_at", "response_id"], "unique_number")


def sightings_per_user_and_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the payloads once, then count their posts per user and per refresh window."""
    posts = sighted_posts(POSTS_RAW.read(spark, data_dir)).select(
        "user_id", "window_start"
    )
    with batch_snapshot(posts) as batch:
        user_counts, window_counts = (
            materialize(
                batch.groupBy(group_col).agg(count("*").alias("sightings")), "sightings"
            )
            for group_col in posts.columns
        )
    counts = user_counts.unionByName(window_counts, allowMissingColumns=True)
    return counts.select(*posts.columns, "sightings")


def latest_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all delivered files as one batch and return the rebuilt latest-state table."""
    locations = create_replay_locations(TRAVEL_CSV_LINES.read(spark, data_dir))
    return full_reload(spark, locations).dimensions.read_latest()
