"""Streaming pipeline steps: file discovery, consumption, checkpoint recovery, archiving and logging."""

from pyspark.sql import DataFrame, SparkSession

from varve.filesystem import Location
from varve.plans.datasets import POSTS_RAW, TRAVEL_CSV_LINES, TRAVEL_RAW
from varve.plans.posts.elements import sighted_posts
from varve.plans.travel.daily import TravelWarehouse, create_replay_locations
from varve.plans.travel.dimensions import TravelDimensions
from varve.plans.travel.files import UPLOAD_GLOB
from varve.plans.travel.streams import start_chained_stream, start_file_ingest
from varve.schemas import LONG, TEXT, TIME, build_schema
from varve.session import new_scratch_path
from varve.sources.deliveries import DELIVERY_KEY, list_staged_files
from varve.sources.tables import AppendTable
from varve.streaming.microbatch import (
    start_microbatch_query,
    resume_stream,
    make_table_sink,
)
from varve.streaming.run_log import RunLog, get_run_history
from varve.streaming.sources import (
    read_append_stream,
    get_batch_lines,
    read_file_stream,
    replay_as_stream,
)

_FILE_LINES_SCHEMA = build_schema(file_name=TEXT, arrived_at=TIME, line_text=TEXT)
_FLATTENED_POSTS_SCHEMA = build_schema(
    unique_number=LONG, user_id=LONG, post_id=LONG, post_message=TEXT
)


def streamed_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream travel files from the drop folder and return their lines."""
    locations = create_replay_locations(TRAVEL_CSV_LINES.read(spark, data_dir))
    lines_table = AppendTable(spark, f"{locations.tables}/lines", _FILE_LINES_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_table.commit(batch_id, get_batch_lines(batch_df, UPLOAD_GLOB))

    file_stream = read_file_stream(spark, locations.drop, UPLOAD_GLOB)
    resume_stream(file_stream, write_batch, f"{locations.tables}/checkpoint")
    return lines_table.read()


def archived_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the drop folder as a stream and return the archived deliveries."""
    locations = create_replay_locations(TRAVEL_CSV_LINES.read(spark, data_dir))
    Location(spark, locations.archive).make_folder()
    start_file_ingest(
        TravelWarehouse(spark, locations), None, raw_only=True
    ).awaitTermination()
    return list_staged_files(spark, locations.archive).select(*DELIVERY_KEY).distinct()


def streamed_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw travel rows to a table and return the rows streamed from it."""
    work_dir = new_scratch_path(spark, "travel")
    raw_table, sink_table = (
        AppendTable(spark, f"{work_dir}/{name}", TRAVEL_RAW.schema)
        for name in ("raw", "copy")
    )
    raw_table.append(TRAVEL_RAW.read(spark, data_dir))
    resume_stream(
        read_append_stream(raw_table),
        make_table_sink(sink_table),
        f"{work_dir}/checkpoint",
    )
    return sink_table.read()


def streamed_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rows into the history and return the downstream latest-state table."""
    work_dir = new_scratch_path(spark, "travel")
    dimensions = TravelDimensions(spark, work_dir)
    raw_table = AppendTable(spark, f"{work_dir}/raw", TRAVEL_RAW.schema)
    raw_table.append(TRAVEL_RAW.read(spark, data_dir))
    start_chained_stream(
        read_append_stream(raw_table), dimensions, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return dimensions.read_latest()


def streamed_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each micro-batch of raw payloads into a table of posts."""
    work_dir = new_scratch_path(spark, "posts")
    posts_table = AppendTable(spark, f"{work_dir}/posts", _FLATTENED_POSTS_SCHEMA)

    def write_batch(raw_df: DataFrame, batch_id: int) -> None:
        posts_table.commit(batch_id, sighted_posts(raw_df))

    for raw_stream in replay_as_stream(
        POSTS_RAW.read(spark, data_dir), "insert_ts", f"{work_dir}/raw"
    ):
        start_microbatch_query(
            raw_stream, write_batch, f"{work_dir}/checkpoint"
        ).awaitTermination()
    return posts_table.read()


def _copy_with_stream_restart(
    spark: SparkSession, data_dir: str
) -> tuple[AppendTable, RunLog]:
    work_dir = new_scratch_path(spark, "posts")
    sink_table = AppendTable(spark, f"{work_dir}/copy", POSTS_RAW.schema)
    run_log = RunLog(spark, f"{work_dir}/runs", "copy_payloads")
    for raw_stream in replay_as_stream(
        POSTS_RAW.read(spark, data_dir), "insert_ts", f"{work_dir}/raw"
    ):
        resume_stream(
            raw_stream, make_table_sink(sink_table), f"{work_dir}/checkpoint", run_log
        )
    return sink_table, run_log


def payloads_after_resuming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw payloads exactly once with a stream that restarts midway from its checkpoint."""
    sink_table, _ = _copy_with_stream_restart(spark, data_dir)
    return sink_table.read()


def logged_stream_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restarted copy stream's logged runs, with their state and input row counts."""
    _, run_log = _copy_with_stream_restart(spark, data_dir)
    return get_run_history(run_log.read()).drop("scheduled_at", "elapsed_ms")
