"""Structured Streaming pipelines for the travel feed.

Each ``start_*`` query runs until stopped when given a trigger interval, and otherwise until all
available input is processed. Restarting with the same checkpoint resumes the query. The jobs at the
end of the module replay their recorded input in batches and resume the stream for each batch.
"""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    current_timestamp,
    datediff,
    isnotnull,
    isnull,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from varve.functions.compare import sort_key
from varve.functions.dates import load_date
from varve.plans.datasets import TRAVEL_CSV_LINES, TRAVEL_HISTORY, TRAVEL_RAW
from varve.plans.travel.daily import TravelLocations, TravelWarehouse
from varve.plans.travel.dimensions import PERSON_KEY, HISTORY_SPEC, TravelDimensions
from varve.plans.travel.files import replay_deliveries
from varve.schemas import DATE, INT, LONG, TEXT, TIME, build_schema
from varve.session import new_scratch_path
from varve.sources.deliveries import archive_ingested, read_lines
from varve.sources.keyed import KeyedTable
from varve.sources.replay import split_by_time
from varve.sources.tables import AppendTable
from varve.streaming.microbatch import (
    start_microbatch_query,
    validate_checkpoint,
    resume_stream,
    state_on_disk,
    make_table_sink,
)
from varve.streaming.sources import (
    get_batch_lines,
    read_file_stream,
    replay_as_stream,
    list_delivery_parts,
)

POLL_INTERVAL = "30 seconds"

TRIP_KEY = ["person_id", "flight_id", "source", "destination", "travel_date"]
ROUTE_DAY_KEY = ["travel_date", "source", "destination"]
ROUTE_COUNTS_SCHEMA = build_schema(
    travel_date=DATE,
    source=TEXT,
    destination=TEXT,
    trips=LONG,
    last_loaded_ts=TIME,
    max_delay_days=INT,
)

_INJECTED_FAILURE_MESSAGE = (
    "recovery drill: stopped between the history and the latest-state write"
)


def start_file_ingest(
    warehouse: TravelWarehouse,
    interval: str | None = POLL_INTERVAL,
    raw_only: bool = False,
    max_files: int | None = None,
) -> StreamingQuery:
    """Ingest each travel file that arrives in the drop folder exactly once, then archive it.

    Also updates the history and latest-state tables unless ``raw_only`` is set. The loaded-files log
    makes replays idempotent, so batch IDs continue from earlier runs or a reload. Each trigger loads
    at most ``max_files`` deliveries and never splits a delivery.
    """
    area = warehouse.area
    locations = warehouse.locations
    pattern = warehouse.settings.pattern

    def ingest_batch(batch: DataFrame, _: int) -> None:
        if max_files is None:
            lines = get_batch_lines(batch, pattern, area.unloaded)
        else:
            lines = read_lines(
                area.unloaded(list_delivery_parts(batch, locations.drop, pattern))
            )
        area.load_lines(lines, area.loaded_files.next_batch_id())
        if not raw_only:
            warehouse.update_dimensions()
        archive_ingested(locations.drop, area.loaded_files.read(), locations.archive)

    file_stream = read_file_stream(area.spark, locations.drop, pattern, max_files)
    return start_microbatch_query(
        file_stream, ingest_batch, warehouse.checkpoint, interval
    )


def start_chained_stream(
    raw_stream: DataFrame,
    tables: TravelDimensions,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply raw rows to the history and upsert its new open versions into the latest-state table."""
    validate_checkpoint(tables.history, checkpoint)
    return start_microbatch_query(raw_stream, tables.apply, checkpoint, interval)


def deduplicate_trips(raw_stream: DataFrame) -> DataFrame:
    """Keep the first record per trip from a stream in load order, and all rows with a null person ID.

    ``dropDuplicates`` would keep an arbitrary record among duplicates in the same micro-batch. This
    keeps the earliest in the state store and emits it only in the trigger where the trip first
    appears. There is no watermark, so duplicates are dropped however late they arrive.
    """
    order_key = sort_key(["insert_ts", "source_filename", "person_name"])
    trips = (
        raw_stream.where(isnotnull("person_id"))
        .withColumn("trigger_time", current_timestamp())
        .groupBy(*TRIP_KEY)
        .agg(
            F.min(order_key).alias("first"),
            (F.min("trigger_time") == F.max("trigger_time")).alias("is_new"),
        )
    )
    new_trips = (
        trips.where("is_new").select(*TRIP_KEY, "first.*").select(*raw_stream.columns)
    )
    return new_trips.unionByName(raw_stream.where(isnull("person_id")))


def start_dedup(
    raw_stream: DataFrame,
    target: AppendTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply :func:`deduplicate_trips` to a raw stream and append the result to ``target``."""
    validate_checkpoint(target, checkpoint)
    deduplicated = deduplicate_trips(raw_stream)
    with state_on_disk(target.spark):
        return start_microbatch_query(
            deduplicated, make_table_sink(target), checkpoint, interval, stateful=True
        )


def count_trips_by_route(raw: DataFrame) -> DataFrame:
    """Count trips per travel date and route, with the latest load time and maximum load delay."""
    counts = (
        raw.dropna(subset=ROUTE_DAY_KEY)
        .groupBy(*ROUTE_DAY_KEY)
        .agg(count("*").alias("trips"), F.max("insert_ts").alias("last_loaded_ts"))
    )
    delay_days = datediff(load_date("last_loaded_ts"), "travel_date")
    return counts.withColumn("max_delay_days", delay_days)


def start_route_counts(
    raw_stream: DataFrame,
    target: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the running totals from :func:`count_trips_by_route` into ``target``.

    Late-arriving rows update past dates. Each trigger writes only the routes and dates it changes.
    """
    validate_checkpoint(target, checkpoint)
    route_counts = count_trips_by_route(raw_stream)
    with state_on_disk(target.spark):
        return start_microbatch_query(
            route_counts, make_table_sink(target), checkpoint, interval, stateful=True
        )


def inject_failure_between_writes(
    raw_stream: DataFrame, tables: TravelDimensions, checkpoint: str
) -> None:
    """Fail the next micro-batch between its history and latest-state writes to test recovery."""

    def write_history_then_fail(batch: DataFrame, batch_id: int) -> None:
        tables.update_history(batch, batch_id)
        raise InterruptedError(_INJECTED_FAILURE_MESSAGE)

    try:
        resume_stream(raw_stream, write_history_then_fail, checkpoint)
    except StreamingQueryException as exc:
        if _INJECTED_FAILURE_MESSAGE not in str(exc):
            raise


def with_latest_names(tables: TravelDimensions) -> DataFrame:
    """Return the history with the latest-state person name as ``latest_name`` on open versions."""
    # Rows with a null person ID have one open version and one latest-state row per load day.
    join_key = struct(
        "person_id", when(isnull("person_id"), HISTORY_SPEC.start()).alias("day")
    )
    latest_names = (
        tables.read_latest()
        .select(join_key, "person_name")
        .toDF("chain", "latest_name")
    )
    enriched = (
        tables.history.read_live()
        .withColumn("chain", join_key)
        .join(latest_names, "chain", "left")
    )
    versions = enriched.unionByName(
        tables.history.read_sealed(), allowMissingColumns=True
    )
    return versions.select(*TRAVEL_HISTORY.schema.names, "latest_name")


def travel_file_arrival_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as they arrive in a drop folder; return loaded and rejected row counts per file."""
    warehouse = TravelWarehouse(
        spark, TravelLocations.under(new_scratch_path(spark, "travel"))
    )
    for batch_lines in split_by_time(
        TRAVEL_CSV_LINES.read(spark, data_dir), "arrived_at"
    ):
        replay_deliveries(batch_lines, warehouse.locations.drop)
        start_file_ingest(warehouse, interval=None, raw_only=True).awaitTermination()
    raw = warehouse.area.raw.read()
    loaded_files = warehouse.area.loaded_files.read()
    raw_counts = raw.groupBy("source_filename").count().toDF("file_name", "rows_loaded")
    file_stats = (
        loaded_files.drop("rows_loaded").join(raw_counts, "file_name", "left").fillna(0)
    )
    return file_stats.where("rows_loaded + rows_rejected > 0").select(
        *loaded_files.columns
    )


def travel_chained_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw rows into the history and then the latest-state table, and return the history."""
    work_dir = new_scratch_path(spark, "travel")
    tables = TravelDimensions(spark, work_dir)
    for raw_stream in replay_as_stream(
        TRAVEL_RAW.read(spark, data_dir), "insert_ts", f"{work_dir}/raw"
    ):
        start_chained_stream(
            raw_stream, tables, f"{work_dir}/checkpoint"
        ).awaitTermination()
    return with_latest_names(tables)


def travel_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the stream between its two writes, restart it, and return each person's final state."""
    work_dir = new_scratch_path(spark, "travel")
    tables = TravelDimensions(spark, work_dir)
    checkpoint = f"{work_dir}/checkpoint"
    for raw_stream in replay_as_stream(
        TRAVEL_RAW.read(spark, data_dir), "insert_ts", f"{work_dir}/raw"
    ):
        if not tables.history.batch_ids():
            inject_failure_between_writes(raw_stream, tables, checkpoint)
        start_chained_stream(raw_stream, tables, checkpoint).awaitTermination()
    version_count = count("*").alias("versions")
    open_version_count = count_if(HISTORY_SPEC.is_open()).alias("open_versions")
    counts = (
        tables.read_history()
        .groupBy(*PERSON_KEY)
        .agg(version_count, open_version_count)
    )
    return tables.read_latest().join(counts, PERSON_KEY)


def travel_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw stream so that resent trips do not create redundant versions."""
    work_dir = new_scratch_path(spark, "trips")
    trips = AppendTable(spark, f"{work_dir}/trips", TRAVEL_RAW.schema)
    for raw_stream in replay_as_stream(
        TRAVEL_RAW.read(spark, data_dir), "insert_ts", f"{work_dir}/raw"
    ):
        start_dedup(raw_stream, trips, f"{work_dir}/checkpoint").awaitTermination()
    return trips.read()


def travel_route_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily trip counts per route from the raw stream."""
    work_dir = new_scratch_path(spark, "routes")
    counts = KeyedTable(spark, f"{work_dir}/counts", ROUTE_COUNTS_SCHEMA, ROUTE_DAY_KEY)
    for raw_stream in replay_as_stream(
        TRAVEL_RAW.read(spark, data_dir), "insert_ts", f"{work_dir}/raw"
    ):
        start_route_counts(
            raw_stream, counts, f"{work_dir}/checkpoint"
        ).awaitTermination()
    return counts.read()
