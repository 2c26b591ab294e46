"""End-to-end travel pipeline: the daily incremental load and the full reload."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, lit

from varve.filesystem import Location
from varve.functions.dates import load_date
from varve.operators.end_dated import lead_end_date
from varve.operators.skew import filter_by_keys
from varve.plans.datasets import TRAVEL_CSV_LINES, TRIP_FIELDS
from varve.plans.travel.dimensions import (
    HISTORY_SPEC,
    TableNames,
    TravelDimensions,
    raw_to_versions,
)
from varve.plans.travel.files import UPLOAD_GLOB, replay_deliveries
from varve.schemas import LONG, build_schema
from varve.session import materialize, new_scratch_path
from varve.sources.bulk_load import RawLoadTarget, copy_into
from varve.sources.csv import UNQUOTED, CsvFormat
from varve.sources.deliveries import (
    DELIVERY_KEY,
    archive_ingested,
    read_lines,
    compress_to_stage,
    list_pending_files,
)
from varve.sources.tables import AppendTable, BatchFolder

ARCHIVE_FOLDER = "processed_datafiles"


@dataclass(frozen=True)
class TravelLocations:
    """Paths to the drop, staging, archive and table folders."""

    drop: str
    stage: str
    archive: str
    tables: str

    @classmethod
    def under(cls, root: str) -> "TravelLocations":
        """Return the default folder layout under ``root``."""
        return cls(
            f"{root}/drop",
            f"{root}/stage",
            f"{root}/{ARCHIVE_FOLDER}",
            f"{root}/tables",
        )


@dataclass(frozen=True)
class FeedSettings:
    """File pattern, CSV format and optional table names for the feed.

    Shared by the daily run, the full reload and the folder watcher.
    """

    pattern: str = UPLOAD_GLOB
    csv_format: CsvFormat = UNQUOTED
    names: TableNames | None = None


class TravelWarehouse:
    """One generation of the staging folder and tables, defaulting to the active generation.

    A full reload builds a new generation alongside the old one and cuts over only on completion.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: TravelLocations,
        settings: FeedSettings = FeedSettings(),
        generation: int | None = None,
    ):
        self.locations = locations
        self.settings = settings
        self.reloads = AppendTable(
            spark, f"{locations.tables}/reloads", build_schema(versions=LONG)
        )
        if generation is None:
            generation = max(self.reloads.batch_ids(), default=0)
        generation_dir = f"{locations.tables}/generation={generation}"
        self.stage = BatchFolder(spark, f"{locations.stage}/generation={generation}")
        self.area = RawLoadTarget(
            spark, generation_dir, TRIP_FIELDS, settings.csv_format
        )
        self.dimensions = TravelDimensions(spark, generation_dir, settings.names)
        self.checkpoint = f"{generation_dir}/checkpoint"

    def load_stage(self) -> None:
        """Load the staged batches that are not yet in the raw table."""
        self.area.finish_loads()
        for batch_id in self.stage.batch_ids_ahead_of(self.area.loaded_files):
            copy_into(self.area, self.stage.batch_path(batch_id), batch_id)

    def load_new_files(self) -> None:
        """Stage and load pending files, skipping file names that have already been loaded."""
        self.load_stage()
        pending_files = list_pending_files(
            self.area.spark, self.locations.drop, self.settings.pattern
        )
        loaded_files = self.area.loaded_files
        compress_to_stage(
            pending_files, self.stage, loaded_files.next_batch_id(), loaded_files.read()
        )
        self.load_stage()

    def update_dimensions(self) -> None:
        """Apply pending raw batches to the history and latest-state tables, and publish both."""
        dimensions = self.dimensions
        pending_batch_ids = self.area.loaded_files.batch_ids_ahead_of(dimensions.latest)
        for batch_id in pending_batch_ids:
            if dimensions.withdrawn.has_batch(batch_id):
                dimensions.finish_withdrawal(batch_id)
            else:
                dimensions.apply(self.area.raw.read_batch(batch_id), batch_id)
        if not pending_batch_ids:
            dimensions.publish()

    def reserve_batch(self) -> int:
        """Process all pending batches, then reserve and return a batch ID for a dimension update."""
        self.load_stage()
        self.update_dimensions()
        return self.area.reserve_batch()


def run_daily(
    spark: SparkSession,
    locations: TravelLocations,
    settings: FeedSettings = FeedSettings(),
) -> TravelWarehouse:
    """Stage and load new files, update the history and latest-state tables, and archive the files.

    A batch keeps the same ID from staging through to the latest-state table, so each run first
    resumes any work left by a failed run. A run with no new files is otherwise a no-op.
    """
    warehouse = TravelWarehouse(spark, locations, settings)
    warehouse.load_new_files()
    warehouse.update_dimensions()
    archive_ingested(
        locations.drop, warehouse.area.loaded_files.read(), locations.archive
    )
    return warehouse


def run_backfill(
    spark: SparkSession,
    locations: TravelLocations,
    settings: FeedSettings = FeedSettings(),
) -> TravelWarehouse:
    """Backfill late-arriving rows into the history without a full reload."""
    warehouse = TravelWarehouse(spark, locations, settings)
    warehouse.dimensions.backfill(warehouse.reserve_batch())
    warehouse.update_dimensions()
    return warehouse


def full_reload(
    spark: SparkSession,
    locations: TravelLocations,
    settings: FeedSettings = FeedSettings(),
) -> TravelWarehouse:
    """Rebuild the warehouse by loading all archived and pending files as one batch.

    The new generation starts with an empty staging folder, empty tables, no file load history and
    no streaming checkpoint.
    """
    generation = _get_next_generation(spark, locations)
    warehouse = TravelWarehouse(spark, locations, settings, generation)
    dimensions = warehouse.dimensions
    Location(spark, locations.archive).make_folder()
    pending_files, archived_files = (
        list_pending_files(spark, folder, settings.pattern)
        for folder in (locations.drop, locations.archive)
    )
    compress_to_stage(pending_files.union(archived_files), warehouse.stage)
    warehouse.load_stage()
    for batch_id in warehouse.area.raw.batch_ids():
        versions = lead_end_date(
            raw_to_versions(warehouse.area.raw.read_batch(batch_id)), HISTORY_SPEC
        )
        dimensions.history.commit(
            batch_id, versions.withColumn("added_in", lit(batch_id).cast(LONG))
        )
        open_versions = dimensions.history.read_live()
        dimensions.latest.commit(
            batch_id, open_versions.withColumn("inserted_on", HISTORY_SPEC.start())
        )

    raw_count = warehouse.area.raw.read().count()
    version_count = dimensions.history.read().count()
    if raw_count != version_count:
        raise RuntimeError(
            f"the reload made {version_count} versions from {raw_count} raw rows"
        )
    summary = spark.range(1, numPartitions=1).select(
        lit(version_count).cast(LONG).alias("versions")
    )
    warehouse.reloads.commit(generation, summary)
    dimensions.publish()
    return warehouse


def _get_next_generation(spark: SparkSession, locations: TravelLocations) -> int:
    """Return the highest generation number plus one, counting incomplete reloads too."""
    generation_dirs = [
        path
        for root in (locations.stage, locations.tables)
        for path in Location(spark, f"{root}/generation=*").matches()
    ]
    return 1 + max(
        (int(path.rpartition("=")[2]) for path in generation_dirs), default=0
    )


def create_replay_locations(recorded_lines: DataFrame) -> TravelLocations:
    """Create locations in shared scratch storage and replay recorded files into the drop folder."""
    locations = TravelLocations.under(
        new_scratch_path(recorded_lines.sparkSession, "travel")
    )
    replay_deliveries(recorded_lines, locations.drop)
    return locations


def travel_daily_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ETL job on the delivered files and return the latest row per person."""
    locations = create_replay_locations(TRAVEL_CSV_LINES.read(spark, data_dir))
    return run_daily(spark, locations).dimensions.read_latest()


def travel_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staging folder and tables from all delivered files and return the history."""
    locations = create_replay_locations(TRAVEL_CSV_LINES.read(spark, data_dir))
    return full_reload(spark, locations).dimensions.read_history()


def travel_format_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files as CSV with optionally quoted fields and return the raw table."""
    locations = create_replay_locations(TRAVEL_CSV_LINES.read(spark, data_dir))
    warehouse = TravelWarehouse(
        spark, locations, FeedSettings(csv_format=CsvFormat(quote='"'))
    )
    warehouse.load_new_files()
    return warehouse.area.raw.read()


def describe_folders(warehouse: TravelWarehouse) -> DataFrame:
    """Return the line count and loaded row count for each file in the drop and archive folders."""
    spark = warehouse.area.spark
    locations = warehouse.locations

    def count_lines_per_file(folder: str) -> DataFrame:
        lines = read_lines(list_pending_files(spark, folder))
        line_counts = lines.groupBy(*DELIVERY_KEY).agg(count("*").alias("line_count"))
        return line_counts.select(lit(folder.rpartition("/")[2]).alias("folder"), "*")

    loaded_counts = (
        warehouse.area.raw.read().groupBy("source_filename", "insert_ts").count()
    )
    files = count_lines_per_file(locations.drop).union(
        count_lines_per_file(locations.archive)
    )
    file_stats = files.join(
        loaded_counts.toDF(*DELIVERY_KEY, "rows_loaded"), DELIVERY_KEY, "left"
    ).fillna(0)
    return file_stats.select(*files.columns, "rows_loaded")


def travel_drop_folder_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job for each arrival date, archiving inside the drop folder, and return file stats."""
    work_dir = new_scratch_path(spark, "travel")
    lines = TRAVEL_CSV_LINES.read(spark, data_dir)
    locations = replace(
        TravelLocations.under(work_dir), archive=f"{work_dir}/drop/{ARCHIVE_FOLDER}"
    )
    settings = FeedSettings(pattern="*travel_history*.csv")
    arrival_date = load_date("arrived_at")
    Location(spark, locations.archive).make_folder()
    # Senders overwrite files with the same name, so the job sees only each day's last version.
    latest_arrivals = lines.groupBy("file_name", arrival_date).agg(
        F.max("arrived_at").alias("arrived_at")
    )
    deliveries = materialize(latest_arrivals.select(*DELIVERY_KEY), "deliveries")
    for run_date in sorted(deliveries.agg(collect_set(arrival_date)).first()[0]):
        incoming_files = deliveries.where(arrival_date == run_date)
        overwritten_files = list_pending_files(spark, locations.drop).join(
            incoming_files, "file_name", "left_semi"
        )
        archive_ingested(locations.drop, overwritten_files, f"{work_dir}/overwritten")
        replay_deliveries(filter_by_keys(lines, incoming_files), locations.drop)
        run_daily(spark, locations, settings)
    return describe_folders(TravelWarehouse(spark, locations, settings))
