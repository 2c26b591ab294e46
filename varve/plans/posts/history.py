"""SCD Type 2 posts history with a current flag, maintained by batch or streaming jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from varve.filesystem import Location
from varve.functions.dates import start_of_day, timestamp_ntz_literal
from varve.functions.text import integer_value
from varve.operators.flagged import (
    FlaggedLayout,
    VersioningPolicy,
    add_versions,
    get_latest_digests,
    rank_batch_items,
    detect_changes,
    scd2_by_flag,
    rollback_refresh,
)
from varve.operators.relational import is_current
from varve.plans.datasets import POSTS_RAW, POSTS_RESPONSES, POSTS_TARGET
from varve.plans.posts.elements import (
    REFRESH_INTERVAL,
    validate_elements,
    refresh_window,
)
from varve.plans.posts.landing import (
    LOAD_TIMEZONE,
    RECORDED_SERVICE,
    PostsLanding,
    PostsService,
)
from varve.schemas import INT, LONG, TEXT, TIME, build_schema
from varve.session import materialize, new_scratch_path, temporary_tables
from varve.sources.catalog import publish_table
from varve.sources.keyed import BATCHES_PER_COMPACTION, KeyedTable
from varve.sources.rest import build_replay_requests
from varve.sources.tables import AppendTable, SnapshotTable, create_empty_df
from varve.streaming.microbatch import start_microbatch_query, validate_checkpoint
from varve.streaming.run_log import RunLog
from varve.streaming.sources import replay_as_stream

POSTS_LAYOUT = FlaggedLayout(group="user_id", item="post_id", tracked="post_message")
REFRESH_TASK = "posts_refresh"

FLAGGED_POSTS_SCHEMA = build_schema(
    *POSTS_TARGET.schema, opened_in=TIME, expired_in=TIME
)
DIGESTS_SCHEMA = build_schema(
    user_id=TEXT, post_id=TEXT, opened_in=TIME, digest=BinaryType()
)
# Numeric copies of the ids. Data files are sorted by them so lookups can skip other users' rows.
NUMERIC_ID_COLUMNS = ["user_number", "post_number"]
ELEMENTS_SCHEMA = build_schema(
    load_seq=LONG,
    position=INT,
    opened_in=TIME,
    user_id=LONG,
    post_id=LONG,
    post_message=TEXT,
    source_payload=TEXT,
    problem=TEXT,
)


def prepare_refresh_elements(raw_df: DataFrame) -> DataFrame:
    """Validate the payload elements and rename their columns to match the history table."""
    column_mapping = {"unique_number": "load_seq", "window_start": "opened_in"}
    return (
        validate_elements(raw_df, with_source=True)
        .withColumnsRenamed(column_mapping)
        .select(*ELEMENTS_SCHEMA.names)
    )


def with_numeric_ids(versions: DataFrame) -> DataFrame:
    """Add the ``NUMERIC_ID_COLUMNS``, which are null where an id is not an integer."""
    return versions.withColumns(
        dict(zip(NUMERIC_ID_COLUMNS, map(integer_value, POSTS_LAYOUT.keys)))
    )


def to_posts_batch(elements: DataFrame) -> DataFrame:
    """Filter the output of :func:`prepare_refresh_elements` to valid posts.

    Sets ``vendor_date`` to the start of the day of each post's refresh.
    """
    posts = elements.where(isnull("problem")).drop("problem")
    return posts.withColumn("vendor_date", start_of_day("opened_in"))


class PostsHistory:
    """The SCD Type 2 posts history and its quarantined invalid elements, stored in one directory.

    A refresh is a five-minute tumbling window on load time, independent of batch boundaries.
    It writes rows only for the users it contains. Changes are detected against a table of digests
    of each post's latest message, so expired versions are not read. If a ``name`` such as
    ``schema.table`` is given, each completed batch is published to the catalog under that name.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        policy: VersioningPolicy = VersioningPolicy.CHANGES_ONLY,
        name: str | None = None,
        batches_per_fold: int = BATCHES_PER_COMPACTION,
    ):
        self.policy = policy
        self.name = name
        self.target = KeyedTable(
            spark,
            f"{base_dir}/target",
            build_schema(
                *FLAGGED_POSTS_SCHEMA, **dict.fromkeys(NUMERIC_ID_COLUMNS, LONG)
            ),
            [POSTS_LAYOUT.group],
            is_current(),
            NUMERIC_ID_COLUMNS,
            batches_per_fold,
        )
        self._digests = KeyedTable(
            spark, f"{base_dir}/digests", DIGESTS_SCHEMA, POSTS_LAYOUT.keys
        )
        self.set_aside = AppendTable(spark, f"{base_dir}/set_aside", ELEMENTS_SCHEMA)
        self.runs = RunLog(spark, f"{base_dir}/runs", REFRESH_TASK)
        self._flattened = SnapshotTable(spark, f"{base_dir}/flattened", ELEMENTS_SCHEMA)
        self.checkpoint = f"{base_dir}/checkpoint"

    def read(self) -> DataFrame:
        """Return all versions, current and expired."""
        return self.target.read().select(*POSTS_TARGET.schema.names)

    def publish(self) -> None:
        """Publish the current state of the history to the catalog, if a table name is set."""
        if self.name:
            publish_table(self.target, self.name, POSTS_TARGET.schema.names)

    def is_streamed(self) -> bool:
        """Return whether a streaming query, not the batch pipeline, maintains this history."""
        return Location(self.target.spark, self.checkpoint).exists()

    def waiting(self, raw_table: AppendTable) -> DataFrame:
        """Return the landed rows that have not been applied yet, without consuming them."""
        if not self.is_streamed():
            return raw_table.read_after(self.target.last_batch_id())
        applied = self._flattened.read(before=self.target.next_batch_id())
        high_water_mark = applied.agg(coalesce(F.max("load_seq"), lit(0))).scalar()
        return raw_table.read().where(col("unique_number") > high_water_mark)

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        """Apply landed payloads to the history. Idempotent for a given batch id.

        Rows in or before the previous batch's last refresh window are assigned to that refresh,
        which is rolled back and reapplied with those rows included.
        """
        if not self.target.has_batch(batch_id):
            self._refresh(raw_df, batch_id)
        self.publish()

    def _refresh(self, raw_df: DataFrame, batch_id: int) -> None:
        opened_in = col("opened_in")
        previous_elements = self._flattened.read(before=batch_id)
        incoming_windows = raw_df.select(refresh_window().alias("arriving"))
        windows = incoming_windows.unionByName(
            previous_elements.select(opened_in), allowMissingColumns=True
        )
        bounds = windows.agg(F.min("arriving"), F.max("arriving"), F.max(opened_in))
        first_window, last_window, previous_window = bounds.first()
        if first_window is None:
            return
        elements = prepare_refresh_elements(raw_df)
        rollback_window = None
        if previous_window is not None and first_window <= previous_window:
            rollback_window = timestamp_ntz_literal(previous_window)
            last_window = max(last_window, previous_window)
            replayed = previous_elements.where(
                (opened_in == rollback_window) & isnull("problem")
            )
            clamped = elements.withColumn(
                "opened_in", greatest(opened_in, rollback_window)
            )
            elements = replayed.unionByName(clamped)

        self._flattened.commit(batch_id, elements)
        with temporary_tables(raw_df.sparkSession):
            self._commit(batch_id, rollback_window, timestamp_ntz_literal(last_window))

    def _commit(
        self, batch_id: int, rollback_window: Column | None, last_window: Column
    ) -> None:
        """Quarantine the batch's invalid elements and merge its posts into the history.

        Rows expired in ``last_window`` stay live, since the next batch may roll that refresh back.
        """
        elements = self._flattened.read_batch(batch_id)
        self.set_aside.commit(batch_id, elements.where(isnotnull("problem")))
        posts = to_posts_batch(elements)
        ranked_posts = rank_batch_items(
            posts,
            create_empty_df(self.target.spark, FLAGGED_POSTS_SCHEMA),
            POSTS_LAYOUT,
        )
        live_rows = self.target.read_for(ranked_posts).drop(*NUMERIC_ID_COLUMNS)
        if rollback_window is not None:
            live_rows = rollback_refresh(live_rows, rollback_window, POSTS_LAYOUT)
        if self.policy is VersioningPolicy.CHANGES_ONLY:
            updated = add_versions(
                live_rows,
                self._changes(ranked_posts, batch_id, rollback_window, last_window),
                POSTS_LAYOUT,
            )
        else:
            sealed_rows = self.target.read_sealed().drop(*NUMERIC_ID_COLUMNS)
            updated = scd2_by_flag(
                live_rows, posts, POSTS_LAYOUT, self.policy, sealed_rows
            )
        versions = with_numeric_ids(updated)
        may_roll_back = col("expired_in") == last_window
        self.target.commit(
            batch_id, versions, cleared=ranked_posts, keep_live=may_roll_back
        )

    def _changes(
        self,
        ranked_posts: DataFrame,
        batch_id: int,
        rollback_window: Column | None,
        last_window: Column,
    ) -> DataFrame:
        """Detect new and changed posts, and record their digests.

        A digest from ``last_window`` is stored alongside the previous one to allow a rollback.
        """
        opened_in = col("opened_in")
        if not self.target.batch_ids():
            self._digests.start_from(
                get_latest_digests(self.target.read(), POSTS_LAYOUT)
            )
        stored_digests = self._digests.read_for(ranked_posts, before=batch_id)
        if rollback_window is not None:
            stored_digests = stored_digests.where(
                ~opened_in.eqNullSafe(rollback_window)
            )
        changes = materialize(
            detect_changes(stored_digests, ranked_posts, POSTS_LAYOUT), "changes"
        )

        digests = stored_digests.unionByName(changes.select(*DIGESTS_SCHEMA.names))
        latest_digest = F.max(struct(opened_in, "digest")).alias("newest")
        retained_digests = digests.groupBy(
            *POSTS_LAYOUT.keys, opened_in.eqNullSafe(last_window)
        ).agg(latest_digest)
        self._digests.commit(
            batch_id, retained_digests.select(*POSTS_LAYOUT.keys, "newest.*")
        )
        return changes

    def start(
        self, raw_stream: DataFrame, interval: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        """Start or resume refreshing from a stream of raw rows. Stop the query to suspend."""
        validate_checkpoint(self.target, self.checkpoint)
        return start_microbatch_query(
            raw_stream, self.apply, self.checkpoint, interval, self.runs
        )


def run_posts_pipeline(
    requests: DataFrame,
    service: PostsService,
    landing_dir: str,
    history_dir: str,
    zone: str = LOAD_TIMEZONE,
    name: str | None = None,
) -> PostsHistory:
    """Fetch and land the responses, then apply all pending raw batches to the history.

    Here a version's ``load_seq`` is its ``response_id``, which also orders it within its refresh.
    """
    spark = requests.sparkSession
    landing = PostsLanding(spark, landing_dir)
    history = PostsHistory(spark, history_dir, name=name)
    if history.is_streamed():
        raise ValueError(f"a stream keeps {history_dir}; only land the requests for it")
    landing.load(requests, service, zone)
    for batch_id in landing.raw.batch_ids_ahead_of(history.target):
        raw_batch = landing.raw.read_batch(batch_id)
        renumbered = raw_batch.withColumn("unique_number", col("response_id"))
        history.apply(renumbered.select(*POSTS_RAW.schema.names), batch_id)
    return history


def _apply_to_stored(
    spark: SparkSession, data_dir: str, policy: VersioningPolicy
) -> DataFrame:
    history = PostsHistory(spark, new_scratch_path(spark, "posts"), policy)
    history.target.start_from(POSTS_TARGET.read(spark, data_dir))
    history.apply(POSTS_RAW.read(spark, data_dir), batch_id=1)
    return history.read().drop("source_payload")


def posts_history_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landed payloads to the stored history, versioning only new and changed posts."""
    return _apply_to_stored(spark, data_dir, VersioningPolicy.CHANGES_ONLY)


def posts_history_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the payloads, expiring incoming users' rows and inserting edits per stored version."""
    return _apply_to_stored(spark, data_dir, VersioningPolicy.AS_WRITTEN)


def posts_api_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the posts pipeline end to end, from the recorded requests to the SCD Type 2 history."""
    work_dir = new_scratch_path(spark, "posts")
    requests = build_replay_requests(POSTS_RESPONSES.read(spark, data_dir))
    history = run_posts_pipeline(
        requests, RECORDED_SERVICE, f"{work_dir}/landing", f"{work_dir}/history"
    )
    return (
        history.read()
        .drop("source_payload")
        .withColumnRenamed("load_seq", "response_id")
    )


def posts_task_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the history from the payload stream, restarting the query for each batch."""
    work_dir = new_scratch_path(spark, "posts")
    history = PostsHistory(spark, work_dir)
    for raw_stream in replay_as_stream(
        POSTS_RAW.read(spark, data_dir), "insert_ts", f"{work_dir}/raw"
    ):
        history.start(raw_stream, interval=None).awaitTermination()
    return history.read().drop("source_payload")
