"""Additional consumers of the raw payload stream: a latest-posts table and a refresh audit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from varve.functions.dates import timestamp_ntz_literal
from varve.plans.datasets import POSTS_RAW
from varve.plans.posts.elements import (
    POST,
    REFRESH_INTERVAL,
    validate_elements,
    sighted_posts,
)
from varve.plans.posts.history import REFRESH_TASK
from varve.schemas import INT, LONG, TEXT, TIME, build_schema
from varve.session import materialize, new_scratch_path
from varve.sources.keyed import KeyedTable
from varve.sources.tables import AppendTable, SnapshotTable
from varve.streaming.microbatch import start_microbatch_query, validate_checkpoint
from varve.streaming.run_log import SUCCEEDED, RunLog
from varve.streaming.sources import replay_as_stream

LATEST_POSTS_SCHEMA = build_schema(
    user_id=LONG,
    post_id=LONG,
    post_message=TEXT,
    first_seen_ts=TIME,
    last_seen_ts=TIME,
    sightings=LONG,
    unique_number=LONG,
    position=INT,
)

_COUNTS_SCHEMA = build_schema(
    payloads=LONG, unusable_payloads=LONG, element_count=LONG, post_count=LONG
)
USER_COUNTS_SCHEMA = build_schema(
    *_COUNTS_SCHEMA, last_number=LONG, window_start=TIME, user_id=LONG
)
AUDIT_SCHEMA = build_schema(
    *build_schema(window_start=TIME, batch_no=LONG),
    *_COUNTS_SCHEMA,
    user_count=LONG,
    last_number=LONG,
    task_name=TEXT,
    run_state=TEXT,
)


class LatestPostsTable:
    """Table of each post's latest message, first and last seen timestamps, and occurrence count.

    Each row stores the ordering columns of its latest occurrence, so a late-arriving older payload
    cannot overwrite the message.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = KeyedTable(
            spark, f"{base_dir}/live_posts", LATEST_POSTS_SCHEMA, POST
        )
        self._checkpoint = f"{base_dir}/live_posts_checkpoint"

    def read(self) -> DataFrame:
        """Return one row per post."""
        return self.table.read().drop("unique_number", "position")

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        """Upsert the posts from a batch of raw payloads. Idempotent per ``batch_id``."""
        if self.table.has_batch(batch_id):
            return
        seen_at = col("insert_ts")
        posts_df = sighted_posts(raw_df).withColumns(
            {"first_seen_ts": seen_at, "last_seen_ts": seen_at, "sightings": lit(1)}
        )
        updates_df = materialize(_aggregate_by_post(posts_df), "sighted-posts")
        existing_df = self.table.read_for(updates_df)
        self.table.commit(
            batch_id, _aggregate_by_post(existing_df.unionByName(updates_df))
        )

    def start(
        self, raw_stream: DataFrame, interval: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        """Start or resume upserting from a stream of raw rows."""
        validate_checkpoint(self.table, self._checkpoint)
        return start_microbatch_query(
            raw_stream, self.apply, self._checkpoint, interval
        )


def _aggregate_by_post(df: DataFrame) -> DataFrame:
    ordering_struct = struct(
        "last_seen_ts", "unique_number", "position", "post_message"
    )
    aggregated_df = df.groupBy(*POST).agg(
        F.max(ordering_struct).alias("last"),
        F.min("first_seen_ts").alias("first_seen_ts"),
        F.sum("sightings").alias("sightings"),
    )
    return aggregated_df.select(*POST, "last.*", "first_seen_ts", "sightings")


class RefreshAudit:
    """Audit table of input counts per refresh window, independent of micro-batch boundaries.

    Distinct user counts are not additive across micro-batches, so counts are stored per window and
    user, and a window's audit row is recomputed whenever a batch affects it. Failed runs write no
    audit row; they are recorded in the ``runs`` log.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, task_name: str = REFRESH_TASK
    ):
        self.task_name = task_name
        self.table = SnapshotTable(spark, f"{base_dir}/audit", AUDIT_SCHEMA)
        self._tallies = AppendTable(
            spark, f"{base_dir}/user_tallies", USER_COUNTS_SCHEMA
        )
        self.runs = RunLog(spark, f"{base_dir}/audit_runs", task_name)
        self._checkpoint = f"{base_dir}/audit_checkpoint"

    def read(self) -> DataFrame:
        """Return one row per processed window, plus one per failed run with its ``error_message``."""
        failed_runs_df = self.runs.read().where(col("run_state") != SUCCEEDED)
        failure_audit_df = failed_runs_df.selectExpr(
            "task_name", "run_state", "error_message", "input_rows AS payloads"
        )
        return self.table.read().unionByName(failure_audit_df, allowMissingColumns=True)

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        """Update the audit with a batch of raw payloads. Idempotent per ``batch_id``."""
        if self.table.has_batch(batch_id):
            return
        self._tallies.commit(batch_id, _count_by_user(raw_df))
        window_start = col("window_start")
        min_start, max_start = (
            self._tallies.read_batch(batch_id)
            .agg(F.min(window_start), F.max(window_start))
            .first()
        )
        if min_start is None:
            return
        is_affected = window_start.between(
            timestamp_ntz_literal(min_start), timestamp_ntz_literal(max_start)
        )
        recomputed_df = (
            self._tallies.read()
            .where(is_affected)
            .groupBy("window_start")
            .agg(
                *(F.sum(name).alias(name) for name in _COUNTS_SCHEMA.names),
                count_distinct("user_id").alias("user_count"),
                F.max("last_number").alias("last_number"),
            )
            .withColumns(
                {"task_name": lit(self.task_name), "run_state": lit(SUCCEEDED)}
            )
        )
        unchanged_df = self.table.read().drop("batch_no").where(~is_affected)
        # A single window partition is fine: the audit has at most one row per five minutes.
        batch_no = row_number().over(
            Window.partitionBy("task_name").orderBy("window_start")
        )
        audit_df = unchanged_df.unionByName(recomputed_df).withColumn(
            "batch_no", batch_no.cast(LONG)
        )
        self.table.commit(batch_id, audit_df)

    def start(
        self, raw_stream: DataFrame, interval: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        """Start or resume auditing a stream of raw rows."""
        validate_checkpoint(self.table, self._checkpoint)
        return start_microbatch_query(
            raw_stream, self.apply, self._checkpoint, interval, self.runs
        )


def _count_by_user(raw_df: DataFrame) -> DataFrame:
    is_valid_post = isnull("problem")
    is_payload_start = coalesce("position", lit(0)) == 0
    valid_user_id = when(is_valid_post, col("user_id")).alias("user_id")
    return (
        validate_elements(raw_df)
        .groupBy("window_start", valid_user_id)
        .agg(
            count_if(is_payload_start).alias("payloads"),
            count_if(is_payload_start & ~col("is_array")).alias("unusable_payloads"),
            count_if(col("is_array") & isnotnull("position")).alias("element_count"),
            count_if(is_valid_post).alias("post_count"),
            F.max("unique_number").alias("last_number"),
        )
    )


def posts_latest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest message of each post from the raw payload stream."""
    work_dir = new_scratch_path(spark, "posts")
    posts_table = LatestPostsTable(spark, work_dir)
    for raw_stream in replay_as_stream(
        POSTS_RAW.read(spark, data_dir), "insert_ts", f"{work_dir}/raw"
    ):
        posts_table.start(raw_stream, interval=None).awaitTermination()
    return posts_table.read()


def posts_batch_audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an audit table of input counts for each five-minute refresh window."""
    work_dir = new_scratch_path(spark, "posts")
    audit = RefreshAudit(spark, work_dir)
    for raw_stream in replay_as_stream(
        POSTS_RAW.read(spark, data_dir), "insert_ts", f"{work_dir}/raw"
    ):
        audit.start(raw_stream, interval=None).awaitTermination()
    return audit.table.read().drop("task_name", "run_state")
