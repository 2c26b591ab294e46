"""Per-post views of the raw payloads: an SCD Type 2 history and a change feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from varve.operators.end_dated import versions_on_change
from varve.operators.relational import CURRENT, EXPIRED
from varve.operators.skew import salted_join
from varve.plans.datasets import POSTS_RAW
from varve.plans.posts.elements import POST, sighted_posts
from varve.session import materialize, new_scratch_path, write_table


def _get_latest_messages(raw_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest message per post and ``group_cols``, materialized to parse JSON once."""
    message = max_by("post_message", struct("unique_number", "position")).alias(
        "post_message"
    )
    return materialize(
        sighted_posts(raw_df).groupBy(*POST, *group_cols).agg(message), "sightings"
    )


def post_versions(raw_df: DataFrame) -> DataFrame:
    """Build a version for each new post or message change, with exactly one current per post."""
    order_cols = ["insert_ts", "unique_number"]
    messages_df = _get_latest_messages(raw_df, *order_cols)
    versions_df = versions_on_change(
        messages_df, POST, order_cols, ["post_message"], "insert_ts"
    )
    return versions_df.select(
        *POST,
        "version_no",
        "post_message",
        col("insert_ts").alias("valid_from"),
        col("next_start").alias("valid_to"),
        when(isnull("next_start"), CURRENT).otherwise(EXPIRED).alias("current_flag"),
    )


def build_change_feed(raw_df: DataFrame) -> DataFrame:
    """Derive the inserts, updates and deletes between a user's consecutive full snapshots.

    All of a user's posts in one refresh window form a snapshot. Snapshots are never joined to each
    other: a post is deleted if its next occurrence is not in its user's next snapshot.
    """
    messages_df = _get_latest_messages(raw_df, "window_start")
    # Each user or post partition has at most one row per refresh window.
    user_window = Window.partitionBy("user_id").orderBy("window_start")
    post_window = Window.partitionBy(*POST).orderBy("window_start")
    snapshots_df = messages_df.select("user_id", "window_start").distinct()
    next_snapshots_df = snapshots_df.withColumn(
        "next_snapshot", lead("window_start").over(user_window)
    )

    window_start = col("window_start")
    message = col("post_message")
    next_snapshot = col("next_snapshot")
    old_message = col("message_before")
    compared_df = salted_join(
        messages_df, next_snapshots_df, ["user_id", "window_start"]
    ).withColumns(
        {
            "was_there": lag(next_snapshot).over(post_window).eqNullSafe(window_start),
            "stays": lead(window_start).over(post_window).eqNullSafe(next_snapshot),
            "message_before": lag(message).over(post_window),
        }
    )

    def build_event(
        changed_at: Column, change_type: str, old: Column | None, new: Column | None
    ) -> Column:
        return struct(
            changed_at.alias("window_start"),
            lit(change_type).alias("change_type"),
            lit(old).cast("string").alias("old_message"),
            lit(new).cast("string").alias("new_message"),
        )

    upsert_event = when(
        ~col("was_there"), build_event(window_start, "insert", None, message)
    ).when(
        ~message.eqNullSafe(old_message),
        build_event(window_start, "update", old_message, message),
    )
    delete_event = when(
        ~col("stays"), build_event(next_snapshot, "delete", message, None)
    )
    return compared_df.select(
        *POST, inline(array_compact(array(upsert_event, delete_event)))
    )


def posts_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a standard SCD Type 2 history per post."""
    versions_df = post_versions(POSTS_RAW.read(spark, data_dir))
    return write_table(versions_df, new_scratch_path(spark, "post-versions"))


def posts_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive inserts, updates and deletes from successive fetches of each user's posts."""
    return build_change_feed(POSTS_RAW.read(spark, data_dir))
