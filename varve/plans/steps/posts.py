"""Pipeline steps that build the flag-based SCD Type 2 posts history from responses and query it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, struct

from varve.functions.dates import load_date, utc_to_local_ntz, run_date
from varve.functions.payloads import (
    escape_newlines,
    json_path,
    json_type,
    parse_payload,
    serialize_payload,
)
from varve.operators.flagged import (
    FLAGGED_OPEN_END_DATE,
    expire_current,
    lead_current_flag,
    lead_next_date,
    scd2_by_flag,
)
from varve.operators.relational import (
    LATEST_EXTRACT,
    anti_join_composite,
    filter_current,
    filter_key,
    join_changed,
    join_touched_current,
    mark_open,
)
from varve.operators.semistructured import lateral_flatten
from varve.operators.sequence import sort_current_first, write_sorted
from varve.plans.datasets import POSTS_RAW, POSTS_RESPONSES, POSTS_TARGET
from varve.plans.posts.elements import POST, sighted_posts
from varve.plans.posts.history import (
    FLAGGED_POSTS_SCHEMA,
    NUMERIC_ID_COLUMNS,
    POSTS_LAYOUT,
    to_posts_batch,
    prepare_refresh_elements,
    with_numeric_ids,
)
from varve.plans.posts.landing import LOAD_TIMEZONE
from varve.plans.posts.lookup import lookup_posts
from varve.session import materialize, new_scratch_path
from varve.sources.tables import create_empty_df

_FLATTENED_POST_COLUMNS = [
    *POST,
    "unique_number",
    "position",
    "post_message",
    "insert_ts",
]
_POST_ORDER_COLUMNS = ["post_id", "unique_number", "position"]


def _load_flattened_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        sighted_posts(POSTS_RAW.read(spark, data_dir)).select(*_FLATTENED_POST_COLUMNS),
        "posts",
    )


def local_fetch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each response's fetch time from UTC to the loader's time zone."""
    local_time = utc_to_local_ntz("fetched_at", LOAD_TIMEZONE).alias("local_time")
    return POSTS_RESPONSES.read(spark, data_dir).select(
        "response_id", "fetched_at", local_time
    )


def bodies_on_one_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escape the newlines in every response body."""
    escaped_body = escape_newlines("response_body").alias("response_body")
    return POSTS_RESPONSES.read(spark, data_dir).select("response_id", escaped_body)


def payload_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw payload's JSON type, or null if it cannot be parsed."""
    parsed_df = POSTS_RAW.read(spark, data_dir).withColumn(
        "document", parse_payload("json_payload")
    )
    return parsed_df.select("unique_number", json_type("document").alias("json_type"))


def element_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw payloads and return each element's key or array index and JSON type."""
    parsed_df = POSTS_RAW.read(spark, data_dir).withColumn(
        "document", parse_payload("json_payload")
    )
    element_key = coalesce("field_name", col("position").cast("string")).alias(
        "element_key"
    )
    elements_df = lateral_flatten(parsed_df, "document")
    return elements_df.select(
        "unique_number", element_key, json_type("element").alias("json_type")
    )


def stored_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ids and body from each stored version's source payload."""
    target_df = POSTS_TARGET.read(spark, data_dir)
    return target_df.withColumn("element", parse_payload("source_payload")).select(
        "load_seq",
        json_path("element", "$.userId", "bigint").alias("user_id"),
        json_path("element", "$.id", "bigint").alias("post_id"),
        json_path("element", "$.body", "string").alias("body"),
    )


def serialized_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored version's ids and message to JSON."""
    document = serialize_payload(struct(*POST, "post_message")).alias("document")
    return POSTS_TARGET.read(spark, data_dir).select("load_seq", document)


def sightings_marked_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark every incoming post as current, with an open end date."""
    posts_df = sighted_posts(POSTS_RAW.read(spark, data_dir)).select(
        *_FLATTENED_POST_COLUMNS
    )
    return mark_open(posts_df, FLAGGED_OPEN_END_DATE)


def current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions from the stored history."""
    return filter_current(POSTS_TARGET.read(spark, data_dir), LATEST_EXTRACT)


def posts_of_busiest_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the user with the most stored versions, in files clustered by numeric user id."""
    target_df = _write_clustered_history(spark, data_dir)
    version_counts_df = target_df.groupBy("user_number").count().dropna()
    top_user = version_counts_df.orderBy(desc("count"), "user_number").first()
    return filter_key(target_df, "user_number", top_user and top_user.user_number).drop(
        *NUMERIC_ID_COLUMNS
    )


def latest_posts_of_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest rows without a user filter."""
    return lookup_posts(POSTS_TARGET.read(spark, data_dir), extract_type=LATEST_EXTRACT)


def posts_current_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored history with its current rows first."""
    return sort_current_first(POSTS_TARGET.read(spark, data_dir))


def posts_clustered_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored history clustered by numeric user and post id, for efficient lookups."""
    return _write_clustered_history(spark, data_dir).drop(*NUMERIC_ID_COLUMNS)


def _write_clustered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    target_df = with_numeric_ids(POSTS_TARGET.read(spark, data_dir))
    output_dir = new_scratch_path(spark, "clustered-posts")
    return write_sorted(target_df, [*NUMERIC_ID_COLUMNS, "load_seq"], output_dir)


def current_rows_of_sighted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions for users with incoming posts."""
    posts_df = sighted_posts(POSTS_RAW.read(spark, data_dir))
    return join_touched_current(POSTS_TARGET.read(spark, data_dir), posts_df, "user_id")


def closing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end date each current version would get if expired after the latest raw load."""
    last_load_date = (
        POSTS_RAW.read(spark, data_dir).agg(load_date(F.max("insert_ts"))).first()[0]
    )
    closing_date = run_date(last_load_date, LOAD_TIMEZONE).alias("closing_date")
    return current_posts(spark, data_dir).select(*POST, "load_seq", closing_date)


def edited_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming post to all of its stored versions that have a different message."""
    target_df = POSTS_TARGET.read(spark, data_dir)
    changed_df = join_changed(
        _load_flattened_posts(spark, data_dir), target_df, POST, ["post_message"]
    )
    return changed_df.select(
        *_FLATTENED_POST_COLUMNS, col("stored.post_message").alias("stored_message")
    )


def unseen_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming posts with no matching key in the history."""
    target_df = POSTS_TARGET.read(spark, data_dir)
    return anti_join_composite(_load_flattened_posts(spark, data_dir), target_df, POST)


def sightings_with_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag only the incoming post with the highest id per user as current."""
    return lead_current_flag(
        _load_flattened_posts(spark, data_dir), "user_id", _POST_ORDER_COLUMNS
    )


def sightings_with_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each incoming post's end date to the load date of its user's next post by id."""
    return lead_next_date(
        _load_flattened_posts(spark, data_dir),
        "user_id",
        _POST_ORDER_COLUMNS,
        "insert_ts",
    )


def posts_after_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire the current rows of every user with incoming posts, without inserting those posts."""
    posts_df = sighted_posts(POSTS_RAW.read(spark, data_dir))
    return expire_current(
        POSTS_TARGET.read(spark, data_dir), posts_df, "user_id", col("insert_ts")
    )


def posts_history_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the history after merging the raw payloads, without writing the result."""
    stored_df = POSTS_TARGET.read(spark, data_dir)
    target_df = create_empty_df(spark, FLAGGED_POSTS_SCHEMA).unionByName(
        stored_df, allowMissingColumns=True
    )
    batch_df = materialize(
        to_posts_batch(prepare_refresh_elements(POSTS_RAW.read(spark, data_dir))),
        "posts",
    )
    return (
        scd2_by_flag(target_df, batch_df, POSTS_LAYOUT)
        .select(*stored_df.columns)
        .drop("source_payload")
    )
