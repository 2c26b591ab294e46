"""Audit, repair, backfill and export jobs for the stored posts history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    json_object_keys,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from varve.functions.compare import any_null
from varve.functions.dates import load_date
from varve.functions.payloads import json_path, parse_payload, serialize_payload
from varve.functions.text import format_line, full_match
from varve.operators.end_dated import versions_on_change
from varve.operators.flagged import FLAGGED_OPEN_END_DATE
from varve.operators.relational import CURRENT, EXPIRED, is_current
from varve.operators.sequence import scan_ordered
from varve.operators.skew import find_hot_keys
from varve.plans.datasets import POSTS_TARGET
from varve.plans.posts.elements import POST
from varve.plans.posts.lookup import RESULT_COLUMNS
from varve.session import materialize, new_scratch_path, write_table
from varve.sources.text import to_json_records, read_json_records

# Number of posts per page in the source API's responses.
SERVICE_PAGE_SIZE = 200


def audit_target(target_df: DataFrame) -> DataFrame:
    """Return users with no current row, duplicate versions, or multiple current rows for a post."""
    post_stats_df = (
        target_df.dropna(subset=POST)
        .groupBy(*POST)
        .agg(
            count("*").alias("rows"),
            count_if(is_current()).alias("current"),
            count_distinct(struct("post_message", "load_seq")).alias("versions"),
        )
    )
    user_stats_df = post_stats_df.groupBy("user_id").agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("post_count"),
        F.sum("current").alias("current_rows"),
        F.sum(col("rows") - col("versions")).alias("surplus_rows"),
        count_if(col("current") > 1).alias("multi_current_posts"),
    )
    return user_stats_df.where(
        "current_rows = 0 OR surplus_rows > 0 OR multi_current_posts > 0"
    )


def repair_target(target_df: DataFrame) -> DataFrame:
    """Drop rows with null ids, deduplicate versions and flag one current row per post."""
    max_row = F.max(struct("post_message", "vendor_date", "source_payload")).alias(
        "row"
    )
    per_load_df = target_df.dropna(subset=POST).groupBy(*POST, "load_seq").agg(max_row)
    deduped_df = materialize(
        per_load_df.select(*POST, "load_seq", "row.*"), "post-loads"
    )
    versions_df = versions_on_change(
        deduped_df, POST, ["load_seq"], ["post_message"], "vendor_date"
    )
    return versions_df.withColumns(
        {
            "current_flag": when(isnull("next_start"), CURRENT).otherwise(EXPIRED),
            "end_date": coalesce(load_date("next_start"), lit(FLAGGED_OPEN_END_DATE)),
        }
    ).select(*target_df.columns)


def backfill_field(
    target_df: DataFrame, column_name: str, path: str, data_type: str
) -> DataFrame:
    """Add a column to every version from the field at ``path`` of its source payload."""
    parsed_df = target_df.withColumn("_element", parse_payload("source_payload"))
    return parsed_df.withColumn(
        column_name, json_path("_element", path, data_type)
    ).drop("_element")


def _concat_in_order(text_col: str, order: str) -> Column:
    return array_join(sort_array(collect_list(struct(order, text_col)))[text_col], ",")


def build_payload_pages(
    target_df: DataFrame, page_size: int = SERVICE_PAGE_SIZE
) -> DataFrame:
    """Paginate each user's latest post versions into JSON arrays of at most ``page_size`` posts.

    Posts are sorted by ascending id. Rows whose ids are not 1 to 18 digits are excluded.
    """
    has_numeric_ids = full_match("user_id", "[0-9]{1,18}") & full_match(
        "post_id", "[0-9]{1,18}"
    )
    id_casts = {name: col(name).try_cast("bigint") for name in POST}
    valid_df = target_df.where(has_numeric_ids).withColumns(id_casts)
    latest_body = F.max(struct("load_seq", "post_message"))["post_message"].alias(
        "body"
    )
    post = struct(
        col("user_id").alias("userId"), col("post_id").alias("id"), latest_body
    )
    posts_df = valid_df.groupBy(*POST).agg(serialize_payload(post).alias("post"))
    hot_keys = find_hot_keys(valid_df, ["user_id"])
    ranked_df = scan_ordered(
        posts_df, ["user_id"], ["post_id"], running={"place": lit(1)}, hot=hot_keys
    )
    page_no = expr(f"(place - 1) DIV {int(page_size)} + 1").alias("page_no")
    return ranked_df.groupBy("user_id", page_no).agg(
        count("*").alias("post_count"),
        format_line("[{}]", _concat_in_order("post", "post_id")).alias("payload"),
    )


def build_full_payloads(target_df: DataFrame) -> DataFrame:
    """Concatenate each user's pages from :func:`build_payload_pages` into one JSON array.

    Pages are built in parallel; only the concatenation runs per user. The result still holds a
    user's posts in one value, which Spark limits to 2 GB. Use the paginated output for larger users.
    """
    array_contents = substring("payload", 2, length("payload") - 2)
    pages_df = build_payload_pages(target_df).withColumn("posts", array_contents)
    return pages_df.groupBy("user_id").agg(
        F.sum("post_count").alias("post_count"),
        format_line("[{}]", _concat_in_order("posts", "page_no")).alias("payload"),
    )


def posts_target_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose history has no current rows or contains duplicates."""
    return audit_target(POSTS_TARGET.read(spark, data_dir))


def posts_target_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history with deduplicated versions and one current row per post."""
    target_df = POSTS_TARGET.read(spark, data_dir)
    work_dir = new_scratch_path(spark, "repaired-posts")
    write_table(target_df.where(any_null(POST)), f"{work_dir}/rows_without_ids")
    return write_table(repair_target(target_df), f"{work_dir}/target").drop(
        "source_payload"
    )


def posts_field_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the title across the history from the stored payloads, without refetching."""
    backfilled_df = backfill_field(
        POSTS_TARGET.read(spark, data_dir), "title", "$.title", "string"
    )
    return write_table(backfilled_df, new_scratch_path(spark, "widened-posts")).drop(
        "source_payload"
    )


def posts_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all current posts as JSON Lines, then read back and return the records."""
    export_path = new_scratch_path(spark, "current-posts")
    current_df = (
        POSTS_TARGET.read(spark, data_dir).where(is_current()).select(*RESULT_COLUMNS)
    )
    to_json_records(current_df).write.text(export_path)
    key_count = size(json_object_keys("json_record")).cast("bigint").alias("key_count")
    exported_df = read_json_records(spark, export_path, current_df.schema)
    return exported_df.select(*RESULT_COLUMNS, key_count, "json_record")


def posts_payload_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each user's latest post versions into one array in the API response format."""
    return build_full_payloads(POSTS_TARGET.read(spark, data_dir))


def posts_payload_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each user's latest post versions into API-style pages, for any number of posts."""
    return build_payload_pages(POSTS_TARGET.read(spark, data_dir))
