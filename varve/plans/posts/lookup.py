"""Look up posts in the stored history, for a single request or a table of requests.

A request may filter by user id, which is compared numerically, and may ask for current rows only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    when,
)

from varve.functions.text import integer_value, is_integer_text
from varve.operators.relational import (
    LATEST_EXTRACT,
    filter_current,
    filter_key,
    is_current,
)
from varve.operators.sequence import sort_current_first
from varve.operators.skew import many_to_many_join, prefilter_by_keys, salted_join
from varve.plans.datasets import POSTS_REQUESTS, POSTS_TARGET
from varve.session import materialize, new_scratch_path, temporary_tables, write_table
from varve.sources.text import to_json_records, read_json_records

RESULT_COLUMNS = ["user_id", "post_id", "post_message", "current_flag"]

# A request's scope is a numeric user id or this wildcard. Each stored row matches both its own
# user's scope and the wildcard.
_ALL_USERS = "*"


def lookup_posts(
    history: DataFrame,
    user_id: int | str | None = None,
    extract_type: str | None = None,
) -> DataFrame:
    """Return the rows for one request, current rows first. A non-integer id raises ``ValueError``.

    Filters on ``user_number`` if the table has that column, as the ``PostsHistory`` target does.
    """
    key_column = "user_number" if "user_number" in history.columns else "user_id"
    matches = filter_current(filter_key(history, key_column, user_id), extract_type)
    return sort_current_first(matches.select(*RESULT_COLUMNS))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``outcome``, ``latest_only`` and ``scope`` (null if the request cannot match any row)."""
    is_all_users = coalesce("user_id", lit("")) == ""
    outcome = (
        when(col("http_method") != "GET", "unhandled")
        .when(is_all_users | is_integer_text("user_id"), "ok")
        .otherwise("invalid")
    )
    scope = when(is_all_users, _ALL_USERS).otherwise(
        integer_value("user_id").cast("string")
    )
    return requests.withColumn("outcome", outcome).withColumns(
        {
            "scope": when(col("outcome") == "ok", scope),
            "latest_only": lower("extract_type").eqNullSafe(LATEST_EXTRACT),
        }
    )


def _explode_scopes(history: DataFrame) -> DataFrame:
    scopes = array(integer_value("user_id").cast("string"), lit(_ALL_USERS))
    return history.select(explode(scopes).alias("scope"), *RESULT_COLUMNS).dropna(
        subset="scope"
    )


def get_lookup_results(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per request and matching history row."""
    join_keys = ["scope", "latest_only"]
    valid_requests = (
        validate_requests(requests).select("request_id", *join_keys).dropna()
    )
    # Current rows match either value of latest_only; other rows match only when it is false.
    latest_only_values = when(is_current(), lit([False, True])).otherwise(lit([False]))
    candidates = _explode_scopes(history).withColumn(
        "latest_only", explode(latest_only_values)
    )
    prefiltered = prefilter_by_keys(
        candidates, valid_requests.select(*join_keys).distinct()
    )
    return many_to_many_join(valid_requests, prefiltered, join_keys).select(
        "request_id", *RESULT_COLUMNS
    )


def write_lookup_results(
    requests: DataFrame, history: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``answers`` (JSON) and ``invalid_requests`` to ``output_dir``; return the results."""
    invalid_requests = (
        validate_requests(requests)
        .where("outcome = 'invalid'")
        .select(*requests.columns)
    )
    write_table(invalid_requests, f"{output_dir}/invalid_requests")
    with temporary_tables(history.sparkSession):
        # Materialize first because sorting scans its input twice.
        results = materialize(get_lookup_results(requests, history), "answers")
        sorted_results = sort_current_first(results, within=["request_id"])
        to_json_records(sorted_results).write.text(f"{output_dir}/answers")
    written_results = read_json_records(
        history.sparkSession, f"{output_dir}/answers", results.schema
    )
    return written_results.drop("json_record")


def count_lookup_results(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return each request's outcome and, if ``ok``, its counts of matching and current rows."""
    total_count = count("*").alias("stored")
    current_count = count_if(is_current()).alias("current")
    scope_counts = (
        _explode_scopes(history).groupBy("scope").agg(total_count, current_count)
    )
    with_counts = salted_join(
        validate_requests(requests), scope_counts, ["scope"], "left"
    ).fillna(0)
    is_ok = col("outcome") == "ok"
    row_count = when(col("latest_only"), col("current")).otherwise(col("stored"))
    return with_counts.select(
        "request_id",
        "outcome",
        when(is_ok, row_count).alias("row_count"),
        when(is_ok, col("current")).alias("current_rows"),
    )


def posts_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all recorded lookup requests against the stored history."""
    requests = POSTS_REQUESTS.read(spark, data_dir)
    history = POSTS_TARGET.read(spark, data_dir)
    return write_lookup_results(requests, history, new_scratch_path(spark, "lookups"))


def posts_lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the lookup requests and count their matching rows, without returning the posts."""
    return count_lookup_results(
        POSTS_REQUESTS.read(spark, data_dir), POSTS_TARGET.read(spark, data_dir)
    )
