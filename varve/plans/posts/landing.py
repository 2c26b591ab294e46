"""Fetch each user's posts, classify the responses, and land them in the raw table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from varve.functions.dates import utc_to_local_ntz, run_time
from varve.functions.payloads import (
    array_length,
    escape_newlines,
    is_object,
    parse_payload,
)
from varve.operators.sequence import add_surrogate_key
from varve.operators.skew import with_key_aggregates
from varve.plans.datasets import POSTS_RESPONSES
from varve.schemas import LONG, TEXT, TIME, build_schema
from varve.session import materialize, new_scratch_path, temporary_tables
from varve.sources.rest import (
    HTTP_OK,
    Fetcher,
    http_get,
    recorded_answer,
    build_replay_requests,
    fetch_responses,
)
from varve.sources.tables import AppendTable

# Time zone of the local timestamps stored in the posts tables.
LOAD_TIMEZONE = "Asia/Kolkata"

LANDED_SCHEMA = build_schema(
    response_id=LONG,
    user_id=LONG,
    unique_number=LONG,
    json_payload=TEXT,
    insert_ts=TIME,
    element_count=LONG,
    fetched_at=TIME,
)
QUARANTINED_RESPONSES_SCHEMA = build_schema(*POSTS_RESPONSES.schema, outcome=TEXT)


@dataclass(frozen=True)
class PostsService:
    """A posts API client, defined by a URL template with ``{user_id}`` and a fetch function.

    ``connections`` limits the number of concurrent requests. The default is one per core.
    """

    url_template: str
    fetch: Fetcher = http_get
    connections: int | None = None

    def answer(self, requests: DataFrame) -> DataFrame:
        """Fetch the response to each request. Each evaluation of the result calls the API again."""
        responses = fetch_responses(
            requests, self.url_template, self.fetch, tasks=self.connections
        )
        return responses.select(*POSTS_RESPONSES.schema.names)


RECORDED_SERVICE = PostsService("recorded:posts?userId={user_id}", recorded_answer)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and, if it can be parsed, its JSON payload and metadata.

    The outcomes are ``timeout``, ``http_error``, ``empty``, ``valid``, ``repaired`` and
    ``invalid``. ``json_payload`` is the valid or repaired text, ``json_kind`` its top-level type,
    and ``element_count`` its length if it is an array.
    """
    status = col("http_status")
    original_json = col("_as_sent")
    repaired_json = col("_mended")
    body = when(status == HTTP_OK, col("response_body"))
    parsed = responses.withColumn("_as_sent", parse_payload(body)).withColumn(
        "_mended", when(original_json.isNull(), parse_payload(escape_newlines(body)))
    )
    document = coalesce(original_json, repaired_json)
    outcome = (
        when(status.isNull(), "timeout")
        .when(status != HTTP_OK, "http_error")
        .when(body.isNull() | (body == ""), "empty")
        .when(original_json.isNotNull(), "valid")
        .when(repaired_json.isNotNull(), "repaired")
        .otherwise("invalid")
    )
    json_kind = (
        when(array_length(document).isNotNull(), "array")
        .when(is_object(document), "object")
        .when(document.isNotNull(), "scalar")
    )
    payload = when(original_json.isNotNull(), body).when(
        repaired_json.isNotNull(), escape_newlines(body)
    )
    return parsed.select(
        *responses.columns,
        outcome.alias("outcome"),
        json_kind.alias("json_kind"),
        array_length(document).alias("element_count"),
        payload.alias("json_payload"),
    )


def land_json_payloads(
    payloads: DataFrame, raw_table: AppendTable, zone: str = LOAD_TIMEZONE
) -> int:
    """Append usable responses to the raw table, continuing its surrogate keys in fetch order.

    The load time is the fetch time converted to local time in ``zone``. Returns the batch id.
    """
    last_key = raw_table.last_number("unique_number")
    timestamped = payloads.withColumn("insert_ts", utc_to_local_ntz("fetched_at", zone))
    projected = timestamped.select(
        *(name for name in raw_table.schema.names if name != "unique_number")
    )
    fetch_order = ["fetched_at", "response_id"]
    return raw_table.append(
        add_surrogate_key(projected, fetch_order, "unique_number", last_key + 1)
    )


class PostsLanding:
    """The landing zone: the raw table and quarantine tables for failed and unparsable responses."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.raw = AppendTable(spark, f"{base_dir}/raw", LANDED_SCHEMA)
        self.failed = AppendTable(
            spark, f"{base_dir}/failed_responses", QUARANTINED_RESPONSES_SCHEMA
        )
        self.unparsable = AppendTable(
            spark, f"{base_dir}/unparsable_bodies", QUARANTINED_RESPONSES_SCHEMA
        )

    def new_requests(self, users: DataFrame) -> DataFrame:
        """Build a request per ``user_id``, with the current time and the next ``response_id``."""
        tables = (self.raw, self.failed, self.unparsable)
        next_id = 1 + max(table.last_number("response_id") for table in tables)
        requests = add_surrogate_key(
            users.select("user_id"), ["user_id"], "response_id", next_id
        )
        return requests.withColumn("fetched_at", run_time())

    def failing_users(self) -> DataFrame:
        """Run :func:`find_users_to_refetch` on all landed and quarantined responses."""
        landed = self.raw.read().withColumn("http_status", lit(HTTP_OK))
        quarantined = self.failed.read().union(self.unparsable.read())
        return find_users_to_refetch(
            quarantined.unionByName(landed, allowMissingColumns=True)
        )

    def load(
        self, requests: DataFrame, service: PostsService, zone: str = LOAD_TIMEZONE
    ) -> int:
        """Send the requests and land the usable responses. Returns the raw table's new batch id.

        A request has a ``response_id``, a ``user_id`` and a ``fetched_at`` in UTC. One failed
        request does not stop the others.
        """
        outcome = col("outcome")
        self.raw.create_if_missing()
        with temporary_tables(requests.sparkSession):
            responses = materialize(
                classify_responses(service.answer(requests)), "responses"
            )
            self.failed.append_if_any(
                responses.where(outcome.isin("timeout", "http_error"))
            )
            self.unparsable.append_if_any(
                responses.where(outcome.isin("empty", "invalid"))
            )
            return land_json_payloads(
                responses.where(isnotnull("json_payload")), self.raw, zone
            )


def find_users_to_refetch(responses: DataFrame) -> DataFrame:
    """Return users whose latest request failed, summarizing failures since their last success."""
    sort_key = struct("fetched_at", "response_id")
    aggregates = {"success": F.max(when(col("http_status") == HTTP_OK, sort_key))}
    with_last_success = with_key_aggregates(
        responses.drop("response_body"), ["user_id"], aggregates
    )
    return (
        with_last_success.where(isnull("success") | (sort_key > col("success")))
        .groupBy("user_id")
        .agg(
            count("*").alias("failed_attempts"),
            F.min("fetched_at").alias("failing_since"),
            max_by("http_status", sort_key).alias("last_status"),
            F.max("success.fetched_at").alias("last_success_at"),
        )
    )


def posts_api_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and land one document per recorded request, and return the raw table."""
    landing = PostsLanding(spark, new_scratch_path(spark, "posts"))
    landing.load(
        build_replay_requests(POSTS_RESPONSES.read(spark, data_dir)), RECORDED_SERVICE
    )
    return landing.raw.read().drop("fetched_at")


def posts_response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every response as usable, repairable or failed."""
    classified = classify_responses(POSTS_RESPONSES.read(spark, data_dir))
    return classified.select("response_id", "outcome", "json_kind", "element_count")


def posts_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users whose last fetch failed, so that a restarted loader retries only those."""
    return find_users_to_refetch(POSTS_RESPONSES.read(spark, data_dir))
