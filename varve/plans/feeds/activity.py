"""Fetch suggestions from an activity service and append them to a text log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull

from varve.functions.payloads import json_path, parse_payload
from varve.functions.text import format_line
from varve.plans.datasets import ACTIVITY_RESPONSES
from varve.session import materialize, new_scratch_path
from varve.sources.rest import (
    Fetcher,
    http_get,
    recorded_answer,
    build_replay_requests,
    fetch_responses,
)
from varve.sources.text import append_text, read_text

# Template for the sentence logged for each suggestion.
SENTENCE_TEMPLATE = "Today you will:: {}"
TIMEOUT_SECONDS = 10


def with_sentences(responses: DataFrame) -> DataFrame:
    """Add a ``sentence`` column, null unless the response body has a string ``activity`` field."""
    parsed = responses.withColumn("_body", parse_payload("response_body"))
    sentence = format_line(
        SENTENCE_TEMPLATE, json_path("_body", "$.activity", "string")
    )
    return parsed.withColumn("sentence", sentence).drop("_body")


def log_activities(
    requests: DataFrame, url: str, log_dir: str, fetch: Fetcher = http_get
) -> DataFrame:
    """Fetch a suggestion per request and append its sentence to the log in ``log_dir``.

    Returns the responses that contained no activity.
    """
    raw_responses = fetch_responses(requests, url, fetch, TIMEOUT_SECONDS)
    responses = materialize(with_sentences(raw_responses), "activities")
    append_text(responses.select("sentence").dropna(), log_dir)
    return responses.where(isnull("sentence")).drop("sentence")


def activity_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the recorded suggestions and return each distinct log line with its count."""
    scratch_dir = new_scratch_path(spark, "activities")
    requests = build_replay_requests(ACTIVITY_RESPONSES.read(spark, data_dir))
    rejected = log_activities(
        requests, "recorded:activity", f"{scratch_dir}/log", recorded_answer
    )
    rejected.select(*ACTIVITY_RESPONSES.schema.names).write.parquet(
        f"{scratch_dir}/without_activity"
    )
    return (
        read_text(spark, f"{scratch_dir}/log")
        .groupBy("line_text")
        .agg(count("*").alias("copies"))
    )
