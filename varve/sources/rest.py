"""Fetch one response per row from a REST API, in parallel on the executors."""

import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

DEFAULT_TIMEOUT_SECONDS = 10
HTTP_OK = 200


class Request(NamedTuple):
    """Fetcher input: the URL, the timeout in seconds, and the row the URL was built from."""

    url: str
    timeout: float
    row: Mapping[str, Any]


class Response(NamedTuple):
    """Fetcher output. Both fields are ``None`` if the service did not respond."""

    status: int | None
    body: str | None


Fetcher = Callable[[Request], Response]


def http_get(request: Request) -> Response:
    """Fetch a URL. A ``file:`` URL has no status code, so a successful read is reported as 200."""
    try:
        with urllib.request.urlopen(request.url, timeout=request.timeout) as response:
            return Response(
                response.status or HTTP_OK, response.read().decode("utf-8", "replace")
            )
    except urllib.error.HTTPError as error:
        return Response(error.code, error.read().decode("utf-8", "replace"))


def build_replay_requests(responses: DataFrame) -> DataFrame:
    """Convert recorded responses into requests that :func:`recorded_answer` can replay."""
    column_mapping = {
        "http_status": "recorded_status",
        "response_body": "recorded_body",
    }
    return responses.withColumnsRenamed(column_mapping)


def recorded_answer(request: Request) -> Response:
    """Replay the response in the request's row. Without a status column, the status is 200."""
    return Response(
        request.row.get("recorded_status", HTTP_OK), request.row["recorded_body"]
    )


def fetch_responses(
    requests: DataFrame,
    url_template: str,
    fetcher: Fetcher = http_get,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    tasks: int | None = None,
    connections_per_task: int = 1,
) -> DataFrame:
    """Add ``http_status`` and ``response_body`` to each request; both are null without a response.

    ``url_template`` uses ``{column}`` placeholders. Concurrency is capped at ``tasks`` times
    ``connections_per_task``. Every evaluation resends the requests, so write the result before use.
    """

    def fetch_row(row: dict[str, Any]) -> Response:
        url = url_template.format_map(_UrlEncodingDict(row))
        try:
            return fetcher(Request(url, timeout, row))
        except (OSError, HTTPException):
            return Response(None, None)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections_per_task) as pool:
            map_fn = pool.map if connections_per_task > 1 else map
            for batch in batches:
                responses = list(map_fn(fetch_row, batch.to_pylist()))
                statuses = pa.array([status for status, _ in responses], pa.int32())
                bodies = pa.array([body for _, body in responses], pa.string())
                with_status = batch.append_column("http_status", statuses)
                yield with_status.append_column("response_body", bodies)

    response_fields = [
        StructField("http_status", IntegerType()),
        StructField("response_body", StringType()),
    ]
    repartitioned_df = requests.repartition(
        tasks or requests.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.mapInArrow(
        fetch_batches, StructType([*requests.schema, *response_fields])
    )


class _UrlEncodingDict(dict):
    def __getitem__(self, name: str) -> str:
        return quote(str(dict.__getitem__(self, name)), safe="")


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
