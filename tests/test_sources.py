"""Tests for tables, the catalog, REST APIs, databases and text logs."""

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    create_df,
)
from varve.plans.datasets import MARKET_SERIES, POSTS_RESPONSES, TRIP_FIELDS
from varve.plans.feeds.activity import log_activities
from varve.plans.feeds.market import SeriesStore
from varve.plans.feeds.market_sql import MARKET_SERIES_UPSERT_SQL
from varve.plans.posts.landing import RECORDED_SERVICE, PostsLanding
from varve.schemas import LONG, build_schema
from varve.sources.catalog import (
    ensure_table,
    insert_select,
    derive_namespace,
    read_table,
)
from varve.sources.replay import split_by_time
from varve.sources.rest import Response, build_replay_requests, fetch_responses
from varve.sources.tables import AppendTable
from varve.sources.text import read_text


def test_failed_write_leaves_no_visible_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), build_schema(id=LONG))
    failing_df = spark.range(100, numPartitions=4).where(
        "id < 99 OR raise_error('made-up') IS NULL"
    )
    with pytest.raises(PySparkException):
        table.commit(1, failing_df)
    assert table.batch_ids() == []
    table.commit(1, spark.range(2))
    table.commit(1, spark.range(5))
    assert_same_rows(spark.read.parquet(table.path), [(0, 1), (1, 1)])


def test_catalog_tables_enforce_length_limits_and_keep_files_on_replace(
    spark, tmp_path
):
    table_name = f"{derive_namespace(str(tmp_path))}.trips"
    location = str(tmp_path / "it's here")
    ensure_table(spark, table_name, TRIP_FIELDS, location)
    booking_df = create_df(spark, "a string, b string", [("F1", "P1")])
    insert_select(booking_df, table_name, ["flight_id", "person_id"])
    assert_same_rows(
        read_table(spark, table_name), [("P1", None, "F1", None, None, None)]
    )
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        insert_select(
            create_df(spark, "a string", [("P0123456789",)]), table_name, ["person_id"]
        )

    ensure_table(spark, table_name, TRIP_FIELDS, location, replace=True)
    assert read_table(spark, table_name).isEmpty()
    assert spark.read.parquet(location).count() == 1


def test_fetch_responses_encodes_urls_and_handles_errors_and_timeouts(spark):
    def fake_fetch(request):
        if request.row["user"] == "slow":
            raise TimeoutError
        status = 500 if request.row["user"] == "broken" else 200
        return Response(status, f"{request.url} within {request.timeout}")

    users_df = create_df(spark, "user string", [("a&b",), ("broken",), ("slow",)])
    assert_same_rows(
        fetch_responses(
            users_df, "posts?user={user}", fake_fetch, tasks=1, connections_per_task=2
        ),
        [
            ("a&b", 200, "posts?user=a%26b within 10"),
            ("broken", 500, "posts?user=broken within 10"),
            ("slow", None, None),
        ],
    )


def test_landing_quarantines_failures_and_continues_id_sequences(spark, tmp_path):
    landing = PostsLanding(spark, str(tmp_path))
    # The response bodies are synthetic; one is deliberately truncated.
    batches = [
        [
            (2, 1, make_timestamp(1, 9), 200, "[]"),
            (1, 1, make_timestamp(1, 19), 200, '"it\'s\nbroken"'),
        ],
        [
            (3, 1, make_timestamp(2), 500, "[]"),
            (4, 1, make_timestamp(2), None, None),
            (5, 1, make_timestamp(2), 200, "[{"),
        ],
        [(6, 1, make_timestamp(1, 0), 200, "[1]")],
    ]
    for rows in batches:
        responses_df = create_df(spark, POSTS_RESPONSES.schema, rows)
        landing.load(build_replay_requests(responses_df), RECORDED_SERVICE)
    assert_same_rows(
        landing.raw.read().drop("user_id"),
        [
            (2, 1, "[]", make_timestamp(1, 14, 30), 0, make_timestamp(1, 9)),
            (
                1,
                2,
                '"it\'s\\nbroken"',
                make_timestamp(2, 0, 30),
                None,
                make_timestamp(1, 19),
            ),
            (6, 3, "[1]", make_timestamp(1, 5, 30), 1, make_timestamp(1, 0)),
        ],
    )
    assert_same_rows(
        landing.failed.read().select("outcome"), [("http_error",), ("timeout",)]
    )
    assert_same_rows(landing.unparsable.read().select("response_body"), [("[{",)])
    assert landing.failed.batch_ids() == landing.unparsable.batch_ids() == [1]
    assert landing.new_requests(spark.range(1).toDF("user_id")).first().response_id == 7


def test_log_activities_preserves_existing_entries(spark, tmp_path):
    log_path = str(tmp_path / "log")
    response_file = tmp_path / "answer.json"
    invalid_counts = []
    for body in (
        '{"activity": "Swim"}',
        '{"Activity": "Run"}',
        '{"activity": "Caf\\u00e9"}',
    ):
        response_file.write_text(body)
        invalid_counts.append(
            log_activities(spark.range(1), response_file.as_uri(), log_path).count()
        )
    assert invalid_counts == [0, 1, 0]
    log_df = read_text(spark, log_path, whole=True).where("line_text <> ''")
    assert_same_rows(
        log_df, [("Today you will:: Swim\r\n",), ("Today you will:: Café\r\n",)]
    )


def test_incremental_upserts_match_single_merge(spark, awkward_folder, tmp_path):
    store = SeriesStore(spark, str(tmp_path))
    series_df = MARKET_SERIES.read(spark, awkward_folder)
    for batch_id, batch_df in enumerate(
        split_by_time(series_df, "fetched_at", 3), start=1
    ):
        store.upsert(batch_df, batch_id)
        store.upsert(batch_df, batch_id)
    assert store.points.batch_ids() == [1, 2, 3]
    assert_matches_sql(store.read(), MARKET_SERIES_UPSERT_SQL, awkward_folder)
    ambiguous_sql = """
        FROM market_series
        QUALIFY count(DISTINCT [amount])
            OVER (PARTITION BY symbol, metric, series_date, fetched_at) > 1
    """
    assert_matches_sql(store.ambiguous.read(), ambiguous_sql, awkward_folder)
