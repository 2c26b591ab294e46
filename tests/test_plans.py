"""Test physical plans for predicate pushdown, column pruning and one shuffle on non-skewed keys."""

import re

import pytest

from tests.support import get_data_dir, day
from varve.operators.end_dated import scd2_by_date
from varve.operators.merge import scd1_latest
from varve.plans.datasets import (
    MARKET_SERIES,
    POSTS_RAW,
    POSTS_TARGET,
    TRAVEL_HISTORY,
    TRAVEL_LATEST,
    TRAVEL_RAW,
)
from varve.plans.feeds.market import extract_series
from varve.plans.posts.elements import sighted_posts
from varve.plans.posts.lookup import lookup_posts
from varve.plans.travel.dimensions import PERSON_KEY, HISTORY_SPEC, raw_to_versions
from varve.plans.travel.maintenance import audit_history


@pytest.fixture
def read(spark):
    return lambda dataset: dataset.read(spark, get_data_dir("sf0.001"))


@pytest.fixture
def plan_lines(capsys):
    """Return a helper that filters a DataFrame's physical plan lines by regex."""

    def get_matching_lines(df, pattern):
        df.explain("formatted")
        return [
            line
            for line in capsys.readouterr().out.splitlines()
            if re.search(pattern, line)
        ]

    return get_matching_lines


def test_extract_series_pushes_down_all_filters(read, plan_lines):
    series_df = extract_series(read(MARKET_SERIES), "close", day(1), day(9), ["A", "B"])
    (pushed_filters,) = plan_lines(series_df, "^PushedFilters")
    expected = [
        "EqualTo(metric,close)",
        "LessThan(series_date,2024-05-09)",
        "In(symbol, [A,B])",
    ]
    assert all(condition in pushed_filters for condition in expected)


def test_lookup_pushes_down_filters_and_prunes_payload_column(read, plan_lines):
    result_df = lookup_posts(read(POSTS_TARGET), "007", "latest")
    pushed_filters, read_schema = plan_lines(result_df, "^PushedFilters|^ReadSchema")
    assert (
        "StringContains(user_id,7)" in pushed_filters
        and "current_flag,Y" in pushed_filters
    )
    assert "source_payload" not in read_schema


def test_audit_reads_only_key_and_date_columns(read, plan_lines):
    (read_schema,) = plan_lines(audit_history(read(TRAVEL_HISTORY)), "^ReadSchema")
    assert re.findall(r"[<,](\w+):", read_schema) == [
        "person_id",
        "vendor_ts",
        "end_dt",
    ]


def test_each_dimension_is_updated_in_one_shuffle(read, plan_lines):
    batch_df = raw_to_versions(read(TRAVEL_RAW))
    history_df = scd2_by_date(read(TRAVEL_HISTORY), batch_df, HISTORY_SPEC)
    latest_df = scd1_latest(
        read(TRAVEL_LATEST), batch_df, PERSON_KEY, "vendor_ts", ["person_name"]
    )
    assert [len(plan_lines(df, r"\) Exchange")) for df in (history_df, latest_df)] == [
        1,
        1,
    ]


def test_payloads_are_parsed_once_without_python_udfs(read, plan_lines):
    posts_df = sighted_posts(read(POSTS_RAW)).where("user_id > 1")
    assert "".join(plan_lines(posts_df, "parseJson")).count("parseJson") == 1
    assert not plan_lines(posts_df, "Python")
