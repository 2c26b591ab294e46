"""Test jobs on small synthetic inputs against hand-computed results."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, make_timestamp, day, create_df
from varve.operators.end_dated import OPEN_END_DATE
from varve.operators.flagged import (
    FLAGGED_OPEN_END_DATE,
    lead_current_flag,
    lead_next_date,
)
from varve.operators.sequence import sort_history
from varve.plans.registry import discover_jobs


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, **tables):
        write_tables(tmp_path, tables)
        return discover_jobs()[job_name](spark, str(tmp_path))

    return run_job


def make_trip(person_id, destination, load_date, name="A", travel_date=None):
    loaded_at = datetime.combine(load_date, make_timestamp(1).time())
    return (person_id, name, "F1", "DEL", destination, travel_date, "a.csv", loaded_at)


def version(person_id, destination, start_date, end_date=OPEN_END_DATE, name="A"):
    return (*make_trip(person_id, destination, start_date, name), end_date)


def make_landing_row(payload_id, loaded_at, **bodies):
    posts = [
        {"userId": 1, "id": int(post_key[1:]), "body": body}
        for post_key, body in bodies.items()
    ]
    return (payload_id, json.dumps(posts), loaded_at)


def test_compaction_merges_adjacent_or_overlapping_identical_versions(run):
    periods = [
        (day(1), day(9)),
        (day(2), day(3)),
        (day(9), day(10)),
        (day(11), OPEN_END_DATE),
    ]
    history = [version("P1", "BOM", *period) for period in periods]
    history.append(version("P1", "NEVER", day(5), day(5)))
    compacted_df = run("travel_history_compact", travel_history=history)
    expected = [(day(1), day(10), 3), (day(11), OPEN_END_DATE, 1)]
    assert_same_rows(compacted_df.select("start_dt", "end_dt", "versions"), expected)


def test_late_arriving_trip_shortens_previous_valid_time_interval(run):
    raw_rows = [
        make_trip("P1", "BOM", day(1), travel_date=day(1, 4)),
        make_trip("P1", "JFK", day(1), travel_date=day(20, 4)),
        make_trip("P1", "SIN", day(2), travel_date=day(10, 4)),
        make_trip("P1", "HKG", day(3), travel_date=day(10, 4)),
    ]
    assert_same_rows(
        run("travel_bitemporal_history", travel_raw=raw_rows).drop("person_id"),
        [
            (day(1, 4), day(1), day(20, 4), day(2), "BOM"),
            (day(1, 4), day(2), day(10, 4), OPEN_END_DATE, "BOM"),
            (day(10, 4), day(2), day(20, 4), day(3), "SIN"),
            (day(10, 4), day(3), day(20, 4), OPEN_END_DATE, "HKG"),
            (day(20, 4), day(1), OPEN_END_DATE, OPEN_END_DATE, "JFK"),
        ],
    )


def test_reverted_name_creates_new_version(run):
    names = ["Asha", "Asha", None, "ASHA", "Asha"]
    raw_rows = [
        make_trip("P1", "BOM", day(day_num), name)
        for day_num, name in enumerate(names, start=1)
    ]
    assert_same_rows(
        run("travel_name_history", travel_raw=raw_rows).drop("person_id"),
        [
            (day(1), "Asha", day(4), 2),
            (day(4), "ASHA", day(5), 1),
            (day(5), "Asha", OPEN_END_DATE, 1),
        ],
    )


def test_reconciliation_reports_first_applicable_finding(run):
    history = [
        version(person_id, "BOM", day(1))
        for person_id in ("P1", "P3", "P3", "P4", "P5", "P6")
    ]
    latest = [
        make_trip(person_id, "BOM", day(1), "B") for person_id in ("P2", "P3", "P5")
    ]
    latest += [make_trip("P4", None, day(1), "B"), make_trip("P6", "BOM", day(1))]
    assert_same_rows(
        run("travel_latest_reconcile", travel_history=history, travel_latest=latest),
        [
            ("P1", "missing_latest", 1, 0),
            ("P2", "no_open_version", 0, 1),
            ("P3", "several_rows", 2, 1),
            ("P4", "stale", 1, 1),
            ("P5", "name_only", 1, 1),
        ],
    )


def test_duplicate_file_detection_ignores_line_order_but_counts_repeated_lines(run):
    files = [
        ("a", 1, "hxy"),
        ("b", 2, "Hy x"),
        ("a", 3, "hxyy"),
        ("c", 4, "h"),
        ("c", 5, "hz"),
    ]
    lines = [
        (name, make_timestamp(n), *line)
        for name, n, text in files
        for line in enumerate(text, start=1)
    ]
    findings_df = run("travel_duplicate_files", travel_csv_lines=lines)
    assert_same_rows(
        findings_df.select("arrived_at", "data_lines", "first_arrived_at", "finding"),
        [
            (make_timestamp(1), 2, make_timestamp(1), "original"),
            (make_timestamp(2), 2, make_timestamp(1), "duplicate"),
            (make_timestamp(3), 3, make_timestamp(3), "rewritten"),
            (make_timestamp(5), 1, make_timestamp(5), "rewritten"),
        ],
    )


FETCHES = [
    make_landing_row(1, make_timestamp(1), p1="a", p2="b"),
    make_landing_row(2, make_timestamp(2), p1="A"),
    make_landing_row(3, make_timestamp(3), p1="a"),
    make_landing_row(4, make_timestamp(3, minute=4), p2="b"),
]


def test_change_feed_compares_snapshots_per_time_window(run):
    assert_same_rows(
        run("posts_change_feed", posts_raw=FETCHES).drop("user_id"),
        [
            (1, make_timestamp(1), "insert", None, "a"),
            (2, make_timestamp(1), "insert", None, "b"),
            (1, make_timestamp(2), "update", "a", "A"),
            (2, make_timestamp(2), "delete", "b", None),
            (1, make_timestamp(3), "update", "A", "a"),
            (2, make_timestamp(3), "insert", None, "b"),
        ],
    )


def test_reverted_edit_creates_version_but_missing_post_does_not(run):
    assert_same_rows(
        run("posts_version_history", posts_raw=FETCHES).drop("user_id"),
        [
            (1, 1, "a", make_timestamp(1), make_timestamp(2), "N"),
            (1, 2, "A", make_timestamp(2), make_timestamp(3), "N"),
            (1, 3, "a", make_timestamp(3), None, "Y"),
            (2, 1, "b", make_timestamp(1), None, "Y"),
        ],
    )


def test_flatten_preserves_json_number_literals(run):
    element = r'{"id":1.0,"n":[1e400,-0,' + "9" * 42 + r'],"s":"1.0\\\" 2e3","t":true}'
    payloads = [
        (1, f"[null, {element}]", make_timestamp(1)),
        (2, '{"b": 2.50, "a": false}', make_timestamp(1)),
    ]
    flattened_df = run("posts_flatten", posts_raw=payloads).select(
        "element_key", "source_payload"
    )
    assert_same_rows(
        flattened_df, [("0", "null"), ("1", element), ("a", "false"), ("b", "2.50")]
    )


def test_market_value_as_of_ignores_future_share_counts(run):
    series = [
        ("X", "close", day(day_num), 2.0, make_timestamp(9)) for day_num in (1, 2, 4)
    ]
    share_counts = [(2, 10.0, 8), (2, 5.0, 9), (3, float("nan"), 9), (5, 99.0, 9)]
    series += [
        ("X", "shares", day(series_day), amount, make_timestamp(fetch_day))
        for series_day, amount, fetch_day in share_counts
    ]
    market_values_df = run("market_value_as_of", market_series=series)
    assert_same_rows(
        market_values_df.select("series_date", "shares_date", "market_value"),
        [(day(1), None, None), (day(2), day(2), 10.0), (day(4), day(2), 10.0)],
    )


def test_current_flag_and_end_date_use_next_post_in_numeric_order(spark):
    rows = [
        (1, 10, None),
        (1, 9, make_timestamp(5)),
        (1, 11, make_timestamp(2)),
        (2, 1, make_timestamp(1)),
    ]
    posts_df = create_df(spark, "user long, post long, seen timestamp_ntz", rows)
    end_dated_df = lead_next_date(
        lead_current_flag(posts_df, "user", ["post"]), "user", ["post"], "seen"
    )
    assert_same_rows(
        end_dated_df.select("post", "current_flag", "end_date"),
        [
            (9, "N", None),
            (10, "N", day(2)),
            *((post_id, "Y", FLAGGED_OPEN_END_DATE) for post_id in (11, 1)),
        ],
    )


def test_sort_history_orders_by_key_asc_nulls_last_and_date_desc_nulls_first(spark):
    expected = [
        ("P1", None),
        ("P1", day(9)),
        ("P1", day(2)),
        ("P2", day(30)),
        (None, day(5)),
    ]
    unsorted_df = create_df(
        spark, "person string, day date", [expected[n] for n in (3, 2, 4, 0, 1)]
    )
    assert (
        list(map(tuple, sort_history(unsorted_df, ["person"], "day").collect()))
        == expected
    )


def test_clustered_files_sort_user_ids_numerically(run):
    target_rows = [
        (user_id, "1", "a", make_timestamp(1), "{}", "Y", day(1), 1)
        for user_id in ("10", "101", "9", "2")
    ]
    files = sorted(run("posts_clustered_by_id", posts_target=target_rows).inputFiles())
    user_ids = [
        user_id
        for file in files
        for user_id in pq.read_table(file)["user_id"].to_pylist()
    ]
    assert user_ids == ["2", "9", "10", "101"]
