"""Test jobs with no SQL equivalent using brute force, round trips and holdout data."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    make_timestamp,
    get_data_dir,
    create_df,
    settings,
    connect_duckdb,
)
from varve.operators.end_dated import OPEN_END_DATE
from varve.plans.datasets import POSTS_RAW, TRAVEL_CSV_LINES, TRAVEL_HISTORY, TRAVEL_RAW
from varve.plans.posts import shared_sql
from varve.plans.posts.elements import (
    RECORD_LINEAGE_SCHEMA,
    append_widened,
    extract_object_elements,
    posts_auto_widen,
    posts_flatten,
)
from varve.plans.steps.streams import logged_stream_runs
from varve.plans.travel.destinations import (
    predict_destinations,
    train_destination_model,
)
from varve.plans.travel.files import travel_stage_upload
from varve.plans.travel.monitoring import (
    travel_distinct_people_approx,
    travel_hot_keys_approx,
    travel_version_lifetime_quantiles,
)
from varve.sources.tables import SchemaEvolvingTable


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_folder):
    return get_data_dir("sf0.01") if request.param == "sample" else awkward_folder


def people_per_day(spark, folder):
    daily_counts = defaultdict(Counter)
    for person_id, insert_ts in (
        TRAVEL_RAW.read(spark, folder).select("person_id", "insert_ts").collect()
    ):
        daily_counts[insert_ts.date()][person_id] += 1
    return daily_counts


def test_stage_listing_reports_size_of_first_delivery_per_file(spark, folder):
    files = defaultdict(list)
    for line in TRAVEL_CSV_LINES.read(spark, folder).collect():
        if line.file_name.startswith("travel_history") and line.file_name.endswith(
            ".csv"
        ):
            files[line.file_name, line.arrived_at].append(
                f"{line.line_text}\n".encode()
            )
    earliest = {name: lines for (name, _), lines in sorted(files.items(), reverse=True)}
    listing = travel_stage_upload(spark, folder).collect()
    expected = [
        (name, len(lines), sum(map(len, lines))) for name, lines in earliest.items()
    ]
    assert_same_rows([row[:3] for row in listing], expected)
    assert all(row.staged_bytes > 0 for row in listing)


def test_flatten_preserves_full_json_of_each_element(spark, folder):
    def index_by_key(rows):
        return {row[:2]: (*row[2:-1], json.loads(row[-1])) for row in rows}

    expected = connect_duckdb(folder).sql(
        "SELECT unique_number, element_key, user_id, post_id, post_message, insert_ts::DATE, "
        f"element::VARCHAR FROM ({shared_sql.build_elements_sql()})"
    )
    actual = posts_flatten(spark, folder).collect()
    assert len(actual) == len(index_by_key(actual))
    assert index_by_key(actual) == index_by_key(expected.fetchall())


def test_distinct_people_are_estimated_within_five_percent(spark, folder):
    daily_counts = people_per_day(spark, folder)
    cumulative_ids = set()
    estimates = sorted(travel_distinct_people_approx(spark, folder).collect())
    assert [row.load_day for row in estimates] == sorted(daily_counts)
    for row in estimates:
        person_ids = set(daily_counts[row.load_day]) - {None}
        cumulative_ids |= person_ids
        assert row.row_count == daily_counts[row.load_day].total()
        assert row.people_estimate == pytest.approx(len(person_ids), rel=0.05)
        assert row.people_so_far_estimate == pytest.approx(
            len(cumulative_ids), rel=0.05
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_hot_keys_include_all_frequent_ids_and_no_rare_ids(spark, scale):
    hot_keys = {
        row[:2]: row
        for row in travel_hot_keys_approx(spark, get_data_dir(scale)).collect()
    }
    for load_day, person_counts in people_per_day(spark, get_data_dir(scale)).items():
        del person_counts[None]
        daily_total = person_counts.total()
        for person_id, row_count in person_counts.items():
            if hot_key := hot_keys.pop((load_day, person_id), None):
                assert (
                    hot_key.day_rows == daily_total and row_count >= 0.005 * daily_total
                )
                assert abs(hot_key.rows_estimate - row_count) <= 0.005 * daily_total
            else:
                assert row_count < 0.01 * daily_total
    assert not hot_keys


def test_lifetime_quantiles_are_within_rank_tolerance(spark, folder):
    lifetimes_by_month = defaultdict(list)
    for version in TRAVEL_HISTORY.read(spark, folder).collect():
        start = version.vendor_ts.date()
        if start < version.end_dt < OPEN_END_DATE:
            lifetimes_by_month[start.replace(day=1)].append(
                (version.end_dt - start).days
            )
    rows = travel_version_lifetime_quantiles(spark, folder).collect()
    assert {row.start_month for row in rows} == set(lifetimes_by_month)
    for row in rows:
        lifetimes = sorted(lifetimes_by_month[row.start_month])
        assert (row.versions, row.max_days) == (len(lifetimes), lifetimes[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in lifetimes
            assert bisect_left(lifetimes, estimate) / len(lifetimes) <= quantile + 0.005
            assert (
                bisect_right(lifetimes, estimate) / len(lifetimes) >= quantile - 0.005
            )


def test_best_model_matches_or_beats_airport_baseline_on_holdout_data(spark, tmp_path):
    history_df, raw_df = (
        t.read(spark, get_data_dir("sf0.01")) for t in (TRAVEL_HISTORY, TRAVEL_RAW)
    )
    best_model = train_destination_model(history_df, str(tmp_path))
    scores = dict(spark.read.parquet(str(tmp_path / "scores")).collect())
    assert len(scores) == 3 and scores[best_model] == max(scores.values())

    columns = ["person_id", "source", "destination"]
    route_counts = defaultdict(Counter)
    for _, source, destination in history_df.select(columns).dropna().collect():
        route_counts[source][destination] += 1
    baseline = {
        source: max(sorted(counts), key=counts.get)
        for source, counts in route_counts.items()
    }
    prediction_rows = predict_destinations(
        raw_df.drop("destination"), str(tmp_path)
    ).collect()
    predictions = {row[:2]: row.predicted_destination for row in prediction_rows}
    trips = raw_df.select(columns).dropna().collect()
    correct_count = sum(
        predictions[person_id, source] == dest for person_id, source, dest in trips
    )
    assert correct_count >= sum(
        baseline.get(source) == dest for _, source, dest in trips
    )
    assert len(prediction_rows) == len(predictions) and None not in predictions.values()


@pytest.mark.parametrize(
    "destinations, expected", [([], None), ([None, "SIN", "BOM"], "BOM")]
)
def test_model_predicts_without_holdout_data(spark, tmp_path, destinations, expected):
    rows = [
        ("P1", "A", "F1", "DEL", dest, None, "a.csv", make_timestamp(1), OPEN_END_DATE)
        for dest in destinations
    ]
    train_destination_model(
        create_df(spark, TRAVEL_HISTORY.schema, rows), str(tmp_path)
    )
    unseen_df = create_df(
        spark, "person_id string, source string", [("P9", "NEW"), (None, "DEL")]
    )
    assert_same_rows(
        predict_destinations(unseen_df, str(tmp_path)), [("P9", "NEW", expected)]
    )


def test_schema_evolves_on_new_fields_and_type_changes(spark, tmp_path):
    elements = [
        {"userId": 1, "likes": 5, "score": 1, "tags": ["a"], "never": None},
        {"USERID": 2, "user id": 3, "score": 1.5, "tags": [], "meta": {"a.b": True}},
        {"userId": 4, "likes": "many", "tags": "none", "position": 9},
    ]
    table = SchemaEvolvingTable(spark, str(tmp_path), RECORD_LINEAGE_SCHEMA)
    for batch_id, element in enumerate(elements, start=1):
        raw_df = create_df(
            spark,
            POSTS_RAW.schema,
            [(batch_id, json.dumps([element, None]), make_timestamp(batch_id))],
        )
        append_widened(table, raw_df, batch_id)
    rows = (
        table.read()
        .orderBy("unique_number")
        .drop(*RECORD_LINEAGE_SCHEMA.names)
        .collect()
    )
    assert [
        {k: v for k, v in row.asDict().items() if v is not None} for row in rows
    ] == [
        {"user_id": 1, "likes": "5", "score": 1.0, "tags": '["a"]'},
        {"userid": 2, "user_id_2": 3, "score": 1.5, "tags": "[]", "meta_a_b": True},
        {"user_id": 4, "likes": "many", "tags": "none", "position_2": 9},
    ]


def load_with_schema_evolution(spark, table_dir, *payloads):
    table = SchemaEvolvingTable(spark, str(table_dir), RECORD_LINEAGE_SCHEMA)
    for batch_id, payload in enumerate(payloads, start=1):
        append_widened(
            table,
            create_df(
                spark, POSTS_RAW.schema, [(batch_id, payload, make_timestamp(1))]
            ),
            batch_id,
        )
    return table.read().drop(*RECORD_LINEAGE_SCHEMA.names)


def test_schema_evolution_flattens_wide_and_deeply_nested_payloads(spark, tmp_path):
    fields = {f"f{i}": i for i in range(1200)} | {"id": 7}
    nested = {"a": {"b": {"c": {"d": {"e": {"f": True}}}}}}
    (row,) = load_with_schema_evolution(
        spark, tmp_path, json.dumps([fields | nested])
    ).collect()
    assert row.asDict() == fields | {"a_b_c_d_e_f": True}


def test_type_widening_preserves_numeric_precision(spark, tmp_path):
    large_int = 2**53 + 1
    payloads = [
        f'[{{"a": {large_int}, "b": {large_int}, "c": 2.5}}]',
        '[{"a": 1.5, "b": 1e-3, "c": "x"}]',
    ]
    expected = [(large_int, str(large_int), "2.5"), (1.5, "0.001", "x")]
    assert_same_rows(load_with_schema_evolution(spark, tmp_path, *payloads), expected)


def test_auto_widen_preserves_all_object_values(spark):
    data_dir = get_data_dir("sf0.01")
    rows = posts_auto_widen(spark, data_dir).collect()
    assert len(rows) == extract_object_elements(POSTS_RAW.read(spark, data_dir)).count()

    def get_leaf_values(value):
        if isinstance(value, dict):
            return [leaf for child in value.values() for leaf in get_leaf_values(child)]
        return [] if value is None else [str(value)]

    for row in rows:
        fields = {
            k: v
            for k, v in row.asDict().items()
            if k not in RECORD_LINEAGE_SCHEMA.names
        }
        assert sorted(get_leaf_values(fields)) == sorted(
            get_leaf_values(json.loads(row.source_payload))
        )


def test_logged_stream_runs_count_every_payload(spark, folder):
    runs = sorted(logged_stream_runs(spark, folder).collect())
    assert [(run.run_state, run.recency) for run in runs] == [
        ("SUCCEEDED", 2),
        ("SUCCEEDED", 1),
    ]
    assert sum(run.input_rows for run in runs) == POSTS_RAW.read(spark, folder).count()
