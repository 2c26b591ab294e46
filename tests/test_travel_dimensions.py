"""Test the SCD Type 2 history and latest state against synthetic data and a reference model."""

from datetime import date
from itertools import groupby

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, make_timestamp, day, create_df, settings
from varve.operators.end_dated import OPEN_END_DATE
from varve.operators.merge import merge_upsert
from varve.operators.skew import BROADCAST_ROWS_SETTING
from varve.plans.datasets import TRAVEL_HISTORY, TRAVEL_LATEST, TRAVEL_RAW
from varve.plans.travel.dimensions import TravelDimensions
from varve.plans.travel.maintenance import (
    audit_history,
    backfill_history,
    repair_history,
)

FIRST_LOAD = [
    ("P1", "Asha", "F100", "DEL", "BOM", day(1, 4), "one.csv", make_timestamp(1)),
    ("P1", "Asha", "F101", "BOM", "BLR", day(10, 4), "one.csv", make_timestamp(1)),
    ("P2", "Ben", "F200", "LHR", "JFK", day(5, 4), "one.csv", make_timestamp(1)),
]
SECOND_LOAD = [
    ("P1", "Asha K", "F102", "BLR", "MAA", day(15, 3), "two.csv", make_timestamp(3)),
    ("P3", "Chen", "F300", "SIN", "HKG", day(20, 4), "two.csv", make_timestamp(3)),
    ("P3", "Chen", "F301", "HKG", "NRT", None, "two.csv", make_timestamp(3)),
]


def applied(spark, base_dir, *batches):
    tables = TravelDimensions(spark, str(base_dir))
    for batch_id, rows in enumerate(batches, start=1):
        tables.apply(create_df(spark, TRAVEL_RAW.schema, rows), batch_id)
    return tables


def test_incremental_loads_update_history_and_latest(spark, tmp_path, either_plan):
    tables = applied(spark, tmp_path, FIRST_LOAD, SECOND_LOAD)
    end_dates = dict(tables.read_history().select("flight_id", "end_dt").collect())
    closed_end_dates = {"F100": day(1), "F101": day(3), "F300": day(3)}
    assert end_dates == closed_end_dates | dict.fromkeys(
        ["F102", "F200", "F301"], OPEN_END_DATE
    )
    assert_same_rows(
        tables.read_latest().select("person_id", "person_name", "flight_id"),
        [("P1", "Asha", "F102"), ("P2", "Ben", "F200"), ("P3", "Chen", "F301")],
    )


def test_batch_replay_is_noop_and_closed_versions_are_written_once(spark, tmp_path):
    tables = applied(spark, tmp_path, FIRST_LOAD, SECOND_LOAD)
    files_before = sorted(tmp_path.rglob("*"))
    applied(spark, tmp_path, FIRST_LOAD, SECOND_LOAD)
    assert sorted(tmp_path.rglob("*")) == files_before
    assert tables.history.read_batch(2).where("flight_id = 'F100'").isEmpty()


def test_rows_older_than_open_version_are_quarantined(spark, tmp_path):
    tables = applied(spark, tmp_path, SECOND_LOAD, FIRST_LOAD)
    assert_same_rows(tables.late_rows.read(), FIRST_LOAD[:2])
    assert_same_rows(tables.read_history().drop("end_dt"), SECOND_LOAD + FIRST_LOAD[2:])


def reference_history_and_latest(raw_rows):
    """Compute the expected history and latest state, one load date and person at a time."""

    def nulls_last_key(values):
        return [(value is None, value or "") for value in values]

    def load_date_person_key(row):
        return nulls_last_key([row[7].date(), row[0]])

    history, latest = [], []
    for _, group in groupby(
        sorted(raw_rows, key=load_date_person_key), load_date_person_key
    ):
        *superseded_rows, current_row = sorted(
            group, key=lambda row: nulls_last_key([row[5], *row])
        )
        person_id, load_date = current_row[0], current_row[7].date()
        for version in history:
            if (
                person_id is not None
                and version[0] == person_id
                and version[8] == OPEN_END_DATE
            ):
                version[8] = load_date
        history += [[*row, load_date] for row in superseded_rows] + [
            [*current_row, OPEN_END_DATE]
        ]
        matched_rows = [
            row for row in latest if person_id is not None and row[0] == person_id
        ]
        if matched_rows:
            matched_rows[0][2:] = current_row[2:]
        else:
            latest.append(list(current_row))
    return history, latest


RAW_ROWS = st.tuples(
    st.sampled_from(["P1", "P2", None]),
    st.sampled_from(["Asha", "Ben", None]),
    st.sampled_from(["F1", None]),
    st.just("DEL"),
    st.just("BOM"),
    st.sampled_from([date(1970, 1, 1), day(1), None]),
    st.just("trips.csv"),
    st.sampled_from(
        [
            make_timestamp(1, 9),
            make_timestamp(1, 23),
            make_timestamp(2),
            make_timestamp(4),
        ]
    ),
)


@hypothesis_settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(RAW_ROWS, min_size=24, max_size=24),
    st.integers(1, 11),
    st.integers(12, 23),
)
def test_results_are_independent_of_batch_boundaries(
    spark, tmp_path_factory, rows, first_split, second_split
):
    rows = sorted(rows, key=lambda row: row[7].date())
    tables = applied(
        spark,
        tmp_path_factory.mktemp("cuts"),
        rows[:first_split],
        rows[first_split:second_split],
        rows[second_split:],
    )
    expected_history, expected_latest = reference_history_and_latest(rows)
    assert_same_rows(tables.read_history(), expected_history)
    assert_same_rows(tables.read_latest(), expected_latest)


def test_small_batches_on_larger_tables_leave_other_keys_unchanged(spark, tmp_path):
    def make_trip(person_id, name, loaded_at):
        return (person_id, name, "F1", "DEL", "BOM", None, "more.csv", loaded_at)

    batches = [
        FIRST_LOAD + SECOND_LOAD + [make_trip(None, "Ann", make_timestamp(3))],
        [
            make_trip(None, "Zoe", make_timestamp(3, 11)),
            make_trip("P3", "Chen Li", make_timestamp(3, 11)),
        ],
        [
            make_trip("P2", "Ben", make_timestamp(4)),
            make_trip("P4", "Dee", make_timestamp(4)),
        ],
    ]
    with settings(spark, {BROADCAST_ROWS_SETTING: "2"}):
        tables = applied(spark, tmp_path, *batches)
    expected_history, expected_latest = reference_history_and_latest(sum(batches, []))
    assert_same_rows(tables.read_history(), expected_history)
    assert_same_rows(tables.read_latest(), expected_latest)


def test_merge_ignores_change_to_null_unless_another_column_differs(spark, tmp_path):
    target_rows = [FIRST_LOAD[0], FIRST_LOAD[2], FIRST_LOAD[2]]
    source_rows = [
        ("P1", "Asha", None, "DEL", "BOM", day(1, 4), "one.csv", make_timestamp(1)),
        ("P2", "Ben", None, "LHR", "JFK", day(5, 4), "one.csv", make_timestamp(1, 11)),
    ]
    tables = TravelDimensions(spark, str(tmp_path))
    tables.latest.start_from(create_df(spark, TRAVEL_LATEST.schema, target_rows))
    for _ in range(2):
        tables.merge_latest(
            create_df(spark, TRAVEL_RAW.schema, source_rows), batch_id=1
        )
    assert_same_rows(
        tables.read_latest(), [target_rows[0], source_rows[1], source_rows[1]]
    )


def test_upsert_never_matches_null_keys_and_updates_only_listed_columns(
    spark, either_plan
):
    schema = "key int, name string, city string"
    target_df = create_df(
        spark, schema, [(1, "a", "x"), (1, "b", None), (2, "c", "x"), (None, "d", "x")]
    )
    updated = [(1, "a", "y"), (1, "b", "y"), (2, "c", "x"), (None, "d", "x")]
    inserted = [(3, "f", "y"), (None, "g", "y"), (None, "g", "y")]
    source_df = create_df(spark, schema, [(1, "e", "y"), *inserted])
    assert_same_rows(
        merge_upsert(target_df, source_df, ["key"], ["city"]), updated + inserted
    )


def test_upsert_rejects_duplicate_source_keys(spark):
    df = create_df(spark, "key int, city string", [(1, "x"), (1, "y")])
    with pytest.raises(ValueError, match="repeats a key"):
        merge_upsert(df, df, ["key"], ["city"])


def test_repaired_history_passes_audit(spark, awkward_folder, tmp_path):
    history_df = TRAVEL_HISTORY.read(spark, awkward_folder)
    repaired_df = repair_history(history_df, str(tmp_path / "repaired"))
    assert not audit_history(history_df).isEmpty()
    assert audit_history(repaired_df).isEmpty()
    assert_same_rows(repaired_df.drop("end_dt"), history_df)


def test_backfill_preserves_existing_versions_and_is_idempotent(spark, awkward_folder):
    history_df, raw_df = (
        table.read(spark, awkward_folder) for table in (TRAVEL_HISTORY, TRAVEL_RAW)
    )
    backfilled_df = backfill_history(history_df, raw_df)
    existing_df = backfilled_df.where("is_late IS NOT TRUE").drop("is_late", "end_dt")
    assert_same_rows(existing_df, history_df.drop("end_dt"))
    assert backfilled_df.count() > history_df.count()
    rerun_df = backfill_history(backfilled_df.drop("is_late"), raw_df)
    assert_same_rows(rerun_df.drop("is_late"), backfilled_df.drop("is_late"))
