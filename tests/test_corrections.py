"""Tests for file restatement, load rollback and retention purges on synthetic trip data."""

import pytest

from tests.support import (
    HEADER,
    assert_same_rows,
    make_timestamp,
    day,
    write_input_file,
    create_df,
)
from varve.operators.end_dated import OPEN_END_DATE
from varve.plans.datasets import TRAVEL_HISTORY, TRAVEL_LATEST, TRAVEL_RAW
from varve.plans.travel.dimensions import TravelDimensions
from varve.plans.travel.restatement import RestatedTables
from varve.plans.travel.retention import purge_expired_rows
from varve.sources.deliveries import list_pending_files


def make_trip(person_id, load_day, person_name="A"):
    return (
        person_id,
        person_name,
        "F1",
        "DEL",
        "BOM",
        None,
        "a.csv",
        make_timestamp(load_day),
    )


def test_redelivered_file_restates_rows_and_deletes_newest_duplicates_first(
    spark, tmp_path, monkeypatch
):
    tables = RestatedTables(spark, str(tmp_path / "tables"))
    drop_dir = tmp_path / "drop"
    file_versions = [
        ["P1,A", "P2,B", "P3,,,,,soon"],
        ["P1,A", "P1,A", "P1,A"],
        ["P1,A", "P1,A", "P4,D"],
    ]
    for load_day, lines in enumerate(file_versions, start=1):
        write_input_file(
            drop_dir, "trips.csv", [HEADER, *lines], make_timestamp(load_day)
        )
        if load_day == 2:
            with monkeypatch.context() as patch, pytest.raises(TypeError):
                patch.setattr(tables.latest, "commit", None)
                tables.apply(list_pending_files(spark, str(drop_dir)))
        tables.apply(list_pending_files(spark, str(drop_dir)))
    assert_same_rows(
        tables.history.read().select("person_id", "vendor_ts", "end_dt"),
        [
            ("P1", make_timestamp(1), day(2)),
            ("P1", make_timestamp(2), OPEN_END_DATE),
            ("P4", make_timestamp(3), OPEN_END_DATE),
        ],
    )
    latest = tables.latest.read().select("person_id", "vendor_ts")
    assert_same_rows(latest, [("P1", make_timestamp(2)), ("P4", make_timestamp(3))])
    changes = tables.applied.read().drop("source_filename")
    assert_same_rows(
        changes,
        [
            (make_timestamp(1), 2, 0),
            (make_timestamp(2), 2, 1),
            (make_timestamp(3), 1, 1),
        ],
    )
    assert tables.rejected.read().count() == 1


def test_rollback_preserves_later_loads_and_late_arriving_rows(spark, tmp_path):
    tables = TravelDimensions(spark, str(tmp_path))
    trips = [
        make_trip("P1", 2, "Typo"),
        make_trip("P2", 2),
        make_trip(None, 2),
        make_trip("P1", 3),
        make_trip("P1", 4, "B"),
    ]
    tables.apply(create_df(spark, TRAVEL_RAW.schema, trips), 1)
    tables.apply(create_df(spark, TRAVEL_RAW.schema, [make_trip("P1", 1)]), 2)
    for batch_id in (3, 4):
        tables.withdraw(day(2), batch_id)
    assert_same_rows(
        tables.read_history(), [(*trips[3], day(4)), (*trips[4], OPEN_END_DATE)]
    )
    assert_same_rows(tables.read_latest(), [make_trip("P1", 4, "A")])
    assert_same_rows(tables.read_late(), [make_trip("P1", 1)])
    assert tables.withdrawn.read().count() == 5


def test_purge_retains_rows_valid_on_or_after_cutoff(spark, tmp_path):
    retained_rows = [
        (*make_trip("P1", 2), day(11)),
        (*make_trip("P3", 10), day(10)),
        (*make_trip(None, 10), OPEN_END_DATE),
    ]
    expired_rows = [
        (*make_trip("P1", 1), day(10)),
        (*make_trip("P2", 9), OPEN_END_DATE),
        (*make_trip(None, 9), OPEN_END_DATE),
    ]
    report = purge_expired_rows(
        create_df(spark, TRAVEL_RAW.schema, [make_trip("P1", 20)]),
        create_df(spark, TRAVEL_HISTORY.schema, retained_rows + expired_rows),
        create_df(
            spark, TRAVEL_LATEST.schema, [make_trip("P1", 9), make_trip("P2", 9)]
        ),
        str(tmp_path),
        days=10,
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "history")), retained_rows)
    assert_same_rows(
        report,
        [
            ("raw", day(20), 0, 0, 1, 1),
            ("history", day(1), 0, 1, 0, 0),
            ("history", day(2), 0, 0, 1, 1),
            ("history", day(9), 2, 0, 0, 0),
            ("history", day(10), 0, 0, 2, 1),
            ("latest", day(9), 1, 0, 1, 1),
        ],
    )
