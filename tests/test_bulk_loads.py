"""Tests for bulk loads into the travel tables against the same loads applied incrementally by key."""

from pyspark.sql.functions import col, md5, substring

from tests.support import (
    assert_same_rows,
    make_timestamp,
    day,
    create_df,
    settings,
    sum_stage_metric,
)
from varve.operators.skew import BROADCAST_ROWS_SETTING
from varve.plans.datasets import TRAVEL_RAW
from varve.plans.travel.dimensions import TravelDimensions
from varve.session import write_table

NO_BROADCAST_CONF = {
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def trips(spark, person_ids, load_day, travel_day=1):
    rows = [
        (
            person_id,
            f"name {travel_day}",
            "F1",
            "AAA",
            "BBB",
            day(travel_day),
            "a.csv",
            make_timestamp(load_day),
        )
        for person_id in person_ids
    ]
    return create_df(spark, TRAVEL_RAW.schema, rows)


def test_bulk_loads_match_incremental_loads_and_leave_one_live_part(spark, tmp_path):
    incremental, bulk = (
        TravelDimensions(spark, str(tmp_path / name)) for name in ("keyed", "bulk")
    )
    loads = [
        (["A", "B", None], 1),
        (["B", "C", "D"], 2),
        (["C", None], 2),
        (["A", "E", None], 3),
    ]
    for batch_id, (person_ids, load_day) in enumerate(loads, start=1):
        raw_df = trips(spark, person_ids, load_day, batch_id)
        incremental.apply(raw_df, batch_id)
        with settings(spark, NO_BROADCAST_CONF):
            bulk.apply(raw_df, batch_id)
    assert_same_rows(bulk.history.read(), incremental.history.read())
    assert_same_rows(bulk.latest.read(), incremental.latest.read())
    for table in (bulk.history, bulk.latest):
        assert [batch for batch, part in table.stored_parts() if part == "live"] == [4]


def test_bulk_load_does_not_collect_person_ids_for_broadcast(spark, tmp_path):
    tables = TravelDimensions(spark, str(tmp_path / "tables"))
    num_people = 40_000
    person_id = substring(md5(col("id").cast("string")), 1, 10).alias("person_id")
    people_df = spark.range(num_people, numPartitions=1).select(person_id)

    def measure_result_bytes(batch_id):
        raw_df = people_df.crossJoin(trips(spark, [None], batch_id).drop("person_id"))
        stored_df = write_table(raw_df, str(tmp_path / f"raw-{batch_id}"))
        return sum_stage_metric(
            spark, lambda: tables.apply(stored_df, batch_id), "resultSize"
        )

    broadcast_conf = {
        BROADCAST_ROWS_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "1MB",
    }
    with settings(spark, broadcast_conf):
        assert max(measure_result_bytes(1), measure_result_bytes(2)) < 10 * num_people
