"""Test per-key table writes against an in-memory reference model."""

import random

from pyspark.sql.functions import col

from tests.support import assert_same_rows, make_timestamp, day, create_df
from varve.plans.datasets import MARKET_SERIES
from varve.plans.feeds.market import SeriesStore
from varve.schemas import LONG, build_schema
from varve.sources.catalog import derive_namespace, publish_table
from varve.sources.keyed import KeyedTable

SCHEMA = build_schema(id=LONG, value=LONG)


def test_read_returns_latest_rows_per_key_across_deltas_and_compactions(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["id"], col("value") > 0, batches_per_fold=2
    )
    table_name = f"{derive_namespace(str(tmp_path))}.rows"
    rng = random.Random(1)
    live, sealed, snapshots = {}, [], {}
    for batch_id in (1, 2, 3, 5, 6, 7, 8, 9, 10, 11):
        replaced_key, cleared_key = rng.sample([None, 1, 2, 3], 2)
        live[replaced_key], live[cleared_key] = [
            (replaced_key, batch_id)
        ] * rng.randint(1, 2), []
        sealed.append((cleared_key, -batch_id))
        batch_df = create_df(spark, SCHEMA, [*live[replaced_key], sealed[-1]]).coalesce(
            1
        )
        table.commit(
            batch_id, batch_df, cleared=create_df(spark, "id long", [(cleared_key,)])
        )
        snapshots[batch_id] = sum(live.values(), sealed)
        assert_same_rows(table.read(), snapshots[batch_id])
    assert {batch for batch, _ in table.stored_parts()} == {8, 10, 11}
    assert_same_rows(table.read(before=8), snapshots[7])
    publish_table(table, table_name, SCHEMA.names)
    assert_same_rows(spark.newSession().table(table_name), snapshots[11])


def test_initial_rows_seed_only_first_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], col("value") > 0)
    keys_df = create_df(spark, "id long", [(1,)])
    table.start_from(create_df(spark, SCHEMA, [(1, 5), (2, 0)]))
    table.commit(1, table.read_for(keys_df))
    table.start_from(spark.range(9))
    table.commit(
        2, table.read_for(keys_df).withColumn("value", -col("value")), cleared=keys_df
    )
    assert table.read_live().isEmpty()
    assert_same_rows(table.read(), [(1, -5), (2, 0)])


def test_upsert_ignores_stale_fetch_with_new_batch_id(spark, tmp_path):
    def make_row(symbol, amount, fetch_day):
        return (symbol, "close", day(1), amount, make_timestamp(fetch_day))

    initial = make_row("A", 10.0, 1)
    updated = make_row("A", 11.0, 8)
    unchanged = make_row("A", 11.0, 20)
    batches = [
        [initial, make_row("B", 1.0, 1)],
        [updated, unchanged],
        [initial, make_row("A", 12.0, 15)],
    ]
    for batch_id, rows in enumerate(batches, start=1):
        store = SeriesStore(spark, str(tmp_path))
        store.upsert(create_df(spark, MARKET_SERIES.schema, rows), batch_id)
    assert store.points.read_batch(2).count() == 1
    assert_same_rows(
        store.read().drop("metric", "series_date"),
        [
            ("A", 11.0, make_timestamp(1), make_timestamp(8), 1),
            ("B", 1.0, make_timestamp(1), make_timestamp(1), 0),
        ],
    )


def test_complete_batch_replaces_all_live_rows_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["id"], col("value") > 0, batches_per_fold=2
    )
    table_name = f"{derive_namespace(str(tmp_path))}.rows"
    live = []
    sealed = []
    for batch_id in range(1, 8):
        is_complete = batch_id in (2, 5)
        rows = [(batch_id, 1), (batch_id, -1)]
        live = [*([] if is_complete else live), rows[0]]
        sealed = [*sealed, rows[1]]
        table.commit(batch_id, create_df(spark, SCHEMA, rows), complete=is_complete)
        assert_same_rows(table.read(), live + sealed)
    assert [
        batch for batch, partition in table.stored_parts() if partition == "live"
    ] == [6, 7]
    publish_table(table, table_name, SCHEMA.names)
    assert_same_rows(spark.newSession().table(table_name), live + sealed)
