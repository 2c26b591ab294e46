"""Test that skew handling distributes hot keys across tasks without changing the results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    to_date,
)

from tests.support import FORCE_SKEW_CONF, assert_same_rows, settings
from varve.operators.end_dated import (
    OPEN_END_DATE,
    EndDatedLayout,
    close_versions,
    lead_end_date,
    scd2_by_date,
    split_late_arrivals,
)
from varve.operators.merge import merge_upsert
from varve.operators.sequence import (
    last_per_period,
    scan_ordered,
    write_sorted,
    add_surrogate_key,
)
from varve.operators.skew import (
    BROADCAST_ROWS_SETTING,
    HOT_KEY_ROWS_SETTING,
    many_to_many_join,
    find_hot_keys,
    filter_by_keys,
    filter_by_batch_keys,
    salted_join,
    with_key_aggregates,
)

ROW_COUNT = 24_000
HOT_KEY_PREDICATE = "id % 3 = 0"


@pytest.fixture(autouse=True)
def large_table_plans(spark):
    overrides = {HOT_KEY_ROWS_SETTING: "2000", "spark.sql.shuffle.partitions": "16"}
    with settings(spark, FORCE_SKEW_CONF | overrides):
        yield


@pytest.fixture(params=["one key", "null key", "exact copies"])
def skewed(request, spark):
    """Return a DataFrame of ``key``, ``value`` and ``ts`` where a third of the rows share a key."""
    hot_key = "NULL" if request.param == "null key" else "-1"
    value_expr = (
        f"if({HOT_KEY_PREDICATE}, 0, id)" if request.param == "exact copies" else "id"
    )
    df = spark.range(ROW_COUNT, numPartitions=24).selectExpr(
        f"if({HOT_KEY_PREDICATE}, {hot_key}, id % 1000) AS key",
        f"{value_expr} AS value",
    )
    return df.withColumn(
        "ts", F.expr("timestampadd(DAY, value % 4, TIMESTAMP_NTZ '2024-05-01')")
    )


def assert_balanced(df):
    """Assert that every partition holds under 20% of the rows, well below the hot key's third."""
    tasks_df = df.select(spark_partition_id().alias("task"), F.hash("*").alias("row"))
    sizes = [
        row.size
        for row in tasks_df.groupBy("task").agg(_count_depending_on("row")).collect()
    ]
    assert max(sizes) < 0.2 * sum(sizes)


def _count_depending_on(column):
    """Return a count that forces evaluation of the column, so the optimizer cannot prune it."""
    return F.size(collect_list(column)).alias("size")


def test_find_hot_keys_detects_only_skewed_key(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert skewed.where(hot_keys.holds()).count() == ROW_COUNT / 3
    assert not find_hot_keys(skewed.where(~hot_keys.holds()), ["key"])


def test_salted_join_balances_partitions(skewed):
    totals_df = skewed.groupBy("key").agg(F.sum("value").alias("total"))
    assert_balanced(salted_join(skewed, totals_df, ["key"], "left"))
    with pytest.raises(AssertionError):
        assert_balanced(skewed.join(totals_df, "key", "left"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.range(-2, 900).selectExpr("id DIV 2 AS key", "id AS label")
    assert_same_rows(
        salted_join(skewed, right_df, ["key"], how), skewed.join(right_df, "key", how)
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    df = spark.range(3)
    with pytest.raises(ValueError):
        salted_join(df, df, ["id"], "full")
    with pytest.raises(TypeError):
        salted_join(df, df.select(col("id").cast("int")), ["id"])


def test_many_to_many_join_handles_skew_on_either_side(spark):
    left_df = spark.range(1010, numPartitions=4).selectExpr(
        "int(id < 1000) AS key", "id AS a"
    )
    right_df = spark.range(1010, numPartitions=4).selectExpr(
        "int(id < 10) AS key", "id AS b"
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert_balanced(joined_df)


@pytest.mark.parametrize("limit, is_broadcast", [("10", True), ("9", False)])
def test_filter_by_keys_broadcasts_only_up_to_row_limit(
    spark, capsys, limit, is_broadcast
):
    with settings(spark, {BROADCAST_ROWS_SETTING: limit}):
        filtered_df = filter_by_keys(spark.range(100), spark.range(10))
    filtered_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert_same_rows(filtered_df, spark.range(10))


@pytest.mark.parametrize("limit, is_broadcast", [("1m", True), ("-1", False)])
def test_filter_by_batch_keys_broadcasts_only_small_batches(
    spark, capsys, limit, is_broadcast
):
    target_df, batch_df = (
        spark.range(size).selectExpr("nullif(id, 0) AS id") for size in (100, 2)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        filtered_df = filter_by_batch_keys(target_df, batch_df, ["id"])
    filtered_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert_same_rows(filtered_df, [(None,), (1,)])


def test_key_aggregates_match_window_aggregates(skewed):
    result_df = with_key_aggregates(skewed, ["key"], {"total": F.sum("value")})
    assert_same_rows(
        result_df, skewed.select("*", F.sum("value").over(Window.partitionBy("key")))
    )
    assert_balanced(result_df)


def test_scan_ordered_computes_lag_lead_and_running_totals_across_partitions(skewed):
    nullable_value = F.expr("if(value % 2 = 0, value, NULL)")
    result_df = scan_ordered(
        skewed,
        ["key"],
        [desc("value")],
        previous={"before": nullable_value},
        following={"after": nullable_value},
        running={"place": lit(1)},
    )
    window = Window.partitionBy("key").orderBy(desc("value"))
    window_exprs = (lag(nullable_value), lead(nullable_value), row_number())
    assert_same_rows(
        result_df, skewed.select("*", *(expr.over(window) for expr in window_exprs))
    )
    assert_balanced(result_df)


def test_lead_end_date_matches_window_lead(skewed):
    result_df = lead_end_date(skewed, EndDatedLayout(keys=("key",), ts="ts", end="end"))
    window = Window.partitionBy("key").orderBy("ts", "value")
    assert_same_rows(
        result_df,
        skewed.select("*", lead(to_date("ts"), 1, OPEN_END_DATE).over(window)),
    )
    assert_balanced(result_df)


def test_single_shuffle_scd2_matches_stepwise_result(skewed):
    layout = EndDatedLayout(keys=("key",), ts="ts", end="end")
    batch_df = skewed.fillna(-1).withColumn(
        "ts", F.expr("timestampadd(DAY, value % 5, ts)")
    )
    history_df = batch_df.where("day(ts) <= 3").withColumn("end", lit(OPEN_END_DATE))
    on_time_df, late_df = split_late_arrivals(batch_df, history_df, layout)
    stepwise_df = close_versions(history_df, on_time_df, layout).union(
        lead_end_date(on_time_df, layout)
    )
    result_df = scd2_by_date(history_df, batch_df, layout)
    assert_same_rows(
        result_df, stepwise_df.unionByName(late_df, allowMissingColumns=True)
    )
    assert_balanced(result_df)


def test_merge_upsert_handles_duplicate_target_keys(spark, skewed):
    target_df = skewed.drop("ts")
    source_df = spark.range(-2, 0).selectExpr("id AS key", "-7L AS value")
    result_df = merge_upsert(target_df, source_df, ["key"], ["value"])
    updated_df = target_df.selectExpr("key", "if(key = -1, -7, value)")
    assert_same_rows(
        result_df, updated_df.union(source_df.join(target_df, "key", "left_anti"))
    )
    assert_balanced(result_df)


def test_window_after_last_per_period_adds_no_shuffle(skewed, capsys):
    latest_df = last_per_period(skewed, ["key"], ["ts"], ["value"])
    assert_same_rows(
        latest_df.select("key", "ts", "value"), skewed.groupBy("key", "ts").max("value")
    )
    latest_df.explain()
    shuffle_count = capsys.readouterr().out.count("Exchange")
    latest_df.select(
        lag("value").over(Window.partitionBy("key").orderBy("ts"))
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == shuffle_count


def test_default_hot_key_threshold_flags_only_keys_that_cause_skew(spark):
    spark.conf.unset(HOT_KEY_ROWS_SETTING)
    df = spark.range(6_000_000).selectExpr(
        f"if({HOT_KEY_PREDICATE}, -1, id % 50) AS key"
    )
    hot_df = df.where(find_hot_keys(df, ["key"]).holds())
    assert_same_rows(hot_df.distinct(), [(-1,)])


def test_surrogate_keys_are_consecutive_and_follow_sort_order(skewed):
    numbered_df = add_surrogate_key(skewed, ["key", "value"], "number", start=101)
    rows = sorted(numbered_df.collect())
    assert [row.number for row in rows] == list(range(101, 101 + ROW_COUNT))
    assert [row[1:] for row in rows] == [
        row[:] for row in skewed.orderBy("key", "value").collect()
    ]
    assert_balanced(numbered_df)


def test_write_sorted_produces_balanced_ordered_files(spark, skewed, tmp_path):
    write_sorted(skewed, ["key", "value"], str(tmp_path / "sorted"))
    file_rows = [
        spark.read.parquet(str(f)).collect()
        for f in sorted(tmp_path.glob("*/*.parquet"))
    ]
    assert (
        sum(file_rows, []) == skewed.orderBy(asc_nulls_last("key"), "value").collect()
    )
    assert max(map(len, file_rows)) < 0.2 * ROW_COUNT
