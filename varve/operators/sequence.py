"""Order-dependent operators: deduplication, row numbering, sorting and window functions."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from varve.functions.compare import nulls_last, sort_key, total_order
from varve.operators.skew import HotKeys, find_hot_keys
from varve.session import checkpoint, materialize, get_shuffle_partitions, write_table

# ``monotonically_increasing_id`` stores the partition ID above this many row-number bits.
_ROW_BITS = 33


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``, then by the other columns (ascending, nulls last).

    Uses an aggregation instead of a window, so each task shuffles only one row per key.
    """
    sort_cols = total_order(order, df.columns, keys)
    extra_aggs = [expr.alias(name) for name, expr in aggregates.items()]
    latest = df.groupBy(*keys).agg(
        F.max(sort_key(sort_cols)).alias("_last"), *extra_aggs
    )
    columns = [name if name in keys else f"_last.{name}" for name in df.columns]
    return latest.select(*columns, *aggregates)


def last_per_period(
    df: DataFrame, keys: Sequence[str], period: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key and ``period`` by ``order`` (ascending, nulls last).

    The result is partitioned by key and sorted by period, so a window over a key's periods needs
    no further shuffle. Hot keys are deduplicated first, on the map side.
    """
    latest_first = Window.partitionBy(*keys, *period).orderBy(
        *map(desc_nulls_first, order)
    )

    def deduplicate(subset: DataFrame) -> DataFrame:
        ranked = subset.withColumn("_place", row_number().over(latest_first))
        return ranked.where("_place = 1").drop("_place")

    if hot := find_hot_keys(df, keys):
        df = df.where(~hot.holds()).unionByName(deduplicate(df.where(hot.holds())))
    return deduplicate(df.repartition(*keys))


def range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Sort globally. Ties may span partition boundaries, so duplicates do not cause skew.

    Without ``num_partitions``, Spark coalesces partitions whose compressed size is small.
    """
    range_args = (
        [*order, "_origin"]
        if num_partitions is None
        else [num_partitions, *order, "_origin"]
    )
    tagged = df.withColumn("_origin", spark_partition_id())
    return (
        tagged.repartitionByRange(*range_args)
        .drop("_origin")
        .sortWithinPartitions(*order)
    )


def _slice_in_order(
    df: DataFrame, order: Sequence[Column | str], num_slices: int | None = None
) -> DataFrame:
    """Sort into range partitions (slices), adding the ``_slice`` ID and an increasing ``_place``.

    Range boundaries are nondeterministic, so materialize the result before reusing it.
    """
    id_cols = {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
    return range_partition_and_sort(df, order, num_slices).withColumns(id_cols)


def add_surrogate_key(
    df: DataFrame, order: Sequence[Column | str], key_col: str, start: int = 1
) -> DataFrame:
    """Number rows consecutively from ``start`` in ``order``, avoiding a single-partition sort.

    The output partitions follow the same order.
    """
    sliced = checkpoint(_slice_in_order(df, order))
    sizes = dict(sliced.groupBy("_slice").count().collect())
    slice_starts = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    slice_start = F.expr(
        f"array({', '.join(f'{number}L' for number in slice_starts)})[_slice]"
    )
    offset = col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return sliced.select((slice_start + offset).alias(key_col), *df.columns)


def scan_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    running: Mapping[str, Column] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply ordered window functions per key without sending a hot key to a single task.

    Each mapping defines new columns: ``previous`` applies lag and ``following`` applies lead (null
    at the window edges), and ``running`` computes the running sum of a non-null expression.
    Hot keys are range-partitioned into slices that are processed in parallel; values needed across
    slice boundaries come from a summary with one row per slice.
    """
    previous, following, running = previous or {}, following or {}, running or {}
    window = Window.partitionBy(*keys).orderBy(*order)
    columns = {
        **{name: lag(expr).over(window) for name, expr in previous.items()},
        **{name: lead(expr).over(window) for name, expr in following.items()},
        **{name: _running_sum(expr, window) for name, expr in running.items()},
    }
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.withColumns(columns)
    # Fix the slice count: duplicates compress so well that Spark would coalesce their partitions.
    hot_df = df.where(hot.holds())
    num_slices = get_shuffle_partitions(df.sparkSession)
    sliced = materialize(_slice_in_order(hot_df, [*keys, *order], num_slices), "slices")
    hot_result = _scan_slices(
        sliced.withColumn("_key", struct(*keys)), previous, following, running
    )
    non_hot_result = df.where(~hot.holds()).withColumns(columns)
    return non_hot_result.unionByName(hot_result.select(*non_hot_result.columns))


def _running_sum(expr: Column, window: WindowSpec) -> Column:
    return F.sum(expr).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _scan_slices(
    sliced: DataFrame,
    previous: Mapping[str, Column],
    following: Mapping[str, Column],
    running: Mapping[str, Column],
) -> DataFrame:
    within_slice = Window.partitionBy("_key", "_slice").orderBy("_place")
    across_slices = Window.partitionBy("_key").orderBy("_slice")
    slice_aggs, carry_exprs, results = [], {}, {}
    for exprs, boundary_fn, offset_fn in (
        (previous, max_by, lag),
        (following, min_by, lead),
    ):
        for name, expr in exprs.items():
            # Wrap in a struct to distinguish a null value from a missing adjacent row.
            wrapped = struct(expr.alias("value"))
            carry_col = f"_carry_{name}"
            slice_aggs.append(boundary_fn(wrapped, "_place").alias(carry_col))
            carry_exprs[carry_col] = offset_fn(carry_col).over(across_slices)
            results[name] = coalesce(offset_fn(wrapped).over(within_slice), carry_col)[
                "value"
            ]
    for name, expr in running.items():
        carry_col = f"_carry_{name}"
        slice_aggs.append(F.sum(expr).alias(carry_col))
        carry_exprs[carry_col] = _running_sum(col(carry_col), across_slices) - col(
            carry_col
        )
        results[name] = _running_sum(expr, within_slice) + col(carry_col)
    # Slices are ranges, so the broadcast has at most one row per slice plus one per hot key.
    carry_df = (
        sliced.groupBy("_key", "_slice").agg(*slice_aggs).withColumns(carry_exprs)
    )
    return sliced.join(broadcast(carry_df), ["_key", "_slice"]).withColumns(results)


def inspection_order(df: DataFrame, keys: Sequence[str], date_col: str) -> list[Column]:
    """Return a sort order: keys, ``date_col`` descending, then other columns. Nulls rank highest."""
    tiebreakers = total_order([], df.columns, [*keys, date_col])
    return [*nulls_last(keys), desc_nulls_first(date_col), *nulls_last(tiebreakers)]


def sort_history(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Sort a history table for display, using :func:`inspection_order`."""
    return range_partition_and_sort(df, inspection_order(df, keys, date_col))


def sort_current_first(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Sort versions by ``within``, then by ``current_flag`` with ``Y`` before ``N``."""
    return range_partition_and_sort(df, [*within, desc("current_flag")])


def write_sorted(df: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """Write globally sorted Parquet files and return the table.

    Each file covers a narrow range of the leading column, which enables data skipping on lookups.
    """
    return write_table(range_partition_and_sort(df, nulls_last(order)), path)
