"""Upserts and snapshot diffs for latest-state (SCD Type 1) tables.

Parquet rows cannot be updated in place, so each operator returns the table's next state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnull,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from varve.functions.compare import any_changed, any_null
from varve.operators.skew import find_hot_keys, with_key_aggregates


def _require_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    duplicate = (
        source.dropna(subset=keys).groupBy(*keys).count().where("count > 1").first()
    )
    if duplicate:
        raise ValueError(f"the source of a merge repeats a key: {duplicate.asDict()}")


def _merge_in_order(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    turn: Column,
    update_cols: Sequence[str],
    compare: Sequence[str],
    null_safe: bool,
) -> DataFrame:
    """Upsert in ``turn`` order: insert each new key's first source row, then update from its last.

    Both tables share a single shuffle. Rows with a null key are grouped by their input partition,
    so they do not skew a single task.
    """
    incoming = source.select(*target.columns, turn.alias("_turn"))
    combined = target.unionByName(incoming, allowMissingColumns=True)
    has_key = ~any_null(keys)
    is_stored = isnull("_turn")
    values = struct(*dict.fromkeys([*update_cols, *compare]))
    aggregates = {
        "_offer": max_by(values, "_turn"),
        "_first_turn": F.min("_turn"),
        "_is_known": bool_or(is_stored),
    }
    hot_keys = find_hot_keys(target.where(has_key), keys)
    salted = combined.withColumn("_origin", when(~has_key, spark_partition_id()))
    matched = with_key_aggregates(salted, [*keys, "_origin"], aggregates, hot_keys)

    latest = col("_offer")
    is_inserted = ~has_key | (~col("_is_known") & (col("_turn") == col("_first_turn")))
    is_changed = (
        has_key & latest.isNotNull() & any_changed(latest, values, compare, null_safe)
    )
    merged = matched.where(is_stored | is_inserted).withColumn("_differs", is_changed)
    updates = {
        name: when(col("_differs"), latest[name]).otherwise(col(name))
        for name in update_cols
    }
    return merged.withColumns(updates).select(*target.columns)


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    *,
    compare: Sequence[str] | None = None,
    null_safe: bool = True,
    source_is_unique: bool = False,
) -> DataFrame:
    """Upsert ``source`` into ``target``: update changed rows and insert new ones, without deletes.

    A matched row takes the source's ``update_cols`` if it differs in ``compare``, which defaults to
    the same columns. Null keys never match. Duplicate source keys raise ``ValueError``;
    ``source_is_unique`` skips that check for a source that was just grouped by key.
    """
    if not source_is_unique:
        _require_unique_keys(source, keys)
    return _merge_in_order(
        target, source, keys, lit(1), update_cols, compare or update_cols, null_safe
    )


def scd1_latest(
    target: DataFrame,
    new_versions: DataFrame,
    keys: Sequence[str],
    ts: str,
    insert_only: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Upsert the versions left open by successive loads, at most one per key and load date.

    All loads are applied in one merge, equivalent to merging them sequentially: each key gets its
    latest version's values, except that ``insert_only`` columns keep the first values stored.
    Null keys never match, so every version with a null key is inserted.
    """
    update_cols = [name for name in target.columns if name not in (*keys, *insert_only)]
    return _merge_in_order(
        target, new_versions, keys, col(ts), update_cols, update_cols, null_safe
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return net ``insert``, ``update`` and ``delete`` rows between snapshots with unique keys.

    Each non-key column appears as ``old_<name>`` and ``new_<name>``. Values are compared null-safely.
    """
    value_cols = [name for name in before.columns if name not in keys]
    old, new = col("_old"), col("_new")
    joined = before.select(*keys, struct(*value_cols).alias("_old")).join(
        after.select(*keys, struct(*value_cols).alias("_new")), list(keys), "full"
    )
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return joined.where(~old.eqNullSafe(new)).select(
        *keys,
        change_type.alias("change_type"),
        *(old[name].alias(f"old_{name}") for name in value_cols),
        *(new[name].alias(f"new_{name}") for name in value_cols),
    )
