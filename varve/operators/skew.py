"""Skew-resistant joins and per-key aggregates.

A shared booking account, a null ID or a very active user can account for a third of a table.
Adaptive query execution splits neither a window over such a key nor a join whose other side was
just aggregated on it. These operators detect hot keys and redistribute only those, so data without
skew gets Spark's default plan. Hot key detection affects only partitioning, never the rows in the
result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from varve.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.varve.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
BROADCAST_ROWS_SETTING = "spark.varve.broadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000

# A key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100
# Assumed maximum ratio of in-memory size to compressed file size.
_EXPANSION_FACTOR = 8


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the values of the key ``columns`` that have too many rows for one task."""

    columns: tuple[str, ...] = ()
    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds(self) -> Column:
        """Return a null-safe predicate that matches rows with a hot key."""
        if not self.hashes:
            return lit(False)
        key_sql = ", ".join(f"`{name}`" for name in self.columns)
        return F.expr(
            f"xxhash64({key_sql}) IN ({', '.join(f'{value}L' for value in self.hashes)})"
        )


NO_HOT_KEYS = HotKeys()


def _hot_key_threshold(spark: SparkSession, table_rows: float = 0) -> float:
    """Return a hot key's minimum row count: by default, at least half an average partition."""
    if configured := spark.conf.get(HOT_KEY_ROWS_SETTING, None):
        return int(configured)
    return max(DEFAULT_HOT_KEY_ROWS, table_rows / get_shuffle_partitions(spark) / 2)


def fits_broadcast_size(df: DataFrame, expansion_factor: int = 1) -> bool:
    """Check whether the estimated size fits Spark's broadcast threshold, without reading rows."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) * expansion_factor <= threshold


def exceeds_broadcast_rows(df: DataFrame) -> bool:
    """Check whether ``df`` has too many rows to broadcast, skipping the count for tiny inputs."""
    return not fits_broadcast_size(df, _EXPANSION_FACTOR) and not fits_broadcast_rows(
        df.sparkSession, df.count()
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample the key columns to estimate which keys have at least ``spark.varve.hotKeyRows`` rows.

    Unless that option is set, detection is skipped for tables small enough to broadcast.
    """
    if not df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, None) and fits_broadcast_size(
        df
    ):
        return NO_HOT_KEYS
    min_rows = _hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sampled = df.select(xxhash64(*keys).alias("key")).sample(fraction, seed=0)
    key_counts = sampled.rollup("key").agg((count("*") / fraction).alias("rows"))
    candidates = key_counts.where(col("rows") >= min_rows).orderBy(desc("rows"))
    estimates = dict(candidates.take(MAX_HOT_KEYS))
    threshold = _hot_key_threshold(df.sparkSession, table_rows=estimates.pop(None, 0))
    return HotKeys(
        tuple(keys), tuple(key for key, size in estimates.items() if size >= threshold)
    )


def salt_hot_keys(df: DataFrame, hot: HotKeys, salt_col: str) -> DataFrame:
    """Assign a salt to each row with a hot key, and salt 0 to all other rows.

    The salt is a hash of the row's values and partition ID. This also distributes exact duplicates
    and, unlike a random salt, is deterministic across task retries.
    """
    hashable_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    salt = pmod(F.hash(spark_partition_id(), *hashable_cols), _salt_count(df))
    return df.withColumn(salt_col, when(hot.holds(), salt).otherwise(0))


def replicate_hot_keys(df: DataFrame, hot: HotKeys, salt_col: str) -> DataFrame:
    """Replicate hot key rows once per salt, to join with the output of :func:`salt_hot_keys`."""
    max_salt = when(hot.holds(), _salt_count(df) - 1).otherwise(0)
    return df.withColumn(salt_col, explode(sequence(lit(0), max_salt)))


def _salt_count(df: DataFrame) -> int:
    return 4 * get_shuffle_partitions(df.sparkSession)


def _require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Reject mismatched join key types, since equal values would hash and be salted differently."""
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"join key {key} must have the same type on both sides")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``left`` to ``right``, which has few rows per key, salting any hot keys in ``left``.

    Pass ``hot`` to reuse hot keys detected in a superset of ``left``, on all or some join keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the other side's replicas")
    _require_same_key_types(left, right, keys)
    hot = find_hot_keys(left, keys) if hot is None else hot
    if not hot:
        return left.join(right, list(keys), how)
    salted = salt_hot_keys(left, hot, "_salt")
    replicated = replicate_hot_keys(right, hot, "_salt")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast-join ``lookup_df`` if it :func:`fits_broadcast_size`, else use :func:`salted_join`."""
    if fits_broadcast_size(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def fits_broadcast_rows(spark: SparkSession, row_count: int) -> bool:
    """Check whether ``row_count`` narrow rows are within ``spark.varve.broadcastRows``."""
    return row_count <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(narrow_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it :func:`fits_broadcast_rows`."""
    return (
        broadcast(narrow_df)
        if fits_broadcast_rows(narrow_df.sparkSession, row_count)
        else narrow_df
    )


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with and without a match in ``keys_df``, a table of distinct keys only.

    The keys are counted first. Up to ``spark.varve.broadcastRows`` keys are broadcast to avoid
    shuffling ``df``; larger key sets use :func:`salted_join`.
    """
    keys = keys_df.columns
    if fits_broadcast_rows(df.sparkSession, keys_df.count()):
        keys_df, hot = broadcast(keys_df), NO_HOT_KEYS
    else:
        hot = find_hot_keys(df, keys)
    matched = salted_join(df, keys_df, keys, "left_semi", hot)
    unmatched = salted_join(df, keys_df, keys, "left_anti", hot)
    return matched.select(*df.columns), unmatched.select(*df.columns)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys_df``. See :func:`split_by_keys`."""
    return split_by_keys(df, keys_df)[0]


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter like :func:`filter_by_keys` if no shuffle is needed; otherwise return all rows.

    Use only where downstream processing ignores unmatched rows.
    """
    if not fits_broadcast_rows(df.sparkSession, keys_df.count()):
        return df
    return df.join(broadcast(keys_df), keys_df.columns, "left_semi").select(*df.columns)


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose key occurs in ``batch``, using null-safe matching.

    The keys of a small batch are broadcast to avoid shuffling the table.
    """
    batch_keys = batch.select(struct(*keys).alias("_listed"))
    keyed = table.withColumn("_listed", struct(*keys))
    if fits_broadcast_size(batch_keys):
        matched = keyed.join(broadcast(batch_keys), "_listed", "left_semi")
    else:
        matched = salted_join(keyed, batch_keys.distinct(), ["_listed"], "left_semi")
    return matched.select(*table.columns)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two sides that may both have duplicate keys, balancing tasks by output size.

    A key is hot when the product of its two row counts is large. Its larger side is salted and
    its smaller side replicated.
    """
    _require_same_key_types(left, right, keys)
    left_counts = left.groupBy(*keys).agg(count("*").cast("double").alias("_left"))
    right_counts = right.groupBy(*keys).agg(count("*").alias("_right"))
    output_rows = col("_left") * col("_right")
    hot_keys = (
        left_counts.join(right_counts, list(keys))
        .where(output_rows >= _hot_key_threshold(left.sparkSession))
        .orderBy(output_rows.desc())
        .select(xxhash64(*keys), col("_left") >= col("_right"))
        .take(MAX_HOT_KEYS)
    )
    hot_left = HotKeys(tuple(keys), tuple(key for key, is_left in hot_keys if is_left))
    hot_right = HotKeys(
        tuple(keys), tuple(key for key, is_left in hot_keys if not is_left)
    )
    left = replicate_hot_keys(
        salt_hot_keys(left, hot_left, "_row"), hot_right, "_column"
    )
    right = replicate_hot_keys(
        salt_hot_keys(right, hot_right, "_column"), hot_left, "_row"
    )

    # Fix the partition count, or Spark would size the partitions by the small join input.
    join_keys = [*keys, "_row", "_column"]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    joined = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return joined.drop("_row", "_column")


def with_key_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add per-key aggregates to every row, treating null as a regular key value."""
    key_window = Window.partitionBy(*keys)
    window_exprs = {name: expr.over(key_window) for name, expr in aggregates.items()}
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.withColumns(window_exprs)
    hot_df = df.where(hot.holds()).withColumn("_key", struct(*keys))
    per_key = hot_df.groupBy("_key").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    # The broadcast has one row per hot key, so at most MAX_HOT_KEYS rows.
    hot_result = hot_df.join(broadcast(per_key), "_key").drop("_key")
    return df.where(~hot.holds()).withColumns(window_exprs).unionByName(hot_result)
