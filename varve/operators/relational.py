"""Projections, filters, joins and aggregations used in dimension loads."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import IntegralType

from varve.functions.compare import any_changed
from varve.functions.dates import load_date, run_time
from varve.functions.text import integer_value, parse_integer
from varve.operators.skew import many_to_many_join, salted_join

CURRENT, EXPIRED = "Y", "N"
LATEST_EXTRACT = "latest"


def is_current() -> Column:
    """Return whether a version is flagged as current."""
    return col("current_flag").eqNullSafe(CURRENT)


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``mapping``, preserving its order."""
    return df.select(*mapping).toDF(*mapping.values())


def with_ingest_timestamp(df: DataFrame, load_ts: Column | None = None) -> DataFrame:
    """Add ``insert_ts``, set to ``load_ts`` or, by default, the current time in UTC."""
    return df.withColumn("insert_ts", run_time() if load_ts is None else load_ts)


def mark_open(df: DataFrame, open_end: date) -> DataFrame:
    """Flag rows as current and set their end date to ``open_end``."""
    return df.withColumns({"current_flag": lit(CURRENT), "end_date": lit(open_end)})


def filter_open(history: DataFrame, end_col: str, open_end: date) -> DataFrame:
    """Return the versions that are still open."""
    return history.where(col(end_col) == open_end)


def filter_current(history: DataFrame, extract_type: str | None) -> DataFrame:
    """Return current versions if ``extract_type`` is ``latest`` (case-insensitive), else all."""
    latest_only = (extract_type or "").lower() == LATEST_EXTRACT
    return history.where(is_current()) if latest_only else history


def filter_key(df: DataFrame, column: str, value: int | str | None = None) -> DataFrame:
    """Return rows whose id numerically equals ``value``. In a string column, 7 matches ``007``.

    ``None`` and ``""`` disable the filter, but 0 does not. A non-integer value raises
    ``ValueError``. On an integer column the predicate is pushed down to the scan.
    """
    if value is None or value == "":
        return df
    number = parse_integer(value)
    target_id = integer_value(lit(str(number)))
    if isinstance(df.schema[column].dataType, IntegralType):
        return df.where(col(column) == target_id)
    # Parquet can skip row groups with the substring predicate, but not with the numeric one.
    has_digits = col(column).contains(str(abs(number)))
    return df.where(has_digits & (integer_value(column) == target_id))


def filter_series_range(
    series: DataFrame,
    key: str,
    ids: Sequence[str] | None,
    date_col: str,
    start: date,
    end: date,
) -> DataFrame:
    """Return the points in ``[start, end)`` for the series in ``ids``, or for all if ``None``."""
    points = series.where((col(date_col) >= start) & (col(date_col) < end))
    return points if ids is None else points.where(col(key).isin(list(ids)))


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of the key columns."""
    return df.select(*keys).distinct()


def first_seen_date(batch: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Return each key with ``first_seen``, its earliest load date in the batch."""
    return batch.groupBy(*keys).agg(load_date(F.min(ts)).alias("first_seen"))


def join_open_versions(
    history: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    end_col: str,
    open_end: date,
    how: str = "inner",
) -> DataFrame:
    """Join the open versions to ``lookup``, which has one row per key."""
    return salted_join(filter_open(history, end_col, open_end), lookup, keys, how)


def semi_join_known(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key exists in the history."""
    return salted_join(batch, distinct_keys(history, keys), keys, "left_semi")


def anti_join_new(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the history. A null key is always new."""
    return salted_join(batch, distinct_keys(history, keys), keys, "left_anti")


def cast_to_target_types(
    batch: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Cast batch columns to the target's types, so that 7 matches a stored ``"7"``."""
    schema = target.schema
    return batch.withColumns(
        {name: col(name).cast(schema[name].dataType) for name in columns}
    )


def anti_join_composite(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return batch rows whose composite key, cast to the target's types, is not in the target."""
    return anti_join_new(cast_to_target_types(batch, target, keys), target, keys)


def join_touched_current(target: DataFrame, batch: DataFrame, group: str) -> DataFrame:
    """Return the current versions of every group that occurs in the batch."""
    typed_batch = cast_to_target_types(batch, target, [group])
    return semi_join_known(target.where(is_current()), typed_batch, [group])


def join_changed(
    batch: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Join each batch row to its key's versions that differ in ``tracked``, added as ``stored``."""
    typed_batch = cast_to_target_types(batch, target, keys)
    stored = target.select(*keys, struct(*tracked).alias("stored"))
    matches = many_to_many_join(typed_batch, stored, keys)
    return matches.where(
        any_changed(struct(*tracked), col("stored"), tracked, null_safe)
    )
