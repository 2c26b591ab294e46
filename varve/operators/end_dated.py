"""SCD Type 2 history tables with an end date.

A version is valid from its load date (inclusive) to its end date (exclusive). A key's open version
has a far-future sentinel end date, and a version superseded on its load date has zero duration.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from varve.functions.compare import any_null, nulls_last, total_order
from varve.functions.dates import load_date
from varve.operators.relational import (
    distinct_keys,
    first_seen_date,
    join_open_versions,
)
from varve.operators.sequence import scan_ordered
from varve.operators.skew import (
    HotKeys,
    find_hot_keys,
    replicate_hot_keys,
    salt_hot_keys,
    split_by_keys,
    salted_join,
)
from varve.session import materialize

OPEN_END_DATE = date(9999, 12, 31)


@dataclass(frozen=True)
class EndDatedLayout:
    """Column layout of an end-dated history table.

    ``order`` sorts a key's rows within one load date. The remaining columns break ties.
    """

    keys: tuple[str, ...]
    ts: str
    end: str
    order: tuple[str, ...] = ()
    open_end: date = OPEN_END_DATE

    def start(self) -> Column:
        """Return a version's start date."""
        return load_date(self.ts)

    def is_open(self) -> Column:
        """Return whether a version is still open."""
        return col(self.end).eqNullSafe(self.open_end)

    def has_length(self) -> Column:
        """Return whether a version is valid for at least one day."""
        return self.start() < col(self.end)

    def is_valid_on(self, as_of: date) -> Column:
        """Return whether a version is valid on the ``as_of`` date."""
        return (self.start() <= as_of) & (col(self.end) > as_of)


def version_order(df: DataFrame, layout: EndDatedLayout) -> list[Column]:
    """Return the version sort order: load date, then ``layout.order``, then the other columns."""
    return nulls_last(
        [layout.start(), *total_order(layout.order, df.columns, layout.keys)]
    )


def _salt_hot_key_rows(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order: Sequence[Column],
    hot_keys: HotKeys,
) -> DataFrame:
    """Assign a ``_salt`` to most hot-key rows, but never to the last row per key and date.

    A row superseded on its load date ends on that date, whichever row follows it. Hot keys can
    therefore be salted, and only the last row per salt and date needs the key's unsalted window.
    """
    unsalted = df.where(~hot_keys.holds()).withColumn("_salt", lit(None).cast("int"))
    if not hot_keys:
        return unsalted
    salt_window = Window.partitionBy("_salt", *partition_by).orderBy(*order)
    salted = salt_hot_keys(df.where(hot_keys.holds()), hot_keys, "_salt")
    return unsalted.unionByName(
        salted.withColumn("_salt", lead("_salt").over(salt_window))
    )


def _next_start(layout: EndDatedLayout, window: WindowSpec) -> Column:
    next_start = lead(layout.start(), 1, layout.open_end).over(window)
    return when(isnull("_salt"), next_start).otherwise(layout.start())


def lead_end_date(df: DataFrame, layout: EndDatedLayout) -> DataFrame:
    """Set each row's end date to the load date of its key's next row. The last row stays open.

    Rows with a null key are treated as versions of the same key.
    """
    order = version_order(df, layout)
    hot_keys = find_hot_keys(df, layout.keys)
    window = Window.partitionBy(*layout.keys, "_salt").orderBy(*order)
    salted = _salt_hot_key_rows(df, [*layout.keys, layout.start()], order, hot_keys)
    return salted.withColumn(layout.end, _next_start(layout, window)).drop("_salt")


def close_versions(
    history: DataFrame, batch: DataFrame, layout: EndDatedLayout
) -> DataFrame:
    """Close the open versions of the batch's keys on each key's first load date in the batch."""
    first_seen = first_seen_date(batch, layout.keys, layout.ts)
    matched = join_open_versions(
        history, first_seen, layout.keys, layout.end, layout.open_end, "left"
    )
    updated = matched.withColumn(layout.end, coalesce("first_seen", layout.end))
    return history.where(~layout.is_open()).unionByName(updated.drop("first_seen"))


def scd2_by_date(
    history: DataFrame,
    batch: DataFrame,
    layout: EndDatedLayout,
    provisional: Column | None = None,
) -> DataFrame:
    """Apply the batch to the history in load date order. Every row becomes a version.

    Combines :func:`split_late_arrivals`, :func:`close_versions` and :func:`lead_end_date` in one
    shuffle. A row dated before an open version of its key gets a null end date, so the caller can
    separate it as a late arrival. Null keys never match a later load, so those rows are versioned
    separately for each load date.

    A stored version sorts before batch rows with the same load date. A ``provisional`` version,
    which came from an earlier part of the same day's load, is sorted together with them instead.
    """
    keys, start = layout.keys, layout.start()
    provisional = lit(False) if provisional is None else provisional
    can_close = layout.is_open() & (provisional | ~any_null(keys))
    stored = history.where(can_close).withColumn("_precedes", when(~provisional, True))
    df = stored.unionByName(batch, allowMissingColumns=True).withColumn(
        "_is_real", lit(True)
    )
    order = version_order(batch, replace(layout, order=("_precedes", *layout.order)))

    hot_keys = find_hot_keys(df, keys)
    salted = _salt_hot_key_rows(df, [*keys, start, layout.end], order, hot_keys)
    if hot_keys:
        # Replicate one marker row per date so every salt of a hot key sees all of the key's dates.
        markers = (
            df.where(hot_keys.holds())
            .select(*keys, start.alias(layout.ts), layout.end)
            .distinct()
        )
        salted = salted.unionByName(
            replicate_hot_keys(markers, hot_keys, "_salt"), allowMissingColumns=True
        )
    end_dated = _assign_end_dates(salted, layout, order).where("_is_real")
    return history.where(~can_close).unionByName(end_dated.select(*history.columns))


def _assign_end_dates(
    df: DataFrame, layout: EndDatedLayout, order: list[Column]
) -> DataFrame:
    """Set end dates on stored open versions and on batch rows, which arrive without one."""
    start = layout.start()
    is_stored = isnotnull(layout.end)
    key_window = Window.partitionBy(*layout.keys, "_own_day", "_salt")
    ordered_window = key_window.orderBy(*order)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    stored_date = F.max(when(is_stored, start)).over(full_window)
    is_on_time = ~is_stored & (start >= coalesce("_stored_day", start))
    first_load_date = F.min(when(is_on_time, start)).over(key_window)
    close_date = when(col("_precedes"), coalesce(first_load_date, layout.end))
    return (
        df.withColumn("_own_day", when(any_null(layout.keys), start))
        .withColumns(
            {
                "_next_start": _next_start(layout, ordered_window),
                "_stored_day": stored_date,
            }
        )
        .withColumn(
            layout.end, close_date.when(is_stored | is_on_time, col("_next_start"))
        )
    )


def split_late_arrivals(
    batch: DataFrame, stored: DataFrame, layout: EndDatedLayout
) -> tuple[DataFrame, DataFrame]:
    """Split a batch into on-time rows and late arrivals, dated before a stored row of their key.

    Only rows before the latest stored date can be late, so the join is skipped if there are none.
    """
    start = layout.start()
    latest_date = stored.agg(F.max(start)).first()[0]
    if latest_date is None or batch.where(start < latest_date).isEmpty():
        return batch, batch.limit(0)
    stored_dates = stored.groupBy(*layout.keys).agg(F.max(start).alias("_stored_day"))
    candidates = salted_join(
        batch.where(start < latest_date), stored_dates, layout.keys, "left"
    )
    materialized = materialize(candidates, "late-check")
    is_late = coalesce(start < col("_stored_day"), lit(False))
    on_time = materialized.where(~is_late).select(*batch.columns)
    late = materialized.where(is_late).select(*batch.columns)
    return batch.where(start >= latest_date).unionByName(on_time), late


def merge_late_arrivals(
    history: DataFrame, late: DataFrame, layout: EndDatedLayout
) -> DataFrame:
    """Insert ``late`` rows into the history, recomputing end dates only for the affected keys.

    ``is_late`` is true for inserted versions, false for those keys' stored versions, else null.
    """
    affected, unaffected = split_by_keys(history, distinct_keys(late, layout.keys))
    stored = affected.drop(layout.end).withColumn("is_late", lit(False))
    combined = stored.unionByName(
        late.withColumn("is_late", lit(True)), allowMissingColumns=True
    )
    merged = lead_end_date(combined, layout).unionByName(
        unaffected, allowMissingColumns=True
    )
    return merged.select(*history.columns, "is_late")


def versions_on_change(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tracked: Sequence[str],
    start: str,
) -> DataFrame:
    """Keep each key's first row and any row whose ``tracked`` columns differ from the previous row.

    Adds ``version_no``, starting at 1, and ``next_start``, the ``start`` of the next version.
    """
    hot_keys = find_hot_keys(df, keys)
    values = struct(*tracked)
    with_previous = scan_ordered(
        df, keys, order, previous={"_before": values}, hot=hot_keys
    )
    versions = with_previous.where(~values.eqNullSafe(col("_before"))).drop("_before")
    counters = {"version_no": lit(1)}
    leads = {"next_start": col(start)}
    return scan_ordered(
        versions, keys, order, running=counters, following=leads, hot=hot_keys
    )
