"""SCD Type 2 history tables with a current flag, for grouped items such as a user's posts.

``Y`` marks a group's most recent additions rather than the latest version of each item. A refresh
that affects a group expires its ``Y`` rows, then appends changed items and the highest-ranked new
item as ``Y``, and the other new items as ``N``.

A batch may span many refreshes and is still applied in one pass. ``opened_in``, a wall-clock time,
identifies each row's refresh, and ``load_seq`` and ``position`` give its arrival order.
Stored rows also record the refresh that expired them in ``expired_in``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from varve.functions.compare import nulls_last
from varve.functions.dates import load_date
from varve.operators.copies import repeat_rows, with_copy_counts
from varve.operators.relational import (
    CURRENT,
    EXPIRED,
    distinct_keys,
    is_current,
    mark_open,
    cast_to_target_types,
)
from varve.operators.sequence import last_per_period, scan_ordered
from varve.operators.skew import HotKeys, find_hot_keys, prefilter_by_keys, salted_join
from varve.session import materialize

# Sentinel end date for current rows. It differs from the one used by end-dated histories.
FLAGGED_OPEN_END_DATE = date(9999, 12, 12)


class VersioningPolicy(Enum):
    """Controls which incoming rows become versions and which groups a refresh expires.

    ``CHANGES_ONLY`` versions an item's last row in a refresh if it is new or differs from the
    item's latest version, and expires only groups that gain a version. Redelivery is idempotent.

    ``AS_WRITTEN`` expires every group in the refresh, and appends an existing item's incoming row
    once per stored row that differs from it. It exists to reproduce tables maintained that way.
    """

    CHANGES_ONLY = "changes_only"
    AS_WRITTEN = "as_written"


@dataclass(frozen=True)
class FlaggedLayout:
    """Column layout of a flagged history table: the group key, item key and tracked column."""

    group: str
    item: str
    tracked: str
    open_end: date = FLAGGED_OPEN_END_DATE

    @property
    def keys(self) -> list[str]:
        return [self.group, self.item]


def lead_current_flag(df: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``current_flag``: ``Y`` on each group's last row by ``order``, ``N`` on the others."""
    leads = {"current_flag": lit(EXPIRED)}
    flagged = scan_ordered(df, [group], nulls_last(order), following=leads)
    return flagged.fillna({"current_flag": CURRENT})


def lead_next_date(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    date_col: str,
    open_end: date = FLAGGED_OPEN_END_DATE,
) -> DataFrame:
    """Add ``end_date``: the ``date_col`` of the group's next row, or ``open_end`` on its last."""
    leads = {"_next": struct(load_date(date_col).alias("day"))}
    with_next = scan_ordered(df, [group], nulls_last(order), following=leads)
    end_date = when(isnull("_next"), open_end).otherwise(col("_next.day"))
    return with_next.withColumn("end_date", end_date).drop("_next")


def _expire_rows(df: DataFrame, refresh_ts: Column) -> DataFrame:
    """Expire the rows for which ``refresh_ts`` is not null."""
    flag = when(refresh_ts.isNotNull(), EXPIRED).otherwise(col("current_flag"))
    end_date = coalesce(load_date(refresh_ts), "end_date")
    return df.withColumns(
        {"current_flag": flag, "end_date": end_date, "expired_in": refresh_ts}
    )


def expire_current(
    target: DataFrame,
    batch: DataFrame,
    group: str,
    as_of: Column,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Expire the current rows of each group in the batch at that group's earliest ``as_of``."""
    typed_batch = cast_to_target_types(batch, target, [group])
    first_refresh = typed_batch.groupBy(group).agg(F.min(as_of).alias("_touched"))
    current = salted_join(
        target.where(is_current()), first_refresh, [group], "left", hot_keys
    )
    updated = _expire_rows(current, col("_touched")).select(*target.columns)
    return target.where(~is_current()).unionByName(updated)


def rollback_refresh(
    target: DataFrame, refresh_ts: Column, layout: FlaggedLayout
) -> DataFrame:
    """Roll back the history's latest refresh, identified by ``refresh_ts``."""
    prior_versions = target.where(~col("opened_in").eqNullSafe(refresh_ts))
    was_expired = col("expired_in").eqNullSafe(refresh_ts)
    resets = {"current_flag": CURRENT, "end_date": layout.open_end, "expired_in": None}
    return prior_versions.withColumns(
        {
            name: when(was_expired, value).otherwise(col(name))
            for name, value in resets.items()
        }
    )


def scd2_by_flag(
    target: DataFrame,
    batch: DataFrame,
    layout: FlaggedLayout,
    policy: VersioningPolicy = VersioningPolicy.CHANGES_ONLY,
    archived: DataFrame | None = None,
) -> DataFrame:
    """Apply the batch's refreshes in order and return the updated history.

    ``archived`` may hold expired rows stored separately from ``target``. They are used for change
    detection, since an item's latest version is often expired, but are not returned.
    """
    incoming = rank_batch_items(batch, target, layout)
    stored = target if archived is None else target.unionByName(archived)
    stored = prefilter_by_keys(stored, distinct_keys(incoming, [layout.group]))
    if policy is VersioningPolicy.CHANGES_ONLY:
        changes = detect_changes(get_latest_digests(stored, layout), incoming, layout)
        return add_versions(target, materialize(changes, "changes"), layout)
    with_counts = with_copy_counts(stored, incoming, layout.keys, layout.tracked)
    return add_versions(
        target, materialize(with_counts, "sightings"), layout, col("_copies")
    )


def rank_batch_items(
    batch: DataFrame, target: DataFrame, layout: FlaggedLayout
) -> DataFrame:
    """Add ``_rank``, then cast keys to the target's types. Ranking first sorts 10 after 9."""
    ranked = batch.withColumn("_rank", struct(layout.item, "load_seq", "position"))
    return cast_to_target_types(ranked, target, layout.keys)


def add_versions(
    target: DataFrame,
    updates: DataFrame,
    layout: FlaggedLayout,
    copies: Column | None = None,
) -> DataFrame:
    """Expire the affected groups and append ``updates`` as versions. Reads ``updates`` twice."""
    group_keys = (
        target.where(is_current())
        .select(layout.group)
        .union(updates.select(layout.group))
    )
    hot_keys = find_hot_keys(group_keys, [layout.group])
    existing = expire_current(target, updates, layout.group, col("opened_in"), hot_keys)
    new_versions = _build_versions(updates, layout, hot_keys)
    if copies is not None:
        new_versions = repeat_rows(new_versions, copies, "_rank")
    return existing.unionByName(new_versions.select(*target.columns))


def _build_versions(
    updates: DataFrame, layout: FlaggedLayout, hot_keys: HotKeys
) -> DataFrame:
    """Flag each incoming row as current until its group's next refresh.

    New items other than the highest-ranked one per group and refresh expire immediately instead.
    """
    join_keys = [layout.group, "opened_in"]
    # This window sees one row per group and refresh, however many items the group has.
    window = Window.partitionBy(layout.group).orderBy("opened_in")
    refreshes = (
        updates.groupBy(*join_keys)
        .agg(F.max(when(col("_is_new"), col("_rank"))).alias("_highest_new"))
        .withColumn("_next_touch", lead("opened_in").over(window))
    )
    is_superseded = col("_is_new") & (col("_rank") < col("_highest_new"))
    return _expire_rows(
        mark_open(
            salted_join(updates, refreshes, join_keys, hot=hot_keys), layout.open_end
        ),
        when(is_superseded, col("opened_in")).otherwise(col("_next_touch")),
    )


def _digest(value: Column) -> Column:
    return unhex(sha2(value.cast("string"), 256)).alias("digest")


def get_latest_digests(versions: DataFrame, layout: FlaggedLayout) -> DataFrame:
    """Return ``opened_in`` and the tracked value's ``digest`` for each item's latest version."""
    latest = F.max(struct("opened_in", "load_seq", layout.tracked)).alias("newest")
    items = versions.groupBy(*layout.keys).agg(latest)
    return items.select(
        *layout.keys, "newest.opened_in", _digest(col("newest")[layout.tracked])
    )


def detect_changes(
    digests: DataFrame, incoming: DataFrame, layout: FlaggedLayout
) -> DataFrame:
    """Return the last incoming row per item and refresh if it is new (``_is_new``) or changed.

    If an item has multiple ``digests``, the one with the latest ``opened_in`` is used.
    """
    keys, value = layout.keys, struct("digest")
    stored = digests.select(*keys, "digest", struct("opened_in").alias("_age"))
    hashed = incoming.select("*", _digest(col(layout.tracked)))
    # One row per item and refresh here. The stored version has a null ``opened_in`` and sorts first.
    window = Window.partitionBy(*keys).orderBy("opened_in")
    combined = hashed.unionByName(stored, allowMissingColumns=True)
    return (
        last_per_period(combined, keys, ["opened_in"], ["load_seq", "position", "_age"])
        .withColumn("_before", lag(value).over(window))
        .where(isnotnull("opened_in") & ~value.eqNullSafe(col("_before")))
        .withColumn("_is_new", isnull("_before"))
        .drop("_before", "_age")
    )
