"""Temporal queries over end-dated history tables and time series.

Every operator first aggregates to a calendar grain, such as one row per key and day. The number of
rows per key in its windows and joins is then bounded by the date range, even for hot keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    when,
    zip_with,
)

from varve.functions.compare import sort_key, total_order
from varve.operators.end_dated import OPEN_END_DATE, EndDatedLayout
from varve.operators.sequence import last_per_key
from varve.operators.skew import salted_join


def _preceding_rows_window(keys: Sequence[str], order: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _latest_load_date(history: DataFrame, layout: EndDatedLayout) -> Column:
    """Return the latest load date in ``history`` as a literal."""
    return lit(history.agg(F.max(layout.start())).first()[0]).cast("date")


def snapshot_as_of(
    history: DataFrame, layout: EndDatedLayout, as_of_date: date
) -> DataFrame:
    """Return each key's version valid on ``as_of_date``, using the latest loaded if any overlap."""
    valid = history.dropna(subset=layout.keys).where(layout.is_valid_on(as_of_date))
    return last_per_key(valid, layout.keys, [layout.ts])


def month_end_snapshots(history: DataFrame, layout: EndDatedLayout) -> DataFrame:
    """Return :func:`snapshot_as_of` for each month end, through the month of the latest load.

    The month end is returned as ``snapshot_date``.
    """
    end = col(layout.end)
    last_day = least(date_sub(end, 1), _latest_load_date(history, layout))
    months = sequence(
        trunc(layout.start(), "month"), last_day, expr("INTERVAL 1 MONTH")
    )
    candidates = (
        history.dropna(subset=layout.keys)
        .where(layout.has_length())
        .withColumn("_month", explode(months))
        .select(F.last_day("_month").alias("snapshot_date"), *history.columns)
        .where(col("snapshot_date") < end)
    )
    return last_per_key(candidates, ["snapshot_date", *layout.keys], [layout.ts])


def point_in_time_join(
    df: DataFrame, history: DataFrame, layout: EndDatedLayout, date_col: str
) -> DataFrame:
    """Add a ``version`` struct with the key's :func:`snapshot_as_of` on ``date_col``, or null.

    Each distinct key and date is resolved once, in one pass over the key's periods and lookup
    dates, and the results are attached with an equi-join. No rows are duplicated or dropped.
    """
    keys = list(layout.keys)
    end = col("_end")
    period = col("_period")
    version_sort_key = sort_key(total_order([layout.ts], history.columns, keys))
    # A date resolves to the newest period that has started. If that has ended, only a period that
    # ends after a newer one can match, and such periods exist only in a history with overlaps.
    ends_after_newer = end > F.min(end).over(
        _preceding_rows_window(keys, desc("version"))
    )
    periods = (
        history.dropna(subset=keys)
        .where(layout.has_length())
        .groupBy(*keys, layout.start().alias("_day"), col(layout.end).alias("_end"))
        .agg(F.max(version_sort_key).alias("version"))
    )
    lookups = df.select(*keys, col(date_col).alias("_day")).dropna().distinct()
    timeline = periods.unionByName(lookups, allowMissingColumns=True).withColumns(
        {
            "_period": when(end.isNotNull(), struct("version", end)),
            "_outlasts": ends_after_newer,
        }
    )
    preceding = _preceding_rows_window(keys, struct("_day", end.isNull(), "version"))
    overlapping = collect_list(when(col("_outlasts"), period)).over(preceding)
    started = array_append(overlapping, last(period, ignorenulls=True).over(preceding))
    valid = F.filter("_started", lambda candidate: candidate["_end"] > col("_day"))
    resolved = (
        timeline.withColumn("_started", started)
        .where(end.isNull())
        .select(
            *keys,
            col("_day").alias(date_col),
            array_max(valid)["version"].alias("version")
        )
    )
    return salted_join(df, resolved, [*keys, date_col], "left")


def as_of_join(
    points: DataFrame, facts: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add a ``fact`` struct with the key's latest fact on or before each point's date, or null.

    Both sides must have at most one row per key and date.
    """
    value_cols = [name for name in facts.columns if name not in keys]
    timeline = points.withColumn("_is_point", lit(True)).unionByName(
        facts.select(*keys, date_col, struct(*value_cols).alias("fact")),
        allowMissingColumns=True,
    )
    preceding = _preceding_rows_window(keys, struct(date_col, "_is_point"))
    forward_filled = timeline.withColumn(
        "fact", last("fact", ignorenulls=True).over(preceding)
    )
    return forward_filled.where("_is_point").drop("_is_point")


def daily_counts(
    history: DataFrame, layout: EndDatedLayout, group_col: str
) -> DataFrame:
    """Count valid and newly started versions per ``group_col`` and day, through the latest load.

    Each version contributes +1 on its start date and -1 on its end date, so only the running
    totals are exploded to daily rows, never the versions.
    """
    versions = history.dropna(subset=[*layout.keys, group_col]).where(
        layout.has_length()
    )
    deltas = array(
        struct(layout.start().alias("day"), lit(1).alias("step")),
        struct(col(layout.end).alias("day"), lit(-1).alias("step")),
    )
    day = col("day")
    last_day = _latest_load_date(history, layout)
    window = Window.partitionBy(group_col).orderBy(day)
    running_totals = (
        versions.select(group_col, inline(deltas))
        .where(day <= last_day)
        .groupBy(group_col, "day")
        .agg(F.sum("step").alias("net"), count_if(col("step") > 0).alias("started"))
        .withColumn("valid_versions", F.sum("net").over(window))
        .withColumn("until", coalesce(date_sub(lead(day).over(window), 1), last_day))
        .where("valid_versions > 0")
        .withColumn("as_of_date", explode(sequence(day, "until")))
    )
    started = when(col("as_of_date") == day, col("started")).otherwise(0)
    return running_totals.select(
        "as_of_date", group_col, "valid_versions", started.alias("started_versions")
    )


def merge_periods(
    history: DataFrame, layout: EndDatedLayout, value_cols: Sequence[str]
) -> DataFrame:
    """Merge a key's overlapping or adjacent versions that have equal ``value_cols``.

    Returns ``start_dt``, the end date and the number of ``versions`` merged. Versions with a null
    key or an empty validity period are dropped.
    """
    group_cols = [*layout.keys, *value_cols]
    end = layout.end
    starts = (
        history.dropna(subset=layout.keys)
        .where(layout.has_length())
        .groupBy(*group_cols, layout.start().alias("_start"))
        .agg(F.max(end).alias(end), count("*").alias("versions"))
    )
    max_prior_end = F.max(end).over(_preceding_rows_window(group_cols, "_start"))
    island_start = when(
        max_prior_end.isNull() | (max_prior_end < col("_start")), col("_start")
    )
    return (
        starts.withColumn("_opening", island_start)
        .withColumn(
            "start_dt",
            F.max("_opening").over(Window.partitionBy(*group_cols).orderBy("_start")),
        )
        .groupBy(*group_cols, "start_dt")
        .agg(F.max(end).alias(end), F.sum("versions").alias("versions"))
    )


def audit_version_chains(history: DataFrame, layout: EndDatedLayout) -> DataFrame:
    """Count total, open and inverted versions, gaps and overlaps for each key.

    Consecutive versions are compared in start and end date order. Among versions with the same
    start date, all but the longest are followed by one from that date, so daily counts suffice.
    """
    start, end = col("_start"), col(layout.end)
    daily_stats = (
        history.dropna(subset=layout.keys)
        .withColumn("_start", layout.start())
        .groupBy(*layout.keys, "_start")
        .agg(
            count("*").alias("versions"),
            count_if(layout.is_open()).alias("open_versions"),
            count_if(end < start).alias("_ending_before"),
            count_if(end > start).alias("_ending_after"),
            F.max(end).alias("_last_end"),
        )
        .withColumn(
            "_next", lead(start).over(Window.partitionBy(*layout.keys).orderBy(start))
        )
    )
    last_end = col("_last_end")
    next_start = col("_next")
    same_day_gaps = F.sum("_ending_before") - count_if(last_end < start)
    same_day_overlaps = F.sum("_ending_after") - count_if(last_end > start)
    return daily_stats.groupBy(*layout.keys).agg(
        F.sum("versions").alias("versions"),
        F.sum("open_versions").alias("open_versions"),
        F.sum("_ending_before").alias("inverted_versions"),
        (same_day_gaps + count_if(last_end < next_start)).alias("gap_count"),
        (same_day_overlaps + count_if(last_end > next_start)).alias("overlap_count"),
    )


def bitemporal_history(
    reports: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    open_end: date = OPEN_END_DATE,
) -> DataFrame:
    """Build a history that tracks each fact's valid time and transaction time (when it was known).

    ``reports`` has one row per key, ``valid_from`` and ``known_from``. A fact is valid until the
    key's next ``valid_from`` known at the time. A version is therefore superseded when the fact is
    corrected, or when a late-arriving fact falls between it and its successor.
    """
    fact_keys = [*keys, "valid_from"]
    reported = reports.select(
        *fact_keys, "known_from", struct(*value_cols).alias("_values")
    )
    events = (
        reported.unionByName(
            _find_successor_changes(reports, keys, open_end), allowMissingColumns=True
        )
        .repartition(*fact_keys)
        .groupBy(*fact_keys, "known_from")
        .agg(F.max("_values").alias("_values"), F.max("valid_to").alias("valid_to"))
    )
    window = Window.partitionBy(*fact_keys).orderBy("known_from")
    forward_filled = {
        name: last(name, True).over(window) for name in ("_values", "valid_to")
    }
    state = struct("_values", "valid_to")
    known_to = coalesce(lead("known_from").over(window), lit(open_end))
    return (
        events.withColumns(forward_filled)
        .withColumn("_is_revision", ~state.eqNullSafe(lag(state).over(window)))
        .where("_is_revision")
        .select(
            *fact_keys,
            "known_from",
            "valid_to",
            known_to.alias("known_to"),
            "_values.*"
        )
    )


def _find_successor_changes(
    reports: DataFrame, keys: Sequence[str], open_end: date
) -> DataFrame:
    """Return the date (``known_from``) and new ``valid_to`` of each change in a fact's successor."""
    timelines = (
        reports.groupBy(*keys, "valid_from")
        .agg(F.min("known_from").alias("since"))
        .groupBy(*keys)
        # The array is bounded: at most one entry per calendar date.
        .agg(sort_array(collect_list(struct("valid_from", "since"))).alias("facts"))
    )

    def get_links_created_on(day: Column) -> Column:
        def build_link(fact: Column, successor: Column) -> Column:
            return struct(
                fact["valid_from"].alias("valid_from"),
                greatest(fact["since"], successor["since"]).alias("known_from"),
                coalesce(successor["valid_from"], lit(open_end)).alias("valid_to"),
            )

        known_facts = F.filter("facts", lambda fact: fact["since"] <= day)
        links = zip_with(
            known_facts, F.slice(known_facts, 2, size("facts")), build_link
        )
        return F.filter(links, lambda link: link["known_from"] == day)

    links = flatten(transform(array_distinct("facts.since"), get_links_created_on))
    return timelines.select(*keys, inline(links))
