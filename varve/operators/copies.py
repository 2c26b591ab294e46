"""Count the copies of each incoming row that the ``AS_WRITTEN`` SCD Type 2 policy appends.

For an existing item, that policy appends the incoming row once per stored row with a different
value, so each refresh's copies add to the count for the next. Growth can be exponential, so each
item's refreshes are replayed on counts in one ordered pass, and rows are replicated at the end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    expr,
    inline,
    least,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    map_zip_with,
    nullif,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from varve.operators.skew import find_hot_keys, salted_join, with_key_aggregates
from varve.session import materialize, get_shuffle_partitions

_COPIES_PER_CHUNK = 10_000
_OUTCOMES_TYPE = "array<struct<_digest:string,opened_in:timestamp_ntz,_is_new:boolean,_copies:bigint>>"


def with_copy_counts(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], tracked: str
) -> DataFrame:
    """Add ``_is_new`` (whether the item is new) and ``_copies`` (rows to append) to incoming rows.

    The replay is only needed for items that have multiple values and arrive again after being
    stored. Any other item is appended only when it is new.
    """
    # A null value never counts as different. Its digest is empty so it still works as a join key.
    digest = coalesce(sha2(col(tracked).cast("string"), 256), lit(""))
    combined = incoming.select(*keys, tracked, "opened_in").unionByName(
        stored.select(*keys, tracked), allowMissingColumns=True
    )
    hot_keys = find_hot_keys(combined, keys)
    # Stored rows have a null ``opened_in``. Wrapped in a struct, it sorts before every refresh.
    value = nullif("_digest", lit(""))
    refresh = struct("opened_in")
    bounds = {"_low": F.min(value), "_high": F.max(value)}
    bounds |= {"_first": F.min(refresh), "_last": F.max(refresh)}
    value_counts = combined.groupBy(*keys, digest.alias("_digest"), "opened_in").count()
    value_counts = materialize(
        with_key_aggregates(value_counts, keys, bounds, hot_keys), "tallies"
    )

    needs_replay = expr("(_low < _high AND _first < _last) IS TRUE")
    is_new = (refresh == col("_first")).alias("_is_new")
    insert_only = value_counts.where(~needs_replay).select(
        *keys, "_digest", "opened_in", is_new, is_new.cast("bigint").alias("_copies")
    )
    copy_counts = insert_only.unionByName(
        _replay_refreshes(value_counts.where(needs_replay), keys)
    )
    hashed = incoming.withColumn("_digest", digest)
    return salted_join(
        hashed, copy_counts, [*keys, "_digest", "opened_in"], hot=hot_keys
    )


def _replay_refreshes(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replay each item's refreshes in order, keeping a running row count per value in ``held``.

    An item's values are collected into one row, but it produces about as many copies or more.
    """

    def build_state(row_counts: Column, outcomes: Column) -> Column:
        return struct(
            row_counts.alias("held"), outcomes.cast(_OUTCOMES_TYPE).alias("outcomes")
        )

    def apply_refresh(state: Column, refresh: Column) -> Column:
        is_new = F.size(state.held) == 0
        zero = lit(0).cast("bigint")
        non_null_counts = map_values(
            map_filter(state.held, lambda digest, _: digest != "")
        )

        def update_state(non_null_total: Column) -> Column:
            def count_copies(digest: Column) -> Column:
                differing_count = non_null_total - coalesce(state.held[digest], zero)
                return (
                    when(is_new, 1).when(digest != "", differing_count).otherwise(zero)
                )

            row_counts = map_zip_with(
                state.held,
                map_from_entries(refresh.seen),
                lambda digest, stored_count, incoming_count: coalesce(
                    stored_count, zero
                )
                + coalesce(incoming_count * count_copies(digest), zero),
            )
            outcomes = transform(
                refresh.seen["_digest"],
                lambda digest: struct(
                    digest, refresh.opened_in, is_new, count_copies(digest)
                ),
            )
            return build_state(
                row_counts, concat(state.outcomes, outcomes.cast(_OUTCOMES_TYPE))
            )

        return aggregate(
            non_null_counts, zero, lambda acc, count: acc + count, update_state
        )

    refreshes = (
        value_counts.repartition(*keys)
        .groupBy(*keys, "opened_in")
        .agg(collect_list(struct("_digest", "count")).alias("seen"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("opened_in", "seen"))).alias("refreshes"))
    )
    initial = build_state(create_map().cast("map<string,bigint>"), array())
    replayed = refreshes.select(
        *keys, aggregate("refreshes", initial, apply_refresh).alias("played")
    )
    return replayed.select(*keys, inline("played.outcomes"))


def repeat_rows(df: DataFrame, copies: Column, row_id: str) -> DataFrame:
    """Repeat each row ``copies`` times, in chunks so large counts are distributed across tasks."""
    chunk = col("_chunk")
    offsets = sequence(lit(0).cast("bigint"), copies - 1, lit(_COPIES_PER_CHUNK))
    chunks = df.where(copies > 0).withColumn("_chunk", explode(offsets))
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), row_id, "_chunk"
    )
    size = least(copies - chunk, lit(_COPIES_PER_CHUNK)).cast("int")
    return repartitioned.withColumn("_chunk", explode(array_repeat(chunk, size))).drop(
        "_chunk"
    )
