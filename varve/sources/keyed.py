"""Merge-on-read tables in which each batch writes only the keys it changes.

Each batch is a *layer*. Its live rows supersede live rows with the same key in older layers, while
sealed rows are append-only. To limit the number of layers, every 8th batch also compacts the
previous seven, every 64th the previous 63, and so on. A row is therefore rewritten once per
eightfold increase in the number of batches, instead of in every batch.

A bulk load touches so many keys that filtering for them costs more than rewriting all live rows.
Its layer can be *complete* (a full snapshot): readers then need only older layers' sealed rows.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, when
from pyspark.sql.types import StructType

from varve.filesystem import Location
from varve.operators.skew import (
    exceeds_broadcast_rows,
    lookup_join,
    filter_by_batch_keys,
)
from varve.schemas import LONG, TEXT, build_schema
from varve.sources.tables import INITIAL_BATCH, BatchTable, create_empty_df

BATCHES_PER_COMPACTION = 8

# Batch markers: the first batch ID that the layer covers, and whether it is a full table rewrite.
_SINCE, _REWRITTEN = "_since", "_rewritten"
# Marks a batch that contains a full snapshot of the live rows.
_COMPLETE = "_complete"
# A bulk load has at least one row per this many live rows, which bounds its write amplification.
_LIVE_ROWS_PER_BULK_ROW = 8


class _Layer(NamedTuple):
    batch: int
    since: int
    parts: set[str]
    is_complete: bool


class KeyedTable(BatchTable):
    """A table that supports upserts by key. Key comparison is null-safe.

    Rows that do not satisfy ``is_live`` are sealed: later batches never read or replace them.
    Files are sorted by ``cluster_by`` so that filters on those columns benefit from data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        is_live: Column | bool = True,
        cluster_by: Sequence[str] = (),
        batches_per_fold: int = BATCHES_PER_COMPACTION,
    ):
        if batches_per_fold < 2:
            raise ValueError("a fold takes in at least two batches")
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._is_live = lit(is_live)
        self._cluster_by = cluster_by
        self._batches_per_fold = batches_per_fold
        self._initial_rows: DataFrame | None = None

    def start_from(self, initial_df: DataFrame) -> None:
        """Seed the first batch with rows stored elsewhere. Missing columns are set to null."""
        empty_df = create_empty_df(self.spark, self.schema)
        self._initial_rows = empty_df.unionByName(
            initial_df, allowMissingColumns=True
        ).select(empty_df.columns)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state ``before`` a batch. Safe during a concurrent load."""
        before = self.next_batch_id() if before is None else before
        return self.read_sealed(before).unionByName(self.read_live(before))

    def read_live(self, before: int | None = None) -> DataFrame:
        """Read the rows that a batch can replace. For the first batch, return all initial rows."""
        if self._initial_rows is not None and not self.batch_ids(before):
            return self._initial_rows
        return self._live_rows(self.stored_parts(before))

    def read_sealed(self, before: int | None = None) -> DataFrame:
        """Read the sealed rows, which only a full rewrite can change."""
        return self._rows(self.stored_parts(before), "sealed").select(
            *self.schema.names
        )

    def read_for(self, batch_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the live rows for the keys in ``batch_df``, which its commit must rewrite.

        For the first commit, return all initial rows.
        """
        live_df = self.read_live(before)
        return (
            filter_by_batch_keys(live_df, batch_df, self.keys)
            if self.batch_ids(before)
            else live_df
        )

    def is_bulk(self, batch_df: DataFrame) -> bool:
        """Return whether the batch is too large to broadcast and comparable in size to the live rows."""
        if not (partitions := self.stored_parts()) or not exceeds_broadcast_rows(
            batch_df
        ):
            return False
        return (
            batch_df.count() * _LIVE_ROWS_PER_BULK_ROW
            >= self._rows(partitions, "live").count()
        )

    def commit(
        self,
        batch_id: int,
        df: DataFrame,
        *,
        cleared: DataFrame | None = None,
        keep_live: Column | bool = False,
        set_aside: Column | bool = False,
        complete: bool = False,
    ) -> None:
        """Upsert the live rows of ``df`` by key and append its sealed rows.

        Keys in ``cleared`` have their live rows deleted even if there are no replacements.
        ``keep_live`` defers the sealing of matching rows. Rows matching ``set_aside`` are excluded
        from the table: the same write stores them in :meth:`set_aside_path`, ready to be
        quarantined. If ``complete`` is true, ``df`` replaces the live rows of all keys.
        """
        if self.has_batch(batch_id):
            return
        layer_df = self._as_layer(df, keep_live, set_aside)
        partitions = self.stored_parts(batch_id)
        if cleared is not None and partitions:
            tombstones_df = cleared.select(
                *self.keys, lit("cleared").alias("part")
            ).distinct()
            layer_df = layer_df.unionByName(tombstones_df, allowMissingColumns=True)
        start_id = self._fold_start(batch_id)
        to_compact = [(batch, part) for batch, part in partitions if batch >= start_id]
        if to_compact and not complete:
            older_df = self._rows(to_compact, "live", "cleared")
            combined_df = older_df.unionByName(
                layer_df.withColumn("batch", lit(batch_id).cast(LONG))
            )
            layer_df = self._newest(
                combined_df, combined_df.where("part IN ('live', 'cleared')")
            )
            layer_df = (
                layer_df.where("part <> 'cleared'")
                if to_compact == partitions
                else layer_df
            )
        if to_compact:
            layer_df = layer_df.unionByName(
                self._rows(to_compact, "sealed"), allowMissingColumns=True
            )
        if start_id < batch_id:
            complete |= any(
                layer.is_complete
                for layer in self._layers(batch_id)
                if layer.batch >= start_id
            )
        self._save(
            batch_id,
            layer_df,
            f"{_SINCE}={start_id}",
            *([_COMPLETE] if complete else []),
        )

    def rewrite(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite all rows, including sealed ones. Readers no longer need any earlier batch."""
        self._save(
            batch_id, self._as_layer(df), f"{_SINCE}={INITIAL_BATCH}", _REWRITTEN
        )

    def rewrites(self) -> list[int]:
        """Return the IDs of the batches written by :meth:`rewrite`."""
        return self._ids_having(f"/{_REWRITTEN}")

    def set_aside_path(self, batch_id: int) -> str:
        """Return the path where a batch stores the rows to be quarantined."""
        return f"{self.batch_path(batch_id)}/part=aside"

    def stored_parts(self, before: int | None = None) -> list[tuple[int, str]]:
        """Return the ``(batch, part)`` partitions that readers need. The rest can be deleted."""
        partitions, required_parts = [], {"live", "cleared", "sealed"}
        for layer in self._layers(before):
            partitions += [(layer.batch, part) for part in layer.parts & required_parts]
            if layer.is_complete:
                required_parts = {"sealed"}
        return sorted(partitions)

    def _layers(self, before: int | None) -> Iterator[_Layer]:
        """Yield layers not compacted into a later one, newest first. Only their folders are listed."""
        for batch in reversed(self.batch_ids(before)):
            if before is None or batch < before:
                entries = " ".join(
                    path.rpartition("/")[2]
                    for path in Location(
                        self.spark, f"{self.batch_path(batch)}/*"
                    ).matches()
                )
                if not (since_match := re.search(rf"{_SINCE}=(\d+)", entries)):
                    raise ValueError(
                        f"{self.batch_path(batch)} is no batch of a keyed table"
                    )
                before = int(since_match[1])
                yield _Layer(
                    batch,
                    before,
                    set(re.findall(r"part=(\w+)", entries)),
                    _COMPLETE in entries,
                )

    def _fold_start(self, batch_id: int) -> int:
        """Return the first batch ID to compact into this batch, allowing for gaps in the IDs."""
        layers, span, block_start = (
            list(self._layers(batch_id)),
            self._batches_per_fold,
            batch_id,
        )
        previous_id = layers[0].batch if layers else batch_id
        while previous_id // span < batch_id // span:
            block_start, span = (
                previous_id // span * span + 1,
                span * self._batches_per_fold,
            )
        return min(
            [batch_id, *(layer.since for layer in layers if layer.batch >= block_start)]
        )

    def _rows(self, partitions: Sequence[tuple[int, str]], *parts: str) -> DataFrame:
        """Read the partitions that match ``parts``, including the ``batch`` and ``part`` columns."""
        schema = build_schema(*self.schema, batch=LONG, part=TEXT)
        folders = [
            f"{self.batch_path(batch)}/part={part}"
            for batch, part in partitions
            if part in parts
        ]
        if not folders:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _live_rows(self, partitions: Sequence[tuple[int, str]]) -> DataFrame:
        live_df = self._rows(partitions, "live")
        unsealed = [(batch, part) for batch, part in partitions if part != "sealed"]
        if newer_partitions := [
            (batch, part) for batch, part in unsealed if batch > unsealed[0][0]
        ]:
            live_df = self._newest(
                live_df, self._rows(newer_partitions, "live", "cleared")
            )
        return live_df.select(*self.schema.names)

    def _newest(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Drop the unsealed rows of ``df`` whose key appears in a newer batch of ``updates_df``."""
        join_key = struct(*self.keys).alias("_key")
        latest_batch_df = updates_df.groupBy(join_key).agg(
            F.max("batch").alias("_newest")
        )
        joined_df = lookup_join(
            df.select("*", join_key), latest_batch_df, ["_key"], "left"
        )
        is_superseded = expr("part IN ('live', 'cleared') AND batch < _newest")
        return joined_df.where(~is_superseded.eqNullSafe(True))

    def _as_layer(
        self,
        df: DataFrame,
        keep_live: Column | bool = False,
        set_aside: Column | bool = False,
    ) -> DataFrame:
        is_live = self._is_live | keep_live
        part = when(lit(set_aside), "aside").when(is_live, "live").otherwise("sealed")
        return df.select(*self.schema.names, part.alias("part"))

    def _save(self, batch_id: int, layer_df: DataFrame, *markers: str) -> None:
        sorted_df = layer_df.sortWithinPartitions("part", *self._cluster_by)
        writer = sorted_df.select(*self.schema.names, "part").write.partitionBy("part")
        self.save_batch(batch_id, writer.format("parquet"), *markers)
