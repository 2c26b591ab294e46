"""N-gram weights of a language model, stored once and sharded by lookup key."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from varve.llm.batches import MEGABYTE, Columns, map_batches
from varve.llm.shards import (
    PACKED_SCHEMA,
    group_by_shard,
    shard_by_key,
    distinct,
    make_records,
    unsigned_mod,
    pack_for_shard,
    num_partitions_for,
    unpack,
)
from varve.llm.tables import bucketed_table

# N-grams are binned into log-scale bands by expected count, with this many bands per doubling.
BANDS_PER_DOUBLING = 4
LOWEST_BAND, HIGHEST_BAND = -128, 127

# The Bloom filter over a model's keys uses 16 bits per key, capped at this many 64-bit cells.
_MAX_FILTER_CELLS = 1 << 21
# Each key sets up to four bits in its cell, using one of these precomputed bit masks.
_PATTERN_BITS = 12
_PATTERNS = np.bitwise_or.reduce(
    1 << np.random.default_rng(0).integers(64, size=(4, 1 << _PATTERN_BITS))
)

map_packed = partial(map_batches, sized_by="records", size=8 * MEGABYTE)


def entry_dtype(*weight_names: str) -> np.dtype:
    """Build the record dtype: a ``gram``, its expected-count ``band``, and the named weights."""
    return np.dtype(
        [("gram", "i8"), ("band", "i1"), *((name, "f8") for name in weight_names)]
    )


@dataclass(frozen=True)
class GramWeights:
    """Packed entries, sharded by n-gram and bucketed by shard. An n-gram's entries are additive."""

    table: DataFrame
    entry: np.dtype
    shards: int

    @property
    def names(self) -> tuple[str, ...]:
        """The names of the weight fields."""
        return self.entry.names[2:]

    def grouped(self) -> GroupedData:
        """Group the entries by shard without a shuffle."""
        return self.table.groupBy("shard")

    def in_shards(self, num_shards: int) -> "GramWeights":
        """Return a copy resharded into ``num_shards`` shards."""
        entry = self.entry

        def reshard_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            entries = unpack(batch, entry)
            yield shard_by_key(entries, entries["gram"], num_shards)

        with storing_weights(self.table.sparkSession, entry) as add_entries:
            return add_entries(
                map_packed(self.table, reshard_batch, PACKED_SCHEMA), num_shards
            )

    def band_sizes(self) -> dict[int, int]:
        """Return the number of entries in each band."""
        entry = self.entry

        def count_by_band(batch: pa.RecordBatch) -> Iterator[Columns]:
            sizes = np.bincount(
                unpack(batch, entry)["band"].astype(np.int64) - LOWEST_BAND
            )
            yield {
                "band": np.flatnonzero(sizes) + LOWEST_BAND,
                "size": sizes[sizes > 0],
            }

        sizes = map_packed(self.table, count_by_band, "band long, size long")
        return dict(sizes.groupBy("band").agg(F.sum("size")).collect())

    def from_band(self, min_band: int) -> pd.DataFrame:
        """Collect the weights of the n-grams in ``min_band`` or above, indexed by n-gram."""
        entry = self.entry

        def filter_by_band(shard: pa.Table) -> pa.Table:
            entries = unpack(shard, entry)
            grams = pd.unique(entries["gram"][entries["band"] >= min_band])
            return pa.table({"gram": grams, **look_up_weights(grams, entries)})

        schema = ", ".join(["gram long", *(f"{name} double" for name in self.names)])
        return (
            self.grouped()
            .applyInArrow(filter_by_band, schema)
            .toArrow()
            .to_pandas()
            .set_index("gram")
        )

    def bloom_filter(self, expected_items: int) -> np.ndarray:
        """Build a Bloom filter over all n-grams, sized for about ``expected_items`` keys."""
        return build_bloom_filter(
            self.grouped(), self.shards, expected_items, records=self.entry
        )


@contextmanager
def storing_weights(
    spark: SparkSession, entry: np.dtype
) -> Iterator[Callable[[DataFrame, int], GramWeights]]:
    """Yield a function that appends sharded entries and returns all weights stored so far."""

    def merge_entries(shard: pa.Table) -> pa.Table:
        entries = unpack(shard, entry)
        group_ids, unique_indices = distinct(entries["gram"])
        band = np.full(len(unique_indices), LOWEST_BAND, np.int8)
        np.maximum.at(band, group_ids, entries["band"].copy())
        sums = (np.bincount(group_ids, entries[name]) for name in entry.names[2:])
        entries = make_records(entry, entries["gram"][unique_indices], band, *sums)
        # Sort by weight, since adjacent similar values compress better.
        return pa.table(
            pack_for_shard(shard, entries.take(np.argsort(entries[entry.names[-1]])))
        )

    with bucketed_table(spark, "gram-weights", "shard") as append:

        def add_entries(sharded_entries: DataFrame, num_shards: int) -> GramWeights:
            rows = group_by_shard(sharded_entries, num_shards).applyInArrow(
                merge_entries, PACKED_SCHEMA
            )
            return GramWeights(
                append(rows, num_partitions_for(num_shards)), entry, num_shards
            )

        yield add_entries


def look_up_weights(grams: np.ndarray, entries: np.ndarray) -> dict[str, np.ndarray]:
    """Sum the weights for each of ``grams``, which must be distinct. Missing n-grams get 0."""
    indexer = pd.Index(grams).get_indexer(entries["gram"].copy())
    gram_indices = indexer[indexer >= 0]
    matched = entries.compress(indexer >= 0)
    names = entries.dtype.names[2:]
    return {
        name: np.bincount(gram_indices, matched[name], len(grams)).astype(float)
        for name in names
    }


def build_bloom_filter(
    grouped: GroupedData, num_shards: int, expected_items: int, **dtypes: np.dtype
) -> np.ndarray:
    """Build a Bloom filter over the first field of about ``expected_items`` records.

    The records must be sharded by that field and grouped by shard. The key modulo the cell count
    selects a cell, and its high bits select a bit mask. The cell count is a multiple of the shard
    count, so shards write to disjoint cells.
    """
    cells_per_shard = min(expected_items // 4, _MAX_FILTER_CELLS) // num_shards + 1

    def build_shard_filter(shard: pa.Table) -> pa.Table:
        key_arrays = [
            unpack(shard, dtype, name)[dtype.names[0]] for name, dtype in dtypes.items()
        ]
        keys = np.concatenate(key_arrays)
        shard_cells = np.zeros(cells_per_shard, np.int64)
        np.bitwise_or.at(
            shard_cells,
            unsigned_mod(keys, cells_per_shard * num_shards) // num_shards,
            _bloom_bit_masks(keys),
        )
        return pa.table(
            {"shard": shard["shard"][:1], "records": [shard_cells.tobytes()]}
        )

    cells = np.zeros(cells_per_shard * num_shards, np.int64)
    for shard, shard_cells in grouped.applyInArrow(
        build_shard_filter, PACKED_SCHEMA
    ).collect():
        cells[shard::num_shards] = np.frombuffer(shard_cells, np.int64)
    return cells


def probe_bloom_filter(
    bloom_filter: np.ndarray, text_ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``text_ids`` and ``keys`` for the rows whose key may be in the Bloom filter."""
    keys = keys.view(np.int64)
    cells = bloom_filter.take(unsigned_mod(keys, len(bloom_filter)))
    masks = _bloom_bit_masks(keys)
    rows = np.flatnonzero(cells & masks == masks)
    return text_ids[rows], keys[rows]


def _bloom_bit_masks(keys: np.ndarray) -> np.ndarray:
    return _PATTERNS.take((keys.view(np.uint64) >> 64 - _PATTERN_BITS).view(np.int64))
