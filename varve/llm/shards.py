"""Utilities for shuffling many small records, packed into one binary value per batch and shard.

Spark shuffles have a per-row overhead, and a corpus has several n-grams per word. Packed records
are grouped by shard like any other rows, and reach their task as a single array.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, isnotnull

from varve.llm.arrays import to_binary_array, to_byte_buffer, counts_to_offsets
from varve.llm.batches import Columns

SHARD_RECORDS_SETTING = "spark.varve.shardRecords"
DEFAULT_SHARD_RECORDS = 1_000_000

PACKED_SCHEMA = "shard long, records binary"

_RECORDS_PER_ROW = 1 << 14
_SHARDS_PER_TASK = 2
# Spark's default limit on the number of buckets in a table.
_MAX_TASKS = 100_000


def get_shard_count(spark: SparkSession, num_records: int) -> int:
    """Return the number of shards for ``num_records``, based on ``spark.varve.shardRecords``."""
    return (
        num_records
        // int(spark.conf.get(SHARD_RECORDS_SETTING, str(DEFAULT_SHARD_RECORDS)))
        + 1
    )


def make_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array of ``dtype`` from one array per field."""
    return np.asarray(np.rec.fromarrays(fields, dtype=dtype))


def pack_record_runs(records: np.ndarray, run_lengths: np.ndarray) -> pa.Array:
    """Pack each consecutive run of ``records`` into one binary value."""
    return to_binary_array(
        records.view(np.uint8), counts_to_offsets(run_lengths) * records.itemsize
    )


def unsigned_mod(keys: np.ndarray, divisor: int) -> np.ndarray:
    """Return ``keys``, as unsigned, modulo ``divisor``. In NumPy, ``//`` is much faster than ``%``."""
    unsigned = keys.view(np.uint64)
    return (unsigned - unsigned // divisor * divisor).view(np.int64)


def shard_by_key(records: np.ndarray, keys: np.ndarray, num_shards: int) -> Columns:
    """Partition records by their keys, which are hashes, and return ``PACKED_SCHEMA`` columns."""
    shard_ids = unsigned_mod(keys, num_shards).astype(np.min_scalar_type(num_shards))
    sizes = np.bincount(shard_ids)
    non_empty = np.flatnonzero(sizes)
    sorted_records = records.take(np.argsort(shard_ids, kind="stable"))
    return {
        "shard": non_empty,
        "records": pack_record_runs(sorted_records, sizes[non_empty]),
    }


def pack_for_shard(shard: pa.Table, records: np.ndarray) -> Columns:
    """Pack records into ``PACKED_SCHEMA`` columns, keeping them in their source shard."""
    sizes = np.diff(np.arange(0, len(records), _RECORDS_PER_ROW), append=len(records))
    return {
        "shard": shard["shard"].take(np.zeros_like(sizes)),
        "records": pack_record_runs(records, sizes),
    }


def combine_record_kinds(**kinds: Columns) -> pa.Table:
    """Union packed rows of several kinds, with a column per kind so each can be read separately."""
    tables = [
        pa.table(columns).rename_columns({"records": kind})
        for kind, columns in kinds.items()
    ]
    return pa.concat_tables(tables, promote_options="default")


def select_record_kind(df: DataFrame, kind: str) -> DataFrame:
    """Select one record kind from :func:`combine_record_kinds` output, as ``PACKED_SCHEMA``."""
    return df.where(isnotnull(kind)).select("shard", col(kind).alias("records"))


def select_record_types(df: DataFrame, *kinds: str) -> DataFrame:
    """Select record kinds from :func:`combine_record_kinds` output, each in its own column."""
    return df.select("shard", *kinds).dropna("all", subset=kinds)


def num_partitions_for(num_shards: int) -> int:
    """Return the number of partitions to use for ``num_shards`` shards."""
    return min(num_shards // _SHARDS_PER_TASK + 1, _MAX_TASKS)


def group_by_shard(packed_df: DataFrame, num_shards: int) -> GroupedData:
    """Group packed rows by shard, scaling the partition count with the number of shards."""
    return packed_df.repartition(num_partitions_for(num_shards), "shard").groupBy(
        "shard"
    )


def unpack(
    packed: pa.Table | pa.RecordBatch, dtype: np.dtype, column: str = "records"
) -> np.ndarray:
    """Unpack the records of all packed rows into a single array."""
    buffers = [
        to_byte_buffer(chunk)[0]
        for chunk in pa.table(packed)[column].chunks
        if len(chunk)
    ]
    return np.frombuffer(b"".join(buffers), dtype)


def source_row_indices(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Return the source row index of each record returned by :func:`unpack`."""
    sizes = pc.binary_length(packed["records"]).to_numpy() // dtype.itemsize
    return np.repeat(np.arange(len(packed)), sizes)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's index among the distinct keys, and one input index per distinct key."""
    order, sorted_keys = _sort_with_indices(np.ascontiguousarray(keys).view(np.int64))
    is_new = np.ones(len(keys), bool)
    inverse_idx = np.empty(len(keys), np.int64)
    is_new[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse_idx[order] = np.cumsum(is_new) - 1
    return inverse_idx, order.compress(is_new)


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys``, and the sorted keys.

    ``sort`` is much faster than ``argsort``, so each key's index is packed into its low bits.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    order = np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask
    nearly_sorted = keys.take(order)
    if (nearly_sorted[1:] >= nearly_sorted[:-1]).all():
        return order, nearly_sorted
    fixup_order = np.argsort(nearly_sorted, kind="stable")
    return order.take(fixup_order), nearly_sorted.take(fixup_order)
