"""Helpers for reading, creating and materializing the tables used by the corpus operators."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    from_json,
    inline,
    least,
    lit,
    sequence,
)
from pyspark.sql.types import ArrayType, StructType

from varve.filesystem import Location
from varve.operators.skew import fits_broadcast_rows, salted_join
from varve.session import (
    materialize,
    new_scratch_path,
    get_shared_folder,
    temporary_tables,
    new_working_path,
    write_table,
)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Packed values are large and unique. By default a Parquet page would hold at least 100 of them.
_LARGE_VALUE_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_DUPLICATES_PER_ARRAY = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small settings table as a query plan literal, to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    records = from_json(lit(records_json), ArrayType(struct_type))
    return spark.range(1, numPartitions=1).select(inline(records))


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared folder and clean up the shuffle files that produced them."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows, label)


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a compressed temporary table that is deleted on exit.

    These contexts can be exited in any order.
    """
    spark = rows.sparkSession
    with Location(spark, get_shared_folder(spark)).temporary_subfolder() as temp_dir:
        with releasing_shuffles(spark):
            rows.write.options(**_LARGE_VALUE_WRITE_OPTIONS).parquet(temp_dir)
        yield spark.read.schema(rows.schema).parquet(temp_dir)


@contextmanager
def bucketed_table(
    spark: SparkSession, label: str, key: str
) -> Iterator[Callable[[DataFrame, int], DataFrame]]:
    """Incrementally write a table bucketed by ``key``, so grouping by that key needs no shuffle.

    Yields a function that appends rows with a given bucket count and returns all rows so far. The
    catalog entry is dropped on exit; the files have the same lifetime as those of ``store``.
    """
    name = f"varve_{uuid.uuid4().hex}"
    path = new_working_path(spark, label)

    def append(rows: DataFrame, num_buckets: int) -> DataFrame:
        writer = rows.write.options(**_LARGE_VALUE_WRITE_OPTIONS).bucketBy(
            num_buckets, key
        )
        with releasing_shuffles(spark):
            writer.saveAsTable(name, "parquet", "append", path=path)
        return spark.table(name)

    try:
        yield append
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def working_tables(
    spark: SparkSession, hand_on: bool = False
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete tables stored in this context on exit. Yields a ``store`` for results that outlive it.

    With ``hand_on``, those results last only as long as the enclosing context, if there is one.
    """
    store_in_outer_scope = partial(copy_context().run, store)

    def store_result(rows: DataFrame, label: str) -> DataFrame:
        with releasing_shuffles(spark):
            return write_table(rows, new_scratch_path(spark, label))

    with temporary_tables(spark):
        yield store_in_outer_scope if hand_on else store_result


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup of shuffle files, which otherwise accumulate until garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def join_lookup_table(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join possibly skewed ``rows`` to a materialized lookup table with few rows per key.

    The lookup table is counted first and broadcast if small enough; otherwise hot keys are salted.
    """
    if fits_broadcast_rows(rows.sparkSession, lookup_df.count()):
        return rows.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(rows, lookup_df, join_keys, how)


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in ``copies``."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def expand_numbered_duplicates(rows: DataFrame) -> DataFrame:
    """Invert :func:`count_duplicates`, adding a zero-based ``copy`` index to each row."""
    last_index = col("copies") - 1
    chunk_start = col("first_copy")
    chunk_starts = sequence(lit(0), last_index, lit(_DUPLICATES_PER_ARRAY))
    copy_indices = sequence(
        chunk_start, least(chunk_start + _DUPLICATES_PER_ARRAY - 1, last_index)
    )
    chunks_df = rows.withColumn("first_copy", explode(chunk_starts))
    return chunks_df.withColumn("copy", explode(copy_indices)).drop(
        "copies", "first_copy"
    )


def expand_duplicates(rows: DataFrame) -> DataFrame:
    """Invert :func:`count_duplicates` by repeating each row ``copies`` times."""
    return expand_numbered_duplicates(rows).drop("copy")
