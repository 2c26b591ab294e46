"""Parquet tables that are written one numbered batch at a time.

A batch is written to a hidden staging directory and then renamed to ``batch=<id>``, so commits are
atomic. Committing an existing id is a no-op, which makes every load idempotent. Files are never
modified or deleted; cleanup of superseded batches is left to the storage retention policy.
Each table assumes a single writer.
"""

import logging
import re
import uuid
from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, to_json
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from varve.filesystem import Location

logger = logging.getLogger(__name__)

# Loads are numbered from 1. This id is reserved for initial data migrated from elsewhere.
INITIAL_BATCH = 0


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from a query plan."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


class BatchFolder:
    """A directory of numbered batches in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create_if_missing(self) -> None:
        """Create the directory so that it can be read or streamed before its first batch."""
        Location(self.spark, self.path).make_folder()

    def batch_path(self, batch_id: int) -> str:
        """Return the path that a batch is committed to."""
        return f"{self.path}/batch={batch_id}"

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed ids in ascending order, optionally only those below ``before``."""
        return self._ids_having("", before)

    def batch_ids_ahead_of(self, downstream: "BatchFolder") -> list[int]:
        """Return the committed ids after the last batch of ``downstream``, in ascending order."""
        last_processed_id = downstream.last_batch_id()
        return [
            batch_id for batch_id in self.batch_ids() if batch_id > last_processed_id
        ]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return Location(self.spark, self.batch_path(batch_id)).exists()

    def last_batch_id(self) -> int:
        """Return the highest committed id, or 0 if there is none."""
        return max(self.batch_ids(), default=INITIAL_BATCH)

    def next_batch_id(self) -> int:
        """Return the id to use for the next batch."""
        return self.last_batch_id() + 1

    def save_batch(self, batch_id: int, writer: DataFrameWriter, *markers: str) -> None:
        """Run ``writer`` and commit its output as ``batch_id``, unless the batch exists.

        ``markers`` name empty subdirectories that are committed atomically with the files.
        """
        if self.has_batch(batch_id):
            return
        staging_path = f"{self.path}/_pending-{uuid.uuid4().hex}"
        writer.save(staging_path)
        for marker in markers:
            Location(self.spark, f"{staging_path}/{marker}").make_folder()
        self.take_batch(batch_id, staging_path)

    def take_batch(self, batch_id: int, staging_path: str) -> None:
        """Move a staging directory into place as ``batch_id``, unless the batch exists.

        A missing directory, such as that of an empty partition, is committed as an empty batch.
        """
        if self.has_batch(batch_id):
            return
        staging_dir = Location(self.spark, staging_path)
        staging_dir.make_folder()
        self.create_if_missing()
        staging_dir.move_to(Location(self.spark, self.batch_path(batch_id)))
        logger.info("committed %s", self.batch_path(batch_id))

    def _ids_having(self, subdir_glob: str, before: int | None = None) -> list[int]:
        paths = Location(self.spark, f"{self.path}/batch=*{subdir_glob}").matches()
        ids = sorted(int(re.findall(r"/batch=(\d+)", path)[-1]) for path in paths)
        return [batch_id for batch_id in ids if before is None or batch_id < before]


class BatchTable(BatchFolder):
    """A table of Parquet batches with a declared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self.schema = schema

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as ``batch_id``, unless the batch exists."""
        self.save_batch(batch_id, df.select(*self.schema.names).write.format("parquet"))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch."""
        return self._scan([self.batch_path(batch_id)])

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


class AppendTable(BatchTable):
    """An append-only table in which each batch adds rows."""

    def append(self, df: DataFrame) -> int:
        """Commit ``df`` under the next batch id and return that id."""
        batch_id = self.next_batch_id()
        self.commit(batch_id, df)
        return batch_id

    def append_if_any(self, df: DataFrame) -> None:
        """Append ``df`` only if it has rows, to avoid accumulating empty batches."""
        if not df.isEmpty():
            self.append(df)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._scan([self.batch_path(batch_id) for batch_id in self.batch_ids()])

    def read_after(self, batch_id: int) -> DataFrame:
        """Read the batches after ``batch_id``, for example to consume the table incrementally."""
        later_ids = (
            committed_id for committed_id in self.batch_ids() if committed_id > batch_id
        )
        return self._scan([self.batch_path(committed_id) for committed_id in later_ids])

    def last_number(self, column: str) -> int:
        """Return the maximum of a column that increases across batches, or 0 if there is none.

        Only the latest non-empty batch is read.
        """
        for batch_id in reversed(self.batch_ids()):
            if (
                max_value := self.read_batch(batch_id).agg(F.max(column)).first()[0]
            ) is not None:
                return max_value
        return 0


class SnapshotTable(BatchTable):
    """A table in which each batch is a full snapshot."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest with a batch id below ``before``."""
        ids = self.batch_ids(before)
        return self.read_batch(ids[-1]) if ids else self._scan([])


class SchemaEvolvingTable(BatchFolder):
    """An append-only table whose later batches may add columns or widen column types.

    Existing files are not rewritten. Batches with the same schema share a ``_layout`` hash, so a
    read needs one scan per distinct schema, cast to the latest schema.
    """

    def __init__(self, spark: SparkSession, path: str, initial_schema: StructType):
        super().__init__(spark, path)
        self._initial_schema = initial_schema

    def current_schema(self) -> StructType:
        """Return the schema of the latest non-empty batch, falling back to the initial schema."""
        if not (ids := self._ids_having("/_layout=*")):
            return self._initial_schema
        return self.spark.read.parquet(
            self.batch_path(ids[-1]), recursiveFileLookup=True
        ).schema

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` unless the batch exists. Its schema must match or widen the table's."""
        schema_hash = sha256(df.schema.simpleString().encode()).hexdigest()[:16]
        writer = df.withColumn("_layout", lit(schema_hash)).write.partitionBy("_layout")
        self.save_batch(batch_id, writer.format("parquet"))

    def read(self) -> DataFrame:
        """Read all rows in the current schema. Columns missing from older batches are null."""
        schema = self.current_schema()
        paths = Location(self.spark, f"{self.path}/batch=*/_layout=*").matches()
        layout_dfs = (
            self.spark.read.parquet(
                f"{self.path}/batch=*/{layout_dir}", recursiveFileLookup=True
            )
            for layout_dir in sorted({path.rpartition("/")[2] for path in paths})
        )
        aligned_dfs = (
            df.select(*(_cast_to_field(df, field) for field in schema))
            for df in layout_dfs
        )
        return reduce(DataFrame.union, aligned_dfs, create_empty_df(self.spark, schema))


def _cast_to_field(df: DataFrame, field: StructField) -> Column:
    if field.name not in df.columns:
        return lit(None).cast(field.dataType)
    source_is_array = isinstance(df.schema[field.name].dataType, ArrayType)
    if source_is_array and not isinstance(field.dataType, ArrayType):
        return to_json(field.name)
    source_is_decimal = isinstance(df.schema[field.name].dataType, DecimalType)
    if source_is_decimal and isinstance(field.dataType, StringType):
        return regexp_replace(
            col(field.name).cast("string"), r"(?<=\.\d)(\d*?)0+$", "$1"
        )
    return col(field.name).cast(field.dataType)
