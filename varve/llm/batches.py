"""Apply functions to Arrow batches of a target size to bound memory usage per task."""

import ctypes
import gc
import platform
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEGABYTE = 1 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Well above the number of objects a task creates, and well below what its imports create.
_GC_FREEZE_THRESHOLD = 30_000


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit from Spark's default, unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, str(4 * MEGABYTE))


@contextmanager
def lean_memory() -> Iterator[None]:
    """Make Arrow share the system allocator with NumPy, and release unused memory on exit.

    Workers are reused, so separate allocators would each retain their peak from earlier tasks.
    """
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)


def _freeze_imported_objects() -> None:
    """Exclude long-lived library objects from the GC pass that workers run after each task."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: StructType | str,
    *,
    sized_by: str = "text",
    size: int = MEGABYTE,
) -> DataFrame:
    """Flat-map ``function`` over Arrow batches whose ``sized_by`` lengths total about ``size``.

    Strings are measured in bytes and arrays in elements. Rows are never split across batches.
    """
    limit_arrow_batches(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_imported_objects()
        with lean_memory():
            for batch in _rebatch(batches, sized_by, size):
                for columns in function(batch):
                    yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def replace_column(
    rows: DataFrame,
    input_col: str,
    function: Callable[[pa.Array], Columns],
    schema: str,
    size: int = MEGABYTE,
) -> DataFrame:
    """Replace ``input_col`` with the columns in ``schema``, computed row for row by ``function``.

    Other columns pass through unless an output column has the same name.
    """
    added_schema = StructType.fromDDL(schema)
    rows = rows.drop(*added_schema.names)
    passthrough_schema = rows.drop(input_col).schema

    def transform_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {
            **{name: batch[name] for name in passthrough_schema.names},
            **function(batch[input_col]),
        }

    return map_batches(
        rows,
        transform_batch,
        StructType([*passthrough_schema, *added_schema]),
        sized_by=input_col,
        size=size,
    )


def _rebatch(
    batches: Iterable[pa.RecordBatch], sized_by: str, size: int
) -> Iterator[pa.RecordBatch]:
    buffer, remaining = [], size
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[sized_by].type)
            else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_fn(batch[sized_by]).fill_null(0).to_numpy() + 1, dtype=np.int64
        )
        first_row, consumed = 0, 0
        while first_row < len(end_offsets):
            last_row = min(
                np.searchsorted(end_offsets, consumed + remaining), len(end_offsets) - 1
            )
            buffer.append(batch[first_row : last_row + 1])
            first_row, consumed, remaining = (
                last_row + 1,
                end_offsets[last_row],
                remaining - (end_offsets[last_row] - consumed),
            )
            if remaining <= 0:
                full_batch = pa.concat_batches(buffer)
                buffer = []
                remaining = size
                yield full_batch
    if buffer:
        yield pa.concat_batches(buffer)
