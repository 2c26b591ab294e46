"""Run a batch function over a stream with checkpointing."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from varve.filesystem import Location
from varve.session import batch_snapshot, temporary_tables
from varve.sources.tables import INITIAL_BATCH, BatchFolder, BatchTable
from varve.streaming.run_log import RunLog

BatchFunction = Callable[[DataFrame, int], None]

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's changelog, and skip the extra lookup per key needed for row counts.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def make_table_sink(table: BatchTable) -> BatchFunction:
    """Return a batch function that commits each micro-batch to ``table`` exactly once."""
    return lambda batch_df, batch_id: table.commit(batch_id, batch_df)


def start_microbatch_query(
    stream: DataFrame,
    batch_fn: BatchFunction,
    checkpoint_path: str,
    trigger_interval: str | None = None,
    log: RunLog | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn(batch_df, batch_id)`` with new or updated rows.

    With a ``trigger_interval`` such as ``"5 minutes"`` the query runs until stopped; otherwise it
    processes all available data and terminates. Empty batches are skipped and not logged. A failed
    batch is replayed with the same rows and id, so ``batch_fn`` should commit under that id.

    Set ``stateful`` for streaming aggregations. Each batch is then fully materialized once, as the
    state store requires, no matter how often ``batch_fn`` reads it.
    """

    def run_batch(batch_df: DataFrame, epoch_id: int) -> None:
        batch_id = INITIAL_BATCH + 1 + epoch_id
        with batch_snapshot(batch_df) if stateful else nullcontext():
            row_count = batch_df.count() if log else None
            if row_count == 0 or (row_count is None and batch_df.isEmpty()):
                return
            log_context = log.recording(batch_id, row_count) if log else nullcontext()
            with log_context, temporary_tables(batch_df.sparkSession):
                batch_fn(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()


def validate_checkpoint(table: BatchFolder, checkpoint_path: str) -> None:
    """Refuse a new checkpoint for a table that already has loads.

    The stream would number its batches from 1 again, and they would be skipped as replays.
    """
    has_loads = table.last_batch_id() > INITIAL_BATCH
    if has_loads and not Location(table.spark, checkpoint_path).exists():
        raise ValueError(
            f"{table.path} was not written by the stream at {checkpoint_path}"
        )


def resume_stream(
    stream: DataFrame,
    batch_fn: BatchFunction,
    checkpoint_path: str,
    log: RunLog | None = None,
) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    start_microbatch_query(
        stream, batch_fn, checkpoint_path, log=log
    ).awaitTermination()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use off-heap RocksDB state for queries started in this context, keeping existing settings."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
