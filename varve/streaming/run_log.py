"""Record and query the run history of a task."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct

from varve.functions.dates import elapsed_ms, run_time, timestamp_ntz_literal
from varve.operators.sequence import scan_ordered
from varve.schemas import LONG, TEXT, TIME, build_schema
from varve.sources.tables import AppendTable

SUCCEEDED, FAILED = "SUCCEEDED", "FAILED"

RUN_LOG_SCHEMA = build_schema(
    run_id=LONG,
    task_name=TEXT,
    scheduled_at=TIME,
    completed_at=TIME,
    run_state=TEXT,
    error_message=TEXT,
)


class RunLog:
    """A log of every failed attempt and at most one success per batch. The run id is the batch id."""

    def __init__(self, spark: SparkSession, path: str, task_name: str):
        schema = build_schema(*RUN_LOG_SCHEMA, input_rows=LONG)
        self._task_name = task_name
        self._succeeded = AppendTable(spark, f"{path}/succeeded", schema)
        self._failed = AppendTable(spark, f"{path}/failed", schema)

    @contextmanager
    def recording(self, batch_id: int, input_rows: int) -> Iterator[None]:
        """Record the outcome of the enclosed block. Exceptions are re-raised."""
        started_at = datetime.now(timezone.utc).replace(tzinfo=None)

        def build_entry(state: str, error_message: str | None) -> DataFrame:
            timestamps = [timestamp_ntz_literal(started_at), run_time()]
            values = [
                batch_id,
                self._task_name,
                *timestamps,
                state,
                error_message,
                input_rows,
            ]
            row = struct(*map(lit, values)).cast(self._succeeded.schema).alias("run")
            return (
                self._succeeded.spark.range(1, numPartitions=1)
                .select(row)
                .select("run.*")
            )

        try:
            yield
        except Exception as error:
            self._failed.append(build_entry(FAILED, str(error)))
            raise
        self._succeeded.commit(batch_id, build_entry(SUCCEEDED, None))

    def read(self) -> DataFrame:
        """Read all recorded runs."""
        return self._succeeded.read().unionByName(self._failed.read())


def get_run_history(runs: DataFrame, task_name: str | None = None) -> DataFrame:
    """Return runs with ``recency`` (1 is the latest) and ``elapsed_ms``, optionally for one task."""
    if task_name is not None:
        runs = runs.where(col("task_name") == task_name)
    newest_first = [desc("scheduled_at"), desc("run_id")]
    ranked_df = scan_ordered(
        runs, ["task_name"], newest_first, running={"recency": lit(1)}
    )
    history_df = ranked_df.withColumn(
        "elapsed_ms", elapsed_ms("scheduled_at", "completed_at")
    )
    return history_df.drop("completed_at")
