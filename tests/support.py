"""Helpers for building small test DataFrames and comparing results."""

import gzip
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varve.operators.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from varve.plans import datasets

DATASETS = [
    value for value in vars(datasets).values() if isinstance(value, datasets.Dataset)
]

HEADER = "PersonID,PersonName,FlightID,Source,Destination,TravelDate"

# Force small test inputs through the code paths intended for very large tables.
FORCE_SKEW_CONF = {
    HOT_KEY_ROWS_SETTING: "2",
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

_SQL_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(day_of_month: int, month: int = 5) -> date:
    return date(2024, month, day_of_month)


def make_timestamp(
    day_of_month: int, hour: int = 10, minute: int = 0, second: int = 0
) -> datetime:
    return datetime(2024, 5, day_of_month, hour, minute, second)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_input_file(
    directory: Path, name: str, lines: Sequence[str], arrived_at: datetime
) -> Path:
    """Write a text file with ``arrived_at`` as its mtime, gzipped if the name ends in ``.gz``."""
    content = "".join(f"{line}\n" for line in lines).encode()
    directory.mkdir(parents=True, exist_ok=True)
    path = directory / name
    path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    mtime = arrived_at.replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (mtime, mtime))
    return path


def list_visible_entries(directory: Path | str) -> set[str]:
    """Return the names of the non-hidden entries in a directory."""
    return {name for name in os.listdir(directory) if not name.startswith(".")}


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples, treating NaN values as equal."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(
            "NaN" if isinstance(value, float) and math.isnan(value) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    surplus = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not surplus and not missing, (
        f"{len(surplus)} surplus rows, such as {surplus[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def count_spark_jobs(spark: SparkSession, action: Callable[[], None]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    action()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def sum_stage_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> int:
    """Run ``action`` and sum a Spark stage metric across all jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        getattr(status_store.lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum_stage_metric(spark, action, "shuffleWriteBytes")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each dataset in ``data_dir``."""
    conn = duckdb.connect()
    for dataset in DATASETS:
        path = os.path.join(data_dir, f"{dataset.name}.parquet")
        file_pattern = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        conn.execute(
            f"CREATE VIEW {dataset.name} AS FROM read_parquet('{file_pattern}')"
        )
    return conn


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as ``sql`` run in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    columns = [(name, _SQL_TYPES[data_type]) for name, data_type in result.dtypes]
    assert columns == list(zip(expected.columns, map(str, expected.types)))
    assert_same_rows(result, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
