"""Input tables for the jobs, each stored as ``<name>.parquet`` in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, VarcharType

from varve.operators.coerce import storage_schema
from varve.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIME, build_schema
from varve.sources.bulk_load import build_raw_schema
from varve.streaming.run_log import RUN_LOG_SCHEMA


@dataclass(frozen=True)
class Dataset:
    """A table's name and declared schema."""

    name: str
    schema: StructType

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``, as either a single file or a directory of files."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")


# Travel file fields, in order, with the maximum lengths allowed by the raw table.
TRIP_FIELDS = build_schema(
    person_id=VarcharType(10),
    person_name=VarcharType(255),
    flight_id=VarcharType(10),
    source=VarcharType(10),
    destination=VarcharType(10),
    travel_date=DATE,
)

TRAVEL_CSV_LINES = Dataset(
    "travel_csv_lines",
    build_schema(file_name=TEXT, arrived_at=TIME, line_no=LONG, line_text=TEXT),
)
TRAVEL_RAW = Dataset("travel_raw", build_raw_schema(TRIP_FIELDS))
TRAVEL_LATEST = Dataset(
    "travel_latest",
    build_schema(*storage_schema(TRIP_FIELDS), source_filename=TEXT, vendor_ts=TIME),
)
TRAVEL_HISTORY = Dataset(
    "travel_history", build_schema(*TRAVEL_LATEST.schema, end_dt=DATE)
)

POSTS_RESPONSES = Dataset(
    "posts_responses",
    build_schema(
        response_id=LONG,
        user_id=LONG,
        fetched_at=TIME,
        http_status=INT,
        response_body=TEXT,
    ),
)
POSTS_RAW = Dataset(
    "posts_raw", build_schema(unique_number=LONG, json_payload=TEXT, insert_ts=TIME)
)
POSTS_TARGET = Dataset(
    "posts_target",
    build_schema(
        user_id=TEXT,
        post_id=TEXT,
        post_message=TEXT,
        vendor_date=TIME,
        source_payload=TEXT,
        current_flag=TEXT,
        end_date=DATE,
        load_seq=LONG,
    ),
)
POSTS_REQUESTS = Dataset(
    "posts_requests",
    build_schema(
        request_id=LONG,
        requested_at=TIME,
        http_method=TEXT,
        user_id=TEXT,
        extract_type=TEXT,
    ),
)

ACTIVITY_RESPONSES = Dataset(
    "activity_responses",
    build_schema(response_id=LONG, fetched_at=TIME, response_body=TEXT),
)
MODEL_SCORES = Dataset(
    "model_scores", build_schema(run_id=LONG, model=TEXT, accuracy=DOUBLE)
)
MARKET_SERIES = Dataset(
    "market_series",
    build_schema(
        symbol=TEXT, metric=TEXT, series_date=DATE, amount=DOUBLE, fetched_at=TIME
    ),
)
TASK_RUNS = Dataset("task_runs", RUN_LOG_SCHEMA)
