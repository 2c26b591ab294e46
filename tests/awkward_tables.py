"""Small synthetic edge-case tables that are far dirtier than any real feed.

Values are sampled from small pools, so ties, duplicates, nulls and overlaps are common. Some
timestamps fall in New York's daylight saving time gap, and some JSON is deliberately malformed.
"""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import DATASETS

PERSON_IDS = ["HOT"] * 8 + [f"P{n}" for n in range(14)] + ["p1", " P1", "", None, None]
NAMES = ["Asha", "asha", "René", "René", "\U0001f600", "～", "Ben ", "", None]
FLIGHTS = ["F1", "F2", None]
AIRPORTS = ["DEL", "BOM", "del", "SIN", None]
TRAVEL_DATES = [
    date(1970, 1, 1),
    date(2024, 3, 10),
    date(2024, 3, 31),
    date(2024, 4, 2),
    None,
]
LOAD_TIMES = [
    datetime(2024, 2, 29, 8),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 34, 59, 999999),
    datetime(2024, 3, 10, 2, 35),
    datetime(2024, 3, 10, 3, 10),
    datetime(2024, 3, 31, 23, 59, 59),
    datetime(2024, 4, 1),
    datetime(2024, 4, 30, 18, 31),
]
END_DATES = [date(2024, 3, 10), date(2024, 3, 31), date(2024, 4, 1), date(9999, 12, 31)]
FILE_NAMES = [
    "travel_history.csv",
    "travel_history_1.csv",
    "travel_history a+b (2).csv",
    "travel_history_100%25 [x]=@~*.csv",
    "travel_history_10:30_ü.csv",
    "travel_history_2.csv.tmp",
    "TRAVEL_HISTORY_3.CSV",
    "_old_travel_history.csv",
    "roster.csv",
]
LINES = [
    "PersonID,PersonName,FlightID,Source,Destination,TravelDate",
    "",
    "   ",
    "\t",
    ",,,,,",
    "P1",
    "P1,Asha,F1,DEL,BOM,2024-04-01",
    "P1,Asha K,F1,DEL,BOM,2024-04-01,extra",
    "P1,Asha,F2,DEL,BOM,",
    ",Nobody,F1,DEL,BOM,2024-04-02",
    "#P2, Ben ,F\\2,SIN,DEL,1500-01-01",
    "﻿P2,Ben,F2,SIN,DEL,2024-04-03",
    'P3,"Chen, Li",F3,SIN,DEL,2024-04-03',
    'P3,"Chen ""Li""","",SIN,"""",2024-04-03',
    'P3,"Chen,F3,SIN,DEL,2024-04-03',
    'P3,Ch"en,F3,SIN,DEL,2024-04-03',
    "\U0001f600" * 10 + ",Ten,F4,SIN,DEL,2024-04-03",
    "P0123456789,Long,F4,SIN,DEL,2024-02-30",
    "P4," + "n" * 256 + ",F4,SIN,DEL,2024-4-3",
    "P4,Dee,F4,SIN,DEL,2024-04-03 ",
]
MESSAGES = ["a", "A", "a ", "", "two\nlines", 'say "hi" \\ \U0001f600', None]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "[]",
    "{}",
    "null",
    "7",
    '"text"',
    "[1] trailing",
    "[1]]",
    "1,2",
    "[1,]",
    "NaN",
    '[{"userId": 1, "id": 2',
    '[{"userId": 1, "id": 2, "id": 3}]',
    '[{"userId": 1, "id": 2, "body": "raw\nbreak"}]',
    '{"post": {"userId": 1, "id": 2, "body": "inside an object"}}',
    '[{"userId": 1.0, "id": 2}, {"userId": "1", "id": 2}, {"USERID": 1, "ID": 2}, {}, null, [1]]',
    '[{"userId": 9223372036854775808, "id": 1}, {"userId": -9223372036854775808, "id": 1}]',
    '[{"userId": 2, "id": 9, "body": 5, "likes": 1.5, "meta": {"rev": [1]}}]',
]
TEXT_IDS = [
    "1",
    "1",
    "1",
    "2",
    "3",
    "01",
    " 2",
    "+3",
    "0",
    "-1",
    "abc",
    "9" * 25,
    "",
    None,
]


def _random_trip(rng: Random) -> tuple:
    pools = (PERSON_IDS, NAMES, FLIGHTS, AIRPORTS, AIRPORTS, TRAVEL_DATES)
    return tuple(rng.choice(pool) for pool in pools)


def _random_loaded_trips(
    rng: Random, count: int, files: list[str], load_times: list[datetime]
) -> list[tuple]:
    trips = [
        (*_random_trip(rng), rng.choice(files), rng.choice(load_times))
        for _ in range(count)
    ]
    return _with_duplicates(trips)


def _with_duplicates(rows: list[tuple]) -> list[tuple]:
    return rows + rows[::5] + rows[:1] * 5


def _random_payload(rng: Random) -> str | None:
    if rng.random() < 0.35:
        return rng.choice(MALFORMED_JSON)
    user_id = rng.choice([1, 1, 2, 3, 4, 5])
    posts = [
        {
            "userId": user_id,
            "id": rng.choice([2, 9, 10, 11, 12, 13]),
            "body": rng.choice(MESSAGES),
        }
        for _ in range(rng.randint(1, 3))
    ]
    return json.dumps(posts, indent=rng.choice([None, 1]))


def _random_file_lines(rng: Random) -> list[tuple]:
    contents = [[rng.choice(LINES[:3]), *rng.choices(LINES, k=20)] for _ in range(6)]
    contents += [
        [LINES[0]],
        [LINES[6]] * 3,
        [LINES[0], LINES[6], LINES[8]],
        [LINES[0], *LINES],
    ]
    return [
        (name, arrived_at, line_no, line)
        for name in FILE_NAMES
        for arrived_at in rng.sample(LOAD_TIMES, rng.randint(1, 3))
        for line_no, line in enumerate(rng.choice(contents), start=1)
    ]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = Random(seed)

    def random_rows(count: int, *pools: list) -> list[tuple]:
        return [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]

    def random_rows_with_ids(count: int, *pools: list) -> list[tuple]:
        row_ids = rng.sample(range(1, 3 * count), count)
        return [
            (row_id, *row) for row_id, row in zip(row_ids, random_rows(count, *pools))
        ]

    payloads = [_random_payload(rng) for _ in range(200)]
    midnights = [datetime(2024, 1, 5), datetime(2024, 2, 1)]
    elements = [
        '{"title": "t\\n"}',
        '{"title": 1}',
        '{"Title": "t"}',
        '{"title": "t"',
        "[]",
        None,
    ]
    stored_posts = random_rows(
        40, TEXT_IDS, ["2", "9", "10", "09", None], MESSAGES, midnights, elements
    )
    activities = [
        json.dumps({"activity": text}) for text in [*MESSAGES, "a\r", "a\r\nb", 5, "{}"]
    ]
    amounts = [1.5, 8.0, 8.0, 8.5, None, math.nan]
    series_dates = [
        date(2020, 12, 1),
        date(2020, 12, 31),
        date(2024, 3, 1),
        date(2024, 3, 30),
    ]
    end_times = [None, *(time + timedelta(microseconds=1999) for time in LOAD_TIMES)]
    states = ["FAILED", "FAILED", "SUCCEEDED", "SKIPPED", "failed"]
    versions = _random_loaded_trips(rng, 70, FILE_NAMES[:2], LOAD_TIMES[:-1])
    return {
        "travel_csv_lines": _random_file_lines(rng),
        "travel_raw": _random_loaded_trips(
            rng, 150, [FILE_NAMES[1], "a.csv", "b.csv"], LOAD_TIMES
        ),
        "travel_history": _with_duplicates(
            [(*row, rng.choice(END_DATES)) for row in versions]
        ),
        "travel_latest": _random_loaded_trips(rng, 15, FILE_NAMES[:2], LOAD_TIMES[:3]),
        "posts_responses": random_rows_with_ids(
            70, [1, 2, 3, 4, 5, 6], LOAD_TIMES, [200, 200, 200, 500, None], payloads
        ),
        "posts_raw": random_rows_with_ids(60, payloads, LOAD_TIMES),
        "posts_target": _with_duplicates(
            [
                (
                    *row,
                    *rng.choice([("Y", date(9999, 12, 12)), ("N", date(2024, 2, 1))]),
                    seq,
                )
                for row, seq in zip(stored_posts, rng.choices([1, 2, 500], k=40))
            ]
        ),
        "posts_requests": random_rows_with_ids(
            50,
            LOAD_TIMES,
            ["GET", "GET", "GET", "POST", "get"],
            [*TEXT_IDS, " ", "1.0", "1\n", "١"],
            ["latest", "LaTeSt", " latest", "all", None],
        ),
        "activity_responses": random_rows_with_ids(
            40, LOAD_TIMES, [*activities, *MALFORMED_JSON[:9]]
        ),
        "model_scores": random_rows(50, list(range(20)), ["A", "B", "a"], amounts),
        "market_series": random_rows(
            200,
            ["X", "X", "x"],
            ["close", "shares", "Close"],
            series_dates,
            amounts,
            LOAD_TIMES,
        ),
        "task_runs": random_rows_with_ids(
            80,
            ["load", "load", "Load"],
            LOAD_TIMES,
            end_times,
            states,
            ["boom", "bang", None],
        ),
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write one Parquet file per dataset. Datasets missing from ``tables`` are written empty."""
    for dataset in DATASETS:
        records = [
            dict(zip(dataset.schema.names, row)) for row in tables.get(dataset.name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(dataset.schema))
        pq.write_table(table, data_dir / f"{dataset.name}.parquet")


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    """Write the tables from :func:`generate_edge_case_rows` to ``data_dir``."""
    write_tables(data_dir, generate_edge_case_rows(seed))
