"""Test that streams neither lose nor duplicate rows across idle triggers, restarts and failures."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    HEADER,
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    day,
    write_input_file,
    create_df,
    list_visible_entries,
)
from varve.plans.datasets import POSTS_RAW, TRAVEL_CSV_LINES, TRAVEL_RAW
from varve.plans.feeds.tasks import find_outages
from varve.plans.posts.history import PostsHistory
from varve.plans.posts.streams import LatestPostsTable, RefreshAudit
from varve.plans.posts.streams_sql import (
    POSTS_BATCH_AUDIT_STREAM_SQL,
    POSTS_LATEST_STREAM_SQL,
)
from varve.plans.travel.daily import TravelLocations, TravelWarehouse
from varve.plans.travel.dimensions import TravelDimensions
from varve.plans.travel.streams import (
    ROUTE_COUNTS_SCHEMA,
    ROUTE_DAY_KEY,
    start_chained_stream,
    start_dedup,
    start_file_ingest,
    start_route_counts,
    inject_failure_between_writes,
)
from varve.sources.keyed import KeyedTable
from varve.sources.replay import build_delivery_writer
from varve.sources.tables import AppendTable
from varve.streaming.microbatch import resume_stream, make_table_sink
from varve.streaming.run_log import RunLog, get_run_history
from varve.streaming.sources import read_append_stream


def make_trip(person_id, name, loaded_at):
    return (person_id, name, "F1", "DEL", "BOM", day(1), "trips.csv", loaded_at)


def delete_last_commit(checkpoint):
    """Delete the latest commit to force a replay, simulating a crash just after a batch's writes."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint / "commits").glob("[0-9]*")
    )
    for file in (checkpoint / "commits").glob(f"*{last_batch_id}*"):
        file.unlink()


@pytest.fixture
def raw_trips(spark, tmp_path):
    return AppendTable(spark, str(tmp_path / "raw"), TRAVEL_RAW.schema)


def append(table, *rows):
    table.append(create_df(table.spark, table.schema, rows))


def test_new_files_are_ingested_once_and_archived(spark, tmp_path):
    warehouse = TravelWarehouse(spark, TravelLocations.under(str(tmp_path)))
    drop_dir = tmp_path / "drop"
    archive_dir = warehouse.locations.archive
    target = warehouse.area

    def ingest():
        start_file_ingest(warehouse, interval=None, raw_only=True).awaitTermination()

    write_input_file(
        drop_dir,
        "travel_history a+b.csv",
        [HEADER, "P1", "P0123456789"],
        make_timestamp(20),
    )
    write_input_file(
        drop_dir, "travel_history_2.csv.tmp", [HEADER, "P2"], make_timestamp(20)
    )
    ingest()
    delete_last_commit(Path(warehouse.checkpoint))
    ingest()
    write_input_file(
        drop_dir, "travel_history_weeks_older.csv", [HEADER, "P3"], make_timestamp(1)
    )
    write_input_file(
        drop_dir / "resent",
        "travel_history a+b.csv",
        [HEADER, "P4"],
        make_timestamp(21),
    )
    ingest()

    assert_same_rows(target.raw.read().select("person_id"), [("P1",), ("P3",)])
    assert target.rejected.read().count() == 1
    assert list_visible_entries(archive_dir) == {
        "travel_history a+b.csv",
        "travel_history_weeks_older.csv",
    }
    assert list_visible_entries(drop_dir) == {"travel_history_2.csv.tmp", "resent"}


def test_max_files_processes_backlog_in_order_without_splitting_deliveries(
    spark, tmp_path
):
    warehouse = TravelWarehouse(spark, TravelLocations.under(str(tmp_path)))
    drop_dir = tmp_path / "drop"
    raw_table = warehouse.area.raw
    numbered_lines = enumerate([HEADER, "P3", "P4", "P5"], start=1)
    multipart_rows = [
        ("travel_history_c.csv", make_timestamp(3), *line) for line in numbered_lines
    ]
    lines_df = create_df(spark, TRAVEL_CSV_LINES.schema, multipart_rows)
    build_delivery_writer(lines_df, lines_per_part=2).save(str(drop_dir))
    write_input_file(
        drop_dir, "travel_history_a.csv", [HEADER, "P2"], make_timestamp(2)
    )
    write_input_file(
        drop_dir, "travel_history_b.csv", [HEADER, "P1"], make_timestamp(1)
    )
    start_file_ingest(
        warehouse, interval=None, raw_only=True, max_files=1
    ).awaitTermination()

    ids_by_batch = [
        sorted(row.person_id for row in raw_table.read_batch(n).collect())
        for n in raw_table.batch_ids()
    ]
    assert ids_by_batch == [["P1"], ["P2"], ["P3", "P4", "P5"]]


def test_chained_stream_recovers_from_failure_between_writes(
    spark, tmp_path, raw_trips
):
    tables = TravelDimensions(spark, str(tmp_path))
    checkpoint = str(tmp_path / "checkpoint")
    append(raw_trips, make_trip("P1", "Asha", make_timestamp(1)))
    inject_failure_between_writes(read_append_stream(raw_trips), tables, checkpoint)
    assert (tables.read_history().count(), tables.read_latest().count()) == (1, 0)

    append(raw_trips, make_trip("P1", "Asha K", make_timestamp(2)))
    start_chained_stream(
        read_append_stream(raw_trips), tables, checkpoint
    ).awaitTermination()
    assert tables.read_history().count() == 2
    assert_same_rows(tables.read_latest(), [make_trip("P1", "Asha", make_timestamp(2))])
    with pytest.raises(ValueError, match="not written by the stream"):
        start_chained_stream(
            read_append_stream(raw_trips), tables, str(tmp_path / "new checkpoint")
        )


def test_dedup_state_persists_across_restarts_and_replays(spark, tmp_path, raw_trips):
    deduped_table = AppendTable(spark, str(tmp_path / "trips"), TRAVEL_RAW.schema)
    original = make_trip("P1", "A", make_timestamp(1))
    null_key = make_trip(None, "A", make_timestamp(1))
    other = make_trip("P2", "B", make_timestamp(30))
    null_name = make_trip("P1", None, make_timestamp(1))
    duplicate = make_trip("P1", "0", make_timestamp(30))
    for rows in ([null_name, original, null_key], [duplicate, null_key, other]):
        append(raw_trips, *rows)
        checkpoint = tmp_path / "checkpoint"
        start_dedup(
            read_append_stream(raw_trips), deduped_table, str(checkpoint)
        ).awaitTermination()
        delete_last_commit(checkpoint)
    assert_same_rows(deduped_table.read(), [original, null_key, null_key, other])


def test_replayed_or_late_batch_is_counted_once(spark, tmp_path, raw_trips):
    counts = KeyedTable(
        spark, str(tmp_path / "counts"), ROUTE_COUNTS_SCHEMA, ROUTE_DAY_KEY
    )
    for loaded_at in (make_timestamp(30), make_timestamp(2)):
        append(raw_trips, make_trip("P1", "A", loaded_at))
        checkpoint = tmp_path / "checkpoint"
        start_route_counts(
            read_append_stream(raw_trips), counts, str(checkpoint)
        ).awaitTermination()
        delete_last_commit(checkpoint)
    assert_same_rows(counts.read(), [(day(1), "DEL", "BOM", 2, make_timestamp(30), 29)])


def test_latest_posts_and_audit_are_independent_of_arrival_order(
    spark, awkward_folder, tmp_path
):
    rows = POSTS_RAW.read(spark, awkward_folder).collect()
    latest_posts = LatestPostsTable(spark, str(tmp_path / "live"))
    audit = RefreshAudit(spark, str(tmp_path))
    for batch_id in (1, 2, 2, 3):
        batch_df = create_df(spark, POSTS_RAW.schema, rows[batch_id - 1 :: 3])
        latest_posts.apply(batch_df, batch_id)
        audit.apply(batch_df, batch_id)
    assert_matches_sql(latest_posts.read(), POSTS_LATEST_STREAM_SQL, awkward_folder)
    audit_df = audit.table.read().drop("task_name", "run_state")
    assert_matches_sql(audit_df, POSTS_BATCH_AUDIT_STREAM_SQL, awkward_folder)


def test_processing_time_trigger_writes_nothing_while_idle(spark, tmp_path):
    raw_table = AppendTable(spark, str(tmp_path / "raw"), POSTS_RAW.schema)
    history = PostsHistory(spark, str(tmp_path / "history"))
    query = history.start(read_append_stream(raw_table), interval="100 milliseconds")
    try:
        append(raw_table)
        query.processAllAvailable()
        assert list_visible_entries(tmp_path / "history") == {"checkpoint"}
        append(raw_table, (1, '[{"userId": 1, "id": 2}]', make_timestamp(1)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert history.read().count() == 1
    assert_same_rows(
        history.runs.read().select("run_state", "input_rows"), [("SUCCEEDED", 1)]
    )


def test_run_log_records_each_failure_and_one_success(spark, tmp_path, raw_trips):
    run_log = RunLog(spark, str(tmp_path / "runs"), "copy")
    checkpoint = tmp_path / "checkpoint"
    sink_table = AppendTable(spark, str(tmp_path / "copy"), TRAVEL_RAW.schema)
    append(raw_trips, make_trip("P1", "A", make_timestamp(1)))

    def fail_batch(batch_df, batch_id):
        raise OSError("made-up failure")

    with pytest.raises(StreamingQueryException):
        resume_stream(
            read_append_stream(raw_trips), fail_batch, str(checkpoint), run_log
        )
    for _ in range(2):
        resume_stream(
            read_append_stream(raw_trips),
            make_table_sink(sink_table),
            str(checkpoint),
            run_log,
        )
        delete_last_commit(checkpoint)

    runs_df = get_run_history(run_log.read(), "copy").select(
        "recency", "run_state", "error_message"
    )
    assert_same_rows(
        runs_df, [(1, "SUCCEEDED", None), (2, "FAILED", "made-up failure")]
    )
    assert get_run_history(run_log.read(), "another task").isEmpty()
    assert find_outages(run_log.read()).first().recovered_at is not None
    assert sink_table.read().count() == 1


def test_microbatch_writes_only_changed_keys(spark, tmp_path, raw_trips):
    tables = TravelDimensions(spark, str(tmp_path))
    counts = KeyedTable(
        spark, str(tmp_path / "counts"), ROUTE_COUNTS_SCHEMA, ROUTE_DAY_KEY
    )
    initial_rows = [
        (f"P{n}", "A", "F1", "DEL", f"X{n}", day(1), "a.csv", make_timestamp(1))
        for n in range(20)
    ]
    for rows in (initial_rows, [(*initial_rows[3][:-1], make_timestamp(2))]):
        append(raw_trips, *rows)
        stream = read_append_stream(raw_trips)
        start_chained_stream(
            stream, tables, str(tmp_path / "chained")
        ).awaitTermination()
        start_route_counts(stream, counts, str(tmp_path / "routes")).awaitTermination()
    sink_tables = (tables.history, tables.latest, counts)
    assert [table.read_batch(2).count() for table in sink_tables] == [2, 1, 1]
    assert [table.read().count() for table in sink_tables] == [21, 20, 20]


def test_audit_includes_failed_runs(spark, tmp_path, monkeypatch):
    def fail_batch(batch_df, batch_id):
        raise OSError("a made-up outage")

    raw_table = AppendTable(spark, str(tmp_path / "raw"), POSTS_RAW.schema)
    raw_table.append(create_df(spark, POSTS_RAW.schema, [(1, "[]", make_timestamp(1))]))
    audit = RefreshAudit(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(audit, "apply", fail_batch)
        audit.start(read_append_stream(raw_table), None).awaitTermination()
    audit.start(read_append_stream(raw_table), None).awaitTermination()
    assert_same_rows(
        audit.read().select("run_state", "payloads", "error_message"),
        [("FAILED", 1, "a made-up outage"), ("SUCCEEDED", 1, None)],
    )


def test_latest_posts_upserts_only_posts_in_payload(spark, tmp_path):
    latest_posts = LatestPostsTable(spark, str(tmp_path))
    for batch_id, post_ids in enumerate([range(20), [3]], start=1):
        payload = json.dumps([{"userId": 1, "id": post_id} for post_id in post_ids])
        latest_posts.apply(
            create_df(
                spark, POSTS_RAW.schema, [(batch_id, payload, make_timestamp(batch_id))]
            ),
            batch_id,
        )
    assert_same_rows(
        latest_posts.table.read_batch(2).select("post_id", "sightings"), [(3, 2)]
    )
    assert latest_posts.read().count() == 20
