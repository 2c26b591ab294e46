"""Test file ingestion, from the scan to the daily run, with synthetic files in a drop directory."""

import gzip
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    HEADER,
    assert_same_rows,
    make_timestamp,
    day,
    write_input_file,
    create_df,
    list_visible_entries,
    settings,
)
from varve.operators.coerce import coerce_schema
from varve.operators.end_dated import OPEN_END_DATE
from varve.plans.datasets import TRAVEL_CSV_LINES, TRAVEL_RAW, TRIP_FIELDS
from varve.plans.travel.daily import (
    FeedSettings,
    TravelLocations,
    TravelWarehouse,
    full_reload,
    run_backfill,
    run_daily,
)
from varve.plans.travel.files import UPLOAD_GLOB, StrictLoader, scan_quoted
from varve.sources.bulk_load import RawLoadTarget, copy_into
from varve.sources.catalog import derive_namespace, register_table, read_table
from varve.sources.csv import CsvFormat, read_csv
from varve.sources.deliveries import (
    archive_ingested,
    read_matching_files,
    number_lines,
    compress_to_stage,
    list_staged_files,
)
from varve.sources.replay import build_delivery_writer
from varve.sources.tables import BatchFolder

ASHA = "P1,Asha,F1,DEL,BOM,2024-04-01"
BEN = "P2,Ben,F2,LHR,JFK,2024-04-05"
BAD_DATE_LINE = "P3,Chen,F3,SIN,HKG,2024-02-30"


def test_read_csv_maps_fields_by_position_in_plain_and_compressed_files(
    spark, tmp_path
):
    write_input_file(
        tmp_path,
        "a+b 100%25 [1].csv",
        ["h", "1", "", "  ", ' 2,"x,y",z'],
        make_timestamp(1),
    )
    write_input_file(tmp_path, "blank first line.csv", ["", "3,,"], make_timestamp(2))
    write_input_file(
        tmp_path, "windows.csv.gz", ["h\r", "4,w\r", "\r"], make_timestamp(3)
    )
    write_input_file(tmp_path, "header only.csv", ["h"], make_timestamp(4))
    assert_same_rows(
        read_csv(spark, str(tmp_path), ["a", "b"]).drop("line_text"),
        [
            ("a+b 100%25 [1].csv", make_timestamp(1), "1", None),
            ("a+b 100%25 [1].csv", make_timestamp(1), " 2", '"x'),
            ("blank first line.csv", make_timestamp(2), "3", None),
            ("windows.csv.gz", make_timestamp(3), "4", "w"),
        ],
    )


def test_read_csv_skips_headers_without_shuffle(spark, tmp_path, capsys):
    files = {f"{size}.csv": [str(n) for n in range(size)] for size in range(1, 9)}
    for name, lines in files.items():
        write_input_file(tmp_path, name, lines, make_timestamp(1))
    single_task_small_batch_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with settings(spark, single_task_small_batch_conf):
        df = read_csv(spark, str(tmp_path), ["n"]).select("file_name", "n")
        assert_same_rows(
            df, [(name, n) for name, lines in files.items() for n in lines[1:]]
        )
    df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_files_not_matching_regex_are_never_opened(spark, tmp_path):
    write_input_file(tmp_path, "trips.csv", ["h", "1"], make_timestamp(1))
    (tmp_path / "trips.gz").write_text("this is no gzip file, so reading it would fail")
    assert read_csv(spark, str(tmp_path), ["a"], regex=".*[.]csv").count() == 1


def test_large_file_round_trips_through_multipart_staging(spark, tmp_path, either_plan):
    lines = [HEADER, *(f"P{n},Zoë {n}" for n in range(500))]
    source_file = write_input_file(
        tmp_path / "drop", "travel_history.csv", lines, make_timestamp(1)
    )
    stage = BatchFolder(spark, str(tmp_path / "stage"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        compress_to_stage(
            list_staged_files(spark, str(tmp_path / "drop"), UPLOAD_GLOB), stage
        )

    parts = sorted((tmp_path / "stage").rglob("*.gz"))
    assert len(parts) > 5
    assert (
        b"".join(gzip.decompress(part.read_bytes()) for part in parts)
        == source_file.read_bytes()
    )
    numbered_df = number_lines(read_matching_files(spark, stage.path)).select(
        "line_no", "line_text"
    )
    assert_same_rows(numbered_df, enumerate(lines, start=1))
    assert read_csv(spark, stage.path, ["id"]).count() == 500


def test_recorded_lines_round_trip_through_multipart_replay(
    spark, awkward_folder, tmp_path
):
    lines_df = TRAVEL_CSV_LINES.read(spark, awkward_folder)
    build_delivery_writer(lines_df, lines_per_part=11).save(str(tmp_path / "drop"))
    assert_same_rows(
        number_lines(read_matching_files(spark, str(tmp_path / "drop"))), lines_df
    )


def test_file_is_loaded_once_even_if_all_lines_are_rejected(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    target = RawLoadTarget(spark, str(tmp_path / "tables"), TRIP_FIELDS)
    write_input_file(drop_dir, "good.csv", [HEADER, ASHA, ASHA], make_timestamp(1))
    write_input_file(drop_dir, "bad.csv", [HEADER, BAD_DATE_LINE], make_timestamp(1))
    write_input_file(drop_dir, "empty.csv", [HEADER], make_timestamp(1))
    for batch_id in (1, 2):
        copy_into(target, str(drop_dir), batch_id)
    expected_row = (
        "P1",
        "Asha",
        "F1",
        "DEL",
        "BOM",
        day(1, 4),
        "good.csv",
        make_timestamp(1),
    )
    assert_same_rows(target.raw.read(), [expected_row, expected_row])
    assert_same_rows(
        target.rejected.read(),
        [("bad.csv", make_timestamp(1), BAD_DATE_LINE, "travel_date: bad_date")],
    )
    assert_same_rows(
        target.loaded_files.read().drop("arrived_at"),
        [("good.csv", 2, 0), ("bad.csv", 0, 1), ("empty.csv", 0, 0)],
    )


def test_coercion_fails_when_value_exceeds_max_length(spark):
    schema = ", ".join(f"{name} string" for name in TRIP_FIELDS.names)
    df = create_df(spark, schema, [("P0123456789", None, None, None, None, None)])
    with pytest.raises(PySparkException, match="person_id: too_long: P0123456789"):
        coerce_schema(df, TRIP_FIELDS).collect()


def test_scan_quoted_supports_custom_delimiter_and_quote(spark, tmp_path):
    lines = [HEADER, "P1|'O''Neil|Ann'|''", "P2|'open"]
    write_input_file(tmp_path / "drop", "travel_history.csv", lines, make_timestamp(1))
    df = scan_quoted(
        spark, str(tmp_path / "drop"), str(tmp_path / "malformed"), "|", "'"
    )
    assert_same_rows(df.select("c1", "c2", "c3"), [("P1", "O'Neil|Ann", None)])
    assert (
        spark.read.parquet(str(tmp_path / "malformed")).first().line_text == "P2|'open"
    )


def test_failed_file_loads_no_rows_and_can_be_redelivered(spark, tmp_path):
    loader = StrictLoader(spark, str(tmp_path))
    for batch_id, lines in enumerate(
        [[ASHA, BAD_DATE_LINE], [ASHA, BEN], [BEN]], start=1
    ):
        numbered_lines = enumerate([HEADER, *lines], start=1)
        rows = [
            ("travel_history.csv", make_timestamp(batch_id), *line)
            for line in numbered_lines
        ]
        loader.load(create_df(spark, TRAVEL_CSV_LINES.schema, rows), batch_id)
    assert_same_rows(
        loader.load_history.read().drop("file_name", "arrived_at"),
        [("failed", 0, 1, 3), ("loaded", 2, None, None), ("skipped", 0, None, None)],
    )
    loaded_df = loader.raw.read().select("person_id", "insert_ts")
    assert_same_rows(loaded_df, [("P1", make_timestamp(2)), ("P2", make_timestamp(2))])


def test_daily_run_archives_only_loaded_files_and_is_idempotent(spark, tmp_path):
    locations = TravelLocations.under(str(tmp_path))
    drop_dir = tmp_path / "drop"
    write_input_file(
        drop_dir,
        "travel_history_1.csv",
        [HEADER, ASHA, BEN, BAD_DATE_LINE],
        make_timestamp(1),
    )
    write_input_file(drop_dir, "TRAVEL_HISTORY_9.CSV", [HEADER, BEN], make_timestamp(1))
    run_daily(spark, locations)
    write_input_file(
        drop_dir, "travel_history_1.csv", [HEADER, "P9,Resent"], make_timestamp(2)
    )
    write_input_file(
        drop_dir,
        "travel_history_2.csv",
        [HEADER, "P1,Asha K,F9,BOM,DEL,2024-03-01"],
        make_timestamp(2),
    )
    run_daily(spark, locations)
    files_before = sorted(tmp_path.rglob("*"))
    tables = run_daily(spark, locations).dimensions

    assert sorted(tmp_path.rglob("*")) == files_before
    assert list_visible_entries(locations.archive) == {
        "travel_history_1.csv",
        "travel_history_2.csv",
    }
    assert list_visible_entries(drop_dir) == {
        "travel_history_1.csv",
        "TRAVEL_HISTORY_9.CSV",
    }
    latest_df = tables.read_latest().select("person_id", "person_name", "flight_id")
    assert_same_rows(latest_df, [("P1", "Asha", "F9"), ("P2", "Ben", "F2")])


def fail_writes_to(table_name, monkeypatch):
    """Make every write to the given table fail to simulate a cluster failure."""
    original_save_batch = BatchFolder.save_batch

    def save_or_fail(folder, *args):
        if folder.path.endswith(table_name):
            raise OSError("made-up failure")
        original_save_batch(folder, *args)

    monkeypatch.setattr(BatchFolder, "save_batch", save_or_fail)


def test_file_arriving_during_failed_load_is_not_lost(spark, tmp_path, monkeypatch):
    drop_dir = tmp_path / "drop"
    target = RawLoadTarget(spark, str(tmp_path / "tables"), TRIP_FIELDS)
    write_input_file(drop_dir, "first.csv", [HEADER, ASHA], make_timestamp(1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_writes_to("loaded_files", patch)
        copy_into(target, str(drop_dir), batch_id=1)
    write_input_file(drop_dir, "second.csv", [HEADER, BEN], make_timestamp(2))
    for batch_id in (1, 2):
        copy_into(target, str(drop_dir), batch_id)
    assert_same_rows(target.raw.read().select("person_id"), [("P1",), ("P2",)])


@pytest.mark.parametrize("table_name", ["loaded_files", "latest"])
def test_daily_run_resumes_failed_run(spark, tmp_path, monkeypatch, table_name):
    locations = TravelLocations.under(str(tmp_path))
    write_input_file(
        tmp_path / "drop", "travel_history_1.csv", [HEADER, ASHA], make_timestamp(1)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_writes_to(table_name, patch)
        run_daily(spark, locations)
    assert list_visible_entries(locations.drop) == {"travel_history_1.csv"}

    write_input_file(
        tmp_path / "drop", "travel_history_2.csv", [HEADER, BEN], make_timestamp(2)
    )
    warehouse = run_daily(spark, locations)
    tables = warehouse.dimensions
    for df in (warehouse.area.raw.read(), tables.read_history(), tables.read_latest()):
        assert_same_rows(df.select("person_id"), [("P1",), ("P2",)])


def test_daily_run_resumes_failed_load_that_bypassed_staging(
    spark, tmp_path, monkeypatch
):
    locations = TravelLocations.under(str(tmp_path))
    write_input_file(
        tmp_path / "drop", "travel_history_1.csv", [HEADER, ASHA], make_timestamp(1)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_writes_to("loaded_files", patch)
        copy_into(TravelWarehouse(spark, locations).area, locations.drop, batch_id=1)
    write_input_file(
        tmp_path / "drop", "travel_history_2.csv", [HEADER, BEN], make_timestamp(2)
    )
    history_df = run_daily(spark, locations).dimensions.read_history()
    assert_same_rows(history_df.select("person_id"), [("P1",), ("P2",)])


def test_late_rows_are_backfilled_once_and_superseded_batches_can_be_deleted(
    spark, tmp_path
):
    locations = TravelLocations.under(str(tmp_path))

    def load_daily_file(day_num):
        lines = [HEADER, f"P1,Asha {day_num},F{day_num}"]
        write_input_file(
            tmp_path / "drop",
            f"travel_history_{day_num}.csv",
            lines,
            make_timestamp(day_num),
        )
        return run_daily(spark, locations).dimensions

    load_daily_file(3)
    assert load_daily_file(1).read_late().count() == 1
    for _ in range(2):
        assert run_backfill(spark, locations).dimensions.read_late().isEmpty()
    tables = TravelWarehouse(spark, locations).dimensions
    assert {batch_id for batch_id, _ in tables.history.stored_parts()} == {4}
    for table in (tables.history, tables.latest):
        active_paths = {
            Path(table.batch_path(batch_id), f"part={part}")
            for batch_id, part in table.stored_parts()
        }
        for superseded_path in (
            set(Path(table.path).glob("batch=*/part=*")) - active_paths
        ):
            shutil.rmtree(superseded_path)

    tables = load_daily_file(5)
    end_dates_df = tables.read_history().select("flight_id", "end_dt")
    assert_same_rows(
        end_dates_df, [("F1", day(3)), ("F3", day(5)), ("F5", OPEN_END_DATE)]
    )
    assert_same_rows(
        tables.read_latest().select("person_name", "flight_id"), [("Asha 3", "F5")]
    )


def test_full_reload_replaces_tables_only_on_success(spark, tmp_path, monkeypatch):
    locations = TravelLocations.under(str(tmp_path))
    drop_dir = tmp_path / "drop"
    write_input_file(
        drop_dir, "travel_history_1.csv", [HEADER, ASHA], make_timestamp(1)
    )
    run_daily(spark, locations)
    write_input_file(
        drop_dir,
        "travel_history_2.csv",
        [HEADER, "P1,Asha K,F9,BOM,DEL,2024-03-01"],
        make_timestamp(2),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_writes_to("latest", patch)
        full_reload(spark, locations)
    assert TravelWarehouse(spark, locations).dimensions.read_history().count() == 1

    full_reload(spark, locations)
    write_input_file(drop_dir, "travel_history_3.csv", [HEADER, BEN], make_timestamp(3))
    tables = run_daily(spark, locations).dimensions
    assert tables.read_history().count() == 3
    assert_same_rows(
        tables.read_latest().select("person_name"), [("Asha K",), ("Ben",)]
    )


def test_archiving_does_not_overwrite_existing_files(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    archive_dir = tmp_path / "archive"
    write_input_file(drop_dir, "trips.csv", ["new"], make_timestamp(2))
    archived_file = write_input_file(
        archive_dir, "trips.csv", ["old"], make_timestamp(1)
    )
    archive_ingested(
        str(drop_dir), list_staged_files(spark, str(drop_dir)), str(archive_dir)
    )
    assert archived_file.read_text() == "old\n" and list_visible_entries(drop_dir) == {
        "trips.csv"
    }


@pytest.mark.parametrize("quote", [None, '"'])
def test_very_wide_row_loads_first_six_fields(spark, tmp_path, quote):
    write_input_file(
        tmp_path / "drop",
        "travel_history.csv",
        [HEADER, ASHA + ',"x"' * 100_000, BEN],
        make_timestamp(1),
    )
    feed_settings = FeedSettings(csv_format=CsvFormat(quote=quote))
    raw_df = run_daily(
        spark, TravelLocations.under(str(tmp_path)), feed_settings
    ).area.raw.read()
    assert_same_rows(
        raw_df.select("person_id", "travel_date"),
        [("P1", day(1, 4)), ("P2", day(5, 4))],
    )


def test_loads_long_and_unicode_filenames_and_skips_names_with_colons(
    spark, tmp_path, caplog
):
    valid_names = {
        "travel_history_यात्रा_इतिहास_दिल्ली_मुंबई.csv",
        "travel_history_" + "x" * 231 + ".csv",
        "travel_history" + "é" * 116 + ".csv",
    }
    invalid_name = "travel_history_10:00.csv"
    locations = TravelLocations.under(str(tmp_path))
    for name in {*valid_names, invalid_name}:
        write_input_file(tmp_path / "drop", name, [HEADER, ASHA], make_timestamp(1))
    assert_same_rows(
        run_daily(spark, locations).area.raw.read().select("source_filename"),
        zip(valid_names),
    )
    assert list_visible_entries(
        locations.archive
    ) == valid_names and list_visible_entries(locations.drop) == {invalid_name}
    assert invalid_name in caplog.text


def test_adopted_table_retains_rows_when_reopened(spark, tmp_path):
    existing_df = create_df(
        spark, TRAVEL_RAW.schema, [("P0", *[None] * 5, "old.csv", make_timestamp(1))]
    )
    for name in ("old.csv", "new.csv"):
        write_input_file(tmp_path / "drop", name, [HEADER, ASHA], make_timestamp(2))
    RawLoadTarget(spark, str(tmp_path), TRIP_FIELDS).adopt(existing_df)
    target = RawLoadTarget(spark, str(tmp_path), TRIP_FIELDS)
    name = f"{derive_namespace(str(tmp_path))}.raw"
    copy_into(target, str(tmp_path / "drop"), batch_id=1)
    register_table(target.raw, name)
    for df in (target.raw.read(), read_table(spark, name)):
        assert_same_rows(df.select("person_id"), [("P0",), ("P1",)])
