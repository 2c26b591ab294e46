"""Tests for the CLI, using synthetic input files and a local directory as a fake API."""

import json
from dataclasses import asdict, replace

import pytest

from tests.support import (
    HEADER,
    assert_same_rows,
    make_timestamp,
    day,
    write_input_file,
    list_visible_entries,
)
from varve.cli import main
from varve.operators.end_dated import OPEN_END_DATE
from varve.plans.posts.landing import PostsLanding
from varve.plans.travel.daily import TravelLocations, TravelWarehouse
from varve.plans.travel.restatement import RestatedTables
from varve.sources.catalog import derive_namespace


def run(command, *flags, **options):
    option_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    main([command, *flags, *option_args])


def build_count_query(views):
    return "SELECT " + ", ".join(
        f"(SELECT count(*) FROM {view}) AS {view}" for view in views
    )


def test_travel_check_reports_validation_errors(spark, tmp_path):
    write_input_file(
        tmp_path / "drop",
        "travel_history.csv",
        [HEADER, "P1,Asha", "", "P2,,,,,soon"],
        make_timestamp(1),
    )
    run("travel-check", drop=tmp_path / "drop", output=tmp_path / "report")
    errors = spark.read.parquet(str(tmp_path / "report")).select(
        "line_no", "reason", "field_text"
    )
    assert_same_rows(errors, [(4, "bad_date", "soon")])


def test_reload_watch_and_daily_commands_share_load_state(spark, tmp_path):
    locations = TravelLocations.under(str(tmp_path))
    commands = [["travel-reload"], ["travel-watch", "--once"], ["travel-daily"]]
    for load_day, command in enumerate(commands, start=1):
        lines = [HEADER, f"P1,Asha,F{load_day}"]
        write_input_file(
            tmp_path / "drop",
            f"travel_history_{load_day}.csv",
            lines,
            make_timestamp(load_day),
        )
        run(*command, **asdict(locations))
    history = (
        TravelWarehouse(spark, locations)
        .dimensions.read_history()
        .select("flight_id", "end_dt")
    )
    assert_same_rows(history, [("F1", day(2)), ("F2", day(3)), ("F3", OPEN_END_DATE)])
    assert not list_visible_entries(locations.drop)

    views = [
        f"travel_{name}"
        for name in ("stage", "raw", "waiting", "latest", "latest_faults")
    ]
    run(
        "travel-sql",
        build_count_query(views),
        output=tmp_path / "counts",
        **asdict(locations),
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "counts")), [(2, 3, 0, 1, 0)])


@pytest.mark.parametrize("streamed", [False, True])
def test_posts_load_and_lookup(spark, tmp_path, streamed):
    for user_id in (1, 2):
        (tmp_path / f"{user_id}.json").write_text(
            json.dumps([{"userId": user_id, "id": 7}])
        )
    url = tmp_path.as_uri() + "/{user_id}.json"
    tables_dir = tmp_path / "tables"
    flags = ["--land-only"] if streamed else []
    run("posts-load", *flags, url=url, tables=tables_dir, first_user=1, last_user=3)
    query = build_count_query(
        ["posts_failed_responses", "posts_waiting", "posts_target"]
    )
    if streamed:
        run("posts-sql", query, tables=tables_dir, output=tmp_path / "before")
        assert_same_rows(spark.read.parquet(str(tmp_path / "before")), [(1, 2, 0)])
        run("posts-refresh", "--once", tables=tables_dir)
    run("posts-sql", query, tables=tables_dir, output=tmp_path / "after")
    assert_same_rows(spark.read.parquet(str(tmp_path / "after")), [(1, 0, 2)])
    run("posts-lookup", tables=tables_dir, user_id="02", output=tmp_path / "answer")
    output_json = "".join(file.read_text() for file in tmp_path.glob("answer/part-*"))
    expected = {
        "USER_ID": "2",
        "POST_ID": "7",
        "POST_MESSAGE": None,
        "CURRENT_FLAG": "Y",
    }
    assert json.loads(output_json) == expected


def test_resumed_load_fetches_only_failed_users(spark, tmp_path):
    options = {
        "url": tmp_path.as_uri() + "/{user_id}.json",
        "tables": tmp_path,
        "connections": 1,
    }
    for user_id, flags in ((1, []), (2, ["--only-failed"])):
        (tmp_path / f"{user_id}.json").write_text("[]")
        run("posts-load", "--land-only", *flags, first_user=1, last_user=3, **options)
    landing = PostsLanding(spark, str(tmp_path / "landing"))
    assert_same_rows(landing.raw.read().select("user_id"), [(1,), (2,)])
    assert_same_rows(
        landing.failing_users().select("user_id", "failed_attempts"), [(3, 2)]
    )


def test_optional_filters(spark, awkward_folder, tmp_path):
    filters = {
        "metric": "close",
        "start": "2024-03-01",
        "end": "2024-03-30",
        "symbols": "x",
    }
    series_path, runs_path = (
        f"{awkward_folder}/{name}.parquet" for name in ("market_series", "task_runs")
    )
    run("market-extract", series=series_path, output=tmp_path / "points", **filters)
    run("task-history", runs=runs_path, task="Load", output=tmp_path / "runs")
    assert [
        row.symbol for row in spark.read.parquet(str(tmp_path / "points")).collect()
    ] == ["x"]
    tasks = spark.read.parquet(str(tmp_path / "runs")).select("task_name").distinct()
    assert_same_rows(tasks, [("Load",)])


def test_lists_and_runs_jobs(spark, awkward_folder, capsys):
    run("jobs")
    assert "Pick the best model of each run." in capsys.readouterr().out
    run("run", "best_model_score", data=awkward_folder)
    assert "best_accuracy" in capsys.readouterr().out


def test_all_travel_loaders_accept_pattern_format_and_table_name_options(
    spark, tmp_path
):
    locations = replace(
        TravelLocations.under(str(tmp_path)), archive=f"{tmp_path}/drop/done"
    )
    feed_options = {
        "pattern": "trips,[?].txt",
        "separator": "|",
        "quote": "'",
        "header_lines": 2,
    }
    schema = derive_namespace(str(tmp_path))
    reader_session = spark.newSession()
    for unmatched_file in ("travel_history.csv", "trips,[:].txt"):
        write_input_file(
            tmp_path / "drop", unmatched_file, [HEADER, HEADER, "P9"], make_timestamp(1)
        )
    commands = [["travel-daily"], ["travel-reload"], ["travel-watch", "--once"]]
    for load_day, command in enumerate(commands, start=1):
        lines = [
            "\N{BYTE ORDER MARK}\r",
            HEADER,
            f"P1|'O''Neil|Jo'|'F{load_day}'\r",
            "P2|O'Neil",
        ]
        write_input_file(
            tmp_path / "drop",
            f"trips,[{load_day}].txt",
            lines,
            make_timestamp(load_day),
        )
        run(
            *command,
            **asdict(locations),
            **feed_options,
            schema=schema,
            latest_table="now",
        )
        latest = reader_session.sql(f"SELECT person_name, flight_id FROM {schema}.now")
        assert_same_rows(latest, [("O'Neil|Jo", f"F{load_day}")])
        assert reader_session.table(f"{schema}.travel_history").count() == load_day
    assert list_visible_entries(locations.drop) == {
        "done",
        "travel_history.csv",
        "trips,[:].txt",
    }
    rejected = TravelWarehouse(spark, locations).area.rejected.read()
    assert_same_rows(rejected.select("fault"), [("misused_quotes",)] * 3)


def test_posts_load_registers_history_under_given_table_name(spark, tmp_path):
    table_name = f"{derive_namespace(str(tmp_path))}.posts"
    url = tmp_path.as_uri() + "/{user_id}.json"
    reader_session = spark.newSession()
    for user_id in (1, 2):
        (tmp_path / f"{user_id}.json").write_text(
            json.dumps([{"userId": user_id, "id": 7}])
        )
        run(
            "posts-load",
            url=url,
            tables=tmp_path,
            first_user=user_id,
            last_user=user_id,
            name=table_name,
        )
        assert reader_session.table(table_name).count() == user_id


def test_restate_rollback_and_purge_commands(spark, tmp_path):
    locations = TravelLocations.under(str(tmp_path))
    for load_day, person_ids in enumerate(
        [["P1", "P2"], ["P1", "P3"], ["P1"]], start=1
    ):
        lines = [HEADER, *(f"{person_id},Name {load_day}" for person_id in person_ids)]
        write_input_file(
            tmp_path / "drop",
            f"travel_history_{load_day}.csv",
            lines,
            make_timestamp(load_day),
        )
    run("travel-restate", drop=locations.drop, tables=tmp_path / "restated")
    assert RestatedTables(spark, str(tmp_path / "restated")).history.read().count() == 5

    run("travel-daily", **asdict(locations))
    run("travel-rollback", day=day(2), **asdict(locations))
    history = (
        TravelWarehouse(spark, locations)
        .dimensions.read_history()
        .select("person_id", "end_dt")
    )
    assert_same_rows(
        history, [("P1", day(3)), ("P1", OPEN_END_DATE), ("P2", OPEN_END_DATE)]
    )

    run("travel-purge", days=1, purged=tmp_path / "purged", **asdict(locations))
    purged = spark.read.parquet(str(tmp_path / "purged" / "latest"))
    assert_same_rows(purged.select("person_id", "person_name"), [("P1", "Name 1")])
