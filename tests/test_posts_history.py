"""Tests for the SCD Type 2 posts history under both versioning policies, and its lookups."""

import json
from datetime import timedelta

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    day,
    create_df,
    count_spark_jobs,
)
from varve.operators.flagged import FLAGGED_OPEN_END_DATE, VersioningPolicy
from varve.plans.datasets import POSTS_RAW, POSTS_REQUESTS, POSTS_TARGET
from varve.plans.posts.history import PostsHistory
from varve.plans.posts.history_sql import (
    POSTS_HISTORY_APPLY_SQL,
    POSTS_HISTORY_AS_WRITTEN_SQL,
)
from varve.plans.posts.lookup import lookup_posts, write_lookup_results
from varve.plans.posts.stored import audit_target, build_payload_pages, repair_target


def payload(user_id, **bodies):
    """Build a JSON payload of a user's posts, each passed as ``p<id>=body``."""
    return json.dumps(
        [
            {"userId": user_id, "id": int(key[1:]), "body": body}
            for key, body in bodies.items()
        ]
    )


# Batch n is loaded on 2024-05-0n. The third batch only resends unchanged posts.
BATCHES = [
    [
        (1, payload(1, p9="a", p10="b"), make_timestamp(1)),
        (2, payload(2, p11="c"), make_timestamp(1)),
    ],
    [(3, payload(1, p9="a2", p10="b", p12="d"), make_timestamp(2))],
    [
        (4, payload(1, p9="a2", p10="b", p12="d"), make_timestamp(3)),
        (5, payload(2, p11="c"), make_timestamp(3)),
    ],
    [(6, payload(1, p9="a3"), make_timestamp(4))],
]


def applied(
    spark, history_dir, batches, policy=VersioningPolicy.CHANGES_ONLY, stored=None
):
    history = PostsHistory(spark, str(history_dir), policy)
    if stored is not None:
        history.target.start_from(stored)
    for batch_id, rows in enumerate(batches, start=1):
        history.apply(create_df(spark, POSTS_RAW.schema, rows), batch_id)
    return history


@pytest.fixture(scope="module")
def after_two_batches(spark, tmp_path_factory):
    return applied(spark, tmp_path_factory.mktemp("posts"), BATCHES[:2]).read()


def test_only_latest_inserts_per_user_are_current(after_two_batches):
    assert_same_rows(
        after_two_batches.select("post_id", "post_message", "current_flag", "end_date"),
        [
            ("9", "a", "N", day(1)),
            ("10", "b", "N", day(2)),
            ("11", "c", "Y", FLAGGED_OPEN_END_DATE),
            ("9", "a2", "Y", FLAGGED_OPEN_END_DATE),
            ("12", "d", "Y", FLAGGED_OPEN_END_DATE),
        ],
    )
    source_payload = after_two_batches.where("post_id = '11'").first().source_payload
    assert json.loads(source_payload) == {"userId": 2, "id": 11, "body": "c"}


@pytest.mark.parametrize(
    "policy, after_resend, after_edit",
    [
        (VersioningPolicy.CHANGES_ONLY, (5, ["a2", "c", "d"]), (6, ["a3", "c"])),
        (VersioningPolicy.AS_WRITTEN, (6, ["a2"]), (9, ["a3", "a3", "a3"])),
    ],
)
def test_policies_differ_on_resent_posts(
    spark, tmp_path, policy, after_resend, after_edit
):
    for batches, expected in ((BATCHES[:3], after_resend), (BATCHES, after_edit)):
        rows = applied(spark, tmp_path, batches, policy).read().collect()
        current_messages = sorted(
            row.post_message for row in rows if row.current_flag == "Y"
        )
        assert (len(rows), current_messages) == expected


@pytest.mark.parametrize(
    "policy, sql",
    [
        (VersioningPolicy.CHANGES_ONLY, POSTS_HISTORY_APPLY_SQL),
        (VersioningPolicy.AS_WRITTEN, POSTS_HISTORY_AS_WRITTEN_SQL),
    ],
    ids=["changes only", "as written"],
)
def test_refresh_can_span_multiple_batches(
    spark, awkward_folder, tmp_path, policy, sql
):
    raw_rows = (
        POSTS_RAW.read(spark, awkward_folder)
        .orderBy("insert_ts", "json_payload")
        .collect()
    )
    batches = [raw_rows[:11], raw_rows[11:14], raw_rows[14:40], raw_rows[40:]]
    history = applied(
        spark, tmp_path, batches, policy, POSTS_TARGET.read(spark, awkward_folder)
    )
    assert_matches_sql(history.read().drop("source_payload"), sql, awkward_folder)


def test_compaction_rewrites_all_versions_into_one_batch(
    spark, tmp_path, after_two_batches
):
    history = PostsHistory(spark, str(tmp_path), batches_per_fold=3)
    for batch_id, rows in enumerate(BATCHES[:3], start=1):
        history.apply(create_df(spark, POSTS_RAW.schema, rows), batch_id)
    assert_same_rows(history.read(), after_two_batches)
    assert_same_rows(history.target.read_batch(3), history.target.read())


def test_late_payload_is_assigned_to_current_refresh(spark, tmp_path):
    late_batch = [(0, payload(1, p9="stale", p20="missed"), make_timestamp(1))]
    history_df = applied(spark, tmp_path, [BATCHES[3], late_batch]).read()
    assert_same_rows(
        history_df.select("post_message", "vendor_date", "current_flag"),
        [("a3", make_timestamp(4, 0), "N"), ("missed", make_timestamp(4, 0), "Y")],
    )


def test_invalid_payloads_are_quarantined_with_reason(spark, tmp_path):
    # Deliberately invalid payloads.
    payloads = ["[{", "[]", '[{"userId": "1", "id": 2}]']
    history = applied(
        spark,
        tmp_path,
        [[(n, text, make_timestamp(1)) for n, text in enumerate(payloads)]],
    )
    assert history.read().isEmpty()
    reasons_df = history.set_aside.read().select("load_seq", "problem")
    assert_same_rows(reasons_df, enumerate(["no_array", "empty_array", "no_ids"]))


def test_as_written_policy_replicates_rows_across_multiple_chunks(spark, tmp_path):
    target_rows = [
        ("1", "9", "old", make_timestamp(1, 0), None, "N", day(1), 1)
    ] * 25_001
    history = PostsHistory(spark, str(tmp_path), VersioningPolicy.AS_WRITTEN)
    history.target.start_from(create_df(spark, POSTS_TARGET.schema, target_rows))
    history.apply(create_df(spark, POSTS_RAW.schema, BATCHES[3]), batch_id=1)
    assert history.read().where("current_flag = 'Y'").count() == len(target_rows)


@pytest.mark.parametrize(
    "user_id, extract_type, flags",
    [
        (None, None, "YYYNN"),
        ("", "all", "YYYNN"),
        (" +001", None, "YYNN"),
        (None, "LaTeSt", "YYY"),
        (1, "latest", "YY"),
        (0, None, ""),
        (10**30, None, ""),
    ],
)
def test_lookup_returns_current_rows_first(
    after_two_batches, user_id, extract_type, flags
):
    rows = lookup_posts(after_two_batches, user_id, extract_type).collect()
    assert "".join(row.current_flag for row in rows) == flags


def test_lookup_rejects_non_integer_user_id(after_two_batches):
    with pytest.raises(ValueError):
        lookup_posts(after_two_batches, "1 OR 1=1")


def test_write_lookup_results_sorts_output_and_reports_invalid_requests(
    after_two_batches, tmp_path
):
    spark = after_two_batches.sparkSession
    requests = [
        (n, make_timestamp(5), "GET", user_id, None)
        for n, user_id in enumerate(["1", None, "abc"])
    ]
    write_lookup_results(
        create_df(spark, POSTS_REQUESTS.schema, requests),
        after_two_batches,
        str(tmp_path),
    )
    files = sorted(tmp_path.glob("answers/part-*"))
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    order = " ".join(
        f"{record['REQUEST_ID']}{record['CURRENT_FLAG']}" for record in records
    )
    assert order == "0Y 0Y 0N 0N 1Y 1Y 1Y 1N 1N"
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "invalid_requests")), requests[2:]
    )


def test_repair_target_passes_audit_and_is_idempotent(spark, awkward_folder):
    repaired_df = repair_target(POSTS_TARGET.read(spark, awkward_folder))
    assert audit_target(repaired_df).isEmpty()
    assert_same_rows(repair_target(repaired_df), repaired_df)


def test_pages_contain_latest_posts_in_numeric_order(after_two_batches, either_plan):
    pages_df = (
        build_payload_pages(after_two_batches, page_size=2)
        .where("user_id = 1")
        .orderBy("page_no")
    )
    expected = [payload(1, p9="a2", p10="b"), payload(1, p12="d")]
    assert [json.loads(page.payload) for page in pages_df.collect()] == list(
        map(json.loads, expected)
    )


def test_refresh_skips_sealed_partition_and_writes_only_affected_users(spark, tmp_path):
    history = applied(spark, tmp_path, [BATCHES[0] + BATCHES[1]])
    sealed_files = list(tmp_path.glob("target/batch=1/part=sealed/*.parquet"))
    for file in sealed_files:
        file.write_text("deliberately unreadable")
    history.apply(
        create_df(
            spark,
            POSTS_RAW.schema,
            [(6, payload(1, p10="b", p12="e"), make_timestamp(4))],
        ),
        2,
    )
    written_df = history.target.read_batch(2).dropna(subset="post_id")
    expected = [("9", "a2", "N"), ("12", "d", "N"), ("12", "e", "Y"), ("10", "b", "N")]
    assert sealed_files
    assert_same_rows(
        written_df.select("post_id", "post_message", "current_flag"), expected
    )


def test_edit_reverted_within_same_refresh_creates_no_version(spark, tmp_path):
    target_df = create_df(
        spark,
        POSTS_TARGET.schema,
        [("1", "9", "a", make_timestamp(1, 0), None, "N", day(1), 1)],
    )
    batches = [
        [(2, payload(1, p9="b"), make_timestamp(2))],
        [(3, payload(1, p9="a"), make_timestamp(2, minute=1))],
    ]
    assert_same_rows(
        applied(spark, tmp_path, batches, stored=target_df).read(), target_df
    )


def test_as_written_policy_job_count_does_not_scale_with_refreshes(spark, tmp_path):
    def run(num_refreshes):
        timestamps = [
            make_timestamp(1) + timedelta(minutes=5 * i) for i in range(num_refreshes)
        ]
        rows = [
            (n, payload(1, p9="b" if n else "a"), ts) for n, ts in enumerate(timestamps)
        ]
        history = applied(
            spark, tmp_path / str(num_refreshes), [rows], VersioningPolicy.AS_WRITTEN
        )
        assert history.read().count() == num_refreshes

    assert (
        count_spark_jobs(spark, lambda: run(288))
        <= count_spark_jobs(spark, lambda: run(10)) + 2
    )


def test_lookup_on_stored_history_pushes_down_user_filter(spark, tmp_path, capsys):
    result_df = lookup_posts(applied(spark, tmp_path, BATCHES[:1]).target.read(), "002")
    result_df.explain("formatted")
    assert "EqualTo(user_number,2)" in capsys.readouterr().out
    assert_same_rows(result_df, [("2", "11", "c", "Y")])
