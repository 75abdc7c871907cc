"""Small test cases with hand-calculated expected results, independent of any SQL definition."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.types import StructType

from queuelens.plans.ci_time import ci_concurrency, fail_fast_savings, runner_waits
from queuelens.plans.failures import check_breakages, failure_groups
from queuelens.plans.movement import queue_exits
from queuelens.plans.outages import collector_health
from queuelens.plans.responses import snapshot_documents
from queuelens.plans.waits import wait_breakdown
from queuelens.sources.schemas import TABLE_SCHEMAS
from tests.helpers import settings

QUEUE = ("acme/app", "main")
DEFAULT_FIELDS = {
    "repository": "acme/app",
    "repo_owner": "acme",
    "repo_name": "app",
    "branch": "main",
}
DAY = date(2026, 1, 1)


def timestamp_at(minutes):
    return datetime(2026, 1, 1, 12) + timedelta(minutes=minutes)


def table(spark, table_name, columns, *rows):
    """Build a test DataFrame with timestamps given in minutes after noon. Omitted columns use DEFAULT_FIELDS or null."""
    records = [
        DEFAULT_FIELDS
        | {
            key: (
                timestamp_at(value)
                if key.endswith("_at") and value is not None
                else value
            )
            for key, value in pairs
        }
        for pairs in (zip(columns.split(), row, strict=True) for row in rows)
    ]
    return spark.createDataFrame(records, StructType.fromDDL(TABLE_SCHEMAS[table_name]))


def make_api_response(*nodes):
    return {"data": {"repository": {"mergeQueue": {"entries": {"nodes": list(nodes)}}}}}


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_fail_fast_savings_include_other_checks_and_exclude_reruns(spark):
    checks_df = table(
        spark,
        "entry_checks",
        "commit_sha check_name conclusion started_at completed_at",
        ("alone", "build", "FAILURE", 0, 10),
        ("alone", "build", "SUCCESS", 20, 50),
        ("joint", "lint", "FAILURE", 0, 5),
        ("joint", "quick", "SUCCESS", 0, 5),
        ("joint", "build", "SUCCESS", 0, 30),
        ("joint", "deploy", "SUCCESS", 40, 60),
    )
    assert collect_sorted_rows(fail_fast_savings(checks_df)) == [
        ("acme/app", 2, 100, 25 + 20, 0.45)
    ]


def test_runner_waits_require_polls_before_and_after_job_start(spark):
    checks_df = table(
        spark,
        "entry_checks",
        "check_name details_url status started_at",
        ("build", "/runs/1/job/1", "QUEUED", 0),
        ("build", "/runs/1/job/1", "IN_PROGRESS", 4),
        ("build", "/runs/2/job/2", "waiting", 0),
        ("build", "/runs/2/job/2", "COMPLETED", 10),
        ("build", "/runs/3/job/3", "COMPLETED", 50),
        ("build", "https://status.example", "PENDING", None),
    )
    assert collect_sorted_rows(runner_waits(checks_df)) == [
        ("acme/app", "build", 3, 2, 7 * 60, 10 * 60)
    ]


def test_queue_exits_use_first_poll_where_entry_is_absent(spark):
    snapshots_df = table(
        spark, "queue_snapshots", "snapshot_id taken_at", (1, 0), (2, 30), (3, 60)
    )
    entries_df = table(
        spark,
        "queue_entries",
        "snapshot_id entry_index taken_at pr_number enqueued_at overall_state",
        (1, 0, 0, 7, -10, "FAILURE"),
        (1, 1, 0, 8, -20, "FAILURE"),
        (2, 0, 30, 8, -20, "SUCCESS"),
        (3, 0, 60, 9, 55, "FAILURE"),
    )
    assert collect_sorted_rows(queue_exits(entries_df, snapshots_df)) == [
        (*QUEUE, DAY, 2, 1, (40 + 80) / 2)
    ]


def test_collector_health_deduplicates_responses(spark):
    responses_df = table(
        spark,
        "api_responses",
        "response_id polled_at landed_at http_status body",
        *[(1, 0, 30, 200, make_api_response())] * 3,
        (2, 30, 75, 200, make_api_response({})),
        (3, 60, 61, 502, None),
    )
    assert collect_sorted_rows(collector_health(responses_df)) == [
        (*QUEUE, DAY, 3, 1, 2, 1, 45, timestamp_at(30))
    ]


def test_snapshot_documents_compute_time_in_queue_as_of_poll_time(spark):
    node = {
        "position": 1,
        "enqueuedAt": "2026-01-01T10:30:00Z",
        "pullRequest": {"number": 7},
    }
    responses_df = table(
        spark,
        "api_responses",
        "response_id polled_at http_status body",
        (1, 0, 200, make_api_response(node)),
    )
    *snapshot_metadata, (entry,) = snapshot_documents(responses_df).first()
    assert snapshot_metadata == [
        1,
        "merge_queue_20260101_120000.json",
        True,
        "2026-01-01T12:00:00",
        *QUEUE,
        1,
    ]
    non_null_fields = {
        name: value for name, value in entry.asDict().items() if value is not None
    }
    assert non_null_fields == {
        "position": 1,
        "pr_number": 7,
        "enqueued_at": node["enqueuedAt"],
        "time_in_queue": "1.5 hours",
    }


def test_wait_breakdown_uses_checks_from_all_entry_commits(spark):
    entry_rows = (7, 0, 30, "a"), (7, 0, 60, "b"), (8, 50, 60, None), (9, 60, 60, "a")
    entries_df = table(
        spark, "queue_entries", "pr_number enqueued_at taken_at commit_sha", *entry_rows
    )
    checks_df = table(
        spark,
        "entry_checks",
        "commit_sha status started_at completed_at taken_at",
        ("a", "COMPLETED", 5, 15, 30),
        ("a", "in_progress", 10, None, 30),
        ("a", "QUEUED", 0, None, 30),
        ("b", "COMPLETED", 25, 35, 60),
        ("b", "COMPLETED", 42, 57, 60),
        ("b", "COMPLETED", 60, 90, 90),
    )
    assert collect_sorted_rows(wait_breakdown(entries_df, checks_df)) == [
        (*QUEUE, 7, timestamp_at(0), 3600, 5 * 60, (30 + 15) * 60, 7 * 60, 3 * 60),
        (*QUEUE, 8, timestamp_at(50), 600, 600, 0, 0, 0),
    ]


def test_wait_breakdown_ignores_duplicates_null_keys_and_invalid_intervals(spark):
    entry_rows = [
        ("main", 7, 0, 60, "a"),
        ("main", 7, 0, 30, None),
        ("main", 8, 0, 10, "unchecked"),
    ]
    entry_rows += [
        (None, 7, 0, 90, "a"),
        ("main", None, 0, 90, "a"),
        ("main", 7, None, 90, "a"),
    ]
    entries_df = table(
        spark,
        "queue_entries",
        "branch pr_number enqueued_at taken_at commit_sha",
        *entry_rows * 2,
    )
    runs = [
        ("a", "COMPLETED", -5, 10),
        ("a", "COMPLETED", 10, 20),
        ("a", "COMPLETED", 30, 40),
        ("a", None, 0, 60),
    ]
    runs += [
        ("a", "COMPLETED", 55, 50),
        ("a", "COMPLETED", None, 60),
        (None, "COMPLETED", 0, 60),
    ]
    checks_df = table(
        spark, "entry_checks", "commit_sha status started_at completed_at", *runs * 2
    )
    assert collect_sorted_rows(wait_breakdown(entries_df, checks_df)) == [
        (*QUEUE, 7, timestamp_at(0), 3600, 0, 30 * 60, 10 * 60, 20 * 60),
        (*QUEUE, 8, timestamp_at(0), 600, 600, 0, 0, 0),
    ]


@pytest.mark.parametrize("share", [0.001, 1], ids=["split", "whole"])
def test_ci_concurrency_deduplicates_and_treats_adjacent_runs_as_non_overlapping(
    spark, monkeypatch, share
):
    monkeypatch.setattr("queuelens.operators.skew.PARTITION_SHARE", share)
    runs = [
        ("a", None, 0, 30),
        ("a", "Unknown", 0, 30),
        (None, None, 0, 30),
        ("a", "test", 30, 60),
    ]
    runs += [
        ("b", "test", 30, 150),
        ("a", "lint", 40, 40),
        ("a", "lint", None, 50),
        ("a", "lint", 10, None),
    ]
    rows = [
        (repository, *run) for repository in ("x", "y", "z", None) for run in runs * 2
    ]
    checks_df = table(
        spark,
        "entry_checks",
        "repository commit_sha check_name started_at completed_at",
        *rows,
    )
    expected_hourly_rows = [
        (timestamp_at(0), 4, 7200, 2),
        (timestamp_at(60), 1, 3600, 1),
        (timestamp_at(120), 1, 1800, 1),
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert collect_sorted_rows(ci_concurrency(checks_df)) == [
            (repository, *row) for repository in "xyz" for row in expected_hourly_rows
        ]


def test_successful_rerun_clears_failure_unless_completion_times_tie(spark):
    check_rows = [
        ("a", "FAILURE", 0),
        ("b", "FAILURE", 1),
        ("b", "SUCCESS", 2),
        ("c", "FAILURE", 10),
    ]
    check_rows += [
        ("d", "SUCCESS", 20),
        ("d", "failure", 20),
        ("e", "CANCELLED", 25),
        ("f", "SUCCESS", 40),
    ]
    check_rows += [("g", "FAILURE", 50), ("h", "FAILURE", 5000)]
    assert collect_sorted_rows(
        check_breakages(
            table(
                spark, "entry_checks", "commit_sha conclusion completed_at", *check_rows
            )
        )
    ) == [
        (*QUEUE, "Unknown", "c", timestamp_at(10), 2, timestamp_at(40), 30),
        (*QUEUE, "Unknown", "g", timestamp_at(50), 2, None, None),
    ]


def test_failure_groups_merge_transitively_at_20_percent_similarity_or_higher(spark):
    failed_commits_by_check = {
        "a": "12",
        "b": "1234",
        "c": "34ABCDEF",
        "d": "EFGHI",
        "x": "1Z",
        "y": "GH",
        "z": "HI",
    }
    failures = [
        (name, commit, "FAILURE")
        for name, commits in failed_commits_by_check.items()
        for commit in commits
    ]
    groups_df = failure_groups(
        table(spark, "entry_checks", "check_name commit_sha conclusion", *failures)
    )
    assert (
        "".join(
            group
            for _, group in collect_sorted_rows(
                groups_df.select("check_name", "group_name")
            )
        )
        == "aaadxdd"
    )
