"""Test status page rendering using synthetic API responses."""

import re
from datetime import datetime

from queuelens.jobs.snapshots import run_status_text
from queuelens.plans.status import SEPARATOR, run_queue_status_view, render_status_pages
from queuelens.sources.schemas import TABLE_SCHEMAS


def response(response_id, branch, nodes, http_status=200):
    return {
        "response_id": response_id,
        "repo_owner": "acme",
        "repo_name": "app",
        "branch": branch,
        "polled_at": datetime(2026, 1, 10, 12, response_id, 0, 900_000),
        "http_status": http_status,
        "body": {"data": {"repository": {"mergeQueue": {"entries": {"nodes": nodes}}}}},
    }


def collect_status_pages(spark, *responses):
    pages_df = render_status_pages(
        spark.createDataFrame(responses, TABLE_SCHEMAS["api_responses"])
    )
    return dict(pages_df.select("branch", "page").collect())


def test_page_shows_entries_summaries_and_previews(spark):
    checks = [
        {
            "name": "build",
            "status": "COMPLETED",
            "conclusion": "success",
            "startedAt": "2026-01-10T11:05:00Z",
        },
        {
            "name": "test",
            "status": "COMPLETED",
            "conclusion": "FAILURE",
            "startedAt": "2026-01-10T12:01:00+01:00",
        },
        {"name": "lint", "status": "completed", "conclusion": "CANCELLED"},
        {"name": "docs", "status": "COMPLETED", "conclusion": "SKIPPED"},
        {"name": "pack", "status": "IN_PROGRESS"},
        {"context": "gate", "state": "PENDING"},
        None,
        *[{"name": "wait", "status": "QUEUED"}] * 5,
    ]
    head_entry = {
        "position": 1,
        "state": "AWAITING_CHECKS",
        "estimatedTimeToMerge": 3759,
        "enqueuedAt": "2026-01-10T10:32:00Z",
        "headCommit": {
            "oid": "0123456789",
            "statusCheckRollup": {"state": "PENDING", "contexts": {"nodes": checks}},
        },
        "pullRequest": {
            "number": 7,
            "title": "Cut 5%s",
            "author": {"login": "ada"},
            "url": "https://code.example/7",
        },
    }
    expected = f"""\
{SEPARATOR}
Merge Queue Status for acme/app (main)
Timestamp: 2026-01-10 12:02:00
{SEPARATOR}

Total PRs in queue: 2

[1] PR #7: Cut 5%s
    Author: ada
    Position in queue: 1
    State: AWAITING_CHECKS
    PR URL: https://code.example/7
    Time in queue: 1.5 hours
    Enqueued at: 2026-01-10T10:32:00Z
    Estimated time to merge: 3759 seconds (~62 minutes)
    Commit: 0123456
    CI Status (Overall: PENDING):
      - CI started at: 2026-01-10T11:01:00Z
      - Total checks: 12
      - Running: 1
      - Completed: 4
      - Queued: 5
      Check details:
        ✓ build: SUCCESS
        ✗ test: FAILURE
        ⊘ lint: CANCELLED
        ? docs: SKIPPED
        ▶ pack: IN_PROGRESS
        ? gate: PENDING
        ? Unknown: UNKNOWN
        ⏸ wait: QUEUED
        ⏸ wait: QUEUED
        ⏸ wait: QUEUED
        ... and 2 more

[2] PR #N/A: N/A
    Author: N/A
    Position in queue: N/A
    State: N/A
    PR URL: N/A

{SEPARATOR}"""
    assert collect_status_pages(
        spark, response(2, "main", [head_entry, None]), response(1, "main", [])
    ) == {"main": expected}


def test_page_distinguishes_empty_queue_from_unreachable_queue(spark):
    pages = collect_status_pages(
        spark,
        response(1, "idle", []),
        response(2, "down", [None]),
        response(3, "down", [None], 502),
    )
    assert pages["idle"].splitlines()[4:] == [
        "",
        "No entries in merge queue.",
        "",
        SEPARATOR,
    ]
    assert pages["down"].splitlines()[4:] == [
        "",
        "Merge queue not accessible (http_error).",
        "",
        SEPARATOR,
    ]


def test_writes_one_file_per_queue_matching_status_view(
    spark, awkward_dir, awkward_tables, tmp_path
):
    pages = {
        row[:2]: row.page
        for row in run_status_text(spark, awkward_dir, str(tmp_path)).collect()
    }
    assert set(pages) == {
        (f"{r['repo_owner']}/{r['repo_name']}", r["branch"])
        for r in awkward_tables["api_responses"]
    }
    written_pages = [
        file.read_text("utf-8") for file in tmp_path.glob("status/queue=*/*.txt")
    ]
    assert sorted(written_pages) == sorted(f"{page}\n" for page in pages.values())
    for row in run_queue_status_view(spark, awkward_dir).collect():
        page = pages[row.repository, "main"]
        assert len(re.findall(r"^\[\d+\] PR", page, re.MULTILINE)) == row.total_prs
        assert (
            row.ordinal == 0
            or f"[{row.ordinal}] PR #{row.pr_number}: {row.pr_title}\n" in page
        )
