"""Tests for the CLI commands on plain file directories. All snapshots, valid or corrupt, are synthetic."""

import json
import os
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from queuelens.catalog import all_queries, sql_definition
from queuelens.cli import build_parser, main
from queuelens.sources.report_lines import HEADER
from tests.helpers import (
    Stop,
    assert_matches_definition,
    data_files,
    collect_rows,
    run_sql,
)


def queued(estimated_seconds, ci_started_at):
    return {
        "estimated_time_to_merge_seconds": estimated_seconds,
        "ci_status": {"ci_started_at": ci_started_at},
    }


POLLS = {
    "b/merge_queue_20260110_030000.json": ("2026-01-10T03:00:01.999900", []),
    "a/merge_queue_20260110_040000.json": (
        "2026-01-10T04:00:30",
        [queued(5553, "2026-01-10T03:59:00Z")],
    ),
    "a/merge_queue_20260110_090000.json": (
        "2026-01-10T11:40:00+02:00",
        [queued(600, "2026-01-10T09:40:01Z"), queued(0, "2026-01-10T09:00:00Z")],
    ),
    "b/merge_queue_20260110_090000.json": (
        "2026-01-10T09:10:00Z",
        [queued(None, "2026-01-10T09:10:00Z")],
    ),
}
EXPECTED_REPORT_LINES = [
    "2026-01-09,19:00:01,0,,",
    "2026-01-09,20:00:30,1,92.55,1.5",
    "2026-01-10,01:40:00,2,0.0,",
    "2026-01-10,01:10:00,1,,0.0",
]


def write_file(base_dir, name, content):
    (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
    (base_dir / name).write_text(content)


@pytest.fixture
def stats(spark, tmp_path):
    stats_dir = tmp_path / "stats"
    for name, (timestamp, entries) in POLLS.items():
        write_file(
            stats_dir,
            name,
            json.dumps({"timestamp": timestamp, "entries": entries}, indent=2),
        )
    write_file(stats_dir, "a/merge_queue_cut.json", '{"timestamp": "2026-')
    write_file(stats_dir, "a/merge_queue_zero.json", "")
    write_file(stats_dir, "a/notes.txt", "not a snapshot")
    return stats_dir


def command(name, **options):
    return main(
        [
            name,
            *(
                f"--{option.replace('_', '-')}={value}"
                for option, value in options.items()
            ),
        ]
    )


def read_csv_lines(csv_dir):
    parts = [
        part.read_text().splitlines() for part in sorted(csv_dir.glob("part-*.csv"))
    ]
    assert {part[0] for part in parts} == {HEADER}
    return [line for part in parts for line in part[1:]]


def test_report_is_sorted_by_file_name_and_records_skipped_files(
    spark, stats, tmp_path, capsys
):
    assert command("report", snapshots=stats, output=tmp_path) == 0
    assert read_csv_lines(tmp_path / "report") == EXPECTED_REPORT_LINES
    skipped = (
        spark.read.parquet(str(tmp_path / "skipped_files"))
        .select("reason", "content")
        .collect()
    )
    assert dict(skipped) == {"empty": "", "malformed": '{"timestamp": "2026-'}
    assert "|4|1.0|46.3|0.8|" in capsys.readouterr().out.replace(" ", "")


def test_rerun_replaces_report_without_deleting_files(stats, tmp_path):
    write_file(tmp_path, "keep.txt", "mine")
    command("report", snapshots=stats, output=tmp_path)
    command("report", snapshots=stats / "b", output=tmp_path)
    assert read_csv_lines(tmp_path / "report") == [
        EXPECTED_REPORT_LINES[0],
        EXPECTED_REPORT_LINES[3],
    ]
    assert (tmp_path / "keep.txt").read_text() == "mine"
    assert [
        read_csv_lines(backup_dir) for backup_dir in tmp_path.glob("_replaced/*/report")
    ] == [EXPECTED_REPORT_LINES]


@pytest.mark.parametrize("names", [[], ["merge_queue_1.json"]])
def test_no_report_without_a_valid_file(spark, tmp_path, caplog, names):
    (tmp_path / "stats").mkdir()
    for name in names:
        write_file(tmp_path / "stats", name, "{}")
    assert command("report", snapshots=tmp_path / "stats", output=tmp_path) == 0
    assert not (tmp_path / "report").exists() and "no report was written" in caplog.text


@pytest.mark.parametrize(
    ("name", "option"),
    [
        ("report", "snapshots"),
        ("report_archive", "archive"),
        ("charts", "reports"),
        ("poll_gaps", "data_dir"),
        ("stream_report", "data_dir"),
    ],
)
def test_command_fails_on_missing_input(spark, tmp_path, capsys, name, option):
    assert command(name, **{option: tmp_path / "missing"}, output=tmp_path) == 1
    assert "does not exist" in capsys.readouterr().err


def test_charts_read_generated_report(spark, stats, tmp_path):
    command("report", snapshots=stats, output=tmp_path)
    command("charts", reports=tmp_path / "report", output=tmp_path / "new/charts")
    grid = spark.read.parquet(str(tmp_path / "new/charts/hour_chart")).collect()
    assert len(grid) == 48
    assert {
        (row.date_pst, row.hour_pst): row.num_prs
        for row in grid
        if row.num_prs or row.is_labelled
    } == {
        (date(2026, 1, 9), 20): 1,
        (date(2026, 1, 10), 1): 2,
    }
    assert len(list((tmp_path / "new/charts/images").rglob("*.svg"))) == 4


def test_follow_processes_every_file_and_its_report_can_be_charted(
    spark, stats, tmp_path
):
    (stats / "b").rename(stats / "_b")
    (stats / "a").rename(stats / ".a")
    command("follow", snapshots=stats, output=tmp_path)
    skipped = (
        spark.read.parquet(str(tmp_path / "live_skipped_files"))
        .select("reason", "content")
        .collect()
    )
    assert dict(skipped) == {"empty": "", "malformed": '{"timestamp": "2026-'}
    command("charts", reports=tmp_path / "live_report", output=tmp_path)
    grid = (
        spark.read.parquet(str(tmp_path / "hour_chart")).filter("polls > 0").collect()
    )
    cells = {(row.report_path[-2:], row.hour_pst): row.num_prs for row in grid}
    assert cells == {("_b", 19): 0, (".a", 20): 1, (".a", 1): 2, ("_b", 1): 1}
    assert len(list((tmp_path / "images").rglob("*.svg"))) == 7


def test_follow_with_interval_rescans_input_directory(
    spark, stats, tmp_path, monkeypatch
):
    sleep_calls = []

    def fake_sleep(seconds):
        if sleep_calls:
            raise Stop
        sleep_calls.append(seconds)
        write_file(stats, "merge_queue_0.json", '{"timestamp": "2026-01-01T08:00:00"}')

    monkeypatch.setattr(
        "queuelens.streaming.report.time",
        SimpleNamespace(sleep=fake_sleep, monotonic=lambda: 0),
    )
    with pytest.raises(Stop):
        command("follow", snapshots=stats, output=tmp_path, every="30 minutes")
    assert (
        sleep_calls,
        spark.read.csv(str(tmp_path / "live_report"), header=True).count(),
    ) == ([1800], len(POLLS) + 1)


def test_charts_read_hidden_directories_and_report_missing_data(
    spark, tmp_path, capsys
):
    for name in ("_old/report.csv", "_replaced/1/report.csv", ".swap.csv"):
        write_file(tmp_path / "reports", name, HEADER)
    with pytest.warns(UserWarning, match="Skipped 1 file"):
        command("charts", reports=tmp_path / "reports", output=tmp_path)
    stdout = capsys.readouterr().out
    assert (
        "nothing was drawn" in stdout
        and "No data available for CI runtime graph in 1 report(s)." in stdout
    )


@pytest.mark.parametrize(
    ("job", "direct"),
    [("snapshot_export", "export_report"), ("snapshot_rebuild", "history_report")],
)
def test_report_of_exported_snapshots_is_sorted_by_poll_time(
    spark, awkward_dir, tmp_path, job, direct
):
    command(job, data_dir=awkward_dir, output=tmp_path)
    write_file(
        tmp_path / "snapshots", "part-99999-damaged.json", '{"timestamp": "2026-'
    )
    command("report", snapshots=tmp_path / "snapshots", output=tmp_path)
    lines = [line.split(",") for line in read_csv_lines(tmp_path / "report")]
    expected = collect_rows(run_sql(awkward_dir, sql_definition(direct)))
    assert [line[:2] for line in lines] == sorted(
        [row["date_pst"], row["time_pst"]] for row in expected
    )
    assert sorted(float(line[3]) for line in lines if line[3]) == pytest.approx(
        sorted(
            minutes
            for row in expected
            if (minutes := row["estimated_clear_time_minutes"]) is not None
        )
    )
    assert [
        row.reason
        for row in spark.read.parquet(str(tmp_path / "skipped_files")).collect()
    ] == ["malformed"]


def test_archive_report_matches_source_file_report(stats, tmp_path):
    command("compact", snapshots=stats, output=tmp_path)
    command("report_archive", archive=tmp_path / "archive", output=tmp_path)
    assert read_csv_lines(tmp_path / "report") == EXPECTED_REPORT_LINES


def test_follow_reads_only_new_files_regardless_of_modification_time(
    spark, stats, tmp_path
):
    command("follow", snapshots=stats, output=tmp_path)
    initial_files = data_files(tmp_path / "live_report")
    write_file(
        stats,
        "a/merge_queue_0.json",
        '{"timestamp": "2026-01-01T08:00:00", "total_prs": 7}',
    )
    os.utime(stats / "a/merge_queue_0.json", (1, 1))
    command("follow", snapshots=stats, output=tmp_path)
    assert initial_files.items() < data_files(tmp_path / "live_report").items()
    rows = spark.read.csv(str(tmp_path / "live_report"), header=True).collect()
    assert sorted((row.batch, row.num_prs) for row in rows) == [
        (0, "0"),
        (0, "1"),
        (0, "1"),
        (0, "2"),
        (1, "7"),
    ]


@pytest.mark.parametrize(
    ("name", "table"), [("load", "queue_snapshots.parquet"), ("compact", "archive")]
)
def test_load_and_compact_write_snapshots_without_modifying_source_files(
    spark, stats, tmp_path, name, table
):
    original_contents = {file: file.read_bytes() for file in stats.rglob("*.*")}
    command(name, snapshots=stats, output=tmp_path)
    assert spark.read.parquet(str(tmp_path / table)).count() == len(POLLS)
    assert {file: file.read_bytes() for file in stats.rglob("*.*")} == original_contents


def test_load_output_is_valid_data_dir_for_queries(spark, stats, tmp_path):
    command("load", snapshots=stats, output=tmp_path / "history")
    command("history_report", data_dir=tmp_path / "history", output=tmp_path)
    rows = spark.read.parquet(str(tmp_path / "history_report")).collect()
    assert sorted(
        [row.date_pst, row.time_pst, str(row.num_prs)] for row in rows
    ) == sorted(line.split(",")[:3] for line in EXPECTED_REPORT_LINES)


def test_loaded_files_can_be_streamed(spark, tmp_path):
    write_file(
        tmp_path / "stats",
        "merge_queue_0.json",
        '{"timestamp": "2026-01-01T08:00:00", "total_prs": 7}',
    )
    command("load", snapshots=tmp_path / "stats", output=tmp_path / "history")
    command("stream_depth_windows", data_dir=tmp_path / "history", output=tmp_path)
    assert [
        row.max_prs
        for row in spark.read.parquet(str(tmp_path / "depth_windows")).collect()
    ] == [7] * 4


def test_status_prints_only_requested_queue(spark, awkward_dir, capsys):
    command("status", data_dir=awkward_dir, repository="acme/app", branch="Main")
    assert re.findall("Status for .*", capsys.readouterr().out) == [
        "Status for acme/app (Main)"
    ]
    command("status", data_dir=awkward_dir, repository="acme/none")
    assert capsys.readouterr().out == "No poll of acme/none (main) has landed.\n"


def test_continuous_collection_reports_match_end_to_end_pipeline(
    spark, awkward_dir, tmp_path
):
    def read_reports(output_dir):
        return {
            queue_dir.name: read_csv_lines(queue_dir)
            for queue_dir in output_dir.glob("reports/queue=*")
        }

    assert command("store_reports", output=tmp_path / "live") == 1
    command("continuous_collection", data_dir=awkward_dir, output=tmp_path / "live")
    command("store_reports", output=tmp_path / "live")
    command("responses_to_hour_chart", data_dir=awkward_dir, output=tmp_path / "chain")
    assert read_reports(tmp_path / "live") == read_reports(tmp_path / "chain") != {}


def test_query_result_is_saved_as_parquet(spark, awkward_dir, tmp_path):
    command("poll_gaps", data_dir=awkward_dir, output=tmp_path)
    assert assert_matches_definition(
        spark.read.parquet(str(tmp_path / "poll_gaps")), "poll_gaps", awkward_dir
    )


def test_query_parameters_are_exposed_as_cli_options(spark, awkward_dir, tmp_path):
    command("queue_status_view", data_dir=awkward_dir, branch="Main", output=tmp_path)
    assert {
        row.repository
        for row in spark.read.parquet(str(tmp_path / "queue_status_view")).collect()
    } == {"acme/app"}
    command("backlog_episodes", data_dir=awkward_dir, min_prs=40, output=tmp_path)
    assert {
        row.avg_prs
        for row in spark.read.parquet(str(tmp_path / "backlog_episodes")).collect()
    } == {40}


def test_help_and_documentation_list_every_query():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_queries())
    docs_text = (Path(__file__).parents[1] / "docs/queries.md").read_text("utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == list(
        all_queries()
    )
