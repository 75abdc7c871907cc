"""Test batch job outputs, idempotency, crash recovery and handling of late-arriving data."""

import gzip
import json
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from queuelens.catalog import sql_definition
from queuelens.jobs import chain
from queuelens.jobs.archive import Archive, History, run_snapshot_compaction
from queuelens.jobs.charts import run_report_read
from queuelens.jobs.retention import BoundedHistory, run_history_retention
from queuelens.jobs.snapshots import (
    run_response_quarantine,
    run_snapshot_export,
    run_snapshot_rebuild,
)
from queuelens.jobs.upserts import (
    StateHistory,
    check_run_table,
    hour_first_table,
    split_into_batches,
    merge_check_runs,
    merge_hour_firsts,
    run_check_runs_upsert,
    run_hour_first_upsert,
)
from queuelens.plans.history import rebuild_documents, run_history_report
from queuelens.plans.report import (
    extract_file_metrics,
    report_rows,
    stored_rollup_audit,
)
from queuelens.sinks.tables import MergeTable
from queuelens.sources.report_lines import read_report_files
from queuelens.sources.schemas import SNAPSHOT_SCHEMA, TABLE_SCHEMAS
from queuelens.sources.snapshot_files import read_snapshot_folder
from tests.awkward_data import write_tables
from tests.helpers import (
    Stop,
    assert_matches_definition,
    assert_same_rows,
    data_files,
    collect_rows,
    run_sql,
    settings,
    simulate_crash_at,
)


def make_table_df(spark, table_name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[table_name])


def make_overlapping_batches(rows):
    """Shuffle the rows and split them into three batches, each overlapping the previous one."""
    rows = random.Random(5).sample(rows, len(rows))
    third = len(rows) // 3
    return [rows[:third], rows[third // 2 : 2 * third], rows[third:]]


def snapshot_file(name, day, checks=1, landed=1):
    """Build a synthetic single-entry snapshot file, polled on the given day of January."""
    entries = [{"pr_number": 1, "ci_status": {"checks": [{"name": "build"}] * checks}}]
    content = (
        json.dumps({"timestamp": f"2026-01-{day:02d}T12:00:00", "entries": entries})
        if day
        else "{"
    )
    return f"merge_queue_{name}.json", datetime(2026, 2, landed), content


def test_exported_documents_contain_response_entries_and_checks(
    spark, awkward_dir, tmp_path
):
    exported = run_snapshot_export(spark, awkward_dir, str(tmp_path))
    entries = exported.select(
        "response_id",
        F.posexplode(F.from_json("document", SNAPSHOT_SCHEMA)["entries"]).alias(
            "i", "e"
        ),
    )
    checks = entries.selectExpr(
        "response_id",
        "i AS entry_index",
        "posexplode(e.ci_status.checks) AS (check_index, c)",
    )
    checks = checks.select(
        "response_id", "entry_index", "check_index", "c.*"
    ).withColumnRenamed("name", "check_name")
    assert assert_matches_definition(checks, "check_normalise", awkward_dir)
    summaries = entries.filter("e.commit IS NOT NULL").selectExpr(
        "response_id",
        "i AS entry_index",
        "e.commit.sha AS commit_sha",
        "e.ci_status.* EXCEPT (checks)",
    )
    summaries = summaries.withColumn(
        "ci_started_at", F.col("ci_started_at").cast("timestamp_ntz")
    )
    assert assert_matches_definition(summaries, "ci_rollup", awkward_dir)


def test_export_filters_by_branch(spark, awkward_dir):
    assert {
        row.branch
        for row in run_snapshot_export(spark, awkward_dir, branch="Main").collect()
    } == {"Main"}


def test_failed_fetches_are_quarantined(spark, awkward_dir, tmp_path):
    run_response_quarantine(spark, awkward_dir, str(tmp_path))
    quarantined = spark.read.parquet(str(tmp_path / "failed_fetches"))
    assert assert_matches_definition(quarantined, "response_quarantine", awkward_dir)


def test_rebuilt_documents_are_valid_and_reproduce_history_report(
    spark, awkward_dir, tmp_path
):
    run_snapshot_rebuild(spark, awkward_dir, str(tmp_path))
    files = spark.read.text(str(tmp_path / "snapshots")).selectExpr(
        "concat('merge_queue_', get_json_object(value, '$.snapshot_id'), '.json') AS file_path",
        "cast(NULL AS TIMESTAMP_NTZ) AS modified_at",
        "value AS content",
    )
    file_report = report_rows(extract_file_metrics(files)).drop("num_prs")
    history_report = run_history_report(spark, awkward_dir).withColumn(
        "file_path", F.format_string("merge_queue_%d.json", "snapshot_id")
    )
    assert_same_rows(
        collect_rows(file_report),
        collect_rows(history_report.select(*file_report.columns)),
    )
    assert stored_rollup_audit(files).collect() == []


def test_rebuilt_documents_are_gzipped_and_readable_alongside_uncompressed_files(
    spark, awkward_dir, tmp_path
):
    rebuilt = run_snapshot_rebuild(spark, awkward_dir, str(tmp_path))
    decompressed = b"".join(
        gzip.decompress(part.read_bytes())
        for part in (tmp_path / "snapshots").glob("part-*")
    )
    assert len(decompressed.splitlines()) == rebuilt.count() > 0
    (tmp_path / "snapshots/part-99999.json").write_bytes(decompressed)
    actual = [
        row.content.encode()
        for row in read_snapshot_folder(spark, str(tmp_path / "snapshots")).collect()
    ]
    assert sorted(actual) == sorted(decompressed.splitlines() * 2)


def test_rebuilt_entry_without_commit_ci_state_or_checks_has_null_ci_status(spark):
    snapshot = {"snapshot_id": 1, "taken_at": datetime(2026, 1, 1)}
    entries = [snapshot | {"entry_index": index} for index in (0, 1, 1)]
    checks = [
        snapshot | {"entry_index": index, "check_index": 0} for index in (1, 1, 2)
    ]
    tables = {
        "queue_snapshots": [snapshot],
        "queue_entries": entries,
        "entry_checks": checks,
    }
    (document,) = rebuild_documents(
        *(make_table_df(spark, name, rows) for name, rows in tables.items())
    ).collect()
    entry_without_checks, entry_with_checks = document.entries
    assert (
        entry_without_checks.ci_status is None
        and entry_with_checks.ci_status.total_checks == 1
    )


def test_report_lines_are_routed_to_typed_table_or_quarantine(
    spark, awkward_dir, awkward_tables, tmp_path
):
    kinds = {
        row[:2]: row.kind
        for row in run_report_read(spark, awkward_dir, str(tmp_path)).collect()
    }
    typed_rows = spark.read.parquet(str(tmp_path / "report_rows")).collect()
    assert sorted(row[:2] for row in typed_rows) == sorted(
        key for key, kind in kinds.items() if kind == "data"
    )
    invalid = [
        line
        for line in awkward_tables["report_lines"]
        if kinds[line["report_path"], line["line_no"]] == "bad"
    ]
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "bad_lines"))), invalid
    )


def test_line_numbers_are_contiguous_across_splits_and_part_files(spark, tmp_path):
    lines = [f"line {line_no}\r" for line_no in range(1, 601)]
    (tmp_path / "one + all.csv").write_text("\n".join(lines), newline="")
    (tmp_path / "parts").mkdir()
    (tmp_path / "parts/part-99999.csv").write_text(
        "\n".join(lines[:250]) + "\n", newline=""
    )
    (tmp_path / "parts/part-100000.csv").write_text(
        "\n".join(lines[250:]) + "\n", newline=""
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = sorted(map(tuple, read_report_files(spark, str(tmp_path)).collect()))
    report_paths = (f"file:{tmp_path}/one + all.csv", f"file:{tmp_path}/parts")
    assert actual == [
        (path, line_no, line)
        for path in report_paths
        for line_no, line in enumerate(lines, 1)
    ]


def test_pipeline_recovers_from_crash_and_handles_multi_file_reports(
    spark, awkward_dir, tmp_path
):
    with simulate_crash_at(chain, "hour_grid"), pytest.raises(Stop):
        chain.run_responses_to_hour_chart(spark, awkward_dir, str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        chart = chain.run_responses_to_hour_chart(spark, awkward_dir, str(tmp_path))
    assert assert_matches_definition(chart, "responses_to_hour_chart", awkward_dir)
    assert (
        max(
            len(list(queue_dir.glob("*.csv")))
            for queue_dir in (tmp_path / "reports").glob("queue=*")
        )
        > 1
    )


def test_reloading_file_replaces_its_rows_across_partitions_and_quarantine(
    spark, tmp_path
):
    history = History(spark, str(tmp_path))
    initial = [
        snapshot_file("moves", 1, 3),
        snapshot_file("breaks", 2),
        snapshot_file("heals", None),
    ]
    history.load(
        make_table_df(
            spark,
            "snapshot_files",
            [*initial, snapshot_file("near", 2), snapshot_file("far", 9)],
        )
    )
    unaffected_files = data_files(
        tmp_path / "entry_checks.parquet/taken_date=2026-01-09"
    )

    updates = [
        snapshot_file("moves", 3, 2),
        snapshot_file("breaks", None),
        snapshot_file("heals", 2, 0),
    ]
    history.load(make_table_df(spark, "snapshot_files", updates))
    loaded = {
        row.file_path[12:-5]: (row.taken_date.day, row.check_rows)
        for row in history.inventory().collect()
    }
    assert loaded == {"moves": (3, 2), "heals": (2, 0), "near": (2, 1), "far": (9, 1)}
    assert (history.entries.read().count(), history.checks.read().count()) == (4, 4)
    assert [row[:2] for row in history.quarantine.read().collect()] == [
        ("merge_queue_breaks.json", "malformed")
    ]
    assert (
        data_files(tmp_path / "entry_checks.parquet/taken_date=2026-01-09")
        == unaffected_files
        != {}
    )


def test_load_can_be_retried_after_partial_failure(spark, tmp_path):
    history = History(spark, str(tmp_path))
    history.load(
        make_table_df(
            spark, "snapshot_files", [snapshot_file("a", 1, 3), snapshot_file("b", 1)]
        )
    )
    updates = make_table_df(spark, "snapshot_files", [snapshot_file("a", 2, 2)])
    with simulate_crash_at(MergeTable, "replace", after=2), pytest.raises(Stop):
        history.load(updates)
    history.load(updates)
    assert sorted(row.taken_date.day for row in history.entries.read().collect()) == [
        1,
        2,
    ]
    assert sorted(row.taken_date.day for row in history.checks.read().collect()) == [
        1,
        2,
        2,
    ]


def test_load_splits_date_partition_across_tasks_by_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("queuelens.jobs.archive.TEXT_BYTES_PER_TASK", 20_000)
    files = [
        snapshot_file(f"{day}_{n}", day, checks)
        for day, checks in ((1, 100), (2, 1))
        for n in range(40)
    ]
    History(spark, str(tmp_path)).load(make_table_df(spark, "snapshot_files", files))
    assert len(data_files(tmp_path / "entry_checks.parquet/taken_date=2026-01-01")) > 2
    assert len(data_files(tmp_path / "entry_checks.parquet/taken_date=2026-01-02")) == 1


def test_load_handles_invalid_files_and_assigns_duplicate_paths_one_id(spark, tmp_path):
    history = History(spark, str(tmp_path))
    mtime = datetime(2026, 2, 1)
    # Synthetic corrupt files.
    invalid_files = [
        ("merge_queue_null.json", mtime, None),
        ("merge_queue_blank.json", mtime, ""),
        (None, mtime, "{"),
    ]
    history.load(make_table_df(spark, "snapshot_files", invalid_files))
    assert history.inventory().isEmpty() and history.quarantine.read().count() == 2

    duplicates = [
        snapshot_file("a", 1, 2),
        snapshot_file("a", 1, 2),
        snapshot_file("a", 2, 0),
    ]
    history.load(make_table_df(spark, "snapshot_files", duplicates))
    loaded = sorted(
        (row.taken_date.day, row.entry_rows, row.check_rows)
        for row in history.inventory().collect()
    )
    assert loaded == [(1, 2, 4), (1, 2, 4), (2, 1, 0)]
    assert history.snapshots.read().select("snapshot_id").distinct().count() == 1


def test_incremental_compaction_matches_full_compaction(
    spark, awkward_dir, awkward_tables, tmp_path
):
    for batch in make_overlapping_batches(awkward_tables["snapshot_files"]):
        Archive(spark, str(tmp_path)).add(make_table_df(spark, "snapshot_files", batch))
    files_before = data_files(tmp_path)
    result = run_snapshot_compaction(spark, awkward_dir, str(tmp_path))
    assert assert_matches_definition(result, "snapshot_compaction", awkward_dir)
    assert data_files(tmp_path) == files_before


def test_late_duplicate_rewrites_only_its_date_partition(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.add(
        make_table_df(
            spark, "snapshot_files", [snapshot_file("a", 1), snapshot_file("b", 2)]
        )
    )
    unaffected_files = data_files(tmp_path / "archive/taken_date=2026-01-02")
    archive.add(
        make_table_df(
            spark, "snapshot_files", [snapshot_file("z", 1, checks=4, landed=9)]
        )
    )
    row = archive.polls.read().filter(F.col("taken_date") == date(2026, 1, 1)).first()
    assert (
        row.file_path,
        row.copies,
        len(row.document.entries[0].ci_status.checks),
    ) == ("merge_queue_z.json", 2, 4)
    assert data_files(tmp_path / "archive/taken_date=2026-01-02") == unaffected_files
    assert len(unaffected_files) == 1


@pytest.mark.parametrize("steps", [1, 2, 3])
def test_archive_matches_full_rebuild_after_file_updates_and_crash(
    spark, tmp_path, steps
):
    initial = [
        snapshot_file("grows", 1),
        snapshot_file("moves", 2, 5, landed=2),
        snapshot_file("heir", 2, 2),
    ]
    initial += [
        snapshot_file("breaks", 4),
        snapshot_file("kept", 5, 7, landed=2),
        snapshot_file("spare", 5),
    ]
    updates = [
        snapshot_file("grows", 1, 3, landed=9),
        snapshot_file("moves", 3, 6, landed=9),
    ]
    updates += [
        snapshot_file("breaks", None, landed=9),
        snapshot_file("spare", None, landed=9),
        snapshot_file("kept", 6),
    ]
    archive = Archive(spark, str(tmp_path))
    archive.add(make_table_df(spark, "snapshot_files", initial))
    with simulate_crash_at(MergeTable, "replace", after=steps), pytest.raises(Stop):
        archive.add(make_table_df(spark, "snapshot_files", updates))
    archive.add(make_table_df(spark, "snapshot_files", updates))
    check_count_expr = "size(document.entries[0].ci_status.checks)"
    polls = archive.polls.read().selectExpr(
        "day(taken_date)", "substring(file_path, 13)", "copies", check_count_expr
    )
    expected = [
        (1, "grows.json", 1, 3),
        (2, "heir.json", 1, 2),
        (3, "moves.json", 1, 6),
        (5, "kept.json", 1, 7),
    ]
    assert sorted(map(tuple, polls.collect())) == expected


def test_snapshot_ids_increase_in_load_order_and_are_stable_per_path(spark, tmp_path):
    history = History(spark, str(tmp_path))
    history.load(
        make_table_df(
            spark,
            "snapshot_files",
            [snapshot_file("z", 1), snapshot_file("20260101", 1, landed=2)],
        )
    )
    updates = make_table_df(
        spark,
        "snapshot_files",
        [snapshot_file("z", 2, landed=9), snapshot_file("a", 1, landed=3)],
    )
    with simulate_crash_at(MergeTable, "replace"), pytest.raises(Stop):
        history.load(updates)
    history.load(updates)
    for table in (history.snapshots, history.checks):
        ids = {row.file_path[12:-5]: row.snapshot_id for row in table.read().collect()}
        assert ids == {"z": 1, "20260101": 2, "a": 3}


def test_retention_recovers_from_crash_when_rerun_with_additional_rows(
    spark, awkward_dir, awkward_tables, tmp_path
):
    subset_dir = write_tables(
        tmp_path / "earlier",
        awkward_tables | {"entry_checks": awkward_tables["entry_checks"][::2]},
    )
    run_history_retention(spark, subset_dir, str(tmp_path), keep_days=1)
    with simulate_crash_at(MergeTable, "drop_partitions", after=1), pytest.raises(Stop):
        run_history_retention(spark, awkward_dir, str(tmp_path), keep_days=1)
    daily_summary = run_history_retention(
        spark, awkward_dir, str(tmp_path), keep_days=1
    )
    expected = collect_rows(
        run_sql(
            awkward_dir,
            sql_definition("history_retention").replace("::DATE - 7", "::DATE - 1"),
        )
    )
    assert_same_rows(collect_rows(daily_summary), expected)
    assert {row["expired"] for row in expected} == {True, False}


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**6])
def test_rows_are_deduplicated_and_stored_by_snapshot_queue_and_date(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    def make_row(snapshot_id, check_index, branch, day):
        poll = {
            "snapshot_id": snapshot_id,
            "repository": "a/b",
            "branch": branch,
            "taken_at": datetime(2026, 1, day),
        }
        return poll | {"entry_index": 0, "check_index": check_index}

    monkeypatch.setattr("queuelens.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    polls = [make_row(snapshot_id, 0, "main", 1) for snapshot_id in (1, 1, 2, 3)]
    checks = [
        *polls,
        make_row(1, 1, "Main", 1),
        make_row(2, 1, "main", 2),
        make_row(2, 1, "main", 2),
        make_row(9, 0, "dev", 3),
    ]
    history = BoundedHistory(spark, str(tmp_path))
    history.store(
        make_table_df(spark, "queue_snapshots", polls),
        make_table_df(spark, "queue_entries", []),
        make_table_df(spark, "entry_checks", checks),
    )
    select_exprs = (
        "snapshot_id",
        "check_index",
        "branch",
        "stated_queue.branch",
        "day(taken_date)",
    )
    assert sorted(
        map(tuple, history.tables["checks"].read().selectExpr(*select_exprs).collect())
    ) == [
        (1, 0, "main", "main", 1),
        (1, 1, "main", "Main", 1),
        (2, 0, "main", "main", 1),
        (2, 1, "main", "main", 1),
        (3, 0, "main", "main", 1),
        (9, 0, "dev", "dev", 3),
    ]


def test_expired_date_counts_late_files_without_double_counting_reloads(
    spark, tmp_path
):
    files = [snapshot_file("old", 1, 3), snapshot_file("new", 8)]
    history = BoundedHistory(spark, str(tmp_path))
    for batch in (files, [*files, snapshot_file("late", 1, 2)]):
        History(spark, str(tmp_path)).load(
            make_table_df(spark, "snapshot_files", batch)
        )
        history.expire()
    summary = history.days().selectExpr(
        "day(taken_date)", "expired", "snapshots", "entries", "checks", "rows_left"
    )
    assert sorted(map(tuple, summary.collect())) == [
        (1, True, 2, 2, 5, 0),
        (8, False, 1, 1, 1, 3),
    ]


def test_batches_cover_all_rows_in_ascending_ranges(spark):
    values = [-(2**63), -1, 0, 5, 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in values], "id BIGINT")
    batches = [
        sorted(row.id for row in batch.collect())
        for batch in split_into_batches(df, F.col("id"), 3)
    ]
    assert batches == [values[:1], values[1:4], values[4:]]


@pytest.mark.parametrize(
    ("name", "source", "open_table", "merge", "run"),
    [
        (
            "hour_first_upsert",
            "queue_snapshots",
            hour_first_table,
            merge_hour_firsts,
            run_hour_first_upsert,
        ),
        (
            "check_runs_upsert",
            "entry_checks",
            check_run_table,
            merge_check_runs,
            run_check_runs_upsert,
        ),
    ],
)
def test_upserts_are_independent_of_batching(
    spark, awkward_dir, awkward_tables, tmp_path, name, source, open_table, merge, run
):
    for batch in make_overlapping_batches(awkward_tables[source]):
        merge(make_table_df(spark, source, batch), open_table(spark, str(tmp_path)))
    files_before = data_files(tmp_path)
    assert assert_matches_definition(
        run(spark, awkward_dir, str(tmp_path), batches=3), name, awkward_dir
    )
    assert data_files(tmp_path) == files_before


def test_late_snapshot_with_earlier_file_name_updates_only_its_hour(spark, tmp_path):
    def make_row(snapshot_id, day, file_name, total_prs):
        return (
            snapshot_id,
            "acme/app",
            "main",
            datetime(2026, 1, day, 12),
            file_name,
            total_prs,
            datetime(2026, 2, 1),
        )

    table = hour_first_table(spark, str(tmp_path))
    merge_hour_firsts(
        make_table_df(
            spark, "queue_snapshots", [make_row(1, 1, "b", 4), make_row(2, 2, "c", 5)]
        ),
        table,
    )
    unaffected_files = data_files(tmp_path / "hour_first/date_pst=2026-01-02")
    merge_hour_firsts(
        make_table_df(spark, "queue_snapshots", [make_row(3, 1, "a", None)]), table
    )
    assert sorted(row[4:] for row in table.read().collect()) == [
        (2, "c", 5, 1),
        (3, "a", None, 2),
    ]
    assert (
        data_files(tmp_path / "hour_first/date_pst=2026-01-02")
        == unaffected_files
        != {}
    )


def test_late_entries_update_state_history(
    spark, awkward_dir, awkward_tables, tmp_path
):
    history = StateHistory(spark, str(tmp_path))
    *initial_batches, late_batch = make_overlapping_batches(
        awkward_tables["queue_entries"]
    )
    for batch in initial_batches:
        history.merge(make_table_df(spark, "queue_entries", batch))
    with simulate_crash_at(MergeTable, "replace"), pytest.raises(Stop):
        history.merge(make_table_df(spark, "queue_entries", late_batch))
    history.merge(make_table_df(spark, "queue_entries", late_batch))
    assert assert_matches_definition(
        history.versions.read().drop("enqueued_date"),
        "entry_state_history",
        awkward_dir,
    )

    entry = next(row for row in late_batch if row["pr_number"] and row["enqueued_at"])
    files_before = data_files(tmp_path / "state_versions")
    history.merge(
        make_table_df(
            spark, "queue_entries", [{**entry, "snapshot_id": 10**6, "state": "LOCKED"}]
        )
    )
    changed_files = (
        files_before.items() ^ data_files(tmp_path / "state_versions").items()
    )
    assert {Path(file).parent.name for file, _ in changed_files} == {
        f"enqueued_date={entry['enqueued_at'].date()}"
    }
