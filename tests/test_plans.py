"""Test the physical plan properties that determine how the queries scale."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from queuelens.catalog import all_queries
from queuelens.jobs.archive import run_history_load
from queuelens.jobs.retention import run_history_retention
from queuelens.jobs.snapshots import run_snapshot_rebuild
from queuelens.jobs.upserts import split_into_date_batches, run_check_runs_upsert
from queuelens.plans.ci_time import ci_concurrency
from queuelens.plans.history import read_history, rebuild_documents
from queuelens.plans.waits import wait_breakdown
from tests.helpers import noting_plans, noting_shuffles, settings, count_shuffled_rows

# These queries broadcast one row per cluster and a few rows per expired date, respectively.
BOUNDED_BROADCASTS = {"queue_shape_clusters", "history_retention"}
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def plan_of(spark, awkward_dir, capsys, monkeypatch):
    monkeypatch.setattr("queuelens.operators.joins.BROADCAST_BYTES", 0)

    def explain(name):
        result = all_queries()[name].run(spark, awkward_dir)
        with settings(spark, NO_BROADCAST_NO_AQE_CONF):
            result.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("broadcasts", [False, True])
def test_plans_have_no_cross_joins_forced_broadcasts_or_python_udfs(
    spark, awkward_dir, monkeypatch, broadcasts
):
    """Inspect the plan of every DataFrame that a query, job or stream checkpoints, writes or returns."""
    df_class = type(spark.range(0))
    violations_per_plan = []
    forbidden_operators = "Cartesian|NestedLoop|EvalPython|InPandas" + (
        "" if broadcasts else "|BroadcastExchange"
    )

    def with_plan_check(operation):
        def check_and_run(df):
            plan = df._jdf.queryExecution().simpleString()
            violations_per_plan.append(
                re.findall(f".*(?:{forbidden_operators}).*", plan)
            )
            return operation(df)

        return check_and_run

    monkeypatch.setattr("queuelens.operators.joins.BROADCAST_BYTES", -1)
    monkeypatch.setattr("queuelens.operators.joins.LISTED_IDS", 0)
    monkeypatch.setattr(df_class, "checkpoint", with_plan_check(df_class.checkpoint))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_check(df_class.write.fget))
    )
    query_names = [
        name for name in all_queries() if (name in BOUNDED_BROADCASTS) == broadcasts
    ]
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), ThreadPoolExecutor(4) as pool:
        list(
            map(
                with_plan_check(id),
                pool.map(
                    lambda name: all_queries()[name].run(spark, awkward_dir),
                    query_names,
                ),
            )
        )
    assert len(violations_per_plan) > 2 * len(query_names) and not list(
        filter(None, violations_per_plan)
    )


def test_ci_concurrency_window_is_partitioned_by_hour_and_block(plan_of):
    assert re.search(
        r"windowspecdefinition\(repository#\d+, hour#\w+, _block#\d+, instant",
        plan_of("ci_concurrency"),
    )


def test_only_latest_responses_are_read_in_full(plan_of):
    plan = plan_of("queue_status_view")
    assert plan.count("ReadSchema") == 1 and re.search(
        r"PushedFilters: .*In\(response_id, ", plan
    )


def test_batch_date_filter_is_pushed_down(spark, awkward_dir, capsys):
    next(
        split_into_date_batches(read_history(spark, awkward_dir)[0], "loaded_at", 2)
    ).explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(loaded_at.*LessThan\(loaded_at",
        capsys.readouterr().out,
    )


@pytest.mark.parametrize("name", ["check_duration_stats", "frequent_failing_checks"])
def test_table_is_scanned_once(plan_of, name):
    assert plan_of(name).count("ReadSchema") == 1


@pytest.mark.parametrize(
    "name", ["backlog_episodes", "ci_concurrency", "rolling_depth", "pr_stays"]
)
def test_table_is_not_rescanned_after_checkpoint(plan_of, name):
    assert "ReadSchema" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["queue_summary", "ingest_counts", "stored_rollup_audit"]
)
def test_each_document_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json") == 1


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("entry_projection", "contexts"),
        ("ci_rollup", "detailsUrl"),
        ("queue_status_view", "detailsUrl"),
        ("pr_lead_time", "title"),
        ("collector_health", "pullRequest"),
        ("history_integrity", "repository"),
        ("flaky_checks", "details_url"),
    ],
)
def test_unused_fields_are_pruned(plan_of, name, unread):
    schemas = re.findall("ReadSchema: .*", plan_of(name))
    assert schemas and not any(unread in schema for schema in schemas)


def test_aggregated_lists_are_not_broadcast_despite_small_source_files(
    spark, awkward_dir, capsys
):
    rebuild_documents(*read_history(spark, awkward_dir)).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_loaded_documents_and_paths_are_not_broadcast(spark, awkward_dir, tmp_path):
    with noting_plans(spark) as plans:
        for run_name in ("first", "again"):
            run_history_load(spark, awkward_dir, str(tmp_path)).write.parquet(
                str(tmp_path / run_name)
            )
    assert plans and not [plan for plan in plans if "Broadcast" in plan]


def test_history_load_shuffles_entries_and_checks_once(spark, awkward_dir):
    with noting_shuffles(spark) as shuffles:
        run_history_load(spark, awkward_dir)
    assert [
        sum(wide_col in columns for columns in shuffles)
        for wide_col in ("pr_title", "details_url")
    ] == [1, 1]


def test_history_retention_shuffles_wide_rows_once(spark, awkward_dir):
    with noting_shuffles(spark) as shuffles:
        run_history_retention(spark, awkward_dir)
    assert [
        sum(wide_col in columns for columns in shuffles)
        for wide_col in ("pr_title", "details_url")
    ] == [1, 1]


def test_check_runs_upsert_shuffles_each_batch_once_to_merge_and_once_to_write(
    spark, awkward_dir
):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), noting_shuffles(spark) as shuffles:
        run_check_runs_upsert(spark, awkward_dir, batches=2)
    assert sum("details_url" in columns for columns in shuffles) == 2 * 2


def test_snapshot_rebuild_shuffles_entries_and_checks_once(spark, awkward_dir):
    with noting_shuffles(spark) as shuffles:
        run_snapshot_rebuild(spark, awkward_dir)
    assert [
        sum(wide_col in columns for columns in shuffles)
        for wide_col in ("pr_title", "details_url")
    ] == [1, 1]


def make_hourly_commits(spark, num_runs):
    """Build rows usable as both entries and checks: one stay per hour, with one commit and 50 overlapping runs."""
    hour_expr = "TIMESTAMP_NTZ '2026-01-01' + (id div 50) * INTERVAL 1 HOUR"
    return spark.range(num_runs, numPartitions=4).selectExpr(
        *(
            "'a/b' AS repository",
            "'main' AS branch",
            "id div 50 AS pr_number",
            "string(id div 50) AS commit_sha",
        ),
        *(f"{hour_expr} AS enqueued_at", f"{hour_expr} + INTERVAL 1 HOUR AS taken_at"),
        *("string(id % 50) AS check_name", "'COMPLETED' AS status"),
        f"{hour_expr} + (id % 50) * INTERVAL 1 SECOND AS started_at",
        f"{hour_expr} + (600 + id % 50) * INTERVAL 1 SECOND AS completed_at",
    )


def test_wait_breakdown_merges_overlapping_runs_before_shuffle(spark):
    df = make_hourly_commits(spark, 50_000)
    assert 0 < count_shuffled_rows(spark, lambda: wait_breakdown(df, df)) < 50_000 / 3


def test_ci_concurrency_shuffles_each_run_and_its_endpoints_once(spark):
    df = make_hourly_commits(spark, 50_000)
    assert 0 < count_shuffled_rows(spark, lambda: ci_concurrency(df)) < 3.5 * 50_000


def test_branch_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(branch,main\)", plan_of("queue_status_view")
    )


@pytest.mark.parametrize("name", ["head_blockers", "critical_checks"])
def test_rankings_apply_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))
