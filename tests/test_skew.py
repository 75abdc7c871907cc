"""Test skewed inputs in which one group is much larger than the others."""

from pyspark.sql import functions as F

from queuelens.plans.ci_time import ci_concurrency
from queuelens.plans.depth import rolling_depth
from queuelens.plans.failures import failure_groups
from queuelens.plans.movement import queue_jumps
from queuelens.plans.outages import false_empty_polls
from queuelens.plans.waits import wait_breakdown
from queuelens.sinks.tables import MergeTable
from tests.helpers import data_files, settings

NUM_ROWS = 100_000


def make_single_queue_df(spark, *columns):
    """Build `NUM_ROWS` rows for a single queue, one second apart. A self-join would produce billions of pairs."""
    taken_at = "TIMESTAMP_NTZ '2026-01-01' + id * INTERVAL 1 SECOND AS taken_at"
    df = spark.range(NUM_ROWS).selectExpr(
        "id", "id AS snapshot_id", "'a/b' AS repository", "'main' AS branch", taken_at
    )
    return df.selectExpr("*", *columns)


def test_rolling_depth_does_not_rescan_window_for_each_poll(spark):
    result = rolling_depth(make_single_queue_df(spark, "-id AS total_prs"))
    matches_expected = "polls_24h = least(snapshot_id + 1, 86400) AND max_prs_24h = -greatest(snapshot_id - 86399, 0)"
    assert result.filter(matches_expected).count() == NUM_ROWS


def test_false_empty_polls_avoids_pairwise_join_with_overlapping_stays(spark):
    first_seen_df = make_single_queue_df(
        spark, "id AS pr_number", "taken_at AS enqueued_at"
    )
    entries_df = first_seen_df.union(
        first_seen_df.withColumn("taken_at", F.expr("taken_at + INTERVAL 9 DAYS"))
    )
    result = false_empty_polls(
        make_single_queue_df(spark, "0L AS total_prs"), entries_df
    )
    matches_expected = (
        "open_stays = snapshot_id AND oldest_enqueued_at = TIMESTAMP_NTZ '2026-01-01'"
    )
    assert result.filter(matches_expected).count() == NUM_ROWS - 1


def test_ci_concurrency_does_not_explode_long_runs_by_hour(spark):
    time_exprs = (
        "taken_at AS started_at",
        "taken_at + INTERVAL 1000 DAYS AS completed_at",
    )
    result = ci_concurrency(
        make_single_queue_df(
            spark, "'c' AS commit_sha", "'build' AS check_name", *time_exprs
        )
    )
    assert tuple(result.agg(F.max("peak_running"), F.sum("busy_seconds")).first()) == (
        NUM_ROWS,
        NUM_ROWS * 1000 * 86400,
    )


def test_failure_groups_avoids_pairwise_join_when_checks_always_fail_together(spark):
    failure_exprs = (
        "string(id div 3) AS check_name",
        "string(id % 3) AS commit_sha",
        "'FAILURE' AS conclusion",
    )
    groups_df = (
        failure_groups(make_single_queue_df(spark, *failure_exprs))
        .select("group_name", "group_size")
        .distinct()
    )
    # The input ends after the last check's first commit, which is not enough to link it to any other check.
    assert dict(groups_df.collect()) == {"0": NUM_ROWS // 3, str(NUM_ROWS // 3): 1}


def test_failure_groups_avoids_pairwise_join_when_each_check_has_unique_failure(spark):
    commit_expr = "string(CASE id % 4 WHEN 2 THEN -id WHEN 3 THEN 2 + id div 8 ELSE id % 4 END) AS commit_sha"
    failures_df = make_single_queue_df(
        spark, "string(id div 4) AS check_name", commit_expr, "'FAILURE' AS conclusion"
    )
    assert dict(
        failure_groups(failures_df)
        .select("group_name", "group_size")
        .distinct()
        .collect()
    ) == {"0": NUM_ROWS // 4}


def test_queue_jumps_avoids_pairwise_join_for_shrinking_reversed_queue(spark):
    queue_length = 20_000
    entries_df = make_single_queue_df(
        spark, f"int(id % {queue_length}) AS entry_index"
    ).withColumns(
        {
            "snapshot_id": F.expr(f"id div {queue_length}"),
            "pr_number": F.col("entry_index"),
            "enqueued_at": F.expr(
                "TIMESTAMP_NTZ '2026-01-01' - entry_index * INTERVAL 1 MINUTE"
            ),
        }
    )
    matches_expected = f"prs_overtaken = {queue_length - 1} - pr_number AND max_lead_minutes = prs_overtaken"
    assert (
        queue_jumps(entries_df.filter("entry_index >= snapshot_id"))
        .filter(matches_expected)
        .count()
        == queue_length - 1
    )


def test_stays_on_same_commit_join_only_overlapping_runs(spark):
    stay_exprs = (
        "'c' AS commit_sha",
        "taken_at - INTERVAL 2 SECONDS AS enqueued_at",
        "id AS pr_number",
    )
    run_exprs = (
        "'COMPLETED' AS status",
        "taken_at AS started_at",
        "taken_at + INTERVAL 250 MILLISECONDS AS completed_at",
    )
    df = make_single_queue_df(spark, *stay_exprs, *run_exprs)
    matches_expected = (
        "ci_seconds = 0.5 AND between_seconds = 0.75 AND after_seconds = 0.75"
    )
    assert wait_breakdown(df, df).filter(matches_expected).count() == NUM_ROWS - 2


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), "table", "id BIGINT, day INT", ["id"], "day"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        table.replace(
            spark.range(NUM_ROWS, numPartitions=8).selectExpr(
                "id", "int(id < 10) AS day"
            )
        )
    assert len(data_files(tmp_path / "table/day=0")) > 2
    assert len(data_files(tmp_path / "table/day=1")) == 1
