"""Pull request movement through merge queues: flow, exits, queue jumps and blocking."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.functions.checks import is_failure
from queuelens.functions.times import seconds_to_minutes, pst_date, seconds_between
from queuelens.operators.graphs import find_roots
from queuelens.operators.intervals import with_next_event_time
from queuelens.operators.joins import with_group_totals
from queuelens.operators.ordered import Total, row_count, with_running_totals
from queuelens.operators.pairs import count_overtaken_labels, find_out_of_order_rows
from queuelens.sinks.workspace import checkpoint_rows
from queuelens.sources.history import (
    ENTRY_KEY,
    QUEUE_KEY,
    STAY_KEY,
    distinct_entries,
    filter_stay_entries,
    observation_struct,
    stay_observations,
)
from queuelens.sources.tables import read_table

TOP_BLOCKERS = 5


def queue_flow(snapshots: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the pull requests that joined, left and stayed between consecutive snapshots.

    Each PR number is joined to two comparisons, as the current side of one and the previous side of the next.
    This avoids collecting a snapshot's numbers into an array and lets AQE split a join skewed by a large snapshot.
    """
    snapshot_pairs = with_running_totals(
        snapshots.select("snapshot_id", *QUEUE_KEY, "taken_at").distinct(),
        QUEUE_KEY,
        ["taken_at", "snapshot_id"],
        before={"previous": Total("max", F.struct("taken_at", "snapshot_id"))},
    )
    snapshot_pairs = checkpoint_rows(
        snapshot_pairs.filter("previous IS NOT NULL").selectExpr(
            "snapshot_id", *QUEUE_KEY, "taken_at", "previous.snapshot_id AS previous_id"
        )
    )
    comparison_sides = snapshot_pairs.selectExpr(
        "snapshot_id",
        "stack(2, snapshot_id, true, previous_id, false) AS (listed_in, is_own)",
    )
    pr_numbers = entries.filter("pr_number IS NOT NULL").selectExpr(
        "snapshot_id AS listed_in", "pr_number"
    )
    changes = (
        pr_numbers.join(comparison_sides, "listed_in")
        .groupBy("snapshot_id", "pr_number")
        .agg(
            F.expr("bool_or(is_own) AS is_there"),
            F.expr("bool_or(NOT is_own) AS was_there"),
        )
        .groupBy("snapshot_id")
        .agg(
            F.expr("count_if(NOT was_there) AS prs_joined"),
            F.expr("count_if(NOT is_there) AS prs_left"),
            F.expr("count_if(is_there AND was_there) AS prs_stayed"),
        )
    )
    return snapshot_pairs.join(changes, "snapshot_id", "left").fillna(
        0, ["prs_joined", "prs_left", "prs_stayed"]
    )


def queue_exits(entries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute daily throughput per queue: the stays that ended, and how many had failing CI when last seen.

    Polls do not record why an entry left. One that left without a failing CI state was merged, withdrawn, or
    failed after its last poll. A stay ends on the date of the first poll that no longer lists it.
    """
    stays = (
        filter_stay_entries(entries)
        .groupBy(*STAY_KEY)
        .agg(F.max(observation_struct("overall_state")).alias("last"))
        .select(
            *QUEUE_KEY,
            "enqueued_at",
            "last.taken_at",
            is_failure("last.overall_state").alias("failing"),
        )
    )
    return (
        with_next_event_time(
            stays, snapshots, QUEUE_KEY, "taken_at", "taken_at", "gone_at"
        )
        .filter("gone_at IS NOT NULL")
        .groupBy(*QUEUE_KEY, pst_date("gone_at").alias("date_pst"))
        .agg(
            F.expr("count(*) AS exits"),
            F.expr("count_if(failing) AS failing_exits"),
            (
                seconds_to_minutes(F.sum(seconds_between("enqueued_at", "gone_at")))
                / F.count("*")
            ).alias("avg_stay_minutes"),
        )
    )


def queue_jumps(entries: DataFrame) -> DataFrame:
    """Find the stays that were positioned ahead of pull requests enqueued earlier."""
    observations = stay_observations(entries)
    out_of_order = checkpoint_rows(
        find_out_of_order_rows(
            observations, ["snapshot_id"], "entry_index", "enqueued_at", "pr_number"
        )
    )
    jumps = (
        out_of_order.filter("earliest_passed IS NOT NULL")
        .groupBy(*STAY_KEY)
        .agg(
            F.expr("min(taken_at) AS first_seen_ahead"),
            seconds_to_minutes(
                seconds_between(F.min("earliest_passed"), "enqueued_at")
            ).alias("max_lead_minutes"),
        )
    )
    overtaken_counts = count_overtaken_labels(
        out_of_order, "snapshot_id", STAY_KEY, "enqueued_at", "pr_number"
    )
    return overtaken_counts.withColumnRenamed("passed", "prs_overtaken").join(
        jumps, list(STAY_KEY)
    )


def head_blockers(entries: DataFrame, top_n: int = TOP_BLOCKERS) -> DataFrame:
    """Return the `top_n` pull requests per queue that blocked the most entries while at the front.

    Spark applies the rank limit in every task before the shuffle, so no task has to rank all of a busy queue.
    """
    rank_window = Window.partitionBy(*QUEUE_KEY).orderBy(
        F.desc("entries_behind"), "pr_number"
    )
    return (
        distinct_entries(entries, *QUEUE_KEY, "pr_number")
        .groupBy("snapshot_id")
        .agg(
            F.min_by(F.struct(*QUEUE_KEY, "pr_number"), "entry_index").alias("front"),
            F.expr("count(*) - 1 AS behind"),
        )
        .select("front.*", "behind")
        .filter("pr_number IS NOT NULL AND behind > 0")
        .groupBy(*QUEUE_KEY, "pr_number")
        .agg(
            F.expr("count(*) AS polls_at_front"),
            F.expr("sum(behind) AS entries_behind"),
            F.expr("max(behind) AS max_behind"),
        )
        .withColumn("blocker_rank", F.row_number().over(rank_window))
        .filter(F.col("blocker_rank") <= top_n)
        .select(
            *QUEUE_KEY,
            "blocker_rank",
            "pr_number",
            "polls_at_front",
            "entries_behind",
            "max_behind",
        )
    )


def blocking_chains(entries: DataFrame) -> DataFrame:
    """Trace each stay to the root of its blocking chain, linking it to the stay directly ahead when first seen.

    A parent must be enqueued strictly earlier than its child, so the graph is acyclic.
    """
    stay = F.struct("pr_number", "enqueued_at")
    positions_ahead = (
        filter_stay_entries(entries)
        .groupBy(*STAY_KEY)
        .agg(F.min(observation_struct()).alias("first"))
        .select(
            *QUEUE_KEY,
            stay.alias("node"),
            "first.snapshot_id",
            F.expr("first.entry_index - 1L AS entry_index"),
        )
    )
    parent_candidates = distinct_entries(
        filter_stay_entries(entries), *QUEUE_KEY, stay.alias("ahead")
    )
    forest = positions_ahead.join(
        parent_candidates, [*ENTRY_KEY, *QUEUE_KEY], "left"
    ).selectExpr(
        *QUEUE_KEY,
        "node",
        "if(ahead.enqueued_at < node.enqueued_at, ahead, NULL) AS parent",
    )
    chains = with_group_totals(
        find_roots(forest, QUEUE_KEY),
        [*QUEUE_KEY, "root"],
        ["node"],
        {"chain_size": row_count()},
    )
    return chains.selectExpr(
        *QUEUE_KEY,
        "node.*",
        "root.pr_number AS root_pr_number",
        "root.enqueued_at AS root_enqueued_at",
        "hops",
        "chain_size",
    )


def run_queue_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_flow(
        read_table(spark, data_dir, "queue_snapshots"),
        read_table(spark, data_dir, "queue_entries"),
    )


def run_queue_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_exits(
        read_table(spark, data_dir, "queue_entries"),
        read_table(spark, data_dir, "queue_snapshots"),
    )


def run_queue_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_jumps(read_table(spark, data_dir, "queue_entries"))


def run_head_blockers(
    spark: SparkSession, data_dir: str, top_n: int = TOP_BLOCKERS
) -> DataFrame:
    return head_blockers(read_table(spark, data_dir, "queue_entries"), top_n)


def run_blocking_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocking_chains(read_table(spark, data_dir, "queue_entries"))
