"""Pull request wait-time metrics by entry, stay, week, author and owner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.checks import is_failure
from queuelens.functions.labels import format_or_na, wait_label
from queuelens.functions.times import seconds_to_minutes, pst_date, seconds_between
from queuelens.operators.intervals import find_busy_intervals, with_next_event_time
from queuelens.operators.joins import lookup_join, with_group_totals
from queuelens.operators.ordered import Total, row_count, with_running_totals
from queuelens.operators.quantiles import summarise_distribution
from queuelens.operators.skew import apply_with_skew_split
from queuelens.sinks.workspace import checkpoint_rows
from queuelens.sources.history import (
    COMMIT_KEY,
    ENTRY_KEY,
    POLL_INTERVAL_SECONDS,
    QUEUE_KEY,
    STAY_KEY,
    distinct_entries,
    filter_stay_entries,
    observation_struct,
    stay_observations,
)
from queuelens.sources.tables import read_table


def time_in_queue(entries: DataFrame) -> DataFrame:
    """Compute each entry's wait time as of its poll, in seconds and as a label."""
    return distinct_entries(
        entries, seconds_between("enqueued_at", "taken_at").alias("waited")
    ).select(
        *ENTRY_KEY,
        F.expr("double(waited) AS waited_seconds"),
        wait_label("waited").alias("time_in_queue"),
    )


def pr_stays(entries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return one row per stay of a pull request in a queue, ending at the first poll that no longer lists it."""
    stays = (
        stay_observations(entries, "state", "author", "pr_title", "commit_sha")
        .groupBy(*STAY_KEY)
        .agg(
            F.min(observation_struct()).alias("first"),
            F.max(observation_struct("state", "author", "pr_title")).alias("last"),
            F.expr("count(*) AS sightings"),
            F.expr("count(DISTINCT commit_sha) AS commits"),
        )
        .selectExpr(
            *STAY_KEY,
            "first.taken_at AS first_seen",
            "first.entry_index AS first_index",
            "last.taken_at AS last_seen",
            "last.state AS last_state",
            "last.author",
            "last.pr_title",
            "sightings",
            "commits",
        )
        .withColumn(
            "waited_seconds", seconds_between("enqueued_at", "last_seen").cast("double")
        )
    )
    return with_next_event_time(
        stays, snapshots, QUEUE_KEY, "last_seen", "taken_at", "gone_at"
    )


def wait_breakdown(entries: DataFrame, checks: DataFrame) -> DataFrame:
    """Break down each stay's wait into time before CI, during checks, between checks and after CI.

    Includes checks from all of the stay's test commits. An in-progress check counts as running up to the poll time.
    """

    def with_stay_end(stay_commits: DataFrame, split: bool) -> DataFrame:
        df = stay_commits.hint("merge") if split else stay_commits
        return with_group_totals(
            df, STAY_KEY, ["commit_sha"], {"end": Total("max", "last_seen")}, split
        )

    def aggregate_ci_time(busy_intervals: DataFrame, split: bool) -> DataFrame:
        # Intervals from a stay's different commits may overlap, so count only the time that earlier ones do not cover.
        uncovered_seconds = seconds_between(
            F.greatest("busy_from", "reach"), F.greatest("busy_until", "reach")
        )
        return (
            with_running_totals(
                busy_intervals,
                STAY_KEY,
                ["busy_from"],
                split=split,
                before={"reach": Total("max", "busy_until")},
            )
            .groupBy(*STAY_KEY, "end")
            .agg(
                F.min("busy_from").alias("ci_from"),
                F.max("busy_until").alias("ci_until"),
                F.sum(uncovered_seconds).alias("busy"),
            )
        )

    stay_commits = (
        filter_stay_entries(entries)
        .groupBy(*STAY_KEY, "commit_sha")
        .agg(F.max("taken_at").alias("last_seen"))
    )
    commits_with_end = apply_with_skew_split(stay_commits, STAY_KEY, with_stay_end)
    stay_spans = checkpoint_rows(
        commits_with_end.selectExpr(
            *STAY_KEY, "commit_sha", "enqueued_at AS start", "end"
        ).filter("start < end")
    )
    run_end = "CASE upper(status) WHEN 'COMPLETED' THEN completed_at WHEN 'IN_PROGRESS' THEN taken_at END"
    check_runs = checks.selectExpr(
        *COMMIT_KEY, "started_at AS start", f"{run_end} AS end"
    ).filter("start < end")

    busy_intervals = find_busy_intervals(
        stay_spans.filter("commit_sha IS NOT NULL"), check_runs, COMMIT_KEY
    )
    # Union in the stay spans to retain stays with no check runs. They add no busy time.
    stays = apply_with_skew_split(
        busy_intervals.unionByName(stay_spans, allowMissingColumns=True),
        STAY_KEY,
        aggregate_ci_time,
    )
    ci_from = F.coalesce("ci_from", "end")
    ci_until = F.coalesce("ci_until", "end")
    busy_seconds = F.expr("coalesce(busy, 0)")
    durations = {
        "waited_seconds": seconds_between("enqueued_at", "end"),
        "before_seconds": seconds_between("enqueued_at", ci_from),
        "ci_seconds": busy_seconds,
        "between_seconds": seconds_between(ci_from, ci_until) - busy_seconds,
        "after_seconds": seconds_between(ci_until, "end"),
    }
    return stays.select(
        *STAY_KEY,
        *(duration.cast("double").alias(name) for name, duration in durations.items()),
    )


def wait_percentiles(entries: DataFrame) -> DataFrame:
    """Compute weekly wait-time statistics for each queue: mean, p50, p90, p99 and maximum."""
    waits = (
        filter_stay_entries(entries)
        .groupBy(*STAY_KEY)
        .agg(seconds_between("enqueued_at", F.max("taken_at")).alias("seconds"))
        .filter("seconds >= 0")
        .withColumn("week_pst", F.trunc(pst_date("enqueued_at"), "week"))
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    return summarise_distribution(
        waits, [*QUEUE_KEY, "week_pst"], "seconds", percentiles
    ).select(
        *QUEUE_KEY,
        "week_pst",
        F.expr("n AS stays"),
        (seconds_to_minutes("total") / F.col("n")).alias("avg_minutes"),
        *(seconds_to_minutes(name).alias(f"{name}_minutes") for name in percentiles),
        seconds_to_minutes("greatest").alias("max_minutes"),
    )


def requeued_prs(entries: DataFrame) -> DataFrame:
    """Return one row for each time a pull request was requeued, with the outcome of its previous attempt."""
    stays = (
        filter_stay_entries(entries)
        .groupBy(*STAY_KEY)
        .agg(
            F.expr("max(taken_at) AS last_seen"),
            F.bool_or(is_failure("overall_state")).alias("failed"),
        )
    )
    attempts = with_running_totals(
        stays,
        [*QUEUE_KEY, "pr_number"],
        ["enqueued_at"],
        before={
            "earlier": row_count(),
            "previous": Total("max", F.struct("enqueued_at", "last_seen", "failed")),
        },
    )
    return attempts.filter("earlier > 0").select(
        *STAY_KEY,
        F.expr("int(earlier + 1) AS attempt"),
        F.expr("previous.enqueued_at AS previous_enqueued_at"),
        F.expr("previous.failed AS previous_failed"),
        seconds_to_minutes(seconds_between("previous.last_seen", "enqueued_at")).alias(
            "away_minutes"
        ),
    )


def estimate_accuracy(entries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare the API's merge estimates with the actual remaining wait, by queue position.

    Only completed stays are evaluated, meaning those whose queue was polled again after their last observation.
    """
    observations = stay_observations(
        entries, F.col("estimated_time_to_merge_seconds").alias("estimate")
    )
    with_last_seen = with_group_totals(
        observations, STAY_KEY, ENTRY_KEY, {"last_seen": Total("max", "taken_at")}
    )
    last_polls = snapshots.groupBy(*QUEUE_KEY).agg(F.expr("max(taken_at) AS last_poll"))
    return (
        lookup_join(
            with_last_seen.filter("estimate > 0"), last_polls, QUEUE_KEY, ENTRY_KEY
        )
        .filter("last_seen < last_poll")
        .withColumn(
            "error", F.col("estimate") - seconds_between("taken_at", "last_seen")
        )
        .groupBy(*QUEUE_KEY, "entry_index")
        .agg(
            F.expr("count(*) AS estimates"),
            F.expr("double(sum(error)) / count(*) AS mean_error_seconds"),
            F.expr("double(sum(abs(error))) / count(*) AS mean_abs_error_seconds"),
            F.expr(
                f"count_if(abs(error) <= {POLL_INTERVAL_SECONDS}) / count(*) AS within_poll_share"
            ),
        )
    )


def author_waits(entries: DataFrame) -> DataFrame:
    """Aggregate wait times and CI failures by author, across all repositories."""
    return (
        filter_stay_entries(entries)
        .groupBy(*STAY_KEY)
        .agg(
            F.max(observation_struct("author")).alias("last"),
            F.bool_or(is_failure("overall_state")).alias("failed"),
        )
        .withColumn(
            "seconds",
            F.greatest(seconds_between("enqueued_at", "last.taken_at"), F.lit(0)),
        )
        .groupBy(format_or_na("last.author").alias("author"))
        .agg(
            F.expr("count(*) AS stays"),
            F.expr("count(DISTINCT repository) AS repositories"),
            F.expr("count(DISTINCT repository, pr_number) AS pull_requests"),
            F.expr("count_if(failed) AS failed_stays"),
            seconds_to_minutes(F.sum("seconds")).alias("total_wait_minutes"),
            seconds_to_minutes(F.max("seconds")).alias("max_wait_minutes"),
        )
    )


def owner_totals(entries: DataFrame) -> DataFrame:
    """Roll up queue activity into subtotals by branch, repository and owner, plus a grand total.

    Exact distinct counts over four rollup levels multiply the input rows, so entries are pre-aggregated to one
    row per pull request and author.
    """
    levels = ("owner", *QUEUE_KEY)
    waited = seconds_between("enqueued_at", "taken_at").alias("waited")
    pr_totals = (
        distinct_entries(entries, *QUEUE_KEY, "pr_number", "author", waited)
        .groupBy(*QUEUE_KEY, "pr_number", "author")
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("count(waited) AS waits"),
            F.expr("sum(waited) AS waited"),
        )
        .withColumn("owner", F.substring_index("repository", "/", 1))
    )
    # A zero-count placeholder row makes the rollup emit a grand total even for empty input.
    placeholder = entries.sparkSession.range(1, numPartitions=1).selectExpr(
        "0 AS entries"
    )
    return (
        pr_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*levels)
        .agg(
            F.expr(
                "elt(bit_count(grouping_id()) + 1, 'branch', 'repository', 'owner', 'all') AS scope"
            ),
            F.expr("sum(entries) AS entries"),
            F.expr("count(DISTINCT repository, pr_number) AS pull_requests"),
            F.expr("count(DISTINCT author) AS authors"),
            F.try_divide(seconds_to_minutes(F.sum("waited")), F.sum("waits")).alias(
                "avg_waited_minutes"
            ),
        )
        .filter("entries > 0 OR scope = 'all'")
        .fillna("*", levels)
        .select(
            "scope",
            *levels,
            "entries",
            "pull_requests",
            "authors",
            "avg_waited_minutes",
        )
    )


def run_time_in_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_in_queue(read_table(spark, data_dir, "queue_entries"))


def run_pr_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr_stays(
        read_table(spark, data_dir, "queue_entries"),
        read_table(spark, data_dir, "queue_snapshots"),
    )


def run_wait_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return wait_breakdown(
        read_table(spark, data_dir, "queue_entries"),
        read_table(spark, data_dir, "entry_checks"),
    )


def run_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return wait_percentiles(read_table(spark, data_dir, "queue_entries"))


def run_requeued_prs(spark: SparkSession, data_dir: str) -> DataFrame:
    return requeued_prs(read_table(spark, data_dir, "queue_entries"))


def run_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimate_accuracy(
        read_table(spark, data_dir, "queue_entries"),
        read_table(spark, data_dir, "queue_snapshots"),
    )


def run_author_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_waits(read_table(spark, data_dir, "queue_entries"))


def run_owner_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return owner_totals(read_table(spark, data_dir, "queue_entries"))
