"""CI time metrics: durations, regressions, the critical path, runner demand and wasted work."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.functions.checks import is_failure, name_or_unknown
from queuelens.functions.columns import evaluate_once, or_default
from queuelens.functions.times import (
    epoch_hour,
    hour_start,
    seconds_to_minutes,
    pst_date,
    seconds_between,
)
from queuelens.operators.joins import lookup_join, with_group_totals
from queuelens.operators.ordered import Total, with_running_totals
from queuelens.operators.quantiles import summarise_distribution
from queuelens.operators.skew import apply_with_skew_split
from queuelens.sources.history import (
    CHECK_NAME_KEY,
    CHECK_KEY,
    COMMIT_KEY,
    STAY_KEY,
    check_runs,
    distinct_checks,
    filter_stay_entries,
    observation_struct,
)
from queuelens.sources.tables import read_table

# Statuses for check runs that have not started, check runs that have not finished, and any unfinished check.
WAITING_STATUSES = ("QUEUED", "WAITING")
ACTIVE_STATUSES = (*WAITING_STATUSES, "IN_PROGRESS")
INCOMPLETE_STATUSES = (*ACTIVE_STATUSES, "PENDING")

STUCK_MINUTES = 120
SLOWDOWN_MIN_RUNS = 3

# A check run's details URL ends in /runs/<workflow run>/job/<job>.
JOB_URL_PATTERN = r"/runs/([0-9]+/job/[0-9]+)\z"


def check_duration_stats(checks: DataFrame) -> DataFrame:
    """Compute duration statistics per repository and check: total, mean, exact median and p95, and maximum."""
    return summarise_distribution(
        check_runs(checks), CHECK_NAME_KEY, "seconds", {"median": 50, "p95": 95}
    ).selectExpr(
        *CHECK_NAME_KEY,
        "n AS runs",
        "double(total) AS total_seconds",
        "double(total) / n AS avg_seconds",
        "double(median) AS median_seconds",
        "double(p95) AS p95_seconds",
        "double(greatest) AS max_seconds",
    )


def check_slowdowns(checks: DataFrame) -> DataFrame:
    """Compare each check's daily mean duration with the previous seven days and flag increases above 50%."""
    baseline_window = (
        Window.partitionBy(*CHECK_NAME_KEY)
        .orderBy(F.unix_date("date_pst"))
        .rangeBetween(-7, -1)
    )
    # Cross-multiply the exact sums so that a mean of exactly 1.5 times the baseline is never flagged.
    is_slower = f"least(runs, base_runs) >= {SLOWDOWN_MIN_RUNS} AND 2 * total * base_runs > 3 * base_total * runs"
    return (
        check_runs(checks)
        .groupBy(*CHECK_NAME_KEY, pst_date("started_at").alias("date_pst"))
        .agg(F.expr("count(*) AS runs"), F.expr("sum(seconds) AS total"))
        .withColumn("base_runs", or_default(F.sum("runs").over(baseline_window), 0))
        .withColumn("base_total", F.sum("total").over(baseline_window))
        .selectExpr(
            *CHECK_NAME_KEY,
            "date_pst",
            "runs",
            "double(total) / runs AS avg_seconds",
            "base_runs",
            "try_divide(double(base_total), base_runs) AS base_seconds",
            f"{is_slower} AS is_slower",
        )
    )


def critical_checks(checks: DataFrame) -> DataFrame:
    """Find the critical-path checks, which finish last on commits with completed CI, and their margin.

    Spark applies the top-two limit per commit within each task before shuffling the runs for ranking.
    """
    completed_commits = (
        checks.groupBy(*COMMIT_KEY, "snapshot_id")
        .agg(
            F.count_if(F.upper("status").isin(*INCOMPLETE_STATUSES)).alias("unsettled")
        )
        .filter("unsettled = 0")
        .select(*COMMIT_KEY)
        .distinct()
    )
    rank_window = Window.partitionBy(*COMMIT_KEY).orderBy(
        F.desc("completed_at"), "check_name", "started_at"
    )
    margin = seconds_between(
        F.coalesce("runner_up_at", "last.started_at"), "last.completed_at"
    )
    per_check = (
        check_runs(checks)
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place <= 2")
        .groupBy(*COMMIT_KEY)
        .agg(
            F.expr(
                "min_by(struct(check_name, started_at, completed_at), place) AS last"
            ),
            F.expr("max(completed_at) FILTER (WHERE place = 2) AS runner_up_at"),
        )
        .join(completed_commits, list(COMMIT_KEY))
        .groupBy("repository", F.expr("last.check_name AS check_name"))
        .agg(
            F.expr("count(*) AS critical_commits"),
            F.sum(margin).cast("double").alias("margin_seconds"),
        )
    )
    with_totals = with_group_totals(
        per_check,
        ["repository"],
        ["check_name"],
        {"commits": Total("sum", "critical_commits")},
    )
    return with_totals.selectExpr(
        *CHECK_NAME_KEY,
        "critical_commits",
        "critical_commits / commits AS commit_share",
        "margin_seconds",
    )


def ci_concurrency(checks: DataFrame) -> DataFrame:
    """Compute runner demand per repository and hour: active runs, busy time and peak concurrency.

    A sweep line processes each hour's start and end events, with skewed hours split across tasks. A running sum of
    hourly net changes per repository then gives the runs carried into each hour, so long runs are never duplicated.
    """
    keys = ["repository", "hour"]

    def aggregate_hourly_events(events: DataFrame, split: bool) -> DataFrame:
        if split:
            # Identical rows land in the same block, so pre-aggregate events that share a timestamp.
            by_timestamp = events.groupBy(
                *keys, "instant", F.expr("change > 0 AS starts")
            )
            events = by_timestamp.agg(F.expr("sum(change) AS change")).drop("starts")
        seconds_to_hour_end = seconds_between("instant", hour_start(F.expr("hour + 1")))
        # End events sort before start events at the same timestamp, so back-to-back runs do not overlap.
        return (
            with_running_totals(
                events,
                keys,
                ["instant", "change"],
                split=split,
                through={"level": Total("sum", "change")},
            )
            .groupBy(*keys)
            .agg(
                F.expr("sum(change) AS change"),
                F.expr("sum(greatest(change, 0)) AS started"),
                F.expr("greatest(max(level), 0) AS rise"),
                F.sum(F.col("change") * seconds_to_hour_end).alias("added_seconds"),
            )
        )

    # An end event exactly on an hour boundary belongs to the previous hour.
    events = (
        check_runs(checks)
        .selectExpr(
            "repository",
            "stack(2, started_at, 1, completed_at, -1) AS (instant, change)",
        )
        .withColumn(
            "hour",
            epoch_hour(
                F.expr("if(change = 1, instant, instant - INTERVAL 1 MICROSECOND)")
            ),
        )
    )
    hourly_totals = apply_with_skew_split(events, keys, aggregate_hourly_events)
    repo_window = Window.partitionBy("repository").orderBy("hour")
    # Forward-fill hours with no events: runs that are still open span those hours entirely.
    return (
        hourly_totals.withColumns(
            {
                "open": F.sum("change").over(repo_window),
                "next_hour": F.lead("hour").over(repo_window),
            }
        )
        .selectExpr(
            "*",
            "explode(sequence(hour, if(open > 0, next_hour - 1, hour))) AS shown_hour",
        )
        .selectExpr("*", "shown_hour > hour AS quiet", "open - change AS inherited")
        .select(
            "repository",
            hour_start("shown_hour").alias("hour_start"),
            F.expr("if(quiet, open, inherited + started) AS runs"),
            F.expr(
                "double(if(quiet, open * 3600, inherited * 3600 + added_seconds)) AS busy_seconds"
            ),
            F.expr("if(quiet, open, inherited + rise) AS peak_running"),
        )
    )


def stuck_checks(checks: DataFrame, minutes: int = STUCK_MINUTES) -> DataFrame:
    """Find checks observed waiting or running for at least `minutes` (two hours by default)."""
    stuck = (
        checks.withColumns(
            {"check_name": name_or_unknown("check_name"), "status": F.upper("status")}
        )
        .filter(F.col("status").isin(*ACTIVE_STATUSES))
        .filter(seconds_between("started_at", "taken_at") >= minutes * 60)
    )
    episode_key = (*COMMIT_KEY, "check_name", "status", "started_at")
    return (
        distinct_checks(stuck, *episode_key, "taken_at")
        .groupBy(*episode_key)
        .agg(
            F.expr("count(*) AS sightings"),
            F.expr("min(taken_at) AS first_flagged_at"),
            seconds_to_minutes(seconds_between("started_at", F.max("taken_at"))).alias(
                "stuck_minutes"
            ),
        )
    )


def _job_observations(checks: DataFrame) -> DataFrame:
    """Extract `run_and_job` from the details URL and drop checks whose URL does not identify a job."""
    run_and_job = evaluate_once(F.regexp_extract("details_url", JOB_URL_PATTERN, 1))
    return checks.withColumn("run_and_job", run_and_job).filter("run_and_job != ''")


def runner_waits(checks: DataFrame) -> DataFrame:
    """Compute runner wait times per check from jobs observed waiting in one poll and started in a later one.

    `started_at` holds the creation time while a job waits and the actual start time afterwards. Polling is
    biased towards long waits, so use the results to rank checks rather than to estimate a typical wait.
    """
    status = F.upper("status")
    created_at = F.min(F.when(status.isin(*WAITING_STATUSES), F.col("started_at")))
    started_at = F.min(
        F.when(status.isin("IN_PROGRESS", "COMPLETED"), F.col("started_at"))
    )
    return (
        _job_observations(checks)
        .groupBy(
            "repository",
            name_or_unknown("check_name").alias("check_name"),
            "run_and_job",
        )
        .agg(
            F.when(
                started_at >= created_at, seconds_between(created_at, started_at)
            ).alias("seconds")
        )
        .groupBy(*CHECK_NAME_KEY)
        .agg(
            F.expr("count(*) AS jobs"),
            F.expr("count(seconds) AS measured_jobs"),
            F.expr(
                "try_divide(double(sum(seconds)), count(seconds)) AS avg_wait_seconds"
            ),
            F.expr("double(max(seconds)) AS max_wait_seconds"),
        )
    )


def workflow_run_totals(checks: DataFrame) -> DataFrame:
    """Aggregate checks by the workflow run in their details URL, using each job's latest observed state."""
    job_state = F.struct(
        F.upper("status").eqNullSafe("COMPLETED").alias("completed"),
        is_failure("conclusion").alias("failed"),
        "started_at",
        "completed_at",
    )
    job_seconds = F.greatest(
        seconds_between("job.started_at", "job.completed_at"), F.lit(0)
    )
    return (
        _job_observations(checks)
        .groupBy("repository", "run_and_job")
        .agg(F.max_by(job_state, F.struct("taken_at", *CHECK_KEY)).alias("job"))
        .groupBy("repository", F.substring_index("run_and_job", "/", 1).alias("run_id"))
        .agg(
            F.expr("count(*) AS jobs"),
            F.expr("count_if(job.completed) AS completed_jobs"),
            F.expr("count_if(job.failed) AS failed_jobs"),
            F.expr("min(job.started_at) AS first_started_at"),
            F.expr("max(job.completed_at) AS last_completed_at"),
            F.sum(job_seconds).cast("double").alias("job_seconds"),
        )
    )


def wasted_ci_minutes(entries: DataFrame, checks: DataFrame) -> DataFrame:
    """Compute the CI time each repository spent on test commits replaced while the pull request was queued."""
    test_commits = (
        filter_stay_entries(entries)
        .filter("commit_sha IS NOT NULL")
        .groupBy(*STAY_KEY, "commit_sha")
        .agg(F.max(observation_struct()).alias("last_use"))
    )
    replaced_commits = (
        with_group_totals(
            test_commits,
            STAY_KEY,
            ["commit_sha"],
            {"last_of_stay": Total("max", "last_use")},
        )
        .filter("last_use < last_of_stay")
        .selectExpr(*COMMIT_KEY, "true AS replaced")
        .distinct()
    )
    return (
        check_runs(checks)
        .groupBy(*COMMIT_KEY)
        .agg(F.expr("sum(seconds) AS seconds"))
        .join(replaced_commits, list(COMMIT_KEY), "left")
        .groupBy("repository")
        .agg(
            F.expr("count(*) AS commits"),
            F.expr("count(replaced) AS replaced_commits"),
            seconds_to_minutes(F.sum("seconds")).alias("total_minutes"),
            seconds_to_minutes(F.expr("sum(if(replaced, seconds, 0))")).alias(
                "wasted_minutes"
            ),
        )
    )


def fail_fast_savings(checks: DataFrame) -> DataFrame:
    """Compute the CI time each repository would save by cancelling a commit's other checks at its first failure.

    The first check to fail (ties broken by name) and its reruns contribute no savings. For other checks, any
    runtime after the failure is avoidable, including the whole run if it started after the failure.
    """
    first_failures = (
        checks.filter(is_failure("conclusion") & F.col("completed_at").isNotNull())
        .groupBy(*COMMIT_KEY)
        .agg(
            F.min(
                F.struct("completed_at", name_or_unknown("check_name").alias("name"))
            ).alias("first")
        )
        .selectExpr(
            *COMMIT_KEY, "first.completed_at AS failed_at", "first.name AS failed_check"
        )
    )
    seconds_after_failure = F.greatest(
        seconds_between(F.greatest("started_at", "failed_at"), "completed_at"), F.lit(0)
    )
    return (
        lookup_join(
            check_runs(checks),
            first_failures,
            COMMIT_KEY,
            ["check_name", "started_at"],
            "left",
        )
        .withColumn(
            "avoidable",
            F.when(
                F.expr("check_name != failed_check"), seconds_after_failure
            ).otherwise(0),
        )
        .groupBy("repository")
        .agg(
            F.expr(
                "count(DISTINCT if(failed_at IS NULL, NULL, commit_sha)) AS failed_commits"
            ),
            seconds_to_minutes(F.sum("seconds")).alias("total_minutes"),
            seconds_to_minutes(F.sum("avoidable")).alias("avoidable_minutes"),
        )
        .withColumn("avoidable_share", F.expr("avoidable_minutes / total_minutes"))
    )


def run_check_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_duration_stats(read_table(spark, data_dir, "entry_checks"))


def run_check_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_slowdowns(read_table(spark, data_dir, "entry_checks"))


def run_critical_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return critical_checks(read_table(spark, data_dir, "entry_checks"))


def run_ci_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ci_concurrency(read_table(spark, data_dir, "entry_checks"))


def run_stuck_checks(
    spark: SparkSession, data_dir: str, minutes: int = STUCK_MINUTES
) -> DataFrame:
    return stuck_checks(read_table(spark, data_dir, "entry_checks"), minutes)


def run_runner_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    return runner_waits(read_table(spark, data_dir, "entry_checks"))


def run_workflow_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return workflow_run_totals(read_table(spark, data_dir, "entry_checks"))


def run_wasted_ci_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return wasted_ci_minutes(
        read_table(spark, data_dir, "queue_entries"),
        read_table(spark, data_dir, "entry_checks"),
    )


def run_fail_fast_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return fail_fast_savings(read_table(spark, data_dir, "entry_checks"))
