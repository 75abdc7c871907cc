"""Streaming jobs over the flat history: sliding queue depth windows, pull request sessions and failure alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.functions.checks import is_failure, name_or_unknown
from queuelens.functions.labels import format_or_na
from queuelens.functions.times import epoch_half_hour, half_hour_start, epoch_hour
from queuelens.sinks.tables import AppendTable, MergeTable, batch_range_filter
from queuelens.sinks.workspace import checkpoint_rows, create_scratch_folder
from queuelens.sources.history import ENTRY_KEY, QUEUE_KEY, sized_polls
from queuelens.sources.tables import stream_table
from queuelens.streaming.runner import consume

WINDOW_HALF_HOURS = 4
# Longer than two polling intervals, so that one missed poll does not end a session.
SESSION_GAP = "INTERVAL 75 MINUTES"

PULL_REQUEST_KEY = (*QUEUE_KEY, "pr_number")
FAILURE = ("commit_sha", "check_name")

WINDOWS_SCHEMA = """
    repository STRING, branch STRING, window_start TIMESTAMP_NTZ, polls BIGINT, summed_prs DOUBLE, max_prs BIGINT,
    window_date DATE"""
SESSIONS_SCHEMA = """
    repository STRING, branch STRING, pr_number BIGINT, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ,
    sightings BIGINT, best_index INT, first_date DATE"""
_PR_COLUMNS = "repository STRING, branch STRING, pr_number BIGINT, author STRING"
_FAILURE_COLUMNS = "commit_sha STRING, check_name STRING"
LISTED_ENTRIES_SCHEMA = (
    f"snapshot_id BIGINT, entry_index INT, {_PR_COLUMNS}, id_range BIGINT"
)
FAILED_CHECKS_SCHEMA = (
    f"snapshot_id BIGINT, entry_index INT, {_FAILURE_COLUMNS}, id_range BIGINT"
)
ALERTS_SCHEMA = f"{_PR_COLUMNS}, {_FAILURE_COLUMNS}, id_range BIGINT"

# Snapshot IDs increase in load order, so a batch spans few ID ranges. Range numbers wrap around,
# which bounds the number of partitions even if the IDs are sparse.
IDS_PER_RANGE = 2**18
NUM_ID_RANGES = 1024


def maintain_depth_windows(
    snapshots: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Aggregate each queue's depth into the `depth_windows/` table, using two-hour windows with a 30-minute slide."""
    key_columns = [*QUEUE_KEY, "window_start", "window_date"]
    table = MergeTable(
        snapshots.sparkSession,
        output,
        "depth_windows",
        WINDOWS_SCHEMA,
        key_columns,
        "window_date",
    )

    def assign_windows(new_polls: DataFrame) -> DataFrame:
        return (
            new_polls.withColumn(
                "age", F.expr(f"explode(sequence(0, {WINDOW_HALF_HOURS - 1}))")
            )
            .withColumn(
                "window_start",
                half_hour_start(epoch_half_hour("taken_at") - F.col("age")),
            )
            .withColumn("window_date", F.to_date("window_start"))
            .selectExpr(
                *key_columns,
                "1L AS polls",
                "double(total_prs) AS summed_prs",
                "total_prs AS max_prs",
            )
        )

    def aggregate_windows(partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy(*key_columns).agg(
            F.expr("sum(polls) AS polls"),
            F.expr("sum(summed_prs) AS summed_prs"),
            F.expr("max(max_prs) AS max_prs"),
        )

    def merge_batch(batch: DataFrame, _: int) -> None:
        table.accumulate(
            sized_polls(batch), ["snapshot_id"], assign_windows, aggregate_windows
        )

    consume(snapshots, table.state.path, merge_batch, every)
    return table.read().selectExpr(
        *QUEUE_KEY,
        "window_start",
        f"window_start + {WINDOW_HALF_HOURS} * INTERVAL 30 MINUTES AS window_end",
        "polls",
        "summed_prs / polls AS avg_prs",
        "max_prs",
    )


def _hourly_partial_sessions(sightings: DataFrame) -> DataFrame:
    """Pre-aggregate observations by pull request and clock hour, since those always fall in the same session."""
    return (
        sightings.groupBy(*PULL_REQUEST_KEY, epoch_hour("taken_at").alias("hour"))
        .agg(
            F.expr("min(taken_at) AS first_seen"),
            F.expr("max(taken_at) AS last_seen"),
            F.expr("count(*) AS sightings"),
            F.expr("min(entry_index) AS best_index"),
        )
        .withColumn("first_date", F.to_date("first_seen"))
    )


def _merge_sessions(spells: DataFrame) -> DataFrame:
    """Merge stored sessions and new partial sessions within `SESSION_GAP`. Each kind has at most one row per hour."""
    pr_window = Window.partitionBy(*PULL_REQUEST_KEY).orderBy("first_seen")
    session_expiry = F.max("last_seen").over(
        pr_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.expr(SESSION_GAP)
    return (
        spells.withColumn("after_gap", F.col("first_seen") > session_expiry)
        .withColumn("session", F.count_if("after_gap").over(pr_window))
        .groupBy(*PULL_REQUEST_KEY, "session")
        .agg(
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
            F.expr("sum(sightings) AS sightings"),
            F.expr("min(best_index) AS best_index"),
            F.expr("min(first_date) AS first_date"),
        )
    )


def maintain_pr_sessions(
    entries: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Sessionize each pull request's observations into the `pr_sessions/` table.

    A late-arriving entry can extend a stored session or merge two sessions into one.
    """
    table = MergeTable(
        entries.sparkSession,
        output,
        "pr_sessions",
        SESSIONS_SCHEMA,
        PULL_REQUEST_KEY,
        "first_date",
    )

    def merge_batch(batch: DataFrame, _: int) -> None:
        table.accumulate(batch, ENTRY_KEY, _hourly_partial_sessions, _merge_sessions)

    observations = entries.filter("pr_number IS NOT NULL").select(
        *ENTRY_KEY, *PULL_REQUEST_KEY, "taken_at"
    )
    consume(observations, table.state.path, merge_batch, every)
    return table.read().drop("first_date")


def emit_failure_alerts(
    checks: DataFrame, entries: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append one alert per failed check of a queued pull request to the `alerts/` table and return all alerts.

    A failure and its entry can arrive in either order with any delay. Both sides are therefore stored with
    only the required columns, and each micro-batch joins the stored rows for the entry keys it contains.
    """
    spark = checks.sparkSession
    entries_table = AppendTable(
        spark,
        output,
        "listed_entries",
        LISTED_ENTRIES_SCHEMA,
        [*ENTRY_KEY, "id_range"],
        "id_range",
    )
    failures_table = AppendTable(
        spark,
        output,
        "failed_checks",
        FAILED_CHECKS_SCHEMA,
        [*ENTRY_KEY, *FAILURE, "id_range"],
        "id_range",
    )
    alert_key = [*PULL_REQUEST_KEY, "author", *FAILURE]
    alerts_table = AppendTable(
        spark,
        output,
        "alerts",
        ALERTS_SCHEMA,
        alert_key,
        "id_range",
        located_by=["repository", "commit_sha"],
    )

    def join_batch(batch: DataFrame, _: int) -> None:
        updates = checkpoint_rows(
            batch.withColumn(
                "id_range",
                F.expr(f"pmod(snapshot_id div {IDS_PER_RANGE}, {NUM_ID_RANGES})"),
            )
        )
        entries_table.append_new(updates.filter("check_name IS NULL"))
        failures_table.append_new(updates.filter("check_name IS NOT NULL"))
        in_batch_range = batch_range_filter(updates, "snapshot_id")
        failures, pr_entries = (
            table.read_partitions(updates).filter(in_batch_range)
            for table in (failures_table, entries_table)
        )
        failures = failures.join(
            updates.select(*ENTRY_KEY).distinct(), list(ENTRY_KEY), "left_semi"
        )
        alerts_table.append_new(failures.join(pr_entries, [*ENTRY_KEY, "id_range"]))

    failures = checks.filter(
        is_failure("conclusion") & F.expr("upper(status) = 'COMPLETED'")
    ).select(
        *ENTRY_KEY, "commit_sha", name_or_unknown("check_name").alias("check_name")
    )
    pr_entries = entries.filter("pr_number IS NOT NULL").select(
        *ENTRY_KEY, *PULL_REQUEST_KEY, format_or_na("author").alias("author")
    )
    consume(
        failures.unionByName(pr_entries, allowMissingColumns=True),
        alerts_table.state.path,
        join_batch,
        every,
    )
    return alerts_table.read().drop("id_range")


def run_stream_depth_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish each queue's depth over sliding two-hour windows as snapshots arrive."""
    snapshots = stream_table(spark, data_dir, "queue_snapshots")
    return maintain_depth_windows(
        snapshots, output or create_scratch_folder(spark, "windows"), every
    )


def run_stream_pr_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the sessions during which each pull request was continuously observed in its queue."""
    entries = stream_table(spark, data_dir, "queue_entries")
    return maintain_pr_sessions(
        entries, output or create_scratch_folder(spark, "sessions"), every
    )


def run_stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit one alert per failed check of a queued pull request."""
    checks, entries = (
        stream_table(spark, data_dir, name)
        for name in ("entry_checks", "queue_entries")
    )
    return emit_failure_alerts(
        checks, entries, output or create_scratch_folder(spark, "alerts"), every
    )
