"""Views over the three history tables: the queue report, nested snapshot documents and integrity checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.checks import name_or_unknown, status_counts
from queuelens.functions.columns import array_size_or_zero
from queuelens.functions.labels import wait_label
from queuelens.functions.times import format_iso_timestamp, seconds_between
from queuelens.plans.report import report_columns
from queuelens.sources.history import CHECK_KEY, ENTRY_KEY, QUEUE_KEY
from queuelens.sources.tables import read_table

# Non-key columns used to build a snapshot document.
_CHECK_FIELDS = (
    "check_name",
    "status",
    "conclusion",
    "started_at",
    "completed_at",
    "details_url",
)
_ENTRY_FIELDS = (
    *(
        "taken_at",
        "queue_position",
        "state",
        "pr_number",
        "pr_title",
        "pr_url",
        "author",
        "enqueued_at",
    ),
    *("estimated_time_to_merge_seconds", "commit_sha", "overall_state"),
)


def read_history(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the snapshot, entry and check tables, in that order."""
    return [
        read_table(spark, data_dir, name)
        for name in ("queue_snapshots", "queue_entries", "entry_checks")
    ]


def history_report(
    snapshots: DataFrame, entries: DataFrame, checks: DataFrame
) -> DataFrame:
    """Build the report for all queues from the flat history tables, recomputing CI start times from the checks.

    Entries and checks are aggregated before joining, so every join is one-to-one.
    """
    entry_stats = entries.groupBy("snapshot_id").agg(
        F.expr("count(DISTINCT entry_index) AS listed"),
        F.expr("max_by(estimated_time_to_merge_seconds, entry_index) AS clear_seconds"),
        F.expr("min(entry_index) AS entry_index"),
    )
    ci_starts = checks.groupBy(*ENTRY_KEY).agg(
        F.expr("min(started_at) AS front_ci_started_at")
    )
    return (
        snapshots.select("snapshot_id", *QUEUE_KEY, "taken_at", "total_prs")
        .distinct()
        .join(
            entry_stats.join(ci_starts, list(ENTRY_KEY), "left"), "snapshot_id", "left"
        )
        .withColumn("num_prs", F.expr("coalesce(total_prs, listed, 0)"))
        .select("snapshot_id", *QUEUE_KEY, *report_columns())
    )


def _collect_ordered_list(
    index_col: str, item: Column, condition: Column | None = None
) -> Column:
    """Collect `item` into an array sorted by `index_col`, deduplicating rows and applying `condition` if given."""
    indexed_item = F.struct(index_col, item.alias("item"))
    return F.sort_array(
        F.collect_set(
            indexed_item if condition is None else F.when(condition, indexed_item)
        )
    )["item"]


def rebuild_documents(
    snapshots: DataFrame, entries: DataFrame, checks: DataFrame
) -> DataFrame:
    """Rebuild nested snapshot documents from the flat history, recomputing each entry's CI summary from its checks.

    No aggregate collects more than one document's data. Orphaned entries and checks are dropped. The nested
    arrays must never be broadcast: they are many times larger than the compressed files the planner uses
    to estimate their size.

    Entries and checks are unioned and repartitioned by snapshot, so both nesting levels share one shuffle.
    """
    check = F.struct(
        name_or_unknown("check_name").alias("name"),
        "status",
        "conclusion",
        format_iso_timestamp("started_at").alias("started_at"),
        format_iso_timestamp("completed_at").alias("completed_at"),
        "details_url",
    )
    check_rows = checks.dropna(subset=list(ENTRY_KEY)).select(
        *CHECK_KEY, *_CHECK_FIELDS
    )
    entry_rows = entries.select(*ENTRY_KEY, F.struct(*_ENTRY_FIELDS).alias("listed"))
    with_checks = (
        check_rows.unionByName(entry_rows, allowMissingColumns=True)
        .repartition("snapshot_id")
        .groupBy(*ENTRY_KEY)
        .agg(
            F.collect_set("listed").alias("listed"),
            _collect_ordered_list("check_index", check, F.isnull("listed")).alias(
                "checks"
            ),
            F.min("started_at").alias("ci_started_at"),
        )
        .select(*ENTRY_KEY, "checks", "ci_started_at", F.inline("listed"))
    )
    ci_status = F.struct(
        "overall_state",
        format_iso_timestamp("ci_started_at").alias("ci_started_at"),
        *status_counts(F.col("checks.status")),
        "checks",
    )
    has_ci = F.expr(
        "commit_sha IS NOT NULL OR overall_state IS NOT NULL OR size(checks) > 0"
    )
    entry = F.struct(
        F.col("queue_position").alias("position"),
        *("state", "pr_number", "pr_title", "pr_url", "author"),
        format_iso_timestamp("enqueued_at").alias("enqueued_at"),
        "estimated_time_to_merge_seconds",
        wait_label(seconds_between("enqueued_at", "taken_at")).alias("time_in_queue"),
        F.expr(
            "if(commit_sha IS NULL, NULL, struct(commit_sha AS sha, string(NULL) AS url))"
        ).alias("commit"),
        F.when(has_ci, ci_status).alias("ci_status"),
    )
    entry_lists = with_checks.groupBy("snapshot_id").agg(
        _collect_ordered_list("entry_index", entry).alias("entries")
    )
    return (
        snapshots.select("snapshot_id", "file_name", "taken_at", *QUEUE_KEY)
        .distinct()
        .join(entry_lists.hint("merge"), "snapshot_id", "left")
        .select(
            "snapshot_id",
            "file_name",
            format_iso_timestamp("taken_at", zone="").alias("timestamp"),
            *QUEUE_KEY,
            array_size_or_zero("entries").alias("total_prs"),
            F.expr("coalesce(entries, array()) AS entries"),
        )
    )


def history_integrity(
    snapshots: DataFrame, entries: DataFrame, checks: DataFrame
) -> DataFrame:
    """Report duplicates, orphaned rows and mismatched totals in the history tables, by snapshot.

    The tables' keys are unioned and rolled up from checks to entries to snapshots, so every step
    is a pre-aggregated count and no join is needed.
    """
    check_counts = (
        checks.groupBy(*CHECK_KEY)
        .count()
        .selectExpr(*ENTRY_KEY, "1 AS checks", "count - 1 AS repeated_checks")
    )
    per_entry = (
        check_counts.unionByName(
            entries.selectExpr(*ENTRY_KEY, "1 AS entry_row"), allowMissingColumns=True
        )
        .groupBy(*ENTRY_KEY)
        .agg(
            F.expr("count(entry_row) AS entry_rows"),
            F.expr("count(checks) AS checks"),
            F.expr("sum(repeated_checks) AS repeated_checks"),
        )
    )
    problem_exprs = {
        "repeated_snapshots": "greatest(count(snapshot_row) - 1, 0)",
        "repeated_entries": "sum(entry_rows - 1) FILTER (WHERE entry_rows > 0)",
        "repeated_checks": "sum(repeated_checks)",
        "orphan_entries": "if(count(snapshot_row) = 0, count_if(entry_rows > 0), 0)",
        "orphan_checks": "sum(checks) FILTER (WHERE entry_rows = 0)",
        "total_mismatch": "max(total_prs) - count_if(entry_rows > 0)",
    }
    reported_totals = snapshots.selectExpr(
        "snapshot_id", "total_prs", "1 AS snapshot_row"
    )
    return (
        per_entry.unionByName(reported_totals, allowMissingColumns=True)
        .groupBy("snapshot_id")
        .agg(*(F.expr(expr).alias(problem) for problem, expr in problem_exprs.items()))
        .unpivot("snapshot_id", list(problem_exprs), "problem", "amount")
        .filter("amount != 0")
    )


def run_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_report(*read_history(spark, data_dir))


def run_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_integrity(*read_history(spark, data_dir))
