"""Flat and nested views of raw API responses.

Entries and checks are processed within each response's arrays. The only shuffle deduplicates deliveries
on the evenly distributed response id, after the rows have been projected to the output columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.checks import (
    PREVIEW_CHECKS,
    badge,
    common_check,
    earliest_start,
    format_check_outcome,
    status_counts,
)
from queuelens.functions.columns import array_size_or_zero
from queuelens.functions.paths import snapshot_file_name
from queuelens.functions.times import (
    seconds_to_hours,
    format_iso_timestamp,
    parse_instant,
    seconds_between,
)
from queuelens.sources.history import QUEUE_KEY
from queuelens.sources.responses import (
    extract_checks,
    deduplicate_deliveries,
    successful_polls,
    polls,
    read_responses,
    with_snapshot_entries,
)

# The API returns at most this many entries per queue and checks per entry.
PAGE_SIZE = 100


def failed_fetches(responses: DataFrame) -> DataFrame:
    """Return each failed fetch with its reason, to distinguish failures from empty queues."""
    return (
        polls(responses)
        .filter("NOT fetched")
        .selectExpr(
            "response_id",
            *QUEUE_KEY,
            "polled_at",
            "http_status",
            "fault AS reason",
            "first_error.type AS error_type",
            "first_error.message AS error_message",
            "listed AS dropped_entries",
        )
        .distinct()
    )


def snapshot_documents(responses: DataFrame) -> DataFrame:
    """Build one snapshot document per delivery, preceded by its response id, file name and success flag."""
    return with_snapshot_entries(polls(responses)).select(
        "response_id",
        snapshot_file_name("polled_at").alias("file_name"),
        "fetched",
        format_iso_timestamp("polled_at", zone="").alias("timestamp"),
        *QUEUE_KEY,
        "total_prs",
        "entries",
    )


def entry_projection(responses: DataFrame) -> DataFrame:
    """Flatten responses to one row per entry, with pull request, author and commit fields named as in snapshots."""
    return (
        successful_polls(responses)
        .selectExpr(
            "response_id",
            *QUEUE_KEY,
            "polled_at",
            "posexplode(nodes) AS (entry_index, node)",
        )
        .selectExpr(
            "response_id",
            "entry_index",
            *QUEUE_KEY,
            "polled_at",
            "node.position AS queue_position",
            "node.state",
            "node.pullRequest.number AS pr_number",
            "node.pullRequest.title AS pr_title",
            "node.pullRequest.url AS pr_url",
            "node.pullRequest.author.login AS author",
            "node.enqueuedAt AS enqueued_at",
            "node.estimatedTimeToMerge AS estimated_time_to_merge_seconds",
            "node.headCommit IS NOT NULL AS has_commit",
            "node.headCommit.oid AS commit_sha",
            "node.headCommit.commitUrl AS commit_url",
        )
        .distinct()
    )


def ci_rollup(responses: DataFrame) -> DataFrame:
    """Return check counts by status and the CI start time for each queued commit."""
    checks = extract_checks(F.col("node"))
    return (
        successful_polls(responses)
        .selectExpr("response_id", "posexplode(nodes) AS (entry_index, node)")
        .filter("node.headCommit IS NOT NULL")
        .select(
            "response_id",
            "entry_index",
            F.expr("node.headCommit.oid AS commit_sha"),
            F.expr("node.headCommit.statusCheckRollup.state AS overall_state"),
            earliest_start(checks["startedAt"]).alias("ci_started_at"),
            *status_counts(checks["status"]),
        )
        .distinct()
    )


def _explode_checks(responses: DataFrame, checks_by_entry: Column) -> DataFrame:
    """Explode `checks_by_entry`, which holds an array of checks per response entry, into one row per check."""
    return (
        deduplicate_deliveries(
            successful_polls(responses)
            .filter("listed > 0")
            .select("response_id", checks_by_entry.alias("lists"))
        )
        .selectExpr("response_id", "posexplode(lists) AS (entry_index, checks)")
        .selectExpr(
            "response_id", "entry_index", "posexplode(checks) AS (check_index, check)"
        )
        .select("response_id", "entry_index", "check_index", "check.*")
    )


def check_normalise(responses: DataFrame) -> DataFrame:
    """Normalise check runs and external statuses to a common schema."""
    checks_by_entry = F.transform(
        "nodes", lambda node: F.transform(extract_checks(node), common_check)
    )
    return _explode_checks(responses, checks_by_entry).withColumnRenamed(
        "name", "check_name"
    )


def check_preview(responses: DataFrame, max_checks: int = PREVIEW_CHECKS) -> DataFrame:
    """Return each entry's first `max_checks` checks with a status badge and the number of checks omitted."""

    def build_preview(node: Column) -> Column:
        checks = extract_checks(node)
        return F.transform(
            F.transform(F.slice(checks, 1, max_checks), common_check),
            lambda check: F.struct(
                check["name"].alias("check_name"),
                badge(check).alias("badge"),
                format_check_outcome(check).alias("status_text"),
                F.greatest(array_size_or_zero(checks) - max_checks, F.lit(0)).alias(
                    "more_checks"
                ),
            ),
        )

    return _explode_checks(responses, F.transform("nodes", build_preview))


def page_cap_audit(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Count, per queue, the entries omitted by the API's page limit and the check lists that reached it."""
    capped_entries = F.filter(
        "nodes", lambda node: array_size_or_zero(extract_checks(node)) >= page_size
    )
    return (
        successful_polls(responses)
        .select(
            "response_id",
            *QUEUE_KEY,
            "total_count",
            "listed",
            array_size_or_zero(capped_entries).alias("full_lists"),
        )
        .distinct()
        .groupBy(*QUEUE_KEY)
        .agg(
            F.expr("count(*) AS responses"),
            F.expr("count_if(total_count > listed) AS cut_responses"),
            F.expr(
                "sum(if(total_count > listed, total_count - listed, 0)) AS hidden_entries"
            ),
            F.expr("max(total_count) AS max_total_count"),
            F.expr("sum(listed) AS listed_entries"),
            F.expr("sum(full_lists) AS full_check_lists"),
        )
    )


def pr_lead_time(responses: DataFrame) -> DataFrame:
    """Split each pull request's lead time into the hours before and after it was first enqueued."""
    return (
        successful_polls(responses)
        .selectExpr(
            "repository",
            "polled_at",
            """inline(arrays_zip(nodes.pullRequest.number, nodes.pullRequest.createdAt, nodes.enqueuedAt))
               AS (pr_number, created_text, enqueued_text)""",
        )
        .filter("pr_number IS NOT NULL")
        .withColumn("enqueued_at", parse_instant("enqueued_text"))
        .groupBy("repository", "pr_number")
        .agg(
            F.min(parse_instant("created_text")).alias("created_at"),
            F.expr("min(enqueued_at) AS first_enqueued_at"),
            F.expr("max(polled_at) AS last_seen"),
            F.expr("count(DISTINCT enqueued_at) AS attempts"),
        )
        .withColumns(
            {
                "review_hours": seconds_to_hours(
                    seconds_between("created_at", "first_enqueued_at")
                ),
                "queue_hours": seconds_to_hours(
                    seconds_between("first_enqueued_at", "last_seen")
                ),
            }
        )
    )


def run_entry_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return entry_projection(read_responses(spark, data_dir, check_fields=()))


def run_ci_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ci_rollup(
        read_responses(spark, data_dir, check_fields=("status", "startedAt"))
    )


def run_check_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_normalise(read_responses(spark, data_dir))


def run_check_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_preview(read_responses(spark, data_dir))


def run_page_cap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_cap_audit(read_responses(spark, data_dir, check_fields=("status",)))


def run_pr_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr_lead_time(read_responses(spark, data_dir, check_fields=()))
