"""Current status of each merge queue, as a table and as a plain-text page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.checks import (
    PREVIEW_CHECKS,
    SUMMARY_COUNTS,
    UNKNOWN_STATUS,
    badge,
    format_check_outcome,
)
from queuelens.functions.columns import array_size_or_zero, null_if_empty, or_default
from queuelens.functions.labels import format_template, format_or_na
from queuelens.functions.times import format_date, parse_instant, time_text
from queuelens.operators.joins import filter_by_ids
from queuelens.sources.history import QUEUE_KEY
from queuelens.sources.responses import (
    deduplicate_deliveries,
    polls,
    read_responses,
    with_snapshot_entries,
)

DEFAULT_BRANCH = "main"
SHORT_SHA_LENGTH = 7

# Status page templates, in display order. A line is omitted if its value is null.
SEPARATOR = "=" * 80
PAGE_HEADER = (
    SEPARATOR
    + "\nMerge Queue Status for {} ({})\nTimestamp: {} {}\n"
    + SEPARATOR
    + "\n"
)
NO_ENTRIES = "No entries in merge queue.\n"
NOT_ACCESSIBLE = "Merge queue not accessible ({}).\n"
TOTAL_LINE = "Total PRs in queue: {}\n"
ENTRY_HEADER = "[{}] PR #{}: {}\n    Author: {}\n    Position in queue: {}\n    State: {}\n    PR URL: {}"
TIME_IN_QUEUE_LINE = "    Time in queue: {}"
ENQUEUED_LINE = "    Enqueued at: {}"
ESTIMATE_LINE = "    Estimated time to merge: {} seconds (~{} minutes)"
COMMIT_LINES = "    Commit: {}\n    CI Status (Overall: {}):"
CI_STARTED_LINE = "      - CI started at: {}"
CI_COUNT_LINES = "      - Total checks: {}\n      - Running: {}\n      - Completed: {}\n      - Queued: {}"
CHECKS_HEADER = "      Check details:"
CHECK_LINE = "        {} {}: {}"
MORE_CHECKS_LINE = "        ... and {} more"


def latest_snapshots(responses: DataFrame, with_checks: bool = True) -> DataFrame:
    """Return each queue's latest poll, even if it failed. Selecting by ID avoids shuffling older response bodies."""
    latest_polls = (
        polls(responses)
        .groupBy(*QUEUE_KEY)
        .agg(F.expr("max(struct(polled_at, response_id)) AS newest"))
    )
    latest_responses = filter_by_ids(
        responses, latest_polls.select("newest.response_id"), "response_id"
    )
    return with_snapshot_entries(
        deduplicate_deliveries(polls(latest_responses)), with_checks
    )


def _entry_display_columns(entry: Column) -> dict[str, Column]:
    """Build the display columns for a snapshot entry. CI values are null if the entry has no commit."""
    ci_status = entry["ci_status"]
    has_commit = entry["commit"].isNotNull()
    raw_estimate = entry["estimated_time_to_merge_seconds"]
    estimate_seconds = F.when(raw_estimate != 0, raw_estimate)
    return {
        "pr_number": format_or_na(entry["pr_number"]),
        "pr_title": format_or_na(entry["pr_title"]),
        "author": format_or_na(entry["author"]),
        "pr_url": format_or_na(entry["pr_url"]),
        "queue_position": format_or_na(entry["position"]),
        "state": format_or_na(entry["state"]),
        "time_in_queue": entry["time_in_queue"],
        "estimate_seconds": estimate_seconds,
        "estimate_minutes": F.floor(estimate_seconds.cast("decimal(19,0)") / 60).cast(
            "bigint"
        ),
        "short_sha": F.when(
            has_commit,
            format_or_na(F.substring(entry["commit"]["sha"], 1, SHORT_SHA_LENGTH)),
        ),
        "overall_state": F.when(
            has_commit, or_default(ci_status["overall_state"], UNKNOWN_STATUS)
        ),
        "ci_started_at": parse_instant(ci_status["ci_started_at"]),
        **{name: ci_status[name] for name in SUMMARY_COUNTS},
    }


def queue_status_view(responses: DataFrame, branch: str = DEFAULT_BRANCH) -> DataFrame:
    """Return each repository's current queue entries for a branch, with their wait time and CI status.

    An empty or unreachable queue produces a single row with ordinal 0.
    """
    exploded = latest_snapshots(
        responses.filter(F.col("branch") == branch), with_checks=False
    ).selectExpr(
        "repository", "total_prs", "posexplode_outer(entries) AS (entry_index, entry)"
    )
    is_entry = F.col("entry_index").isNotNull()
    return exploded.select(
        "repository",
        F.expr("coalesce(entry_index + 1, 0) AS ordinal"),
        "total_prs",
        *(
            F.when(is_entry, value).alias(name)
            for name, value in _entry_display_columns(F.col("entry")).items()
        ),
    )


def _format_entry(entry: Column, entry_index: Column) -> Column:
    columns = _entry_display_columns(entry)
    checks = entry["ci_status"]["checks"]
    omitted_count = array_size_or_zero(checks) - PREVIEW_CHECKS
    header_values = (
        columns[name]
        for name in (
            "pr_number",
            "pr_title",
            "author",
            "queue_position",
            "state",
            "pr_url",
        )
    )
    return F.concat_ws(
        "\n",
        format_template(ENTRY_HEADER, entry_index + 1, *header_values),
        format_template(TIME_IN_QUEUE_LINE, columns["time_in_queue"]),
        format_template(ENQUEUED_LINE, null_if_empty(entry["enqueued_at"])),
        format_template(
            ESTIMATE_LINE, columns["estimate_seconds"], columns["estimate_minutes"]
        ),
        format_template(COMMIT_LINES, columns["short_sha"], columns["overall_state"]),
        format_template(CI_STARTED_LINE, entry["ci_status"]["ci_started_at"]),
        format_template(CI_COUNT_LINES, *(columns[name] for name in SUMMARY_COUNTS)),
        F.when(columns["total_checks"] > 0, CHECKS_HEADER),
        F.transform(
            F.slice(checks, 1, PREVIEW_CHECKS),
            lambda check: format_template(
                CHECK_LINE, badge(check), check["name"], format_check_outcome(check)
            ),
        ),
        format_template(MORE_CHECKS_LINE, F.when(omitted_count > 0, omitted_count)),
        F.lit(""),
    )


def render_status_pages(responses: DataFrame) -> DataFrame:
    """Render a plain-text status page for each queue from its latest poll."""
    summary = F.coalesce(
        format_template(NOT_ACCESSIBLE, F.col("fault")),
        format_template(TOTAL_LINE, F.expr("nullif(total_prs, 0)")),
        F.lit(NO_ENTRIES),
    )
    page = F.concat_ws(
        "\n",
        format_template(
            PAGE_HEADER, *QUEUE_KEY, format_date("polled_at"), time_text("polled_at")
        ),
        summary,
        F.transform("entries", _format_entry),
        F.lit(SEPARATOR),
    )
    return latest_snapshots(responses).select(
        *QUEUE_KEY, "polled_at", "fetched", "total_prs", page.alias("page")
    )


def run_queue_status_view(
    spark: SparkSession, data_dir: str, branch: str = DEFAULT_BRANCH
) -> DataFrame:
    return queue_status_view(
        read_responses(spark, data_dir, check_fields=("status", "startedAt")), branch
    )
