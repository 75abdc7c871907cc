"""Column expressions for CI checks: normalization, badges and per-commit summaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.functions.columns import (
    ColumnOrName,
    array_size_or_zero,
    null_if_empty,
    or_default,
)
from queuelens.functions.times import parse_instant

# Defaults for a missing check name or status.
UNKNOWN_NAME = "Unknown"
UNKNOWN_STATUS = "UNKNOWN"

# Maps each CI summary column to the status it counts.
COUNTED_STATUSES = {
    "running": "IN_PROGRESS",
    "completed": "COMPLETED",
    "queued": "QUEUED",
}
SUMMARY_COUNTS = ("total_checks", *COUNTED_STATUSES)

# Badge icons: by conclusion for completed checks, by status for unfinished checks, and a fallback.
CONCLUSION_ICONS = {"SUCCESS": "✓", "FAILURE": "✗", "CANCELLED": "⊘"}
STATUS_ICONS = {"IN_PROGRESS": "▶", "QUEUED": "⏸"}
DEFAULT_ICON = "?"

# Maximum number of checks listed per entry in a preview.
PREVIEW_CHECKS = 10


def name_or_unknown(name: ColumnOrName) -> Column:
    return or_default(name, UNKNOWN_NAME)


def is_failure(outcome: ColumnOrName) -> Column:
    """Return whether a conclusion or overall state equals FAILURE, ignoring case. Never returns null."""
    return F.upper(outcome).eqNullSafe("FAILURE")


def common_check(node: Column) -> Column:
    """Normalize an API check run or external commit status into a common struct."""
    return F.struct(
        F.coalesce(
            null_if_empty(node["name"]), node["context"], F.lit(UNKNOWN_NAME)
        ).alias("name"),
        F.coalesce(node["status"], node["state"], F.lit(UNKNOWN_STATUS)).alias(
            "status"
        ),
        node["conclusion"].alias("conclusion"),
        node["startedAt"].alias("started_at"),
        node["completedAt"].alias("completed_at"),
        F.coalesce(null_if_empty(node["detailsUrl"]), node["targetUrl"]).alias(
            "details_url"
        ),
    )


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(text) for pair in mapping.items() for text in pair)), key
    )


def badge(check: Column) -> Column:
    """Return the single-character badge for a normalized check."""
    status = F.upper(check["status"])
    conclusion_icon = F.when(
        status == "COMPLETED",
        _map_lookup(CONCLUSION_ICONS, F.upper(check["conclusion"])),
    )
    return F.coalesce(
        conclusion_icon, _map_lookup(STATUS_ICONS, status), F.lit(DEFAULT_ICON)
    )


def format_check_outcome(check: Column) -> Column:
    """Return a normalized check's conclusion in uppercase, falling back to its status."""
    return F.upper(F.coalesce(null_if_empty(check["conclusion"]), check["status"]))


def status_counts(statuses: Column) -> list[Column]:
    """Return the `SUMMARY_COUNTS` columns for an array of statuses. Unlisted statuses count only toward the total."""

    def count_status(target_status: str) -> Column:
        return array_size_or_zero(
            F.filter(statuses, lambda status: F.upper(status) == target_status)
        )

    count_columns = [
        count_status(status).alias(name) for name, status in COUNTED_STATUSES.items()
    ]
    return [array_size_or_zero(statuses).alias("total_checks"), *count_columns]


def earliest_start(start_times: Column) -> Column:
    """Return the earliest timestamp in an array of ISO 8601 strings, ignoring unparseable values."""
    return F.array_min(F.transform(F.array_distinct(start_times), parse_instant))
