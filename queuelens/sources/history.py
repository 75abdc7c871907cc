"""Views of the flat history tables at the grains used for analysis: polls, stays and check runs.

History rows can be delivered more than once, always as exact duplicates. Each view selects only the row key
and the requested columns before deduplicating, which Spark partially does before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.checks import name_or_unknown
from queuelens.functions.columns import ColumnOrName
from queuelens.functions.times import seconds_between

# Collectors poll each queue every 30 minutes.
POLL_INTERVAL_SECONDS = 1800

QUEUE_KEY = ("repository", "branch")
CHECK_NAME_KEY = ("repository", "check_name")
COMMIT_KEY = ("repository", "commit_sha")
ENTRY_KEY = ("snapshot_id", "entry_index")
CHECK_KEY = (*ENTRY_KEY, "check_index")

# A stay is one continuous period a pull request spends in a queue; it has an entry in every poll of that period.
STAY_KEY = (*QUEUE_KEY, "pr_number", "enqueued_at")
OBSERVATION_ORDER = ("taken_at", *ENTRY_KEY)


def sized_polls(snapshots: DataFrame) -> DataFrame:
    """Return the distinct snapshots with a non-null queue size."""
    return (
        snapshots.filter("total_prs IS NOT NULL")
        .select("snapshot_id", *QUEUE_KEY, "taken_at", "total_prs")
        .distinct()
    )


def distinct_entries(entries: DataFrame, *columns: ColumnOrName) -> DataFrame:
    return entries.select(*ENTRY_KEY, *columns).distinct()


def distinct_checks(checks: DataFrame, *columns: ColumnOrName) -> DataFrame:
    return checks.select(*CHECK_KEY, *columns).distinct()


def filter_stay_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that belong to a stay. Duplicates are kept, which is safe for min, max and flags."""
    return entries.filter("pr_number IS NOT NULL AND enqueued_at IS NOT NULL")


def stay_observations(entries: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return deduplicated stay entries with the stay key, the observation order columns and the given columns."""
    return distinct_entries(
        filter_stay_entries(entries), *STAY_KEY, "taken_at", *columns
    )


def observation_struct(*columns: ColumnOrName) -> Column:
    """Build a sortable struct whose min and max over a stay give its first and last entries."""
    return F.struct(*OBSERVATION_ORDER, *columns)


def check_runs(checks: DataFrame) -> DataFrame:
    """Return check runs with a positive duration (`seconds`), deduplicated across polls."""
    return (
        checks.filter("completed_at > started_at")
        .select(
            "repository",
            "commit_sha",
            name_or_unknown("check_name").alias("check_name"),
            "started_at",
            "completed_at",
        )
        .distinct()
        .withColumn("seconds", seconds_between("started_at", "completed_at"))
    )
