"""Read the raw queue API responses landed by collectors and convert them to snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.checks import common_check, earliest_start, status_counts
from queuelens.functions.labels import wait_label
from queuelens.functions.times import (
    format_iso_timestamp,
    parse_instant,
    seconds_between,
)
from queuelens.sources import schemas
from queuelens.sources.tables import read_table

_ENTRIES_PATH = "body.data.repository.mergeQueue.entries"

# Reading a single nested field is enough to check that the entries array exists and get its size.
_ENTRY_COUNT_SQL = f"array_size({_ENTRIES_PATH}.nodes.position)"
_FETCH_ERROR_SQL = f"""
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN body IS NULL THEN 'no_body'
        WHEN body.errors IS NOT NULL THEN 'api_errors'
        WHEN {_ENTRY_COUNT_SQL} IS NULL THEN 'no_queue'
    END"""


def read_responses(
    spark: SparkSession,
    data_dir: str,
    check_fields: Sequence[str] = schemas.API_CHECK_FIELDS,
) -> DataFrame:
    return read_table(
        spark, data_dir, "api_responses", schemas.api_responses(check_fields)
    )


def polls(responses: DataFrame) -> DataFrame:
    """Flatten each response into its queue key, its raw entries (`nodes`) and a `fault` if the fetch failed.

    `listed` is the number of entries returned; `total_prs` is the same, but 0 for a failed fetch.
    Duplicate deliveries are kept because deduplication is cheaper after a plan has pruned columns.
    """
    return responses.selectExpr(
        "response_id",
        "concat(repo_owner, '/', repo_name) AS repository",
        "branch",
        "polled_at",
        "landed_at",
        "http_status",
        f"{_FETCH_ERROR_SQL} AS fault",
        "get(body.errors, 0) AS first_error",
        f"{_ENTRIES_PATH}.totalCount AS total_count",
        f"bigint(coalesce({_ENTRY_COUNT_SQL}, 0)) AS listed",
        f"{_ENTRIES_PATH}.nodes AS nodes",
    ).selectExpr(
        "*", "fault IS NULL AS fetched", "if(fault IS NULL, listed, 0) AS total_prs"
    )


def successful_polls(responses: DataFrame) -> DataFrame:
    return polls(responses).filter("fetched")


def deduplicate_deliveries(df: DataFrame) -> DataFrame:
    """Deduplicate on `response_id`. The input must have one row per delivery."""
    return df.dropDuplicates(["response_id"])


def extract_checks(node: Column) -> Column:
    """Return a raw entry's checks, or null if the commit, rollup or check array is missing."""
    return node["headCommit"]["statusCheckRollup"]["contexts"]["nodes"]


def to_snapshot_entry(
    node: Column, polled_at: Column, with_checks: bool = True
) -> Column:
    """Convert a raw entry to the snapshot entry schema. Time in queue is measured as of `polled_at`."""
    pull_request = node["pullRequest"]
    commit = node["headCommit"]
    checks = extract_checks(node)
    ci_status = F.struct(
        commit["statusCheckRollup"]["state"].alias("overall_state"),
        format_iso_timestamp(earliest_start(checks["startedAt"])).alias(
            "ci_started_at"
        ),
        *status_counts(checks["status"]),
        *(
            [F.coalesce(F.transform(checks, common_check), F.array()).alias("checks")]
            if with_checks
            else []
        ),
    )
    return F.struct(
        node["position"].alias("position"),
        node["state"].alias("state"),
        pull_request["number"].alias("pr_number"),
        pull_request["title"].alias("pr_title"),
        pull_request["url"].alias("pr_url"),
        pull_request["author"]["login"].alias("author"),
        node["enqueuedAt"].alias("enqueued_at"),
        node["estimatedTimeToMerge"].alias("estimated_time_to_merge_seconds"),
        wait_label(seconds_between(parse_instant(node["enqueuedAt"]), polled_at)).alias(
            "time_in_queue"
        ),
        F.when(
            commit.isNotNull(),
            F.struct(commit["oid"].alias("sha"), commit["commitUrl"].alias("url")),
        ).alias("commit"),
        F.when(commit.isNotNull(), ci_status).alias("ci_status"),
    )


def with_snapshot_entries(polls_df: DataFrame, with_checks: bool = True) -> DataFrame:
    """Replace `nodes` from `polls` with snapshot `entries`, optionally with checks. Failed fetches get an empty array."""
    entries = F.transform(
        "nodes", lambda node: to_snapshot_entry(node, F.col("polled_at"), with_checks)
    )
    return polls_df.withColumn(
        "entries", F.when(F.col("fetched"), entries).otherwise(F.array())
    ).drop("nodes")
