"""Explicit schema definitions. Schemas are never inferred from the data."""

from collections.abc import Sequence

# Check fields in an API response: check run fields first, then external status fields.
API_CHECK_FIELDS = (
    *("name", "status", "conclusion", "startedAt", "completedAt", "detailsUrl"),
    *("context", "state", "targetUrl"),
)

# The snapshot document schema and its nested structs.
CHECK_SCHEMA = "name STRING, status STRING, conclusion STRING, started_at STRING, completed_at STRING, details_url STRING"
CI_STATUS_SCHEMA = f"""
    overall_state STRING, ci_started_at STRING, total_checks BIGINT, running BIGINT, completed BIGINT,
    queued BIGINT, checks ARRAY<STRUCT<{CHECK_SCHEMA}>>"""
ENTRY_SCHEMA = f"""
    position BIGINT, state STRING, pr_number BIGINT, pr_title STRING, pr_url STRING, author STRING,
    enqueued_at STRING, estimated_time_to_merge_seconds BIGINT, time_in_queue STRING,
    commit STRUCT<sha STRING, url STRING>, ci_status STRUCT<{CI_STATUS_SCHEMA}>"""
SNAPSHOT_SCHEMA = f"timestamp STRING, repository STRING, branch STRING, total_prs BIGINT, entries ARRAY<STRUCT<{ENTRY_SCHEMA}>>"

# The columns of a report CSV in file order, with their types.
REPORT_COLUMNS = {
    "date_pst": "STRING",
    "time_pst": "STRING",
    "num_prs": "BIGINT",
    "estimated_clear_time_minutes": "DOUBLE",
    "top_job_ci_runtime_minutes": "DOUBLE",
}
REPORT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in REPORT_COLUMNS.items()
)


def api_responses(check_fields: Sequence[str] = API_CHECK_FIELDS) -> str:
    """Return the raw API response schema, pruned to the given check fields.

    Checks account for most of a response's size, and Spark cannot prune fields nested inside two arrays.
    Declaring only the required fields avoids reading the others from disk.
    """
    check_schema = ", ".join(f"{field} STRING" for field in check_fields)
    contexts_field = (
        f", contexts STRUCT<nodes ARRAY<STRUCT<{check_schema}>>>"
        if check_fields
        else ""
    )
    entry_schema = f"""
        id STRING, position BIGINT, state STRING, estimatedTimeToMerge BIGINT, enqueuedAt STRING,
        headCommit STRUCT<oid STRING, commitUrl STRING, statusCheckRollup STRUCT<state STRING{contexts_field}>>,
        pullRequest STRUCT<number BIGINT, title STRING, author STRUCT<login STRING>, createdAt STRING, url STRING>"""
    return f"""
        response_id BIGINT, repo_owner STRING, repo_name STRING, branch STRING, polled_at TIMESTAMP_NTZ,
        landed_at TIMESTAMP_NTZ, http_status INT,
        body STRUCT<
            data STRUCT<repository STRUCT<mergeQueue STRUCT<
                entries STRUCT<totalCount BIGINT, nodes ARRAY<STRUCT<{entry_schema}>>>>>>,
            errors ARRAY<STRUCT<type STRING, message STRING>>>"""


TABLE_SCHEMAS = {
    "api_responses": api_responses(),
    "snapshot_files": "file_path STRING, modified_at TIMESTAMP_NTZ, content STRING",
    "report_lines": "report_path STRING, line_no BIGINT, line_text STRING",
    "queue_snapshots": """
        snapshot_id BIGINT, repository STRING, branch STRING, taken_at TIMESTAMP_NTZ, file_name STRING,
        total_prs BIGINT, loaded_at TIMESTAMP_NTZ""",
    "queue_entries": """
        snapshot_id BIGINT, entry_index INT, repository STRING, branch STRING, taken_at TIMESTAMP_NTZ,
        queue_position BIGINT, state STRING, pr_number BIGINT, pr_title STRING, pr_url STRING, author STRING,
        enqueued_at TIMESTAMP_NTZ, estimated_time_to_merge_seconds BIGINT, commit_sha STRING,
        overall_state STRING""",
    "entry_checks": """
        snapshot_id BIGINT, entry_index INT, check_index INT, repository STRING, branch STRING,
        taken_at TIMESTAMP_NTZ, commit_sha STRING, check_name STRING, status STRING, conclusion STRING,
        started_at TIMESTAMP_NTZ, completed_at TIMESTAMP_NTZ, details_url STRING""",
}
