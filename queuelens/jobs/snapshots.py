"""Jobs that export collector data as snapshot documents, failed fetches and status pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.checks import SUMMARY_COUNTS
from queuelens.functions.columns import or_default
from queuelens.functions.paths import safe_folder_name
from queuelens.functions.times import parse_instant
from queuelens.plans.history import read_history, rebuild_documents
from queuelens.plans.responses import failed_fetches, snapshot_documents
from queuelens.plans.status import render_status_pages
from queuelens.sinks.files import write_documents, write_text_files, write_table
from queuelens.sinks.workspace import checkpoint_rows, create_scratch_folder
from queuelens.sources.history import QUEUE_KEY
from queuelens.sources.responses import deduplicate_deliveries, read_responses


def export_snapshots(responses: DataFrame, output: str) -> DataFrame:
    """Write one snapshot document per fetch to `snapshots/`. A failed fetch produces an empty snapshot."""
    return write_documents(
        snapshot_documents(deduplicate_deliveries(responses)), output, "snapshots"
    )


def publish_status(responses: DataFrame, output: str) -> DataFrame:
    """Write each queue's status page to a separate text file under `status/` and return the pages."""
    pages = checkpoint_rows(
        render_status_pages(responses).withColumn("queue", safe_folder_name(*QUEUE_KEY))
    )
    write_text_files(pages.select("queue", "page"), output, "status", ["queue"])
    return pages.drop("queue")


def rebuild_snapshots(
    snapshots: DataFrame, entries: DataFrame, checks: DataFrame, output: str
) -> DataFrame:
    """Write the flat history to `snapshots/` as nested documents and return a summary of each."""

    def summarise_entry(entry: Column) -> Column:
        ci = entry["ci_status"]
        return F.struct(
            entry["pr_number"].alias("pr_number"),
            entry["state"].alias("state"),
            entry["commit"]["sha"].alias("commit_sha"),
            F.regexp_replace(ci["ci_started_at"], r"\.[0-9]+", "").alias(
                "ci_started_at"
            ),
            *(or_default(ci[name], 0).alias(name) for name in SUMMARY_COUNTS),
            F.coalesce(ci["checks"]["name"], F.array()).alias("check_names"),
        )

    return write_documents(
        rebuild_documents(snapshots, entries, checks), output, "snapshots"
    ).select(
        "snapshot_id",
        *QUEUE_KEY,
        parse_instant("timestamp").alias("taken_at"),
        "total_prs",
        F.transform("entries", summarise_entry).alias("entries"),
    )


def run_snapshot_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    branch: str | None = None,
) -> DataFrame:
    """Write a snapshot document per fetch, optionally filtered by branch, and return each as a JSON string."""
    responses = read_responses(spark, data_dir)
    filtered = (
        responses if branch is None else responses.filter(F.col("branch") == branch)
    )
    documents = export_snapshots(
        filtered, output or create_scratch_folder(spark, "export")
    )
    document_json = F.to_json(
        F.struct("timestamp", *QUEUE_KEY, "total_prs", "entries"),
        {"ignoreNullFields": "false"},
    )
    return documents.select(
        "response_id",
        *QUEUE_KEY,
        "file_name",
        "fetched",
        "total_prs",
        document_json.alias("document"),
    )


def run_response_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write failed fetches and their failure reasons to the `failed_fetches/` table."""
    failed = failed_fetches(read_responses(spark, data_dir, check_fields=()))
    return write_table(
        failed, output or create_scratch_folder(spark, "fetches"), "failed_fetches"
    )


def run_status_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the full status page of every queue as plain text."""
    return publish_status(
        read_responses(spark, data_dir),
        output or create_scratch_folder(spark, "status"),
    )


def run_snapshot_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the flat history back into nested snapshot documents."""
    return rebuild_snapshots(
        *read_history(spark, data_dir),
        output or create_scratch_folder(spark, "rebuild"),
    )
