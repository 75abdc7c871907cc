"""The queue report (size, estimated clear time, CI runtime of the front entry) and audits of its input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.checks import SUMMARY_COUNTS, earliest_start, status_counts
from queuelens.functions.columns import array_size_or_zero, or_default
from queuelens.functions.labels import one_decimal
from queuelens.functions.paths import folder_of, is_snapshot_file
from queuelens.functions.times import (
    format_date,
    seconds_to_minutes,
    parse_instant,
    seconds_between,
    time_text,
    to_pst,
)
from queuelens.sources.history import QUEUE_KEY
from queuelens.sources.snapshot_files import (
    validate_files,
    validate_snapshots,
    read_snapshot_files,
    rejected_content,
    filter_valid,
)


def document_metrics(total_prs: Column, entries: Column) -> list[Column]:
    """Return the `num_prs` and `clear_seconds` columns for a snapshot document.

    Estimates are relative to the poll and include the entries ahead, so the last one is the time to clear the queue.
    """
    estimates = entries["estimated_time_to_merge_seconds"]
    return [
        F.coalesce(total_prs, array_size_or_zero(estimates)).alias("num_prs"),
        F.try_element_at(estimates, F.lit(-1)).alias("clear_seconds"),
    ]


def _runtime_seconds() -> Column:
    """Return the front entry's CI runtime at poll time, or null if CI started after the poll."""
    return F.when(
        F.expr("front_ci_started_at <= taken_at"),
        seconds_between("front_ci_started_at", "taken_at"),
    )


def report_columns() -> list[Column]:
    """Derive the five report columns from `taken_at`, `num_prs`, `clear_seconds` and `front_ci_started_at`."""
    local_time = to_pst("taken_at")
    return [
        format_date(local_time).alias("date_pst"),
        time_text(local_time).alias("time_pst"),
        F.col("num_prs"),
        seconds_to_minutes("clear_seconds").alias("estimated_clear_time_minutes"),
        seconds_to_minutes(_runtime_seconds()).alias("top_job_ci_runtime_minutes"),
    ]


def extract_file_metrics(files: DataFrame) -> DataFrame:
    """Return one narrow row per snapshot file: report inputs if it is valid, quarantine details otherwise."""
    return validate_snapshots(files).select(
        "file_path",
        "modified_at",
        "reason",
        rejected_content(),
        "taken_at",
        "front_ci_started_at",
        *(F.col("parsed")[name].cast("string").alias(name) for name in QUEUE_KEY),
        *document_metrics(F.col("parsed.total_prs"), F.col("parsed.entries")),
    )


def extract_archive_metrics(archive: DataFrame) -> DataFrame:
    """Like `extract_file_metrics`, for archived documents, which are all valid. Reads only four of their fields."""
    return archive.select(
        *("file_path", "modified_at", "taken_at", *QUEUE_KEY),
        *(F.lit(None).cast("string").alias(name) for name in ("reason", "content")),
        parse_instant(F.expr("get(document.entries.ci_status.ci_started_at, 0)")).alias(
            "front_ci_started_at"
        ),
        *document_metrics(F.col("document.total_prs"), F.col("document.entries")),
    )


def report_rows(file_metrics: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the path, `extra_cols` and report columns for each valid file from `extract_file_metrics`."""
    return filter_valid(file_metrics).select(
        "file_path", *extra_cols, *report_columns()
    )


def summarise_metrics(file_metrics: DataFrame) -> DataFrame:
    """Average the three report metrics over the valid files from `extract_file_metrics`, per folder and overall."""

    def mean_or_zero(exact_value: Column, unit_divisor: int) -> Column:
        return or_default(
            F.try_divide(
                F.sum(exact_value).cast("double"), F.count(exact_value) * unit_divisor
            ),
            0.0,
        )

    return (
        filter_valid(file_metrics)
        .select(
            folder_of("file_path").alias("folder"),
            "num_prs",
            "clear_seconds",
            _runtime_seconds().alias("runtime"),
        )
        .rollup("folder")
        .agg(
            F.count("*").alias("snapshots"),
            mean_or_zero(F.col("num_prs").cast("decimal(28,0)"), 1).alias("avg_prs"),
            mean_or_zero(F.col("clear_seconds").cast("decimal(28,0)"), 60).alias(
                "avg_clear_minutes"
            ),
            mean_or_zero(F.col("runtime"), 60).alias("avg_runtime_minutes"),
        )
        .filter("snapshots > 0")
        .select(
            F.expr("if(folder IS NULL, 'all', 'folder') AS scope"),
            or_default("folder", "").alias("folder"),
            "snapshots",
            "avg_prs",
            "avg_clear_minutes",
            "avg_runtime_minutes",
            one_decimal("avg_prs").alias("avg_prs_text"),
            one_decimal("avg_clear_minutes").alias("avg_clear_text"),
            one_decimal("avg_runtime_minutes").alias("avg_runtime_text"),
        )
    )


def queue_summary(files: DataFrame) -> DataFrame:
    """Compute average queue size, clear time and front CI runtime, per folder and overall."""
    return summarise_metrics(extract_file_metrics(files))


def ingest_counts(files: DataFrame) -> DataFrame:
    """Count the files per folder that were listed, matched the snapshot name pattern, and were reported or skipped."""
    flagged_files = files.withColumn("found", is_snapshot_file("file_path")).withColumn(
        "content", F.expr("if(found, content, NULL)")
    )
    outcome = "CASE WHEN files_found = 0 THEN 'no_files' WHEN rows_written = 0 THEN 'no_valid_data' ELSE 'written' END"
    return (
        validate_files(flagged_files)
        .groupBy(folder_of("file_path").alias("folder"))
        .agg(
            F.expr("count(*) AS files_listed"),
            F.expr("count_if(found) AS files_found"),
            F.expr("count_if(reason IS NULL) AS rows_written"),
        )
        .selectExpr(
            "*", "files_found - rows_written AS files_skipped", f"{outcome} AS outcome"
        )
    )


def stored_rollup_audit(files: DataFrame) -> DataFrame:
    """Find the entries whose stored CI summary differs from the summary recomputed from their checks."""
    stored = {name: F.col(f"stored.{name}") for name in SUMMARY_COUNTS}
    stored["ci_started_at"] = parse_instant("stored.ci_started_at")
    mismatched_fields = (
        F.when(~value.eqNullSafe(F.col(name)), name) for name, value in stored.items()
    )
    recomputed = F.struct(
        *status_counts(F.col("stored.checks.status")),
        earliest_start(F.col("stored.checks.started_at")).alias("ci_started_at"),
    )
    # posexplode_outer and inline stop the optimizer from re-evaluating these array expressions in filters.
    return (
        filter_valid(validate_snapshots(files))
        .selectExpr(
            "file_path",
            "posexplode_outer(document.entries.ci_status) AS (entry_index, stored)",
        )
        .filter("stored IS NOT NULL")
        .select("file_path", "entry_index", "stored", F.inline(F.array(recomputed)))
        .withColumn("differing", F.concat_ws(",", *mismatched_fields))
        .filter("differing != ''")
        .drop("stored")
    )


def run_queue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_summary(read_snapshot_files(spark, data_dir))


def run_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_counts(read_snapshot_files(spark, data_dir))


def run_stored_rollup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_rollup_audit(read_snapshot_files(spark, data_dir))
