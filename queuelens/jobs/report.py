"""Report jobs that turn snapshot files into a CSV of queue size, time to clear and front-of-queue CI runtime."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from queuelens.functions.paths import file_name
from queuelens.jobs.archive import Archive, read_archive
from queuelens.jobs.snapshots import export_snapshots
from queuelens.plans.report import (
    extract_archive_metrics,
    extract_file_metrics,
    report_rows,
    summarise_metrics,
)
from queuelens.sinks.files import CSV_OPTIONS, write_output, write_table
from queuelens.sinks.workspace import checkpoint_rows, create_scratch_folder
from queuelens.sources.history import QUEUE_KEY
from queuelens.sources.responses import read_responses
from queuelens.sources.schemas import REPORT_COLUMNS
from queuelens.sources.snapshot_files import (
    validate_snapshots,
    read_exported_snapshots,
    read_snapshot_files,
    filter_rejected,
)

log = logging.getLogger(__name__)


class Report(NamedTuple):
    rows: DataFrame
    skipped: DataFrame
    summary: DataFrame
    path: str | None


def _write_facts(metrics: DataFrame, output: str) -> Report:
    metrics = checkpoint_rows(metrics)
    skipped = write_table(filter_rejected(metrics), output, "skipped_files")
    rows = report_rows(metrics, *QUEUE_KEY)
    path = None
    if rows.isEmpty():
        log.warning("No valid snapshot, so no report was written.")
    else:
        sorted_rows = rows.orderBy(file_name("file_path"), "file_path").select(
            *REPORT_COLUMNS
        )
        path = write_output(sorted_rows, output, "report", "csv", **CSV_OPTIONS)
    return Report(rows, skipped, summarise_metrics(metrics), path)


def write_report(files: DataFrame, output: str) -> Report:
    """Write the CSV report to `report/`, sorted by file name, and the skipped files to the `skipped_files/` table.

    Part files are ordered by name and each includes the header. If no input file is valid, no report is
    written, any existing report is left in place, and the returned `path` is None.
    """
    return _write_facts(extract_file_metrics(files), output)


def write_archive_report(spark: SparkSession, archive_path: str, output: str) -> Report:
    """Write the same outputs as `write_report` from a compacted archive, counting each poll once."""
    return _write_facts(
        extract_archive_metrics(read_archive(spark, archive_path)), output
    )


def run_queue_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the CSV report for all snapshot files and return its rows with their source file paths."""
    files = read_snapshot_files(spark, data_dir)
    return write_report(
        files, output or create_scratch_folder(spark, "report")
    ).rows.drop(*QUEUE_KEY)


def run_export_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every fetch as a snapshot document and write the CSV report from the exported documents."""
    output = output or create_scratch_folder(spark, "export-report")
    export_snapshots(read_responses(spark, data_dir), output)
    return write_report(
        read_exported_snapshots(spark, f"{output}/snapshots"), output
    ).rows.drop("file_path")


def run_archive_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the snapshot files into the daily archive and write the CSV report from its deduplicated polls."""
    output = output or create_scratch_folder(spark, "archive-report")
    archive = Archive(spark, output)
    archive.add(read_snapshot_files(spark, data_dir))
    return write_archive_report(spark, archive.polls.folder.path, output).rows


def run_snapshot_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejected snapshot files to `skipped_files/` with their rejection reason and raw text."""
    rejected = filter_rejected(validate_snapshots(read_snapshot_files(spark, data_dir)))
    return write_table(
        rejected, output or create_scratch_folder(spark, "quarantine"), "skipped_files"
    )
