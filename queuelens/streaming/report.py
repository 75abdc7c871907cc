"""Build the queue report incrementally as snapshot files arrive, reading each file only once."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.times import EPOCH, seconds_between
from queuelens.plans.charts import hour_grid
from queuelens.plans.report import extract_file_metrics, report_rows
from queuelens.sinks.files import (
    CSV_OPTIONS,
    empty_dataframe,
    state_folder,
    write_output,
    write_table,
)
from queuelens.sinks.filesystem import Location
from queuelens.sinks.workspace import checkpoint_rows, create_scratch_folder
from queuelens.sources.folders import with_content
from queuelens.sources.report_lines import read_reports
from queuelens.sources.schemas import REPORT_SCHEMA
from queuelens.sources.snapshot_files import filter_rejected, stream_snapshot_folder
from queuelens.sources.tables import ensure_parallelism, stream_table
from queuelens.streaming.runner import consume

log = logging.getLogger(__name__)

_LIVE_REPORT_SCHEMA = f"file_path STRING, {REPORT_SCHEMA}"


def append_live_report(
    files: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append report rows to the `live_report/` CSV folder and rejected files to the `live_skipped_files/` table.

    `files` is a stream of snapshot files, with or without `content`. Each micro-batch writes its own subfolder,
    which is overwritten if the batch is replayed. Returns all rows written.
    """
    spark = files.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        file_contents = (
            ensure_parallelism(batch, "file_path")
            if "content" in batch.columns
            else with_content(batch)
        )
        file_metrics = checkpoint_rows(extract_file_metrics(file_contents))
        write_output(
            report_rows(file_metrics),
            output,
            f"live_report/batch={batch_id}",
            "csv",
            **CSV_OPTIONS,
        )
        write_output(
            filter_rejected(file_metrics),
            output,
            f"live_skipped_files/batch={batch_id}",
            "parquet",
        )

    consume(files, state_folder(output, "live_report"), write_batch, every)
    report_dir = Location(spark, output) / "live_report"
    if not report_dir.exists():
        return empty_dataframe(spark, _LIVE_REPORT_SCHEMA)
    return (
        spark.read.schema(_LIVE_REPORT_SCHEMA)
        .options(multiLine="true", **CSV_OPTIONS)
        .csv(report_dir.path)
        .drop("batch")
    )


def watch_folder(
    spark: SparkSession, folder: str, output: str, every: str | None = None
) -> DataFrame:
    """Run `append_live_report` on a snapshot folder once, or at interval `every` (e.g. "30 minutes") until stopped."""
    interval_end = F.expr(EPOCH) + F.lit(every or "0 seconds").cast("interval")
    (interval_seconds,) = (
        spark.range(1).select(seconds_between(F.expr(EPOCH), interval_end)).first()
    )
    while True:
        next_run_at = time.monotonic() + float(interval_seconds)
        report = append_live_report(
            stream_snapshot_folder(spark, folder, state_folder(output, "live_report")),
            output,
        )
        if not every:
            return report
        time.sleep(max(next_run_at - time.monotonic(), 0))


def chart_live_report(spark: SparkSession, report_path: str, output: str) -> DataFrame:
    """Write the hourly chart for each snapshot folder in a live report to the `live_hour_chart/` table."""
    grid = hour_grid(read_reports(spark, report_path).rows).selectExpr(
        "report_path AS folder",
        "date_pst",
        "hour_pst",
        "polls AS files",
        "num_prs",
        "median_prs",
        "is_labelled",
    )
    chart = write_table(grid, output, "live_hour_chart")
    if chart.isEmpty():
        log.warning("The report has no rows yet, so there is nothing to chart.")
    return chart


def run_live_report_chart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new snapshot files to the live report and refresh its hourly charts."""
    output = output or create_scratch_folder(spark, "live-chart")
    report_dir = Location(spark, output) / "live_report"
    append_live_report(stream_table(spark, data_dir, "snapshot_files"), output)
    report_dir.create_folder()
    return chart_live_report(spark, report_dir.path, output)


def run_stream_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append to the live report as snapshot files arrive."""
    files = stream_table(spark, data_dir, "snapshot_files")
    return append_live_report(
        files, output or create_scratch_folder(spark, "live-report"), every
    )
