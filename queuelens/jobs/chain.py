"""End-to-end pipeline from API responses to snapshots, report CSVs and the hour chart for every queue.

Each stage reads the previous stage's output and overwrites its own, so an interrupted run is safe
to retry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.paths import safe_folder_name
from queuelens.functions.times import parse_instant
from queuelens.jobs.snapshots import export_snapshots
from queuelens.plans.charts import hour_grid
from queuelens.plans.report import document_metrics, report_columns
from queuelens.sinks.files import CSV_OPTIONS, write_output, write_table
from queuelens.sinks.workspace import checkpoint_rows, create_scratch_folder
from queuelens.sources.history import QUEUE_KEY
from queuelens.sources.report_lines import parse_data_lines, read_report_files
from queuelens.sources.responses import read_responses


def write_queue_reports(documents: DataFrame, output: str) -> tuple[str, DataFrame]:
    """Write one report CSV per queue under `reports/`, sorted by poll time.

    Returns the folder path and a DataFrame mapping each queue to its subfolder name. Range partitioning
    splits a very large report into consecutive part files so that a single task does not write all of it.
    """
    metrics = checkpoint_rows(
        documents.select(
            *QUEUE_KEY,
            safe_folder_name(*QUEUE_KEY).alias("queue"),
            "response_id",
            parse_instant("timestamp").alias("taken_at"),
            parse_instant(F.expr("get(entries, 0).ci_status.ci_started_at")).alias(
                "front_ci_started_at"
            ),
            *document_metrics(F.col("total_prs"), F.col("entries")),
        )
    )
    sort_keys = ("queue", "taken_at", "response_id")
    rows = (
        metrics.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("queue", *report_columns())
    )
    reports_path = write_output(
        rows, output, "reports", "csv", ["queue"], **CSV_OPTIONS
    )
    return reports_path, metrics.select("queue", *QUEUE_KEY).distinct()


def responses_to_hour_chart(responses: DataFrame, output: str) -> DataFrame:
    """Write `snapshots/`, `reports/` and `hour_chart/` in sequence, and return the hour chart table."""
    documents = export_snapshots(responses, output)
    reports_path, queues = write_queue_reports(documents, output)
    grid = hour_grid(
        parse_data_lines(read_report_files(responses.sparkSession, reports_path))
    )
    chart = (
        grid.withColumn("queue", F.substring_index("report_path", "=", -1))
        .join(queues, "queue")
        .select(
            *QUEUE_KEY,
            "date_pst",
            "hour_pst",
            "day_idx",
            "polls",
            "num_prs",
            "is_labelled",
        )
    )
    return write_table(chart, output, "hour_chart")


def run_responses_to_hour_chart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the collect, report and chart stages in sequence for every queue."""
    return responses_to_hour_chart(
        read_responses(spark, data_dir), output or create_scratch_folder(spark, "chain")
    )
