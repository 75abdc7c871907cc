"""Jobs that read report CSVs and write the typed report table, hour chart data and chart images."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.labels import format_template
from queuelens.functions.paths import safe_folder_name
from queuelens.plans.charts import hour_grid
from queuelens.plans.images import chart_catalog, render_charts
from queuelens.sinks.files import write_named_files, write_table
from queuelens.sinks.workspace import checkpoint_rows, create_scratch_folder
from queuelens.sources.report_lines import (
    Reports,
    classify_lines,
    parse_data_lines,
    read_report_lines,
)


def load_reports(lines: DataFrame, output: str) -> DataFrame:
    """Write data lines to `report_rows/` and malformed lines to `bad_lines/`, and return all lines with their `kind`."""
    malformed_text = F.expr("if(kind = 'bad', line_text, NULL)")
    classified = checkpoint_rows(
        classify_lines(lines).withColumn("line_text", malformed_text)
    )
    write_table(
        classified.filter("kind = 'data'").drop("kind", "line_text"),
        output,
        "report_rows",
    )
    write_table(
        classified.filter("kind = 'bad'").select("report_path", "line_no", "line_text"),
        output,
        "bad_lines",
    )
    return classified.drop("line_text")


def write_hour_chart(report_rows: DataFrame, output: str) -> DataFrame:
    """Build each report's date-by-hour grid from its typed rows, write it to `hour_chart/`, and return the table."""
    return write_table(hour_grid(report_rows), output, "hour_chart")


class Charts(NamedTuple):
    images: DataFrame
    catalog: DataFrame


def write_chart_images(reports: Reports, output: str) -> Charts:
    """Write each report's four charts as `images/<report>/<chart>_<page>.svg`, plus the `chart_catalog/` table.

    The catalog has one row per report and chart, with either the chart's first image or a no-data notice.
    """
    page = F.lpad("page", F.greatest(F.length("page"), F.lit(3)), "0")
    path = format_template(
        "{}/{}_{}.svg", safe_folder_name("report_path"), "chart", page
    )
    images = checkpoint_rows(
        render_charts(checkpoint_rows(reports.rows)).withColumn("path", path)
    )
    write_named_files(images.selectExpr("path", "svg AS text"), output, "images")
    images = images.selectExpr(
        "* EXCEPT (path, svg)", "concat('images/', path) AS image_path", "svg"
    )
    return Charts(
        images.drop("dates"),
        write_table(chart_catalog(reports.paths, images), output, "chart_catalog"),
    )


def run_report_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse report CSVs into a typed table, classifying each line as header, blank, malformed or data."""
    return load_reports(
        read_report_lines(spark, data_dir),
        output or create_scratch_folder(spark, "reports"),
    )


def run_hour_chart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full date-by-hour grid of queue size, with its median labels, for each report."""
    report_rows = parse_data_lines(read_report_lines(spark, data_dir))
    return write_hour_chart(
        report_rows, output or create_scratch_folder(spark, "chart")
    ).drop("polls")


def run_chart_images(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Render the hour chart and the three time series charts for every report."""
    reports = Reports.of_lines(read_report_lines(spark, data_dir))
    return write_chart_images(
        reports, output or create_scratch_folder(spark, "images")
    ).images


def run_chart_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every report's charts to stable paths, and return the chart catalog, including charts with no data."""
    reports = Reports.of_lines(read_report_lines(spark, data_dir))
    return write_chart_images(
        reports, output or create_scratch_folder(spark, "catalog")
    ).catalog
