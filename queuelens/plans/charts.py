"""Chart data for queue reports: a date-by-hour grid and three time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.functions.labels import hour_label, tick_label
from queuelens.operators.ordered import row_count, with_running_totals
from queuelens.operators.quantiles import with_percentiles
from queuelens.sources.report_lines import parse_data_lines, read_report_lines

LINES_PER_BLOCK = 65_536


def hour_grid(
    report_rows: DataFrame, keys: Sequence[str] = ("report_path",)
) -> DataFrame:
    """Build a 24-hour grid for each date in the parsed report rows, using the queue size on each hour's first line.

    Missing hours are filled with 0. `is_labelled` is true when the size is positive and equals that hour's
    median across all dates. Lines are aggregated to one row per date before any window function runs, so
    a window partition holds at most one row per calendar hour.
    """
    days = (
        report_rows.groupBy(
            *keys,
            F.expr("date(datetime_pst) AS date_pst"),
            F.expr("hour(datetime_pst) AS hour_pst"),
        )
        .agg(
            F.expr(
                "struct(min_by(num_prs, line_no) AS num_prs, count(*) AS polls) AS cell"
            )
        )
        .groupBy(*keys, "date_pst")
        .agg(F.expr("map_from_entries(collect_list(struct(hour_pst, cell))) AS cells"))
    )
    report_window = Window.partitionBy(*keys)
    grid = (
        days.withColumns(
            {
                "day_idx": F.row_number().over(report_window.orderBy("date_pst")) - 1,
                "num_days": F.count("*").over(report_window).cast("int"),
            }
        )
        .withColumn("hour_pst", F.expr("explode(sequence(0, 23))"))
        .select(
            *keys,
            "date_pst",
            "hour_pst",
            "day_idx",
            "num_days",
            hour_label("hour_pst").alias("hour_label"),
            F.expr("coalesce(try_element_at(cells, hour_pst).polls, 0) AS polls"),
            F.expr("coalesce(try_element_at(cells, hour_pst).num_prs, 0) AS num_prs"),
            F.expr("1 AS bars"),
        )
    )
    return (
        with_percentiles(
            grid, [*keys, "hour_pst"], "num_prs", "bars", {"median_prs": 50}
        )
        .withColumn("is_labelled", F.expr("num_prs = median_prs AND num_prs > 0"))
        .drop("bars")
    )


def hour_average(lines: DataFrame) -> DataFrame:
    """Compute the average queue size by hour of day for each report, weighting all lines equally."""
    return (
        parse_data_lines(lines)
        .groupBy("report_path", F.expr("hour(datetime_pst) AS hour_pst"))
        .agg(
            F.expr("count(*) AS polls"),
            F.expr("count(DISTINCT date(datetime_pst)) AS num_days"),
            F.expr("avg(num_prs) AS avg_prs"),
        )
        .select(
            "report_path",
            "hour_pst",
            hour_label("hour_pst").alias("hour_label"),
            "polls",
            "num_days",
            "avg_prs",
        )
    )


def time_series(
    lines: DataFrame, metric_col: str, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Return the non-null values of one report column as a time series, numbered in file order."""
    points = (
        parse_data_lines(lines)
        .filter(F.col(metric_col).isNotNull())
        .select("report_path", "line_no", "datetime_pst", metric_col)
    )
    block = F.expr(f"line_no div {lines_per_block}")
    return with_running_totals(
        points,
        ["report_path"],
        ["line_no"],
        block=block,
        through={"point_no": row_count()},
    ).select(
        "report_path",
        "line_no",
        "point_no",
        "datetime_pst",
        tick_label("datetime_pst").alias("tick_label"),
        metric_col,
    )


def depth_series(lines: DataFrame) -> DataFrame:
    """Return the time series of queue size for each report."""
    return time_series(lines, "num_prs")


def clear_time_series(lines: DataFrame) -> DataFrame:
    """Return the time series of estimated time to clear the queue for each report."""
    return time_series(lines, "estimated_clear_time_minutes")


def ci_runtime_series(lines: DataFrame) -> DataFrame:
    """Return the time series of the front entry's CI runtime for each report."""
    return time_series(lines, "top_job_ci_runtime_minutes")


def run_hour_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return hour_average(read_report_lines(spark, data_dir))


def run_depth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return depth_series(read_report_lines(spark, data_dir))


def run_clear_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return clear_time_series(read_report_lines(spark, data_dir))


def run_ci_runtime_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ci_runtime_series(read_report_lines(spark, data_dir))
