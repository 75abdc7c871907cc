"""Read report CSV files line by line to preserve line order and malformed lines."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.columns import evaluate_once, null_if_empty
from queuelens.functions.labels import format_template
from queuelens.functions.paths import file_name, folder_of
from queuelens.functions.times import DATE_PATTERN, TIME_PATTERN
from queuelens.operators.ordered import row_count, with_running_totals
from queuelens.sinks.files import CSV_OPTIONS, empty_dataframe
from queuelens.sinks.filesystem import Location
from queuelens.sources.folders import list_files, find_scan_roots
from queuelens.sources.schemas import REPORT_COLUMNS, TABLE_SCHEMAS
from queuelens.sources.tables import ensure_parallelism, read_table

_REPORT_FILE_GLOB = "*.csv"
HEADER = ",".join(REPORT_COLUMNS)
METRIC_COLUMNS = (
    "num_prs",
    "estimated_clear_time_minutes",
    "top_job_ci_runtime_minutes",
)

# A data line: date, time, an integer, and two numbers that may be empty. Fields are never quoted.
_OPTIONAL_NUMBER = r"(?:-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)?"
_DATA_LINE = rf"\A{DATE_PATTERN},{TIME_PATTERN},-?[0-9]+,{_OPTIONAL_NUMBER},{_OPTIONAL_NUMBER}\r?\z"


def read_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "report_lines"), "report_path", "line_no"
    )


def read_report_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read CSV files, or folders of them recursively, into the `report_lines` schema.

    A report is either a single file or a Spark output folder of sequential part files.
    Large files are read in splits, with line numbers offset by the line counts of the preceding splits.
    """
    reader = spark.read.options(
        lineSep="\n", pathGlobFilter=_REPORT_FILE_GLOB, recursiveFileLookup=True
    )
    raw_lines = reader.text(list(paths)).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_path",
        "_metadata.file_block_start AS first_byte",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    is_part_file = file_name("file_path").startswith("part-")
    lines = raw_lines.withColumn(
        "report_path",
        F.when(is_part_file, folder_of("file_path")).otherwise(F.col("file_path")),
    )
    split_key = F.expr("struct(length(file_path), file_path, first_byte)")
    numbered_lines = with_running_totals(
        lines,
        ["report_path"],
        ["place"],
        block=split_key,
        through={"line_no": row_count()},
    )
    return numbered_lines.select("report_path", "line_no", "line_text")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `kind` (blank, header, data or bad) and, for data lines, `datetime_pst` and the metrics."""
    text = F.col("line_text")
    fields = F.when(text.rlike(_DATA_LINE), F.split(F.replace(text, F.lit("\r")), ","))
    typed_columns = {
        name: null_if_empty(F.get("_fields", index)).try_cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(REPORT_COLUMNS.items())
    }
    timestamp = format_template(
        "{} {}", typed_columns.pop("date_pst"), typed_columns.pop("time_pst")
    ).try_cast("timestamp_ntz")
    kind = (
        F.when(
            F.expr("_row.datetime_pst IS NOT NULL AND _row.num_prs IS NOT NULL"), "data"
        )
        .when(text.isin("", "\r"), "blank")
        .when(text.isin(HEADER, f"{HEADER}\r"), "header")
        .otherwise("bad")
    )
    return (
        lines.withColumn("_fields", fields)
        .withColumn(
            "_row",
            evaluate_once(
                F.struct(timestamp.alias("datetime_pst"), *typed_columns.values())
            ),
        )
        .withColumn("kind", kind)
        .withColumn("_row", F.expr("if(kind = 'data', _row, NULL)"))
        .select(*lines.columns, "kind", "_row.*")
    )


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Parse report lines into typed rows, dropping headers, blank lines and malformed lines."""
    return (
        classify_lines(lines)
        .filter("kind = 'data'")
        .select("report_path", "line_no", "datetime_pst", *METRIC_COLUMNS)
    )


class Reports(NamedTuple):
    """Typed report `rows` and the `paths` of all reports, including those with no data rows."""

    rows: DataFrame
    paths: DataFrame

    @classmethod
    def of_lines(cls, lines: DataFrame) -> "Reports":
        return cls(parse_data_lines(lines), lines.select("report_path").distinct())


def read_live_report(spark: SparkSession, folder: str) -> Reports:
    """Read a stream's CSV output as one report per snapshot folder. Columns are resolved by name.

    Lines are stored in arrival order, so the snapshot path is used as the `line_no` sort key.
    """
    reader = spark.read.options(
        multiLine="true",
        enforceSchema="false",
        recursiveFileLookup="true",
        **CSV_OPTIONS,
    )
    rows = reader.csv(Location(spark, folder).required().path).select(
        folder_of("file_path").alias("report_path"),
        F.col("file_path").alias("line_no"),
        format_template("{} {}", "date_pst", "time_pst")
        .cast("timestamp_ntz")
        .alias("datetime_pst"),
        *(F.col(name).cast(REPORT_COLUMNS[name]) for name in METRIC_COLUMNS),
    )
    return Reports(rows, rows.select("report_path").distinct())


def read_reports(spark: SparkSession, path: str) -> Reports:
    """Read a single report CSV, all reports under a folder, or a live report."""
    if any(
        name.startswith("batch=")
        for name in Location(spark, path).required().subfolders()
    ):
        return read_live_report(spark, path)
    roots = find_scan_roots(list_files(spark, path), path, _REPORT_FILE_GLOB)
    return Reports.of_lines(
        read_report_files(spark, *roots)
        if roots
        else empty_dataframe(spark, TABLE_SCHEMAS["report_lines"])
    )
