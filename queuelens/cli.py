"""Command-line interface: one subcommand per query, plus subcommands for folders of JSON or CSV files."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.catalog import all_queries
from queuelens.jobs.archive import Archive, History
from queuelens.jobs.chain import write_queue_reports
from queuelens.jobs.charts import write_chart_images, write_hour_chart
from queuelens.jobs.report import Report, write_archive_report, write_report
from queuelens.jobs.retention import KEEP_DAYS, BoundedHistory
from queuelens.plans.status import DEFAULT_BRANCH, render_status_pages
from queuelens.session import build_session
from queuelens.sinks.files import write_table
from queuelens.sinks.filesystem import Location
from queuelens.sources.report_lines import read_reports
from queuelens.sources.responses import read_responses
from queuelens.sources.snapshot_files import read_snapshot_folder
from queuelens.streaming.collection import snapshot_store
from queuelens.streaming.report import watch_folder

PREVIEW_ROWS = 20


def status(
    spark: SparkSession, data_dir: str, repository: str, branch: str = DEFAULT_BRANCH
) -> None:
    """Print the status page of one queue."""
    pages = render_status_pages(
        read_responses(spark, data_dir).filter(F.col("branch") == branch)
    )
    page_row = pages.filter(F.col("repository") == repository).first()
    print(
        page_row.page if page_row else f"No poll of {repository} ({branch}) has landed."
    )


def _to_result_df(result: Report) -> DataFrame:
    for reason, count in (
        result.skipped.groupBy("reason").count().orderBy("reason").collect()
    ):
        print(f"Skipped {count} file(s): {reason}")
    if result.path:
        print(f"Wrote {result.path}")
    overall = result.summary.filter("scope = 'all'")
    return overall.select(
        "snapshots", "avg_prs_text", "avg_clear_text", "avg_runtime_text"
    )


def report(spark: SparkSession, snapshots: str, output: str) -> DataFrame:
    """Write the report CSV for a folder of snapshot files or exported snapshots, and show its averages."""
    return _to_result_df(write_report(read_snapshot_folder(spark, snapshots), output))


def report_archive(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Write the report CSV for a compacted archive, and show its averages."""
    return _to_result_df(write_archive_report(spark, archive, output))


def follow(
    spark: SparkSession, snapshots: str, output: str, every: str | None = None
) -> DataFrame:
    """Incrementally update a report with the files added to a snapshot folder since the last run."""
    return watch_folder(spark, snapshots, output, every)


def load(spark: SparkSession, snapshots: str, output: str) -> DataFrame:
    """Load a folder of snapshot files into typed snapshot, entry and check tables."""
    history = History(spark, output)
    history.load(read_snapshot_folder(spark, snapshots))
    return history.inventory()


def compact(spark: SparkSession, snapshots: str, output: str) -> DataFrame:
    """Compact a folder of snapshot files into a date-partitioned archive."""
    archive = Archive(spark, output)
    archive.add(read_snapshot_folder(spark, snapshots))
    return archive.polls.read().drop("document")


def expire(spark: SparkSession, history: str, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Replace the expired date partitions of a loaded or stored history with daily aggregates."""
    bounded_history = BoundedHistory(spark, Location(spark, history).required().path)
    bounded_history.expire(keep_days)
    return bounded_history.days()


def store_reports(spark: SparkSession, output: str) -> DataFrame:
    """Write one report CSV per queue from the snapshots that continuous_collection stores in the same output folder."""
    store = snapshot_store(spark, output)
    store.folder.required()
    _, queues = write_queue_reports(store.read(), output)
    return queues


def charts(spark: SparkSession, reports: str, output: str) -> DataFrame:
    """Write the hour chart data and all images for a report CSV, a folder of CSVs, or an incremental report."""
    parsed_reports = read_reports(spark, reports)
    write_hour_chart(parsed_reports.rows, output)
    catalog = write_chart_images(parsed_reports, output).catalog
    notices = dict(catalog.groupBy("notice").count().collect())
    print(
        f"Drew {notices.pop(None)} chart(s)."
        if None in notices
        else "No report has data, so nothing was drawn."
    )
    for notice, count in sorted(notices.items()):
        print(f"{notice} in {count} report(s).")
    return catalog


def _add_command(
    subparsers, name: str, function: Callable, description: str
) -> argparse.ArgumentParser:
    """Register a subcommand with one option for each function parameter after the Spark session."""
    parser = subparsers.add_parser(name, help=description, description=description)
    parser.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if default is parameter.empty or parameter.name == "output":
            parser.add_argument(option, required=True)
        elif default is None:
            parser.add_argument(option)
        else:
            parser.add_argument(
                option, type=type(default), default=default, help="default: %(default)s"
            )
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="queuelens", description="Merge-queue analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for function in (
        status,
        report,
        report_archive,
        follow,
        store_reports,
        charts,
        load,
        compact,
        expire,
    ):
        _add_command(subparsers, function.__name__, function, function.__doc__)
    for query in all_queries().values():
        subparser = _add_command(subparsers, query.name, query.run, query.purpose)
        if "output" not in inspect.signature(query.run).parameters:
            subparser.add_argument(
                "--output",
                dest="save_to",
                metavar="OUTPUT",
                help=f"write to OUTPUT/{query.name}",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    function = options.pop("function")
    save_to = options.pop("save_to", None)
    try:
        result = function(SparkSession.getActiveSession() or build_session(), **options)
    except FileNotFoundError as exc:
        print(f"queuelens: {exc}", file=sys.stderr)
        return 1
    if save_to:
        result = write_table(result, save_to, command)
    if result is not None:
        result.show(PREVIEW_ROWS, truncate=40)
    return 0
