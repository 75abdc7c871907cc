"""Detect data collection problems: missing, failed, late and falsely empty polls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.functions.times import (
    epoch_hour,
    seconds_to_minutes,
    pst_date,
    seconds_between,
)
from queuelens.operators.intervals import aggregate_covering_spans
from queuelens.operators.ordered import Total, row_count
from queuelens.sources.history import (
    POLL_INTERVAL_SECONDS,
    QUEUE_KEY,
    STAY_KEY,
    filter_stay_entries,
    sized_polls,
)
from queuelens.sources.responses import polls, read_responses
from queuelens.sources.tables import read_table


def poll_gaps(snapshots: DataFrame) -> DataFrame:
    """Find collector outages: gaps of an hour or more between consecutive polls of a queue.

    Such a gap always crosses an hour boundary, so only each hour's first and last poll are compared.
    """
    hourly_bounds = snapshots.groupBy(
        *QUEUE_KEY, epoch_hour("taken_at").alias("hour")
    ).agg(F.expr("min(taken_at) AS gap_end"), F.expr("max(taken_at) AS last_poll"))
    return (
        hourly_bounds.withColumn(
            "gap_start",
            F.lag("last_poll").over(Window.partitionBy(*QUEUE_KEY).orderBy("hour")),
        )
        .withColumn("seconds", seconds_between("gap_start", "gap_end"))
        .selectExpr(
            *QUEUE_KEY,
            "gap_start",
            "gap_end",
            "double(seconds) AS gap_seconds",
            f"seconds div {POLL_INTERVAL_SECONDS} - 1 AS missed_polls",
        )
        .filter("missed_polls > 0")
    )


def false_empty_polls(snapshots: DataFrame, entries: DataFrame) -> DataFrame:
    """Find failed fetches stored as empty queues, identified by a stay observed both before and after the poll."""
    stays = (
        filter_stay_entries(entries)
        .groupBy(*STAY_KEY)
        .agg(
            F.expr("min(taken_at) AS first_seen"), F.expr("max(taken_at) AS last_seen")
        )
    )
    return aggregate_covering_spans(
        sized_polls(snapshots).filter("total_prs = 0").drop("total_prs"),
        stays,
        QUEUE_KEY,
        "taken_at",
        ("first_seen", "last_seen"),
        {"open_stays": row_count(), "oldest_enqueued_at": Total("min", "enqueued_at")},
    )


def collector_health(responses: DataFrame) -> DataFrame:
    """Compute daily collector metrics per queue: failed fetches, duplicate deliveries and landing delays.

    A fetch is late if it landed after the next poll was due.
    """
    return (
        polls(responses)
        .groupBy("response_id", *QUEUE_KEY, "polled_at", "landed_at", "fetched")
        .count()
        .withColumn("delay", seconds_between("polled_at", "landed_at"))
        .groupBy(*QUEUE_KEY, pst_date("polled_at").alias("date_pst"))
        .agg(
            F.expr("count(*) AS fetches"),
            F.expr("count_if(NOT fetched) AS failed_fetches"),
            F.expr("sum(count - 1) AS repeated_deliveries"),
            F.expr(f"count_if(delay > {POLL_INTERVAL_SECONDS}) AS late_fetches"),
            seconds_to_minutes(F.max("delay")).alias("max_delay_minutes"),
            F.expr("max(polled_at) FILTER (WHERE fetched) AS last_good_at"),
        )
    )


def run_collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return collector_health(read_responses(spark, data_dir, check_fields=()))


def run_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_gaps(read_table(spark, data_dir, "queue_snapshots"))


def run_false_empty_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return false_empty_polls(
        read_table(spark, data_dir, "queue_snapshots"),
        read_table(spark, data_dir, "queue_entries"),
    )
