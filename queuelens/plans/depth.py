"""Queue depth metrics: daily statistics, hour-of-week profiles, rolling aggregates, fleet totals and anomalies.

Windows that span a whole queue always run on aggregated rows, never on raw polls.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.functions.times import (
    epoch_half_hour,
    half_hour_start,
    pst_date,
    pst_hour,
    seconds_between,
)
from queuelens.operators.ordered import (
    Total,
    row_count,
    find_streaks,
    with_running_totals,
)
from queuelens.operators.quantiles import with_percentiles
from queuelens.sources.history import POLL_INTERVAL_SECONDS, QUEUE_KEY, sized_polls
from queuelens.sources.tables import read_table

BACKLOG_MIN_PRS = 5
ANOMALY_THRESHOLD = 3.0


def daily_queue_stats(snapshots: DataFrame) -> DataFrame:
    """Compute daily statistics per queue: polls, empty polls, mean and peak size, and day-over-day change."""
    previous_day_window = (
        Window.partitionBy(*QUEUE_KEY)
        .orderBy(F.unix_date("date_pst"))
        .rangeBetween(-1, -1)
    )
    return (
        sized_polls(snapshots)
        .groupBy(*QUEUE_KEY, pst_date("taken_at").alias("date_pst"))
        .agg(
            F.expr("count(*) AS polls"),
            F.expr("count_if(total_prs = 0) AS empty_polls"),
            F.expr("avg(total_prs) AS avg_prs"),
            F.expr("max(total_prs) AS max_prs"),
            # Bitwise NOT reverses the size ordering: largest size first, with ties broken by earliest time.
            F.expr("min_by(taken_at, struct(~total_prs, taken_at)) AS peak_at"),
        )
        .withColumn(
            "avg_change", F.col("avg_prs") - F.max("avg_prs").over(previous_day_window)
        )
    )


def weekday_hour_profile(snapshots: DataFrame) -> DataFrame:
    """Compute each queue's mean, median and p90 size and busy share for all 168 hours of the week."""
    week_hour = F.weekday(pst_date("taken_at")) * 24 + pst_hour("taken_at")
    group_keys = [*QUEUE_KEY, "week_hour"]
    size_counts = (
        sized_polls(snapshots)
        .withColumn("week_hour", week_hour)
        .groupBy(*group_keys, "total_prs")
        .count()
    )
    metrics_expr = """
        struct(
            sum(count) AS polls,
            sum(double(total_prs) * count) / sum(count) AS avg_prs,
            max(median_prs) AS median_prs,
            max(p90_prs) AS p90_prs,
            sum(if(total_prs > 0, count, 0)) / sum(count) AS busy_share
        ) AS figures"""
    return (
        with_percentiles(
            size_counts,
            group_keys,
            "total_prs",
            "count",
            {"median_prs": 50, "p90_prs": 90},
        )
        .groupBy(*group_keys)
        .agg(F.expr(metrics_expr))
        .groupBy(*QUEUE_KEY)
        .agg(
            F.expr("map_from_entries(collect_list(struct(week_hour, figures))) AS week")
        )
        .withColumn("week_hour", F.expr("explode(sequence(0, 7 * 24 - 1))"))
        .withColumn("figures", F.try_element_at("week", "week_hour"))
        .selectExpr(
            *QUEUE_KEY,
            "int(week_hour div 24) + 1 AS weekday_pst",
            "week_hour % 24 AS hour_pst",
            "figures.*",
        )
        .fillna({"polls": 0})
    )


def rolling_depth(snapshots: DataFrame) -> DataFrame:
    """Return each poll with its queue's poll count, mean size and peak size over the trailing 24 hours.

    A sliding frame would rescan the whole window for every poll. Instead, combine two running totals:
    a forward total over today's polls so far, and a backward total over yesterday's polls that have not
    yet left the window.
    """

    def build_totals(size_col: str) -> dict[str, Total]:
        return {
            f"{size_col}_polls": Total("sum", F.expr(f"int({size_col} IS NOT NULL)")),
            f"{size_col}_sum": Total("sum", F.expr(f"double({size_col})")),
            f"{size_col}_max": Total("max", size_col),
        }

    # Each poll emits three events: window entry, query and window exit. Queries sort last on timestamp ties.
    events_expr = """
        stack(
            3,
            taken_at,                     false, total_prs, NULL,
            taken_at,                     true,  NULL,      NULL,
            taken_at + INTERVAL 24 HOURS, false, NULL,      total_prs
        ) AS (taken_at, asks, entered, leaving)"""
    events = sized_polls(snapshots).selectExpr(
        "snapshot_id", *QUEUE_KEY, "total_prs", events_expr
    )
    with_totals = with_running_totals(
        events.withColumn("day", F.to_date("taken_at")),
        [*QUEUE_KEY, "day"],
        ["taken_at", "asks"],
        before=build_totals("entered"),
        after=build_totals("leaving"),
    )
    return with_totals.filter("asks").selectExpr(
        "snapshot_id",
        *QUEUE_KEY,
        "taken_at",
        "total_prs",
        "entered_polls + leaving_polls AS polls_24h",
        "(entered_sum + leaving_sum) / (entered_polls + leaving_polls) AS avg_prs_24h",
        "greatest(entered_max, leaving_max) AS max_prs_24h",
    )


def fleet_depth(snapshots: DataFrame) -> DataFrame:
    """Resample polls to half-hour ticks and sum the queued pull requests across all queues.

    A poll is valid for less than an hour, which covers exactly two ticks. Exploding it to those two
    ticks avoids an as-of join between queues and ticks.
    """
    previous_tick = epoch_half_hour(F.expr("taken_at - INTERVAL 1 MICROSECOND"))
    return (
        snapshots.filter("total_prs IS NOT NULL")
        .withColumn("passed", previous_tick)
        .withColumn("tick", F.expr("explode(array(passed + 1, passed + 2))"))
        .groupBy(*QUEUE_KEY, "tick")
        .agg(F.expr("max_by(total_prs, struct(taken_at, snapshot_id)) AS size"))
        .groupBy("tick")
        .agg(
            F.expr("count(*) AS queues"),
            F.expr("count_if(size > 0) AS busy_queues"),
            F.expr("sum(size) AS total_prs"),
            F.expr("max(size) AS max_prs"),
        )
        .withColumn("tick", half_hour_start("tick"))
    )


def backlog_episodes(snapshots: DataFrame, min_prs: int = BACKLOG_MIN_PRS) -> DataFrame:
    """Find periods when a queue held at least `min_prs` pull requests. A smaller size or missed poll ends a period."""

    def continues_streak(previous: Column, current: Column) -> Column:
        within_max_gap = (
            seconds_between(previous["taken_at"], current["taken_at"])
            < 2 * POLL_INTERVAL_SECONDS
        )
        return (previous["is_long"] == current["is_long"]) & within_max_gap

    streaks = find_streaks(
        sized_polls(snapshots).withColumn("is_long", F.col("total_prs") >= min_prs),
        QUEUE_KEY,
        order=["taken_at", "snapshot_id"],
        traits=["is_long"],
        continues=continues_streak,
        totals={
            "polls": row_count(),
            "peak_prs": Total("max", "total_prs"),
            "summed_prs": Total("sum", F.expr("double(total_prs)")),
        },
    )
    return streaks.filter("first.is_long").selectExpr(
        "first.snapshot_id AS first_snapshot_id",
        *QUEUE_KEY,
        "first.taken_at AS started_at",
        "last.taken_at AS ended_at",
        "polls",
        "peak_prs",
        "summed_prs / polls AS avg_prs",
    )


def depth_anomalies(
    snapshots: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each poll against its queue's median size for that hour of day, in median absolute deviations.

    Both medians are computed from a histogram of sizes. Including size in the join key reshuffles both
    sides, which lets adaptive query execution split partitions skewed by a very common size.
    """
    group_keys = [*QUEUE_KEY, "hour_pst"]
    polls = sized_polls(snapshots).withColumn("hour_pst", pst_hour("taken_at"))
    size_counts = polls.groupBy(*group_keys, "total_prs").count()
    with_median = with_percentiles(
        size_counts, group_keys, "total_prs", "count", {"median_prs": 50}
    )
    deviations = with_median.withColumn(
        "deviation", F.expr("abs(total_prs - median_prs)")
    )
    baseline = with_percentiles(
        deviations, group_keys, "deviation", "count", {"spread": 50}
    )
    return (
        polls.join(baseline, [*group_keys, "total_prs"])
        .selectExpr(
            "snapshot_id",
            *group_keys,
            "total_prs",
            "median_prs",
            "spread",
            "(total_prs - median_prs) / greatest(spread, 1) AS score",
        )
        .withColumn("is_anomaly", F.col("score") > threshold)
    )


def run_daily_queue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_queue_stats(read_table(spark, data_dir, "queue_snapshots"))


def run_weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_hour_profile(read_table(spark, data_dir, "queue_snapshots"))


def run_rolling_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_depth(read_table(spark, data_dir, "queue_snapshots"))


def run_fleet_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_depth(read_table(spark, data_dir, "queue_snapshots"))


def run_backlog_episodes(
    spark: SparkSession, data_dir: str, min_prs: int = BACKLOG_MIN_PRS
) -> DataFrame:
    return backlog_episodes(read_table(spark, data_dir, "queue_snapshots"), min_prs)


def run_depth_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    return depth_anomalies(read_table(spark, data_dir, "queue_snapshots"), threshold)
