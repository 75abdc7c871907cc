"""Cross-repository metrics from mergeable sketches, used where exact results would need a large shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.checks import is_failure, name_or_unknown
from queuelens.functions.times import pst_date
from queuelens.sources.history import check_runs, distinct_checks, distinct_entries
from queuelens.sources.tables import read_table

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2**14 HyperLogLog registers give distinct counts with a standard error below 1%.
HLL_BITS = 14


def approx_duration_quantiles(checks: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 check durations, per repository and overall."""
    return (
        check_runs(checks)
        .selectExpr("repository", "double(seconds) AS seconds")
        .rollup("repository")
        .agg(
            F.expr("count(*) AS runs"),
            F.percentile_approx("seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .filter("runs > 0")
        .selectExpr(
            "if(repository IS NULL, 'all', 'repository') AS scope",
            "coalesce(repository, '*') AS repository",
            "runs",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )


def approx_distinct_activity(entries: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct pull requests, test commits and authors over a trailing window of `window_days` days.

    Each entry is added only to its own date's HLL sketches; a window is the union of its daily sketches.
    """

    def build_sketch(value_col: str, *scope_cols: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        return F.hll_sketch_agg(
            F.when(F.col(value_col).isNotNull(), F.xxhash64(*scope_cols, value_col)),
            HLL_BITS,
        )

    sketches = {
        "pull_requests": build_sketch("pr_number", "repository"),
        "commits": build_sketch("commit_sha"),
        "authors": build_sketch("author"),
    }
    date = pst_date("taken_at").alias("date")
    daily_sketches = entries.groupBy(date).agg(
        *(sketch.alias(name) for name, sketch in sketches.items())
    )
    return (
        daily_sketches.unionByName(
            distinct_entries(entries, date).groupBy("date").count(),
            allowMissingColumns=True,
        )
        .withColumn("days_later", F.expr(f"explode(sequence(0, {window_days - 1}))"))
        .groupBy(F.expr("date_add(date, days_later) AS date_pst"))
        .agg(
            F.expr("min(days_later) = 0 AS has_entries"),
            F.expr("sum(count) AS entries"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketches
            ),
        )
        .filter("has_entries")
        .drop("has_entries")
    )


def frequent_failing_checks(checks: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return the check names with at least `min_percent` percent of observed failures across all repositories.

    Deduplication already requires a shuffle. After it, counts per name merge as cheaply as a
    heavy-hitter sketch would, so these counts are exact.
    """
    failures = distinct_checks(
        checks.filter(is_failure("conclusion")),
        name_or_unknown("check_name").alias("check_name"),
    )
    counts = failures.groupBy("check_name").agg(F.expr("count(*) AS failures"))
    counts_with_total = counts.withColumn(
        "total_failures", failures.select(F.count("*")).scalar()
    )
    return counts_with_total.filter(
        F.col("failures") * 100 >= F.col("total_failures") * min_percent
    )


def run_approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_duration_quantiles(read_table(spark, data_dir, "entry_checks"))


def run_approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_activity(read_table(spark, data_dir, "queue_entries"))


def run_frequent_failing_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_failing_checks(read_table(spark, data_dir, "entry_checks"))
