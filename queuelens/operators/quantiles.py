"""Exact quantiles from value counts, without sorting or collecting a group's rows.

The p-th percentile of n values is the value at zero-based index floor(n * p / 100) in ascending
order. There is no interpolation, so the median of 1, 2, 3, 4 is 3.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bins are about 0.1 percent wide, so fewer than 100,000 of them cover the full 64-bit range.
_BINS_PER_LOG_UNIT = 1024


def _contains_percentile(percent: int, cumulative_col: str, count_col: str) -> Column:
    """Check whether the percentile falls within a bucket, given its count and inclusive cumulative count."""
    return F.expr(
        f"n * {percent} div 100 BETWEEN {cumulative_col} - {count_col} AND {cumulative_col} - 1"
    )


def summarise_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the count (`n`), sum (`total`), maximum (`greatest`) and percentiles of each key's non-null values.

    A coarse histogram locates the bin containing each percentile. Only the distinct values in those bins
    are then ranked, with each bin in its own window partition.
    """
    bin_index = F.expr(
        f"coalesce(floor(signum({value_col}) * log1p(abs(double({value_col}))) * {_BINS_PER_LOG_UNIT}), 0)"
    )
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_count"))
        .withColumn("_bin", bin_index)
    )
    group_window = Window.partitionBy(*keys)
    bins = (
        value_counts.groupBy(*keys, "_bin")
        .agg(
            F.sum("_count").alias("_bin_count"),
            F.sum(F.col(value_col) * F.col("_count").cast("decimal(19,0)")).alias(
                "total"
            ),
            F.max(value_col).alias("greatest"),
        )
        .withColumns(
            {
                "_bin_reached": F.sum("_bin_count").over(group_window.orderBy("_bin")),
                "n": F.sum("_bin_count").over(group_window),
                "total": F.sum("total").over(group_window),
                "greatest": F.max("greatest").over(group_window),
            }
        )
    )
    percentile_flags = F.array(
        *(
            _contains_percentile(percent, "_bin_reached", "_bin_count")
            for percent in percentiles.values()
        )
    )
    running_bin_count = F.sum("_count").over(
        Window.partitionBy(*keys, "_bin").orderBy(value_col)
    )
    return (
        value_counts.join(
            bins.filter(F.array_contains(percentile_flags, True)), [*keys, "_bin"]
        )
        .withColumn(
            "_reached", F.col("_bin_reached") - F.col("_bin_count") + running_bin_count
        )
        .groupBy(*keys, "n", "total", "greatest")
        .agg(
            *(
                F.max(
                    F.when(
                        _contains_percentile(percent, "_reached", "_count"),
                        F.col(value_col),
                    )
                ).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )


def with_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Add per-key percentiles to each row of a histogram of low-cardinality values, such as queue sizes."""
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_counts = histogram.withColumns(
        {
            "_reached": F.sum(count_col).over(running_window),
            "n": F.sum(count_col).over(group_window),
        }
    )
    return cumulative_counts.select(
        *histogram.columns,
        *(
            F.max(
                F.when(
                    _contains_percentile(percent, "_reached", count_col),
                    F.col(value_col),
                )
            )
            .over(group_window)
            .alias(name)
            for name, percent in percentiles.items()
        ),
    )
