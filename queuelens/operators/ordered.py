"""Order-dependent computations that avoid sending all rows of a key to a single task.

A window partitioned by queue would sort the busiest queue in one task. These operators split each
key's rows into *blocks*, process the blocks in parallel, and combine only one or two summary rows per
block across the key. Keys must not be null.

By default, blocks are sampled range partitions of roughly equal size, so even a burst of rows with the
same timestamp is split. If the sort order has naturally small blocks, such as a line number divided by a
constant, pass that expression as `block` to save a shuffle. It must be non-decreasing in the sort order.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from queuelens.functions.columns import ColumnOrName, as_column, or_default
from queuelens.sinks.workspace import checkpoint_rows

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


class Total(NamedTuple):
    """An aggregate whose partial results can be merged with the same function."""

    function: Literal["sum", "min", "max"]
    value: ColumnOrName

    def of_rows(self) -> Column:
        return _AGGREGATES[self.function](self.value)

    def of_parts(self, partial_col: str) -> Column:
        return _AGGREGATES[self.function](partial_col)

    def of_both(self, left: Column, right: Column) -> Column:
        if self.function == "sum":
            return or_default(left, 0) + or_default(right, 0)
        return (
            F.least(left, right) if self.function == "min" else F.greatest(left, right)
        )


def row_count() -> Total:
    return Total("sum", F.lit(1))


def _partition_into_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block: ColumnOrName | None
) -> DataFrame:
    if block is not None:
        # A struct is non-nullable, so joining on it adds no one-sided null filter that would prevent shuffle reuse.
        return df.withColumn("_block", F.struct(as_column(block).alias("number")))
    # The hash lets tied rows span partitions. The checkpoint pins the boundaries, which depend on sampling.
    partitioned = df.repartitionByRange(*keys, *order, F.xxhash64(*df.columns))
    return checkpoint_rows(partitioned.withColumn("_block", F.spark_partition_id()))


def _expanding_window(
    partition_cols: Sequence[str],
    order: Sequence[str],
    descending: bool,
    inclusive: bool,
) -> WindowSpec:
    """Build a window with an expanding frame, which Spark evaluates in a single pass."""
    sort_cols = [F.desc(name) for name in order] if descending else order
    frame_end = Window.currentRow if inclusive else -1
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    block: ColumnOrName | None = None,
    split: bool = True,
    before: Mapping[str, Total] | None = None,
    through: Mapping[str, Total] | None = None,
    after: Mapping[str, Total] | None = None,
) -> DataFrame:
    """Add per-key running totals over the rows `before`, up to and including (`through`), or `after` each row.

    Over an empty frame, a sum is 0 and a minimum or maximum is null. For a struct that starts with the
    order columns, the maximum `before` is the previous row (lag) and the minimum `after` is the next (lead).

    With `split=False`, each key is one block. Use this for keys known to be small, as in `apply_with_skew_split`.
    """
    agg_specs = [
        (name, total, descending, inclusive)
        for totals, descending, inclusive in (
            (before, False, False),
            (through, False, True),
            (after, True, False),
        )
        for name, total in (totals or {}).items()
    ]
    if not split:
        window_exprs = [
            total.of_both(
                F.lit(None),
                total.of_rows().over(
                    _expanding_window(keys, order, descending, inclusive)
                ),
            ).alias(name)
            for name, total, descending, inclusive in agg_specs
        ]
        return df.select(*df.columns, *window_exprs)

    block_keys = [*keys, "_block"]
    partitioned = _partition_into_blocks(df, keys, order, block)
    block_totals = partitioned.groupBy(*block_keys).agg(
        *(total.of_rows().alias(name) for name, total, _, _ in agg_specs)
    )

    carry_exprs, result_exprs = [], []
    for name, total, descending, inclusive in agg_specs:
        across_blocks = total.of_parts(name).over(
            _expanding_window(keys, ["_block"], descending, inclusive=False)
        )
        within_block = total.of_rows().over(
            _expanding_window(block_keys, order, descending, inclusive)
        )
        carry_exprs.append(across_blocks.alias(f"_carried_{name}"))
        result_exprs.append(
            total.of_both(F.col(f"_carried_{name}"), within_block).alias(name)
        )
    # The windows need a shuffle by key and block anyway. A broadcast join could leave rows partitioned by key alone.
    return partitioned.join(
        block_totals.select(*block_keys, *carry_exprs).hint("merge"), block_keys
    ).select(*df.columns, *result_exprs)


def find_streaks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    traits: Sequence[str],
    continues: Callable[[Column, Column], Column],
    totals: Mapping[str, Total],
    block: ColumnOrName | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows that satisfy `continues` (gaps and islands).

    `continues(previous, current)` receives both rows as structs of the `order` and `traits` columns. The
    result has the keys, the structs of the streak's `first` and `last` rows, and the `totals`.

    Streak segments are first found within each block. Only a block's first and last segments can belong
    to a longer streak, so only those are shuffled to a shared per-key partition to be merged.
    """

    def assign_streak_ids(
        input_df: DataFrame,
        window: WindowSpec,
        last_col: str,
        first_col: str,
        can_merge: Column,
    ) -> DataFrame:
        previous = F.lag(last_col).over(window)
        continues_streak = (
            can_merge & previous.isNotNull() & continues(previous, F.col(first_col))
        )
        flagged = input_df.withColumn("_starts", ~or_default(continues_streak, False))
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return flagged.withColumn("_streak", F.count_if("_starts").over(running_window))

    block_window = Window.partitionBy(*keys, "_block")
    partitioned = _partition_into_blocks(df, keys, order, block).withColumn(
        "_row", F.struct(*order, *traits)
    )
    segments = (
        assign_streak_ids(
            partitioned, block_window.orderBy(*order), "_row", "_row", F.lit(True)
        )
        .groupBy(*keys, "_block", F.col("_streak").alias("_piece"))
        .agg(
            F.min("_row").alias("first"),
            F.max("_row").alias("last"),
            *(total.of_rows().alias(name) for name, total in totals.items()),
        )
    )

    is_first_segment = F.col("_piece") == 1
    is_last_segment = F.col("_piece") == F.max("_piece").over(block_window)
    keyed_segments = segments.withColumn(
        "_lane", F.when(~is_first_segment & ~is_last_segment, F.col("_block"))
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("_block", "_piece")
    return (
        assign_streak_ids(
            keyed_segments, merge_window, "last", "first", is_first_segment
        )
        .groupBy(*keys, "_lane", "_streak")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(total.of_parts(name).alias(name) for name, total in totals.items()),
        )
        .drop("_lane", "_streak")
    )
