"""As-of and interval joins that avoid a per-key cross join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.functions.times import EPOCH
from queuelens.operators.ordered import Total, with_running_totals
from queuelens.operators.skew import apply_with_skew_split
from queuelens.sinks.workspace import checkpoint_rows

# A cell at level L covers 2**L consecutive points. The top-level cell size caps the points per join key.
MAX_CELL_LEVEL = 12


def with_next_event_time(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    output_col: str,
) -> DataFrame:
    """As-of join: add the earliest event time of the same key that is strictly later than the row's."""
    # Events sort first on ties, so a row never matches an event with the same timestamp.
    event_times = events.select(
        *keys,
        F.col(event_time_col).alias(time_col),
        F.col(event_time_col).alias("_event"),
        F.lit(False).alias("_asks"),
    ).distinct()
    timeline = df.withColumn("_asks", F.lit(True)).unionByName(
        event_times, allowMissingColumns=True
    )
    with_next_event = with_running_totals(
        timeline, keys, [time_col, "_asks"], after={output_col: Total("min", "_event")}
    )
    return with_next_event.filter("_asks").select(*df.columns, output_col)


def find_busy_intervals(
    spans: DataFrame, runs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per span and subinterval (`busy_from`, `busy_until`) in which a run of its key is active.

    Both inputs require `start` < `end`. A sweep line merges overlapping runs into numbered busy intervals and
    assigns each span a range of those numbers, so a span joins only to the intervals it touches.
    """
    merged_runs = _merge_runs_by_anchor(runs, keys).selectExpr(
        *keys, "start AS _time", "end AS _end", "false AS _asks"
    )
    non_key_cols = [name for name in spans.columns if name not in keys]
    endpoints = spans.selectExpr(
        *keys,
        f"struct({', '.join(non_key_cols)}) AS _span",
        "stack(2, start, end) AS _time",
        "true AS _asks",
    )

    def sweep_timeline(timeline: DataFrame, split: bool) -> DataFrame:
        """Return one row per span, plus one row with a null `_span` per busy interval."""
        # Break ties on `_end` so both passes use the same order for runs with equal start times.
        order = ["_time", "_asks", "_end"]
        with_max_end = with_running_totals(
            timeline, keys, order, split=split, before={"_reach": Total("max", "_end")}
        )
        starts_interval = F.expr(
            "int(NOT _asks AND (_reach IS NULL OR _reach < _time))"
        )
        flagged = with_max_end.withColumn("_opens", starts_interval).drop("_reach")
        return (
            with_running_totals(
                flagged,
                keys,
                order,
                split=split,
                through={"_opened": Total("sum", "_opens")},
            )
            .groupBy(*keys, "_span", F.expr("if(_asks, NULL, _opened) AS _number"))
            .agg(
                F.min("_time").alias("_from"),
                F.max("_end").alias("_to"),
                F.greatest(F.min("_opened"), F.lit(1)).alias("_first"),
                F.max("_opened").alias("_last"),
            )
        )

    # Force a new shuffle so adaptive execution can split the skewed join when many spans touch one interval.
    sweep_df = checkpoint_rows(
        apply_with_skew_split(
            merged_runs.unionByName(endpoints, allowMissingColumns=True),
            keys,
            sweep_timeline,
        )
    )
    busy_intervals = sweep_df.filter("_span IS NULL").select(
        *keys, "_number", "_from", "_to"
    )
    return (
        sweep_df.filter("_span IS NOT NULL AND _first <= _last")
        .selectExpr(*keys, "_span.*", "explode(sequence(_first, _last)) AS _number")
        .join(busy_intervals.hint("merge"), [*keys, "_number"])
        .selectExpr(
            *spans.columns,
            "greatest(start, _from) AS busy_from",
            "least(end, _to) AS busy_until",
        )
        .filter("busy_from < busy_until")
    )


def _merge_runs_by_anchor(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge runs that share an anchor, preserving the time covered and allowing map-side partial aggregation.

    As in an interval tree, a run's anchor is the microsecond within it divisible by the highest power of two.
    Runs with the same anchor overlap at that point. Runs with different anchors may still overlap in the result.
    """
    start_micros, end_micros = (
        f"(({name} - {EPOCH}) div INTERVAL 1 MICROSECOND)" for name in ("start", "end")
    )
    return (
        runs.withColumn(
            "_level", F.expr(f"length(bin({start_micros} ^ {end_micros})) - 1")
        )
        .groupBy(
            *keys,
            F.expr(f"shiftleft(shiftright({end_micros}, _level), _level) AS _anchor"),
        )
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("_anchor")
    )


def aggregate_covering_spans(
    points: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bounds: tuple[str, str],
    totals: Mapping[str, Total],
    max_level: int = MAX_CELL_LEVEL,
) -> DataFrame:
    """Return the points strictly inside at least one span of their key, with `totals` over those spans.

    A single sweep indexes each key's points and converts every span to an index range. Each range is
    decomposed into a few aligned cells, as in a segment tree, so spans are aggregated per cell and a point
    looks up one cell per level. The cost is O(n log n) even if every span covers every point.
    """
    start_col, end_col = bounds
    merge_exprs = [total.of_parts(name).alias(name) for name, total in totals.items()]

    # On ties, span ends (-1) sort before points (0), and span starts (1) sort after them.
    endpoints = (
        spans.filter(F.col(start_col) < F.col(end_col))
        .groupBy(*keys, start_col, end_col)
        .agg(*(total.of_rows().alias(name) for name, total in totals.items()))
        .select(
            *keys,
            F.struct(start_col, end_col, *totals).alias("_span"),
            F.expr(f"stack(2, {start_col}, 1, {end_col}, -1) AS (_time, _step)"),
        )
    )
    point_events = points.select(
        *keys,
        F.struct("*").alias("_point"),
        F.col(time_col).alias("_time"),
        F.lit(0).alias("_step"),
    )
    sweep_df = with_running_totals(
        endpoints.unionByName(point_events, allowMissingColumns=True),
        keys,
        ["_time", "_step"],
        through={
            "_number": Total("sum", F.expr("int(_step = 0)")),
            "_open": Total("sum", "_step"),
        },
    )
    sweep_df = checkpoint_rows(sweep_df.filter("_step != 0 OR _open > 0"))

    ranges = (
        sweep_df.filter("_step != 0")
        .groupBy(*keys, "_span")
        .agg(F.expr("min(_number) + 1 AS _from"), F.expr("max(_number) + 1 AS _until"))
        .filter("_from < _until")
        .select(
            *keys,
            "_from",
            "_until",
            *(F.col("_span")[name].alias(name) for name in totals),
        )
    )
    cells = (
        _to_aligned_cells(ranges).groupBy(*keys, "_level", "_cell").agg(*merge_exprs)
    )
    point_cells = (
        sweep_df.filter("_step = 0")
        .selectExpr(
            *keys, "_point", "_number", f"explode(sequence(0, {max_level})) AS _level"
        )
        .withColumn("_cell", F.expr("shiftright(_number, _level)"))
    )
    return (
        point_cells.join(
            _split_large_cells(cells, max_level), [*keys, "_level", "_cell"]
        )
        .groupBy("_point", "_number")
        .agg(*merge_exprs)
        .select("_point.*", *totals)
    )


def _to_aligned_cells(ranges: DataFrame) -> DataFrame:
    """Decompose each half-open range into aligned cells that cover it exactly, at most two per level."""
    return (
        ranges.withColumn(
            "_level", F.expr("explode(sequence(0, length(bin(_until - _from)) - 1))")
        )
        .withColumns(
            {
                "_low": F.expr("shiftright(_from - 1, _level) + 1"),
                "_high": F.expr("shiftright(_until, _level)"),
            }
        )
        .filter("_low < _high")
        .withColumn(
            "_cell",
            F.expr(
                "explode(array(if(_low % 2 = 1, _low, NULL), if(_high % 2 = 1, _high - 1, NULL)))"
            ),
        )
        .filter("_cell IS NOT NULL")
    )


def _split_large_cells(cells: DataFrame, max_level: int) -> DataFrame:
    """Replace each cell above `max_level` with its subcells at that level."""
    excess_levels = f"greatest(_level - {max_level}, 0)"
    subcells = F.expr(
        f"explode(sequence(shiftleft(_cell, {excess_levels}), shiftleft(_cell + 1, {excess_levels}) - 1))"
    )
    return cells.withColumn("_cell", subcells).withColumn(
        "_level", F.least("_level", F.lit(max_level))
    )
