"""Render each report's charts as SVG images.

Data is never downsampled. Charts are paginated instead, so the data collected into one image is bounded
regardless of report length. Medians are computed over the whole report; axes are scaled per page.
"""

import sys
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.columns import or_default
from queuelens.functions.labels import format_template, hour_label, tick_label
from queuelens.functions.times import (
    EPOCH,
    epoch_hour,
    hour_start,
    seconds_to_hours,
    seconds_between,
)
from queuelens.operators.ordered import row_count, with_running_totals
from queuelens.plans.charts import hour_grid


class ChartStyle(NamedTuple):
    title: str
    x_label: str
    y_label: str
    colour: str
    is_line: bool


# Chart titles, axis labels and colours, keyed by image name.
HOUR_CHART = "prs_by_hour"
STYLES = {
    HOUR_CHART: ChartStyle(
        "Merge Queue Size by Hour of Day (Grouped by Date)",
        "Hour of Day (PST)",
        "Number of PRs",
        "coral",
        False,
    ),
    "prs_over_time": ChartStyle(
        "Merge Queue Size Over Time",
        "Time (PST)",
        "Number of PRs in Queue",
        "steelblue",
        False,
    ),
    "clear_time_over_time": ChartStyle(
        "Estimated Time to Clear Queue Over Time",
        "Time (PST)",
        "Estimated Clear Time (minutes)",
        "darkgreen",
        True,
    ),
    "ci_runtime_over_time": ChartStyle(
        "Top Job CI Runtime Over Time",
        "Time (PST)",
        "CI Runtime (minutes)",
        "purple",
        True,
    ),
}
SERIES_METRICS = {
    "prs_over_time": "num_prs",
    "clear_time_over_time": "estimated_clear_time_minutes",
    "ci_runtime_over_time": "top_job_ci_runtime_minutes",
}

# Catalog placeholder for a chart with no data.
NO_DATA_MESSAGE = "No data available for {} graph"
CHART_DESCRIPTIONS = dict(
    zip(STYLES, ("hour of day", "queue size", "estimated clear time", "CI runtime"))
)
# One colour per date on a page of the hour chart, from light to dark.
DATE_SHADES = (
    "#f98f68",
    "#e8734a",
    "#d05a30",
    "#b3441c",
    "#92330f",
    "#702509",
    "#4e1a08",
)

WIDTH, HEIGHT = 1440, 420
# A page holds one week of data at a 30-minute poll interval.
DATES_PER_PAGE = len(DATE_SHADES)
POINTS_PER_PAGE = 48 * DATES_PER_PAGE
TICK_HOURS, MAX_TICKS = 3, 16

# Coordinates are relative to the plot area, which is WIDTH by HEIGHT excluding margins.
_PAGE = (
    f'<svg xmlns="http://www.w3.org/2000/svg" width="{WIDTH + 220}" height="{HEIGHT + 190}"'
    f' viewBox="-100 -80 {WIDTH + 220} {HEIGHT + 190}" font-family="sans-serif" font-size="12">'
    '<rect x="-100" y="-80" width="100%" height="100%" fill="white"/>'
    f'<g text-anchor="middle"><text x="{WIDTH // 2}" y="-48" font-size="20" font-weight="bold">{{title}}</text>'
    f'<text x="{WIDTH // 2}" y="-24" fill="dimgray">{{subtitle}}</text>'
    f'<text x="{WIDTH // 2}" y="{HEIGHT + 95}" font-size="16">{{x_label}}</text>'
    f'<text transform="translate(-70 {HEIGHT // 2}) rotate(-90)" font-size="16">{{y_label}}</text></g>'
    '<g class="axes" text-anchor="end">{grid_lines}{ticks}</g>'
    '<g class="marks" color="{colour}" fill="currentColor">{marks}</g><g class="legend">{legend}</g>'
    '<g class="labels" text-anchor="middle" font-size="10" font-weight="bold">{labels}</g></svg>'
)
_GRID_LINE = f'<path d="M0 {{y}}h{WIDTH}" stroke="gainsboro"/><text x="-8" y="{{y}}" dy="4">{{text}}</text>'
_TICK = (
    f'<path d="M{{x}} {HEIGHT}v5" stroke="gray"/>'
    f'<text transform="translate({{x}} {HEIGHT + 16}) rotate(-45)">{{text}}</text>'
)
_BAR = '<rect x="{}" y="{}" width="{}" height="{}" fill="{}"><title>{}</title></rect>'
_DOT = '<circle cx="{}" cy="{}" r="2.5"><title>{}</title></circle>'
_LEGEND_ITEM = (
    f'<rect x="{WIDTH + 20}" y="{{y}}" width="12" height="12" fill="{{shade}}"/>'
    f'<text x="{WIDTH + 38}" y="{{y}}" dy="10">{{date}}</text>'
)
_LINE = '<polyline fill="none" stroke="currentColor" stroke-width="1.5" points="{points}"/>{dots}'
_LABEL = '<text x="{}" y="{}" dy="-4">{}</text>'


def _mark(
    x: Column, value: Column, timestamp: Column, shade: Column, label: Column
) -> Column:
    """Build the struct for a bar or point. Its `note` field is a tooltip with the exact time and value."""
    tooltip = format_template("{}: {}", timestamp, value)
    fields = {
        "x": x,
        "value": value.cast("double"),
        "note": tooltip,
        "shade": shade,
        "label": label.cast("string"),
    }
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _hour_chart_pages(report_df: DataFrame) -> DataFrame:
    """Build the pages of the hour chart, with one bar per date grouped by hour of day."""
    group_width = WIDTH / 24
    num_slots = F.size("dates")

    def build_bar(cell: Column) -> Column:
        slot = cell["day_idx"] % DATES_PER_PAGE
        x = (cell["hour_pst"] + 0.1 + 0.8 * (slot + 0.5) / num_slots) * group_width
        timestamp = format_template("{} {}", cell["date_pst"], cell["hour_label"])
        label = F.when(cell["is_labelled"], cell["num_prs"])
        return _mark(
            x, cell["num_prs"], timestamp, F.lit(list(DATE_SHADES))[slot], label
        )

    ticks = F.transform(
        F.expr("sequence(0, 23)"),
        lambda hour: F.struct(
            ((hour + 0.5) * group_width).alias("x"), hour_label(hour).alias("text")
        ),
    )
    cell = F.struct(
        "hour_pst", "day_idx", "date_pst", "hour_label", "num_prs", "is_labelled"
    )
    return (
        hour_grid(report_df)
        .groupBy(
            "report_path",
            F.lit(HOUR_CHART).alias("chart"),
            F.expr(f"day_idx div {DATES_PER_PAGE} + 1 AS page"),
        )
        .agg(
            F.sort_array(F.collect_list(cell)).alias("cells"),
            F.sort_array(F.collect_set("date_pst")).alias("dates"),
        )
        .withColumns(
            {
                "marks": F.transform("cells", build_bar),
                "bar_width": 0.8 * group_width / num_slots - 1,
                "ticks": ticks,
            }
        )
        .drop("cells")
    )


def _series_pages(report_df: DataFrame) -> DataFrame:
    """Paginate each time series chronologically, with the x-axis aligned to 3-hour boundaries."""
    chart_key = ["report_path", "chart"]
    order_cols = ["datetime_pst", "line_no"]
    metric_cols = [
        F.col(metric).cast("string").alias(name)
        for name, metric in SERIES_METRICS.items()
    ]
    points = report_df.unpivot(
        ["report_path", *order_cols], metric_cols, "chart", "value"
    ).filter("value IS NOT NULL")

    def scale_x(hours: Column) -> Column:
        return (hours - F.col("since")) * F.expr(f"{WIDTH} / (until - since)")

    def build_point(row: Column) -> Column:
        x = scale_x(
            seconds_to_hours(seconds_between(F.expr(EPOCH), row["datetime_pst"]))
        )
        non_finite_label = F.when(
            ~_is_finite(row["value"].cast("double")), row["value"]
        )
        return _mark(
            x,
            row["value"],
            row["datetime_pst"],
            F.lit("currentColor"),
            non_finite_label,
        )

    def floor_to_tick(timestamp: Column) -> Column:
        return F.floor(epoch_hour(timestamp) / TICK_HOURS) * TICK_HOURS

    ticks = F.transform(
        F.expr(
            f"sequence(since, until, {TICK_HOURS} * ceil((until - since) / {TICK_HOURS * MAX_TICKS}))"
        ),
        lambda hours: F.struct(
            scale_x(hours).alias("x"), tick_label(hour_start(hours)).alias("text")
        ),
    )
    bar_width = F.expr(f"greatest(0.4D * {WIDTH} / (until - since), 1)")
    return (
        with_running_totals(
            points, chart_key, order_cols, before={"earlier": row_count()}
        )
        .groupBy(*chart_key, F.expr(f"earlier div {POINTS_PER_PAGE} + 1 AS page"))
        .agg(
            F.sort_array(F.collect_list(F.struct(*order_cols, "value"))).alias(
                "points"
            ),
            F.sort_array(F.collect_set(F.to_date("datetime_pst"))).alias("dates"),
            floor_to_tick(F.min("datetime_pst")).alias("since"),
            (floor_to_tick(F.max("datetime_pst")) + TICK_HOURS).alias("until"),
        )
        .withColumns(
            {
                "marks": F.transform("points", build_point),
                "bar_width": bar_width,
                "ticks": ticks,
            }
        )
        .drop("points", "since", "until")
    )


def _is_finite(value: Column) -> Column:
    return F.abs(value) <= sys.float_info.max


def _with_value_axis(charts: DataFrame) -> DataFrame:
    """Add the y-axis grid `step` (1, 2 or 5 times a power of ten) and the `bottom` and `top` bounds, in steps."""
    values = F.array_append(F.filter("marks.value", _is_finite), 0.0)
    return (
        charts.withColumns({"low": F.array_min(values), "high": F.array_max(values)})
        .withColumn("rough", F.expr("greatest(high / 6 - low / 6, 1)"))
        .withColumn("unit", F.expr("pow(10, floor(log10(rough)))"))
        .withColumn(
            "step",
            F.expr(
                "array_min(filter(array(1, 2, 5, 10, 20), m -> m * unit >= rough)) * unit"
            ),
        )
        .selectExpr("*", "floor(low / step) AS bottom", "floor(high / step) + 1 AS top")
    )


def _escape_xml(text: Column) -> Column:
    escaped = F.regexp_replace(text, r"[\p{Cntrl}\x{FFFE}\x{FFFF}]", " ")
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped


def _round_pixels(length: Column) -> Column:
    return F.rint(length * 10) / 10


def _scale_y(value: Column) -> Column:
    """Map a value to its y coordinate. All finite values fit; overflowed ones are clamped to the edge of the axis."""
    y = (F.col("top") - value / F.col("step")) * F.expr(f"{HEIGHT} / (top - bottom)")
    return _round_pixels(F.least(F.greatest(y, F.lit(0.0)), F.lit(HEIGHT)))


def _format_integer(value: Column) -> Column:
    return F.coalesce(value.try_cast("bigint").cast("string"), value.cast("string"))


def _render_bar(mark: Column) -> Column:
    value_y = _scale_y(mark["value"])
    baseline_y = _scale_y(F.lit(0.0))
    width = F.col("bar_width")
    rect = (
        _round_pixels(mark["x"] - width / 2),
        F.least(value_y, baseline_y),
        _round_pixels(width),
        _round_pixels(F.abs(value_y - baseline_y)),
    )
    return format_template(_BAR, *rect, mark["shade"], mark["note"])


def _render_legend_item(date: Column, slot: Column) -> Column:
    return format_template(
        _LEGEND_ITEM, y=20 * slot, shade=F.lit(list(DATE_SHADES))[slot], date=date
    )


def _render_svg() -> Column:
    def render_each(
        array_expr: str, render: Callable[..., Column], separator: str = ""
    ) -> Column:
        return F.array_join(F.transform(F.expr(array_expr), render), separator)

    line = format_template(
        _LINE,
        points=render_each(
            "marks",
            lambda mark: format_template(
                "{},{}", _round_pixels(mark["x"]), _scale_y(mark["value"])
            ),
            " ",
        ),
        dots=render_each(
            "marks",
            lambda mark: format_template(
                _DOT, _round_pixels(mark["x"]), _scale_y(mark["value"]), mark["note"]
            ),
        ),
    )
    return format_template(
        _PAGE,
        **{name: f"style.{name}" for name in ("title", "x_label", "y_label", "colour")},
        subtitle=format_template(
            "{}, {} to {}, page {}",
            _escape_xml(F.col("report_path")),
            "first_date",
            "last_date",
            "page",
        ),
        grid_lines=render_each(
            "transform(sequence(bottom, top), number -> number * step)",
            lambda grid_value: format_template(
                _GRID_LINE, y=_scale_y(grid_value), text=_format_integer(grid_value)
            ),
        ),
        ticks=render_each(
            "ticks",
            lambda tick: format_template(
                _TICK, x=_round_pixels(tick["x"]), text=tick["text"]
            ),
        ),
        marks=F.when(F.col("style.is_line"), line).otherwise(
            render_each("marks", _render_bar)
        ),
        legend=F.when(
            F.col("chart") == HOUR_CHART, render_each("dates", _render_legend_item)
        ).otherwise(""),
        labels=render_each(
            "filter(marks, mark -> mark.label IS NOT NULL)",
            lambda mark: format_template(
                _LABEL, _round_pixels(mark["x"]), _scale_y(mark["value"]), mark["label"]
            ),
        ),
    )


def render_charts(report_df: DataFrame) -> DataFrame:
    """Render typed report rows as one `svg` per report, `chart` and `page`, with its `marks` count and `dates`."""
    styles = F.map_from_arrays(
        F.lit(list(STYLES)),
        F.array(
            *(
                F.struct(*(F.lit(v).alias(k) for k, v in style._asdict().items()))
                for style in STYLES.values()
            )
        ),
    )
    pages = _with_value_axis(
        _hour_chart_pages(report_df).unionByName(_series_pages(report_df))
    ).withColumns(
        {
            "style": styles[F.col("chart")],
            "first_date": F.array_min("dates"),
            "last_date": F.array_max("dates"),
        }
    )
    mark_count = F.size("marks").cast("bigint").alias("marks")
    return pages.select(
        "report_path",
        "chart",
        "page",
        mark_count,
        "first_date",
        "last_date",
        "dates",
        _render_svg().alias("svg"),
    )


def chart_catalog(report_paths: DataFrame, pages: DataFrame) -> DataFrame:
    """List each report's four charts with date and mark counts and the first `image_path`, or a no-data notice."""
    chart_key = ["report_path", "chart"]
    chart_stats = (
        pages.select(
            *chart_key,
            "page",
            "marks",
            "image_path",
            F.posexplode("dates").alias("place", "date"),
        )
        .groupBy(*chart_key)
        .agg(
            F.expr("count(DISTINCT date) AS num_days"),
            F.expr("sum(if(place = 0, marks, 0)) AS marks"),
            F.expr("min_by(image_path, page) AS image_path"),
        )
    )
    notices = F.map_from_arrays(
        F.lit(list(CHART_DESCRIPTIONS)),
        F.lit(
            [
                NO_DATA_MESSAGE.format(description)
                for description in CHART_DESCRIPTIONS.values()
            ]
        ),
    )
    return (
        report_paths.select("report_path", F.explode(notices).alias("chart", "notice"))
        .join(chart_stats, chart_key, "left")
        .select(
            *chart_key,
            *(or_default(name, 0).alias(name) for name in ("num_days", "marks")),
            F.expr("if(image_path IS NULL, notice, NULL) AS notice"),
            "image_path",
        )
    )
