"""Test that charts are well-formed SVG and that the plotted values match the source data."""

import random
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pytest

from queuelens.catalog import sql_definition
from queuelens.jobs.charts import run_chart_catalog, run_chart_images
from queuelens.plans.charts import hour_grid
from queuelens.plans.images import (
    DATES_PER_PAGE,
    HEIGHT,
    HOUR_CHART,
    POINTS_PER_PAGE,
    SERIES_METRICS,
    STYLES,
    render_charts,
)
from tests.helpers import run_sql

REPORT_SCHEMA = """
    report_path STRING, line_no BIGINT, datetime_pst TIMESTAMP_NTZ, num_prs BIGINT,
    estimated_clear_time_minutes DOUBLE, top_job_ci_runtime_minutes DOUBLE"""


class SvgChartReader:
    """Parse an SVG chart and recover the plotted values using its y-axis ticks."""

    def __init__(self, svg):
        self.root = ElementTree.fromstring(svg)
        y_ticks = {
            float(text.get("y")): float(text.text)
            for text in self.shapes("axes", "text")
            if text.get("y")
        }
        self.bottom = y_ticks[HEIGHT]
        self.top = y_ticks[0]
        self.precision = (self.top - self.bottom) / HEIGHT / 4

    def shapes(self, group_class, tag):
        return self.root.findall(f"{{*}}g[@class='{group_class}']/{{*}}{tag}")

    def value_at(self, y):
        return self.top - float(y) / HEIGHT * (self.top - self.bottom)

    def values(self):
        """Return the plotted values, left to right. Each bar has one end at 0, so its ends sum to its value."""
        point_values = [
            self.value_at(circle.get("cy")) for circle in self.shapes("marks", "circle")
        ]
        bars = [
            (float(rect.get("y")), float(rect.get("height")))
            for rect in self.shapes("marks", "rect")
        ]
        return point_values or [
            self.value_at(y) + self.value_at(y + height) for y, height in bars
        ]

    def labels(self):
        return [int(text.text) for text in self.shapes("labels", "text")]


@pytest.fixture(scope="module")
def drawn(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("images")
    return (
        output_dir,
        run_chart_images(spark, awkward_dir, str(output_dir)).orderBy("page").collect(),
    )


def test_catalog_lists_every_chart_with_correct_mark_counts(
    spark, drawn, awkward_dir, awkward_tables
):
    output_dir, images = drawn
    data = run_sql(awkward_dir, sql_definition("report_data")).to_pandas()
    catalog = spark.read.parquet(str(output_dir / "chart_catalog")).collect()
    report_paths = {line["report_path"] for line in awkward_tables["report_lines"]}
    assert sorted(row[:2] for row in catalog) == sorted(
        (path, chart) for path in report_paths for chart in STYLES
    )
    for row in catalog:
        chart_data = data[data.report_path == row.report_path].dropna(
            subset=SERIES_METRICS.get(row.chart, "num_prs")
        )
        pages = [image for image in images if image[:2] == row[:2]]
        assert row.num_days == len({ts.date() for ts in chart_data.datetime_pst})
        assert row.marks == (
            24 * row.num_days if row.chart == HOUR_CHART else len(chart_data)
        )
        assert row.marks == sum(
            len(SvgChartReader(page.svg).values()) for page in pages
        )
        assert (row.notice is None, row.image_path) == (
            bool(pages),
            pages[0].image_path if pages else None,
        )
    assert "No data available for hour of day graph" in {row.notice for row in catalog}


def test_rerun_writes_identical_files(spark, drawn, awkward_dir, tmp_path):
    run_chart_catalog(spark, awkward_dir, str(tmp_path))
    files = [file for file in (tmp_path / "images").rglob("*") if file.is_file()]
    svg_by_path = {
        str(file.relative_to(tmp_path)): file.read_text("utf-8") for file in files
    }
    assert svg_by_path == {image.image_path: image.svg for image in drawn[1]}
    for image in drawn[1]:
        assert image.image_path.endswith(f"/{image.chart}_{image.page:03d}.svg")
        assert image.report_path in "".join(SvgChartReader(image.svg).root.itertext())


def assert_pages_match_grid(images, grid):
    for image in images:
        page_grid = grid[
            (grid.report_path == image.report_path)
            & (grid.day_idx // DATES_PER_PAGE == image.page - 1)
        ]
        cells, reader = page_grid.sort_values(["hour_pst", "day_idx"]), SvgChartReader(
            image.svg
        )
        assert reader.values() == pytest.approx(
            list(cells.num_prs), abs=reader.precision
        )
        assert reader.labels() == list(cells.num_prs[cells.is_labelled])
        assert [text.text for text in reader.shapes("legend", "text")] == sorted(
            set(map(str, cells.date_pst))
        )


def test_hour_chart_values_labels_and_legend_match_grid(drawn, awkward_dir):
    grid = run_sql(awkward_dir, sql_definition("hour_chart")).to_pandas()
    assert_pages_match_grid(
        [image for image in drawn[1] if image.chart == HOUR_CHART], grid
    )


def render_and_parse_charts(spark, rows):
    return {
        image.chart: SvgChartReader(image.svg)
        for image in render_charts(spark.createDataFrame(rows, REPORT_SCHEMA)).collect()
    }


def test_line_chart_sorts_by_time_and_skips_nulls(spark):
    minutes = {9: 30.5, 1: -4.0, 5: None, 7: 0.0}
    rows = [
        ("r", n, datetime(2026, 1, 1, hour), 0, value, None)
        for n, (hour, value) in enumerate(minutes.items())
    ]
    charts = render_and_parse_charts(spark, rows)
    assert set(charts) == {HOUR_CHART, "prs_over_time", "clear_time_over_time"}
    line_chart = charts["clear_time_over_time"]
    assert line_chart.values() == pytest.approx([-4, 0, 30.5], abs=line_chart.precision)
    assert [
        text.text for text in line_chart.shapes("axes", "text") if not text.get("y")
    ] == [f"01/01 {hour:02d}:00" for hour in (0, 3, 6, 9, 12)]


def test_large_report_is_paginated_without_data_loss(spark):
    rng = random.Random(2)
    start = datetime(2025, 1, 1)
    sizes = [rng.randrange(-3, 20) for _ in range(30_000)]
    rows = [
        ("r", -n, start + n * timedelta(days=1) / 75, size, size / 2, size / 4)
        for n, size in enumerate(sizes)
    ]
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    images = render_charts(report).orderBy("page").collect()
    assert max(image.marks for image in images) == POINTS_PER_PAGE

    hour_chart_pages = [image for image in images if image.chart == HOUR_CHART]
    assert sum(image.marks for image in hour_chart_pages) == 24 * 400
    assert_pages_match_grid(hour_chart_pages, hour_grid(report).toArrow().to_pandas())
    for column_index, chart in enumerate(SERIES_METRICS, 3):
        plotted = [
            value
            for image in images
            if image.chart == chart
            for value in SvgChartReader(image.svg).values()
        ]
        assert plotted == pytest.approx([row[column_index] for row in rows], abs=0.02)


def test_charts_render_with_extreme_values_and_special_characters(spark):
    rows = [("a\t\x00<", 1, datetime(1, 1, 1), 2**63 - 1, float("inf"), 1e-300)]
    rows += [
        (
            "a\t\x00<",
            2,
            datetime(9999, 12, 31, 23, 59, 59),
            -(2**63),
            float("-inf"),
            1.5e305,
        )
    ]
    charts = render_and_parse_charts(spark, rows)
    assert [len(charts[chart].values()) for chart in STYLES] == [48, 2, 2, 2]
    assert charts["ci_runtime_over_time"].values()[1] == pytest.approx(
        1.5e305, rel=0.001
    )
    labels = charts["clear_time_over_time"].shapes("labels", "text")
    assert [label.text for label in labels] == ["Infinity", "-Infinity"]
