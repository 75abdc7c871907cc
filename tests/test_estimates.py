"""Test approximate aggregates against exact values, and models against simple baselines on held-out data."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from queuelens.catalog import sql_definition
from queuelens.models.queues import (
    depth_forecast,
    queue_shape_clusters,
    run_depth_forecast,
    run_queue_shape_clusters,
)
from queuelens.models.stays import (
    ci_failure_model,
    remaining_wait_model,
    run_ci_failure_model,
    run_remaining_wait_model,
)
from queuelens.plans.sketches import (
    run_approx_distinct_activity,
    run_approx_duration_quantiles,
)
from queuelens.sources.history import QUEUE_KEY, STAY_KEY
from queuelens.sources.schemas import TABLE_SCHEMAS
from queuelens.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_rows, run_sql

STAYS_SPLIT_SQL = f"""
    SELECT repository, branch, pr_number, enqueued_at, failed,
           (epoch_us(last_seen) - epoch_us(first_seen)) / 1e6 AS actual_seconds,
           4 * epoch_us(last_seen) < cut AS is_training, 4 * epoch_us(first_seen) >= cut AS is_held_out
    FROM ({sql_definition("stays")})
    JOIN (
        SELECT repository, branch, epoch_us(min(taken_at)) + 3 * epoch_us(max(taken_at)) AS cut
        FROM queue_entries GROUP BY ALL
    ) USING (repository, branch)"""
HOURS_SPLIT_SQL = f"""
    SELECT * FROM (
        SELECT *, hour_start <= max(hour_start) OVER (PARTITION BY repository, branch) - INTERVAL 1 DAY AS is_training
        FROM (
            SELECT repository, branch, date_trunc('hour', taken_at) AS hour_start, avg(total_prs) AS actual_prs
            FROM ({sql_definition("sized_polls")}) GROUP BY ALL
        )
    )
    QUALIFY count(*) FILTER (is_training) OVER (PARTITION BY repository, branch) >= 48"""


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def table(data_dir, query) -> pd.DataFrame:
    return run_sql(data_dir, query).to_pandas()


def assert_same_columns(actual: pd.DataFrame, expected: pd.DataFrame, columns):
    assert len(actual) > 0
    assert_same_rows(
        actual[columns].to_dict("records"), expected[columns].to_dict("records")
    )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    runs = table(
        data_dir,
        f"SELECT repository, micros / 1e6 AS seconds FROM ({sql_definition('runs')})",
    )
    durations = {
        ("repository", name): group.seconds
        for name, group in runs.groupby("repository")
    }
    durations["all", "*"] = runs.seconds
    rows = run_approx_duration_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*scope, len(seconds)) for scope, seconds in durations.items()
    )
    for row in rows:
        seconds = durations[row[:2]]
        for probability, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert (seconds <= estimate).mean() >= probability - 0.005
            assert (seconds < estimate).mean() <= probability + 0.005


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """
        WITH dated AS (SELECT DISTINCT *, (taken_at - INTERVAL 8 HOUR)::DATE AS seen_on FROM queue_entries)
        SELECT date_pst, count(*) AS entries,
               count(DISTINCT (repository, pr_number)) FILTER (pr_number IS NOT NULL) AS pull_requests,
               count(DISTINCT commit_sha) AS commits, count(DISTINCT author) AS authors
        FROM (SELECT DISTINCT seen_on AS date_pst FROM dated) JOIN dated ON seen_on BETWEEN date_pst - 6 AND date_pst
        GROUP BY ALL ORDER BY 1"""
    estimates = collect_rows(
        run_approx_distinct_activity(spark, data_dir).orderBy("date_pst")
    )
    for estimate, exact in zip(
        estimates, collect_rows(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert (estimate["date_pst"], estimate["entries"]) == (
            exact["date_pst"],
            exact["entries"],
        )
        for column in ("pull_requests", "commits", "authors"):
            assert estimate[column] == pytest.approx(exact[column], rel=0.05, abs=2)


def test_remaining_wait_model_beats_median_baseline(spark, data_dir):
    stays = table(data_dir, STAYS_SPLIT_SQL)
    result = run_remaining_wait_model(spark, data_dir).toArrow().to_pandas()
    assert_same_columns(result, stays[stays.is_held_out], [*STAY_KEY, "actual_seconds"])
    assert result.predicted_seconds.between(0, math.inf, inclusive="left").all()
    if len(result) >= 2000:
        baseline_mae = (
            (result.actual_seconds - stays[stays.is_training].actual_seconds.median())
            .abs()
            .mean()
        )
        assert (
            result.actual_seconds - result.predicted_seconds
        ).abs().mean() <= 0.85 * baseline_mae


def test_ci_failure_model_meets_auc_threshold(spark, data_dir):
    stays = table(data_dir, STAYS_SPLIT_SQL)
    result = run_ci_failure_model(spark, data_dir).toArrow().to_pandas()
    assert_same_columns(result, stays[stays.is_held_out], [*STAY_KEY, "failed"])
    assert result.failure_score.between(0, 1).all()
    if len(result) >= 2000:
        failures = result.failed.sum()
        auc = (
            result.failure_score.rank()[result.failed].mean() - (failures + 1) / 2
        ) / (len(result) - failures)
        assert auc >= 0.7


@pytest.mark.parametrize("model", [remaining_wait_model, ci_failure_model])
def test_future_entries_do_not_leak_into_predictions(spark, awkward_dir, model):
    entries = read_table(spark, awkward_dir, "queue_entries")
    before = model(entries)
    latest_polls = entries.groupBy(*QUEUE_KEY).agg(F.expr("max(taken_at) AS taken_at"))
    future_entries = before.join(latest_polls, list(QUEUE_KEY)).selectExpr(
        *STAY_KEY,
        "taken_at",
        "abs(xxhash64(repository, branch, pr_number, enqueued_at)) AS snapshot_id",
        *(
            "0 AS entry_index",
            "'FAILURE' AS overall_state",
            "'someone' AS author",
            "'Revert all' AS pr_title",
        ),
    )
    after = model(entries.unionByName(future_entries, allowMissingColumns=True))
    label_col = before.columns[len(STAY_KEY)]
    assert_same_rows(
        collect_rows(after.drop(label_col)), collect_rows(before.drop(label_col))
    )


@pytest.mark.parametrize("model", [remaining_wait_model, ci_failure_model])
def test_predictions_are_zero_without_training_data(spark, model):
    ts = datetime(2026, 1, 1)
    entry = {
        "snapshot_id": 1,
        "entry_index": 0,
        "repository": "a/b",
        "branch": "main",
        "taken_at": ts,
    }
    entries = spark.createDataFrame(
        [{**entry, "pr_number": 1, "enqueued_at": ts}], TABLE_SCHEMAS["queue_entries"]
    )
    assert [row[-1] for row in model(entries).collect()] == [0.0]


def test_forecast_beats_per_queue_mean_baseline(spark, large_dir):
    hours = table(large_dir, HOURS_SPLIT_SQL)
    result = run_depth_forecast(spark, large_dir).toArrow().to_pandas()
    assert_same_columns(
        result, hours[~hours.is_training], [*QUEUE_KEY, "hour_start", "actual_prs"]
    )
    training_means = (
        hours[hours.is_training]
        .groupby(list(QUEUE_KEY))
        .actual_prs.mean()
        .rename("baseline")
    )
    result = result.join(training_means, on=list(QUEUE_KEY))
    mae = (result.actual_prs - result.predicted_prs).abs().mean()
    assert mae < 0.9 * (result.actual_prs - result.baseline).abs().mean()


def make_hourly_snapshots(spark, sizes_by_branch):
    start = datetime(2026, 1, 5)
    snapshots = [
        {
            "repository": "a/b",
            "branch": branch,
            "taken_at": start + timedelta(hours=hour),
            "total_prs": size,
        }
        for branch, sizes in sizes_by_branch.items()
        for hour, size in enumerate(sizes)
    ]
    rows = [
        {**snapshot, "snapshot_id": snapshot_id}
        for snapshot_id, snapshot in enumerate(snapshots)
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["queue_snapshots"])


def test_forecast_ignores_held_out_sizes_and_short_histories(spark):
    sizes = {
        "steady": [2] * 48 + [90] * 24,
        "negative": [-3] * 72,
        "short": [None] + [1] * 71,
    }
    rows = depth_forecast(make_hourly_snapshots(spark, sizes)).collect()
    assert (
        sorted((row.branch, row.predicted_prs) for row in rows)
        == [("negative", 0)] * 24 + [("steady", 2)] * 24
    )


def test_clustering_reduces_variance_and_assigns_nearest_centroid(spark, data_dir):
    sizes_sql = f"SELECT *, hour(pst) AS hour FROM ({sql_definition('sized_polls')}) WHERE total_prs >= 0"
    hourly_means = table(data_dir, sizes_sql).pivot_table(
        "total_prs", list(QUEUE_KEY), "hour", fill_value=0
    )
    hourly_means = hourly_means[hourly_means.sum(axis=1) > 0]
    profiles = hourly_means.div(hourly_means.sum(axis=1), axis=0)
    result = (
        run_queue_shape_clusters(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index(list(QUEUE_KEY))
        .sort_index()
    )
    assert result.peak_hour.to_dict() == hourly_means.idxmax(axis=1).to_dict()
    assert set(result.cluster_id) <= {0, 1, 2, 3}

    clusters = profiles.groupby(result.cluster_id)
    assert np.allclose(
        result.distance, ((profiles - clusters.transform("mean")) ** 2).sum(axis=1)
    )
    min_distances = (
        ((profiles.to_numpy()[:, None] - clusters.mean().to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert (result.distance <= min_distances + 1e-12).mean() >= 0.9
    assert (
        result.distance.sum()
        <= 0.9 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    rows = queue_shape_clusters(
        make_hourly_snapshots(spark, {"a": [1, 3], "b": [2, 6], "idle": [0, 0]})
    ).collect()
    assert sorted(row[1:] for row in rows) == [("a", 17, 0, 0.0), ("b", 17, 0, 0.0)]
