"""Test column functions against expected values computed by hand or in plain Python."""

import random
from datetime import datetime

from pyspark.sql import functions as F

from queuelens.functions import labels, paths, times
from tests.awkward_data import UNREADABLE_TIMES


def apply(spark, column_fn, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn("value")).collect())


def test_valid_timestamps_parse_to_utc(spark):
    expected = {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T02:30:00.931400": datetime(2026, 3, 8, 2, 30, 0, 931400),
        "2026-03-08T02:30:00.5Z": datetime(2026, 3, 8, 2, 30, 0, 500000),
        "2026-03-08T02:30:00-07:30": datetime(2026, 3, 8, 10),
        "2026-03-08T02:30:00-00:30": datetime(2026, 3, 8, 3),
        "2026-03-08T02:30:00.000001+23:00": datetime(2026, 3, 7, 3, 30, 0, 1),
        "2024-02-29T23:59:59+00:00": datetime(2024, 2, 29, 23, 59, 59),
    }
    assert apply(spark, times.parse_instant, "STRING", expected) == expected


def test_invalid_timestamps_parse_to_null(spark):
    assert set(
        apply(spark, times.parse_instant, "STRING", [None, *UNREADABLE_TIMES]).values()
    ) == {None}


def test_iso_timestamps_round_trip(spark):
    timestamps = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 10),
        datetime(2026, 3, 8, 2, 30),
        datetime.max,
    ]
    parsed = apply(
        spark,
        lambda ts: times.parse_instant(times.format_iso_timestamp(ts)),
        "TIMESTAMP_NTZ",
        timestamps,
    )
    assert len(parsed) == len(timestamps)
    assert list(parsed) == list(parsed.values())


def test_timestamps_floor_to_half_hour_before_and_after_epoch(spark):
    expected = {
        datetime(1969, 12, 31, 23, 59, 59, 999999): datetime(1969, 12, 31, 23, 30),
        datetime(2026, 3, 8, 2, 29, 59, 999999): datetime(2026, 3, 8, 2),
        datetime(2026, 3, 8, 2, 30): datetime(2026, 3, 8, 2, 30),
    }
    floored = apply(
        spark,
        lambda ts: times.half_hour_start(times.epoch_half_hour(ts)),
        "TIMESTAMP_NTZ",
        expected,
    )
    assert floored == expected


def test_wait_label_changes_unit_at_hour_and_day_boundaries(spark):
    expected = {
        None: None,
        -90.0: "-1 minutes",
        -30.0: "0 minutes",
        60.0: "1 minutes",
        3599.999999: "59 minutes",
        3600.0: "1.0 hours",
        4500.0: "1.2 hours",
        86256.0: "24.0 hours",
        86400.0: "1.0 days",
        86400.0 * 1234.5: "1234.5 days",
    }
    assert apply(spark, labels.wait_label, "DOUBLE", expected) == expected


def test_one_decimal_matches_python_float_formatting(spark):
    rng = random.Random(3)
    numbers = [step / 20 for step in range(-500, 500)] + [
        rng.uniform(-1e9, 1e9) for _ in range(300)
    ]
    numbers += [
        2.0**62,
        -(2.0**63),
        2**50 + 0.25,
        *(rng.uniform(-1, 1) * 2**exponent for exponent in range(35, 80)),
    ]
    assert apply(spark, labels.one_decimal, "DOUBLE", numbers) == {
        number: f"{number:.1f}" for number in numbers
    }


def test_folder_of_splits_path_at_last_slash(spark):
    expected = {
        "a/b/c.json": "a/b",
        "c.json": "",
        "/c.json": "",
        "a//c": "a/",
        "😀/é/": "😀/é",
    }
    assert apply(spark, paths.folder_of, "STRING", expected) == expected


def test_is_snapshot_file_matches_on_basename_only(spark):
    expected = {
        "x/merge_queue_20260101_000000 (1).json": True,
        "merge_queue_.json": True,
        "merge_queue_a/b.json": False,
        "x/Merge_queue_1.json": False,
        "x/merge_queue_1.json.tmp": False,
    }
    assert apply(spark, paths.is_snapshot_file, "STRING", expected) == expected


def test_folder_names_are_short_sanitized_and_unique_ignoring_case(spark):
    queues = [
        ("a/b", "main"),
        ("a/b", "Main"),
        ("a", "b/main"),
        ("a/b", ""),
        ("é" * 400, "x" * 400),
    ]
    df = spark.createDataFrame(queues, "repository STRING, branch STRING")
    names = [
        name
        for (name,) in df.select(
            F.lower(paths.safe_folder_name("repository", "branch"))
        ).collect()
    ]
    assert len(set(names)) == len(queues)
    assert all(
        name.isascii() and name.replace("-", "").isalnum() and len(name) < 120
        for name in names
    )
