"""Test the generic operators against brute-force results, using small blocks and tiles to exercise boundaries."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from queuelens.operators.graphs import connected_components, find_roots
from queuelens.operators.intervals import (
    find_busy_intervals,
    aggregate_covering_spans,
    with_next_event_time,
)
from queuelens.operators.joins import lookup_join, with_group_totals, filter_by_ids
from queuelens.operators.ordered import (
    Total,
    row_count,
    find_streaks,
    with_running_totals,
)
from queuelens.operators.pairs import (
    count_overtaken_labels,
    find_out_of_order_rows,
    find_cooccurring_pairs,
)
from queuelens.operators.quantiles import summarise_distribution, with_percentiles
from queuelens.operators.skew import apply_with_skew_split
from tests.helpers import settings

KEYS = "aaaaab"
PERCENTILES = {"p0": 0, "p50": 50, "p90": 90, "p99": 99}


@pytest.fixture(autouse=True)
def unmerged_partitions(spark):
    """Disable AQE coalescing, which would merge the range partitions of these small inputs into a single block."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def chance():
    return random.Random(11)


def collect_row_counts(df):
    return Counter(tuple(row) for row in df.collect())


def timestamp_at(step):
    return datetime(2026, 3, 8) + timedelta(minutes=20 * step)


@pytest.mark.parametrize("block", [None, "place div 7"])
def test_running_totals_carry_across_blocks(spark, chance, block):
    rows = [
        (chance.choice(KEYS), position, chance.choice([None, *range(-5, 50)]))
        for position in range(200)
    ]
    rows.append(("lone", 0, None))
    result = with_running_totals(
        spark.createDataFrame(rows, "key STRING, place INT, value INT"),
        ["key"],
        ["place"],
        block=F.expr(block) if block else None,
        before={"earlier": row_count(), "highest": Total("max", "value")},
        through={"sum": Total("sum", "value")},
        after={"lowest": Total("min", "value")},
    )

    def build_expected_row(key, position, value):
        preceding = [v for k, p, v in rows if k == key and p < position]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        non_null = [v for v in preceding if v is not None]
        totals = (
            len(preceding),
            max(non_null, default=None),
            sum(non_null) + (value or 0),
            min(following, default=None),
        )
        return key, position, value, *totals

    assert collect_row_counts(result) == Counter(
        build_expected_row(*row) for row in rows
    )


@pytest.mark.parametrize("block", [None, "place", "place div 6", "place div 1000"])
def test_streaks_are_independent_of_block_boundaries(spark, chance, block):
    rows = [
        (chance.choice(KEYS), position, chance.choice("xxxy"))
        for position in range(300)
    ]
    result = find_streaks(
        spark.createDataFrame(rows, "key STRING, place INT, colour STRING"),
        ["key"],
        ["place"],
        ["colour"],
        lambda previous, row: (previous["colour"] == row["colour"])
        & (row["place"] - previous["place"] < 9),
        {"length": row_count()},
        F.expr(block) if block else None,
    )
    expected = []
    for key, position, colour in sorted(rows):
        if (
            expected
            and expected[-1][:2] == [key, colour]
            and position - expected[-1][3] < 9
        ):
            expected[-1][3:] = position, expected[-1][4] + 1
        else:
            expected.append([key, colour, position, position, 1])
    actual_df = result.select(
        "key", "first.colour", "first.place", "last.place", "length"
    )
    assert collect_row_counts(actual_df) == Counter(map(tuple, expected))


def test_rows_with_same_timestamp_are_distributed_across_partitions(spark):
    tied_df = spark.range(40_000).selectExpr("'a' AS key", "0 AS time", "id")
    numbered_df = with_running_totals(
        tied_df, ["key"], ["time"], through={"number": row_count()}
    )
    rows = numbered_df.select("number", F.spark_partition_id().alias("task")).collect()
    assert sorted(row.number for row in rows) == list(range(1, 40_001))
    assert len({row.task for row in rows}) >= 4


def test_group_totals_are_added_to_every_row(spark, chance):
    rows = [(chance.choice(KEYS), chance.randrange(3000)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "key STRING, value INT")
    result = with_group_totals(
        df, ["key"], ["value"], {"n": row_count(), "top": Total("max", "value")}
    )
    groups = {key: [value for k, value in rows if k == key] for key in KEYS}
    assert collect_row_counts(result) == Counter(
        (key, value, len(groups[key]), max(groups[key])) for key, value in rows
    )


def test_skewed_keys_are_split_without_changing_totals(spark, chance):
    keys = [
        chance.choice(["large", None, *(str(chance.randrange(300)) for _ in range(3))])
        for _ in range(2000)
    ]
    rows = [
        (key, position, chance.choice([None, -1, 2, 7]))
        for position, key in enumerate(keys)
    ]
    input_df = spark.createDataFrame(rows, "key STRING, place INT, value INT")

    def add_totals(df, split):
        totals_df = with_running_totals(
            with_group_totals(
                df, ["key"], ["place"], {"all": Total("sum", "value")}, split
            ),
            ["key"],
            ["place"],
            split=split,
            before={"earlier": row_count(), "highest": Total("max", "value")},
            through={"sum": Total("sum", "value")},
            after={"lowest": Total("min", "value")},
        )
        return totals_df.withColumn("split", F.lit(split))

    result = apply_with_skew_split(input_df, ["key"], add_totals)
    assert collect_row_counts(result.drop("split")) == collect_row_counts(
        add_totals(input_df, True).drop("split")
    )
    split_keys = {row.key for row in result.filter("split").collect()}
    assert "large" in split_keys and len(split_keys) <= 32


def test_busy_intervals_are_merged_runs_clipped_to_each_span(spark, chance):
    """Use microsecond offsets on both sides of the epoch so tied, adjacent and duplicate runs are common."""

    def to_timestamp(micros):
        return datetime(1970, 1, 1) + timedelta(microseconds=micros)

    def generate_intervals(count, max_length):
        starts = [
            (
                chance.choice([None, 0, chance.randrange(60)]),
                chance.randrange(-200, 200),
            )
            for _ in range(count)
        ]
        return [
            (key, start, start + chance.randint(1, max_length)) for key, start in starts
        ]

    def make_df(rows):
        timestamp_rows = [
            (key, to_timestamp(start), to_timestamp(end))
            for key, start, end in rows + rows[:20]
        ]
        return spark.createDataFrame(
            timestamp_rows, "key INT, start TIMESTAMP_NTZ, end TIMESTAMP_NTZ"
        )

    spans = generate_intervals(200, 150)
    runs = generate_intervals(400, 4) + [
        run for run in generate_intervals(1500, 60) if run[0]
    ]
    expected = []
    for key, start, end in {span for span in spans if span[0] is not None}:
        busy_micros = {
            t
            for k, run_start, run_end in runs
            if k == key
            for t in range(max(run_start, start), min(run_end, end))
        }
        first_micros, last_micros = (
            sorted(t for t in busy_micros if t + step not in busy_micros)
            for step in (-1, 1)
        )
        expected += [
            (key, *map(to_timestamp, (start, end, first, last + 1)))
            for first, last in zip(first_micros, last_micros)
        ]
    assert collect_row_counts(
        find_busy_intervals(make_df(spans), make_df(runs), ["key"])
    ) == Counter(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("limit", "strategy"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_join_matches_plain_join(
    spark, chance, monkeypatch, capsys, how, limit, strategy
):
    monkeypatch.setattr("queuelens.operators.joins.BROADCAST_BYTES", limit)
    df = spark.createDataFrame(
        [(chance.choice(KEYS), n) for n in range(200)], "key STRING, n INT"
    )
    lookup_df = spark.createDataFrame([("a", 1), ("z", 2)], "key STRING, extra INT")
    joined_df = lookup_join(df, lookup_df, ["key"], ["n"], how)
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert collect_row_counts(joined_df) == collect_row_counts(
        df.join(lookup_df, "key", how)
    )


def test_distribution_summary_returns_exact_percentiles(spark, chance):
    groups = {
        "crowded": [10**9 + chance.randrange(3_000_000) for _ in range(700)],
        "wide": [
            chance.choice([-1, 1]) * chance.randrange(10 ** chance.randrange(1, 19))
            for _ in range(301)
        ],
        "ties": [chance.randrange(3) for _ in range(100)],
        "even": [1, 2, 3, 4],
        "one": [0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [None, *values]]
    result = summarise_distribution(
        spark.createDataFrame(rows, "key STRING, value BIGINT"),
        ["key"],
        "value",
        PERCENTILES,
    )
    assert collect_row_counts(result) == Counter(
        (
            key,
            len(v),
            sum(v),
            max(v),
            *(sorted(v)[len(v) * percent // 100] for percent in PERCENTILES.values()),
        )
        for key, v in groups.items()
    )


def test_percentiles_handle_duplicate_histogram_values(spark):
    histogram_df = spark.createDataFrame(
        [("a", 1, 2), ("a", 5, 1), ("a", 5, 1), ("a", 9, 1)], "key STRING, v INT, c INT"
    )
    result = with_percentiles(histogram_df, ["key"], "v", "c", PERCENTILES).select(
        *PERCENTILES
    )
    assert collect_row_counts(result) == {(1, 5, 9, 9): 4}


def test_next_event_time_is_strictly_later(spark, chance):
    rows = [
        (chance.choice(KEYS + "c"), timestamp_at(chance.randrange(90)))
        for _ in range(150)
    ]
    events = [
        (chance.choice(KEYS), timestamp_at(chance.randrange(10, 80))) for _ in range(40)
    ]
    result = with_next_event_time(
        spark.createDataFrame(rows, "key STRING, asked TIMESTAMP_NTZ"),
        spark.createDataFrame(events, "key STRING, happened TIMESTAMP_NTZ"),
        ["key"],
        "asked",
        "happened",
        "next",
    )
    assert collect_row_counts(result) == Counter(
        (
            key,
            lookup_time,
            min(
                (time for k, time in events if k == key and time > lookup_time),
                default=None,
            ),
        )
        for key, lookup_time in rows
    )


@pytest.mark.parametrize("top_level", [0, 2, 12])
def test_aggregates_all_spans_strictly_containing_each_point(spark, chance, top_level):
    points = [
        (chance.choice(KEYS), timestamp_at(chance.randrange(200))) for _ in range(400)
    ]
    starts = [chance.randrange(10, 150) for _ in range(60)]
    spans = [
        (
            chance.choice(KEYS),
            timestamp_at(s),
            timestamp_at(s + chance.choice([-1, 0, 1, 2, 5, 40])),
            s % 17,
        )
        for s in starts
    ]
    spans += spans[:10]
    result = aggregate_covering_spans(
        spark.createDataFrame(points, "key STRING, time TIMESTAMP_NTZ"),
        spark.createDataFrame(
            spans, "key STRING, since TIMESTAMP_NTZ, till TIMESTAMP_NTZ, value INT"
        ),
        ["key"],
        "time",
        ("since", "till"),
        {"spans": row_count(), "least": Total("min", "value")},
        top_level,
    )
    matches = [
        (
            k,
            t,
            [value for key, start, end, value in spans if key == k and start < t < end],
        )
        for k, t in points
    ]
    assert collect_row_counts(result) == Counter(
        (k, t, len(values), min(values)) for k, t, values in matches if values
    )


@pytest.mark.parametrize("listed", [10, 1])
def test_filter_by_ids_returns_same_rows_below_and_above_id_limit(
    spark, monkeypatch, listed
):
    monkeypatch.setattr("queuelens.operators.joins.LISTED_IDS", listed)
    df = spark.createDataFrame([(-(2**63),), (1,), (1,), (2,)], "id BIGINT")
    assert collect_row_counts(
        filter_by_ids(df, df.filter("id < 2").distinct(), "id")
    ) == Counter({(-(2**63),): 1, (1,): 2})


def build_overtaking_case(df, **options):
    out_of_order_df = find_out_of_order_rows(df, ["key"], "place", "time", "label")
    return out_of_order_df, count_overtaken_labels(
        out_of_order_df, "key", ["label", "time"], "time", "label", **options
    )


def test_overtaken_labels_are_counted_once_across_lists(spark, chance):
    positions = [
        -(2**31),
        2**31 - 1,
        *chance.sample(range(-20, 20_000), 40),
        *range(20_000, 20_060),
    ]
    rows = [
        (
            chance.choice(KEYS),
            pos,
            timestamp_at(chance.randrange(8)),
            chance.randrange(30),
        )
        for pos in positions
    ]
    rows += [
        (f"{key} again", pos - 1, time, label)
        for key, pos, time, label in rows
        if pos > 0
    ]
    rows += [
        (key, pos, timestamp_at(9 - pos), 100 + pos)
        for key in ("reversed", "the same")
        for pos in range(9)
    ]
    rows += [("sorted", pos, timestamp_at(pos // 2), pos) for pos in range(30)]
    rows += [
        ("namesakes", pos, timestamp_at(time), 1 + (time == 5))
        for pos, time in enumerate([9, 1, 5, 2])
    ]
    df = spark.createDataFrame(
        rows, "key STRING, place INT, time TIMESTAMP_NTZ, label INT"
    )
    out_of_order_df, counts_df = build_overtaking_case(df, tile_rows=3)
    earliest_times = {}
    overtaken_labels = defaultdict(set)
    for a, b in combinations(sorted(rows), 2):
        if a[0] == b[0] and a[2] > b[2] and a[3] != b[3]:
            earliest_times[a[:2]] = min(earliest_times.get(a[:2], b[2]), b[2])
            overtaken_labels[a[3], a[2]].add(b[3])
    actual_df = out_of_order_df.select("key", "place", "earliest_passed").dropna()
    assert collect_row_counts(actual_df) == Counter(
        (*row_key, time) for row_key, time in earliest_times.items()
    )
    assert collect_row_counts(counts_df) == Counter(
        (*group_key, len(labels)) for group_key, labels in overtaken_labels.items()
    )


def test_cooccurring_pairs_count_all_shared_baskets(spark, chance):
    rows = {
        (
            chance.choice(KEYS),
            chance.choice([0, 0, 0, 1, 1, *range(15)]),
            chance.randrange(40),
        )
        for _ in range(220)
    }
    df = spark.createDataFrame(sorted(rows), "key STRING, basket INT, item INT")
    baskets = defaultdict(set)
    for key, basket, item in rows:
        baskets[key, item].add(basket)
    expected = [
        (a[0], a[1], b[1], len(baskets[a]), len(baskets[b]), shared_count)
        for a, b in combinations(sorted(baskets), 2)
        if a[0] == b[0] and (shared_count := len(baskets[a] & baskets[b])) >= 2
    ]
    assert collect_row_counts(
        find_cooccurring_pairs(df, ["key"], "basket", "item", tile_rows=4)
    ) == Counter(expected)


def test_single_large_basket_is_not_expanded_into_pairs(spark):
    items_df = spark.range(200_000).selectExpr(
        "'a' AS key", "explode(array(-1, id div 2)) AS basket", "id AS item"
    )
    assert (
        find_cooccurring_pairs(items_df, ["key"], "basket", "item").count() == 100_000
    )


def test_overtaking_cost_scales_with_inversions_in_long_list(spark):
    length = 100_000
    minute_expr = f"CASE id WHEN 0 THEN {length} WHEN {length - 1} THEN 0 ELSE id END"
    df = spark.range(length).selectExpr(
        "'a' AS key",
        "int(id) AS place",
        f"TIMESTAMP_NTZ '2026-01-01' + {minute_expr} * INTERVAL 1 MINUTE AS time",
    )
    _, counts_df = build_overtaking_case(df.selectExpr("*", "place AS label"))
    assert counts_df.selectExpr("sum(passed)").first()[0] == 2 * (length - 2) + 1


def test_find_roots_handles_deep_trees(spark, chance):
    parents = {
        node: None if node in (0, 150) else max(node - chance.choice([1, 1, 2]), 0)
        for node in range(170)
    }
    rows = [("a", *edge) for edge in parents.items()] + [("b", 5, None)]
    expected = {}
    for node, parent in parents.items():
        expected[node] = (
            (node, 0)
            if parent is None
            else (expected[parent][0], expected[parent][1] + 1)
        )
    result = find_roots(
        spark.createDataFrame(rows, "key STRING, node INT, parent INT"), ["key"]
    )
    assert collect_row_counts(result) == Counter(
        [
            ("b", 5, 5, 0),
            *(
                ("a", node, *root_and_depth)
                for node, root_and_depth in expected.items()
            ),
        ]
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark, chance):
    nodes = chance.sample(range(100), 100)
    paths = [nodes[:60], nodes[60:98], nodes[98:]]
    edges = [("paths", a, b) for path in paths for a, b in zip(path, path[1:])]
    edges += [("star", 99, leaf) for leaf in range(20)]
    result = connected_components(
        spark.createDataFrame(edges, "key STRING, a INT, b INT"), ["key"]
    )
    expected = [("paths", node, min(path)) for path in paths for node in path]
    assert collect_row_counts(result) == Counter(
        expected + [("star", node, 0) for node in (99, *range(20))]
    )
