from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from queuelens.llm import mixing
from queuelens.llm.mixing import (
    weights_by_name,
    allocate_capped_shares,
    mix_documents,
    plan_mix,
    cyclic_weights,
    allocate_sainte_lague,
)
from queuelens.llm.queries import run_source_mix
from tests.llm.corpus import (
    documents,
    collect_sorted_by_id,
    random_text,
    stored,
    split_words,
)


def test_sainte_lague_matches_known_allocations():
    assert allocate_sainte_lague(7, [53_000, 24_000, 23_000], [7] * 3) == [3, 2, 2]
    assert allocate_sainte_lague(
        10**13, [5, 2, 1], [10**12, 10**13, 10**13]
    ) == [10**12, 6 * 10**12, 3 * 10**12]


@settings(deadline=None, database=None)
@given(
    st.integers(0, 80),
    st.lists(st.tuples(st.integers(0, 15), st.integers(0, 30)), max_size=7),
)
def test_divisor_search_matches_sequential_allocation(seats, parties):
    allocated = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            i for i, (votes, cap) in enumerate(parties) if votes and allocated[i] < cap
        ]:
            allocated[
                max(
                    eligible,
                    key=lambda i: Fraction(parties[i][0], 2 * allocated[i] + 1),
                )
            ] += 1
    assert (
        allocate_sainte_lague(
            seats, [votes for votes, _ in parties], [cap for _, cap in parties]
        )
        == allocated
    )


def test_redistributes_excess_until_no_share_exceeds_its_cap():
    assert allocate_capped_shares(800, [5, 2, 1, 0], [30, 300, 2000, 50]) == [
        30,
        300,
        470,
        0,
    ]


def test_sample_corpus_mix_is_close_to_per_source_targets(spark, corpus_dir):
    rows = collect_sorted_by_id(run_source_mix(spark, corpus_dir))
    sizes = Counter()
    sampled_sizes = Counter()
    for document, row in zip(stored(corpus_dir), rows, strict=True):
        assert (
            row["size"] == len(split_words(document["text"]))
            and 0 <= row["taken"] <= 3 * row["size"]
        )
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    sources = [*sorted(filter(None, sizes)), None]
    targets = allocate_capped_shares(
        sizes.total(),
        ([5, 2, 1] * 7)[: len(sources)],
        [3 * sizes[name] for name in sources],
    )
    assert {(row["source"], row["source_size"], row["target"]) for row in rows} == {
        (name, sizes[name], target) for name, target in zip(sources, targets)
    }
    assert [sampled_sizes[name] for name in sources] == pytest.approx(
        targets, rel=0.005
    )


def test_large_source_is_sharded_and_sampling_depends_only_on_seed(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 10 = 0, 'a', 'b') AS source", "1 + id % 97 AS n"
    )
    docs = docs.selectExpr("*", "'x' AS Taken", "'x' AS `with.dot`")

    def get_sampled_sizes(df, seed):
        return [
            row["taken"]
            for row in collect_sorted_by_id(
                plan_mix(df, cyclic_weights(1), F.col("n"), share=0.3, seed=seed)
            )
        ]

    baseline = get_sampled_sizes(docs, 1)
    assert (
        baseline
        == get_sampled_sizes(docs.repartition(3), 1)
        != get_sampled_sizes(docs, 2)
    )
    assert sum(baseline[::10]) == pytest.approx(sum(baseline) / 2, rel=0.005)
    assert sum(
        0 < count < 1 + doc_id % 97 for doc_id, count in enumerate(baseline)
    ) in range(20, 2 * 30 + 1)


def test_mix_upsamples_whole_rows_regardless_of_ids_and_column_names(spark):
    texts = [random_text(1, 10)] * 2 + [random_text(2, 10)] * 8 + [None, ""]
    sources = [None] * 2 + ["large"] * 9 + ["blank"]
    docs = documents(
        spark,
        texts,
        ids=[None] * 2 + [7] * 10,
        source=sources,
        size="x",
        row="y",
        shard="z",
    )
    mixed_df = mix_documents(docs, weights_by_name({None: 9}, others=1))
    assert Counter(map(tuple, mixed_df.collect())) == {
        (None, texts[0], None, "x", "y", "z"): 6,
        (7, texts[2], "large", "x", "y", "z"): 4,
    }


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="group them"):
        plan_mix(documents(spark, ["x"] * 3, source=["a", "b", "c"]), cyclic_weights(1))
