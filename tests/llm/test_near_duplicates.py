import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from queuelens.llm import crowds
from queuelens.llm.near_duplicates import find_near_duplicates, hash_shingles
from queuelens.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, run_near_duplicates
from queuelens.llm.setsketch import Banding, Comparison, merge, build_sketches
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    collect_sorted_by_id,
    random_text,
)


def overlapping_sets(common, left_only, right_only, count=500):
    elements = np.random.default_rng(0).integers(
        0, 2**64, (count, left_only + common + right_only), np.uint64
    )
    return list(elements[:, : left_only + common]), list(elements[:, left_only:])


def build_comparison(common, left_only, right_only):
    left, right = (
        build_sketches(sets, 252)
        for sets in overlapping_sets(common, left_only, right_only)
    )
    return Comparison.of(
        left,
        right,
        np.full(len(left), left_only + common),
        np.full(len(left), right_only + common),
    )


def components(sets, threshold):
    labels = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if labels[a] != labels[b] and len(sets[a] & sets[b]) >= threshold * len(
            sets[a] | sets[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def test_merged_sketches_equal_sketch_of_union():
    for sizes in ((0, 1, 0), (3, 2, 1), (500, 4000, 10)):
        left, right = overlapping_sets(*sizes, count=5)
        unions = [np.union1d(*pair) for pair in zip(left, right)]
        assert (
            merge(build_sketches(left, 100), build_sketches(right, 100))
            == build_sketches(unions, 100)
        ).all()


@pytest.mark.parametrize(
    "common, own, other", [(17, 3, 0), (170, 15, 15), (300, 600, 100), (0, 50, 50)]
)
def test_joint_estimate_is_unbiased_and_register_match_rate_is_at_least_jaccard(
    common, own, other
):
    comparison = build_comparison(common, own, other)
    jaccard = common / (common + own + other)
    assert comparison.similarity().mean() == pytest.approx(jaccard, abs=0.01)
    assert comparison.similarity().std() < 0.035
    assert comparison.equal.mean() / 252 >= jaccard - 0.002


def test_registers_of_disjoint_sets_rarely_collide():
    assert build_comparison(0, 100, 100).equal.mean() / 252 < 0.001


def test_prefilter_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    assert (
        build_comparison(170, 15, 15).may_reach(0.85, 1e-6).all()
        and build_comparison(17, 3, 0).may_reach(0.85, 1e-6).all()
    )
    assert not build_comparison(120, 40, 40).may_reach(0.85, 1e-6).any()


@pytest.mark.parametrize("threshold", [0.2, 0.8, 0.85, 1])
def test_lsh_banding_bounds_false_negative_rate(threshold):
    bands, width = Banding.for_threshold(threshold, 1e-6)
    assert (1 - threshold**width) ** bands <= 1e-6


def test_shingles_normalize_only_ascii_case_and_whitespace():
    def shingles_match(left, right):
        return np.array_equal(
            hash_shingles(left.encode(), 3), hash_shingles(right.encode(), 3)
        )

    assert (
        shingles_match("A b\x0b\nC d", " a B c D ")
        and not shingles_match("É b", "é b")
        and not shingles_match("a\u00a0b", "a b")
    )
    assert [
        len(hash_shingles(text, 3))
        for text in (b"", b" ", b"a", b"a b", b"a b a b a b")
    ] == [0, 0, 1, 1, 2]


def test_sample_corpus_groups_match_sql_definition(spark, corpus_dir):
    groups_df = run_near_duplicates(spark, corpus_dir)
    assert_matches_sql(groups_df, NEAR_DUPLICATE_GROUPS_SQL, corpus_dir)


def test_large_cluster_near_threshold_and_transitive_chain_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "BLOCK_WEIGHT", 15_000)
    monkeypatch.setattr("queuelens.llm.tables.BROADCAST_IDS", 0)
    rng = random.Random(1)
    template = random_text(1, 100).split()
    passage = random_text(2, 400).split()

    def make_variant():
        edit_positions = rng.sample(range(0, 100, 7), rng.randint(3, 5))
        return [
            f"{word}{rng.randint(0, 1)}" if i in edit_positions else word
            for i, word in enumerate(template)
        ]

    texts = [make_variant() for _ in range(400)] + [
        passage[start : start + 39] for start in range(0, 90, 3)
    ]
    texts += [passage[300:319], passage[300:322], passage[350:368], passage[350:371]]
    rng.shuffle(texts)
    expected = components(
        [set(zip(words, words[1:], words[2:])) for words in texts], Fraction(85, 100)
    )
    assert 50 < len(set(expected)) < 380

    docs = documents(
        spark, [" ".join(words) for words in texts], size="x", component="x", kept="x"
    )
    assert [
        row["component_id"]
        for row in collect_sorted_by_id(find_near_duplicates(docs, 3, 0.85))
    ] == expected


def test_documents_sharing_only_boilerplate_produce_no_candidate_groups(spark):
    unique_shingles = "transform(sequence(1L, 20L), place -> 1000 * (id + 1) + place)"
    shingles_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "id AS component",
        "100L AS size",
        f"concat(sequence(1L, 80L), {unique_shingles}) AS shingles",
    )
    assert crowds._build_candidate_groups(shingles_df, Fraction(85, 100)).isEmpty()


def test_handles_duplicate_rows_null_ids_and_blank_texts(spark):
    docs = documents(
        spark,
        ["a b", "a b", "A B", "a b", None, None, " "],
        ids=[-5, -5, 3, None, 4, 5, 6],
    )
    assert [
        tuple(row.values()) for row in collect_sorted_by_id(find_near_duplicates(docs))
    ] == [
        *[(-5, 1, -5, True)] * 2,
        (3, 1, -5, False),
        *[(doc_id, 0, doc_id, True) for doc_id in (4, 5, 6)],
        (None, 1, None, True),
    ]
