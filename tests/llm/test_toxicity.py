"""The insults here are synthetic test data."""

import zlib

import numpy as np
import pytest

from queuelens.llm import toxicity
from queuelens.llm.queries import run_toxicity
from queuelens.llm.toxicity import (
    ForwardPass,
    find_dominant_ngrams,
    fit,
    score_toxicity,
    subword_bags,
    train_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    random_text,
    stored,
)

INSULTS = ("dunderhead", "nincompoop", "blockwit")


def build_subword_bags(*texts):
    return [subword_bags(text.encode()) for text in texts]


@pytest.fixture(scope="module")
def model():
    toxic_texts = [
        f"{random_text(seed, seed)} {INSULTS[seed % 3]} {random_text(500 + seed, 30)}"
        for seed in range(60)
    ]
    clean_texts = [random_text(1000 + seed, 2 * seed) for seed in range(140)]
    return fit(
        build_subword_bags(*toxic_texts, *clean_texts), np.array([1] * 60 + [0] * 140)
    )


def test_ngrams_stay_within_words_and_ignore_case_punctuation_and_segment_size(
    monkeypatch,
):
    raw_bags, normalized_bags, long_bags = build_subword_bags(
        "Abc, DEFG!", "defg abc", random_text(1, 500)
    )
    assert len(raw_bags.buckets) == 3 + 6 and sorted(raw_bags.buckets) == sorted(
        normalized_bags.buckets
    )
    monkeypatch.setattr(toxicity, "_SEGMENT", 4 * toxicity.STRIDE)
    assert np.array_equal(
        build_subword_bags(random_text(1, 500))[0].buckets, long_bags.buckets
    )


@pytest.mark.parametrize("worst_passages", [toxicity.WORST_PASSAGES, 3])
def test_gradient_matches_finite_differences(monkeypatch, worst_passages):
    monkeypatch.setattr(toxicity, "WORST_PASSAGES", worst_passages)
    rng = np.random.default_rng(0)
    weights, direction = rng.normal(size=(2, 2**toxicity.BUCKET_BITS))
    bags = build_subword_bags(random_text(1, 80), "", random_text(2, 3))
    output_grads = np.array([0.5, 1, -2])
    dominant_ngrams = find_dominant_ngrams(
        build_subword_bags(random_text(1, 40), random_text(2, 3))
    )
    baseline, perturbed = (
        ForwardPass(bags, weights + step * direction, 0, dominant_ngrams)
        for step in (0, 1e-6)
    )
    delta = perturbed.log_odds - baseline.log_odds
    assert baseline.bucket_slopes(output_grads) @ direction == pytest.approx(
        output_grads @ delta / 1e-6, rel=1e-3
    )


def test_very_long_texts_get_separate_training_batches():
    batches = toxicity._build_training_batches(
        build_subword_bags(*["x" * 200_000] * 3), np.random.default_rng(0)
    )
    assert len(batches) == toxicity.MIN_STEPS and {len(batch) for batch in batches} == {
        1
    }


def test_detects_unseen_misspellings(model):
    misspelled_texts = [
        f"{random_text(7000, 20)} {word} {random_text(7001, 20)}"
        for word in ("dunderheaad", "NINCOMPOOOP", "bloockwit")
    ]
    scores = ForwardPass(
        build_subword_bags(*misspelled_texts, random_text(7000, 40)), *model.folded()
    ).scores()
    assert (scores >= 0.5).tolist() == [True, True, True, False]


def test_detects_toxic_passage_at_end_of_long_text(model):
    long_text = random_text(7002, 50_000)
    clean_score, toxic_score = ForwardPass(
        build_subword_bags(long_text, f"{long_text} {' '.join(INSULTS * 2)}"),
        *model.folded(),
    ).scores()
    assert clean_score < 0.5 < toxic_score


def test_length_and_out_of_vocabulary_words_do_not_cause_false_positives(model):
    blank_text = " " * 1_000_000
    oov_text = " ".join(map(str, range(150_000)))
    assert (
        ForwardPass(build_subword_bags(blank_text, oov_text), *model.folded())
        .scores()
        .max()
        < 0.5
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS],
        ids=[None] * len(EDGE_CASE_TEXTS) + [1] * len(EDGE_CASE_TEXTS),
        score="x",
    )
    scores = [row["score"] for row in score_toxicity(docs_df, model).collect()]
    assert (
        scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(scores[len(EDGE_CASE_TEXTS) :])
        and scores[0] == scores[1]
    )
    assert all(0 <= score < 0.5 for score in scores)


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    sampled_texts = []
    monkeypatch.setattr(
        toxicity,
        "subword_bags",
        lambda text: sampled_texts.append(text) or subword_bags(text),
    )
    docs_df = documents(
        spark,
        [random_text(0, 5000), *(random_text(seed, 20) for seed in range(1, 300))],
    )
    labels_df = docs_df.selectExpr("doc_id", "nullif(doc_id % 3, 1) AS toxic")
    model = train_toxicity(docs_df, labels_df, sample_rows=120, sample_bytes=4000)
    assert 20 < len(sampled_texts) <= 120 and sum(map(len, sampled_texts)) <= 4000
    assert (
        ForwardPass(build_subword_bags(*INSULTS), *model.folded()).scores().max() < 1e-6
    )


def test_sample_corpus_holdout_meets_auc_and_accuracy_thresholds(spark, corpus_dir):
    rows = collect_sorted_by_id(run_toxicity(spark, corpus_dir))
    held_out = [
        zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0 for row in stored(corpus_dir)
    ]
    assert [row["held_out"] for row in rows] == held_out
    labels = {row["doc_id"]: row["toxic"] for row in stored(corpus_dir, "labels")}
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    clean_scores, toxic_scores = (
        np.array([row["score"] for row in eval_rows if labels[row["doc_id"]] == label])
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.93
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in eval_rows])
        >= 0.95
    )
