from pyspark.sql import functions as F

from queuelens.llm import quality
from queuelens.llm.quality import (
    RuleEstimates,
    Rule,
    assess_quality,
    drop_low_quality,
    estimate_rules,
    order_rules,
)
from queuelens.llm.queries import QUALITY_VERDICTS_SQL, run_quality_rules
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    collect_sorted_by_id,
    random_text,
    stored,
)

# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "too_short": "just three words",
    "repeated_passages": f"{random_text(1, 20)} {random_text(2, 20)} {random_text(1, 20)}",
    "symbols": random_text(3, 40).replace(" ", " | "),
    "repeated_lines": "\nmenu\n".join(random_text(4, 30).split()),
    "echoed_words": " ".join(
        f"{word} {word} {word}" for word in random_text(5, 20).split()
    ),
    "overlong_words": " ".join(
        random_text(seed, 8).replace(" ", "") for seed in range(12)
    ),
    "shouting": random_text(6, 40).upper(),
    "few_letters": " ".join(map(str, range(1000, 1040))),
}


def test_verdicts_match_sql_definition_and_labels(spark, corpus_dir):
    verdicts = run_quality_rules(spark, corpus_dir).toArrow()
    assert_matches_sql(verdicts, QUALITY_VERDICTS_SQL, corpus_dir)
    labels = {
        row["doc_id"]: row["quality"] == 1 for row in stored(corpus_dir, "labels")
    }
    eval_rows = [
        row
        for row in verdicts.to_pylist()
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(row["kept"] == labels[row["doc_id"]] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )


def test_estimates_rejections_and_cost_for_each_rule(spark):
    estimates = estimate_rules(
        documents(
            spark,
            [*LOW_QUALITY_TEXTS.values(), random_text(7, 50), random_text(8, 500)],
        )
    )
    assert estimates.rejections == {
        frozenset([name]): 1 for name in LOW_QUALITY_TEXTS
    } | {frozenset(): 2}
    assert (
        estimates.costs.keys() == LOW_QUALITY_TEXTS.keys()
        and min(estimates.costs.values()) > 0
    )


def test_sample_size_is_bounded_with_duplicate_rows(spark):
    docs_df = documents(
        spark, ["same"] * 400, ids=[index // 50 for index in range(400)]
    )
    assert (
        sum(
            estimate_rules(
                docs_df, quality.RULES[:1], sample_rows=120
            ).rejections.values()
        )
        <= 120
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("dear", "idle", "shadowed", "cheap")]
    rejections = {
        frozenset(["cheap", "shadowed", "dear"]): 30,
        frozenset(["dear"]): 40,
        frozenset(): 30,
    }
    estimates = RuleEstimates(
        {"dear": 10, "idle": 3, "shadowed": 2, "cheap": 1}, rejections
    )
    assert [rule.name for rule in order_rules(rules, estimates)] == [
        "cheap",
        "dear",
        "shadowed",
        "idle",
    ]


def test_rules_short_circuit_on_first_rejection(spark, monkeypatch):
    asserting_rule = Rule(
        "trap", lambda signal: F.assert_true(signal("n_words") >= 10).isNotNull()
    )
    monkeypatch.setattr(
        quality,
        "estimate_rules",
        lambda *_: RuleEstimates({"trap": 2, "too_short": 1}, {}),
    )
    filtered_df = drop_low_quality(
        documents(spark, ["short", random_text(1, 20)]),
        [asserting_rule, quality.RULES[0]],
    )
    assert [row["doc_id"] for row in filtered_df.collect()] == [1]


def test_signal_counts_with_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = "a b c d e f\n \na b c d e f\n \né# <"
    docs_df = documents(
        spark,
        [text, text, None],
        ids=[1, 1, None],
        n_words="x",
        kept="x",
        rejected_by="x",
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    rows = collect_sorted_by_id(
        assess_quality(docs_df, quality.ESSENTIAL_RULES, report=count_columns)
    )
    duplicate_row = (1, 14, 15, 2, 1, 12, "repeated_passages", False)
    null_row = (None, 0, 0, 0, 0, 0, "too_short", False)
    assert [tuple(row.values()) for row in rows] == [
        duplicate_row,
        duplicate_row,
        null_row,
    ]
