"""Quality rules as a short-circuit cascade, in built-in functions only.

A document goes at the first rule that rejects it, and later rules are not evaluated for it. Each rule's cost
and rejections are measured on a sample, and the rules run in order of rejections per cost. The order decides
how long the work takes and which rule gets the blame, never which documents are kept.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.columns import or_default
from queuelens.llm.expressions import (
    WORD_PATTERN,
    bind,
    deterministic_rand,
    build_array,
    total,
    extract_words,
)
from queuelens.sinks.workspace import materialize

WINDOW_WORDS = 5
SAMPLE_ROWS = 1000
# A rule that is too quick to time is taken to cost this share of splitting a text into words.
MIN_RULE_COST = 0.05


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(lines, lambda bound: F.size(bound) - F.size(F.array_distinct(bound)))


def _count_repeated_words(words: Column) -> Column:
    """The number of words that lie in a window which the text holds more than once."""
    count = F.size(words) - (WINDOW_WORDS - 1)

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(WINDOW_WORDS)]

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(one: Column, place: Column) -> Column:
            return one["text"].isin(
                F.get(ordered, place - 1)["text"], F.get(ordered, place + 1)["text"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, place: start - F.get(starts, place - 1)
        )
        return total(F.transform(gaps, lambda gap: F.least(gap, F.lit(WINDOW_WORDS))))

    def spelled_out(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    # Most texts repeat nothing. Hashes prove that for much less than it costs to sort the windows themselves.
    may_repeat = (
        F.size(
            F.array_distinct(
                build_array(count, lambda start: F.xxhash64(*window(start)))
            )
        )
        < count
    )
    windows = F.sort_array(build_array(count, spelled_out))
    return F.when(may_repeat, bind(bind(windows, repeated_starts), covered)).otherwise(
        0
    )


# What rules can ask about a document: counts, from its text and its words.
SIGNALS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit("[#*$%&|<>]")),
    "n_dup_lines": lambda text, words: _count_duplicate_lines(text),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
    "n_capitals": lambda text, words: F.regexp_count(text, F.lit(r"\p{Lu}")),
    "n_non_letters": lambda text, words: F.regexp_count(
        text, F.lit(r"[^\p{L}\s\p{M}]")
    ),
    "n_echoes": lambda text, words: F.size(
        F.filter(words, lambda word, place: word == F.get(words, place - 1))
    ),
}


class Rule(NamedTuple):
    """`rejects` gets a function that gives each of the `SIGNALS` by name."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


def max_percent_rule(name: str, part: str, percent: int, whole: str) -> Rule:
    return Rule(name, lambda signal: 100 * signal(part) > percent * signal(whole))


ESSENTIAL_RULES = (
    Rule("too_short", lambda signal: signal("n_words") < 10),
    max_percent_rule("repeated_passages", "n_repeat_words", 20, "n_words"),
)
RULES = (
    *ESSENTIAL_RULES,
    max_percent_rule("symbols", "n_symbols", 10, "n_words"),
    max_percent_rule("repeated_lines", "n_dup_lines", 10, "n_words"),
    max_percent_rule("echoed_words", "n_echoes", 50, "n_words"),
    max_percent_rule("overlong_words", "word_chars", 2000, "n_words"),
    max_percent_rule("shouting", "n_capitals", 60, "word_chars"),
    max_percent_rule("few_letters", "n_non_letters", 70, "word_chars"),
)


class RuleEstimates(NamedTuple):
    """Each rule's cost, and for each set of rules the sampled documents that exactly those reject."""

    costs: Mapping[str, float]
    rejections: Mapping[frozenset[str], int]


def _evaluate_rules(rules: Sequence[Rule], report: Sequence[str] = ()) -> Column:
    """A struct of `n_words`, the signals to `report` and the first rule that the text is `rejected_by`."""
    text = or_default("text", "")
    reported = list(dict.fromkeys(["n_words", *report]))

    def of_words(words: Column) -> Column:
        def measure(name: str) -> Column:
            return SIGNALS[name](text, words).cast("bigint")

        def judged(known: Column) -> Column:
            def signal(name: str) -> Column:
                return known[name] if name in reported else measure(name)

            first = F.coalesce(
                *(F.when(rule.rejects(signal), rule.name) for rule in rules),
                F.lit(None).cast("string")
            )
            return F.struct(
                *(known[name].alias(name) for name in reported),
                first.alias("rejected_by")
            )

        return bind(F.struct(*(measure(name).alias(name) for name in reported)), judged)

    return bind(extract_words(text), of_words)


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> RuleEstimates:
    """Try every rule on at most `sample_rows` documents. A cost is the time that the rule adds to a pass."""
    share = 0.9 * sample_rows / max(docs.count(), 1)
    sample = materialize(
        docs.filter(deterministic_rand("doc_id", "text") < share).select("text")
    )
    sample = (
        sample
        if sample.count() <= sample_rows
        else materialize(sample.limit(sample_rows))
    )

    def seconds(cascade: Sequence[Rule]) -> float:
        trial = (
            sample.select(_evaluate_rules(cascade)).write.format("noop").mode("append")
        )
        start = time.perf_counter()
        trial.save()
        return time.perf_counter() - start

    objections = F.array_compact(
        F.array(*(_evaluate_rules([rule])["rejected_by"] for rule in rules))
    )
    rejections = {
        frozenset(names): count
        for names, count in sample.groupBy(objections).count().collect()
    }
    splitting = seconds([])
    costs = {
        rule.name: max(seconds([rule]) - splitting, MIN_RULE_COST * splitting)
        for rule in rules
    }
    return RuleEstimates(costs, rejections)


def order_rules(rules: Sequence[Rule], estimates: RuleEstimates) -> list[Rule]:
    """Next comes always the rule that rejects most of what is still left for its cost; on a tie, the cheaper."""
    waiting, left, cascade = list(rules), dict(estimates.rejections), []

    def merit(rule: Rule) -> tuple[float, float]:
        cost = estimates.costs[rule.name]
        return (
            sum(count for names, count in left.items() if rule.name in names) / cost,
            -cost,
        )

    while waiting:
        best = max(waiting, key=merit)
        waiting.remove(best)
        cascade.append(best)
        left = {names: count for names, count in left.items() if best.name not in names}
    return cascade


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """For each row: `doc_id`, `n_words`, the signals to `report`, `rejected_by` and whether it is `kept`.

    Reported signals are computed for every row, all others only where the cascade gets to a rule that asks.
    A null or blank text has 0 for every signal and is too short. Repeated rows and rows without an id are
    judged like any other, and so is a text of any length. Other columns are ignored; no rows give no rows.
    """
    cascade = order_rules(rules, estimate_rules(docs, rules, sample_rows))
    verdicts = docs.select(
        "doc_id", F.inline(F.array(_evaluate_rules(cascade, report)))
    )
    return verdicts.withColumn("kept", F.col("rejected_by").isNull())


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """The rows that `assess_quality` keeps, with all their columns, whatever those are named."""
    cascade = order_rules(rules, estimate_rules(docs, rules, sample_rows))
    return docs.filter(_evaluate_rules(cascade)["rejected_by"].isNull())
