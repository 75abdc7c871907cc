"""Column expression helpers for text operators implemented entirely with Spark's array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.functions.columns import ColumnOrName, or_default

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark otherwise re-evaluates an expression at every reference inside a lambda, for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def build_array(count: Column, element_func: Callable[[Column], Column]) -> Column:
    """Build an array of `element_func(0)` through `element_func(count - 1)`; empty unless `count` is positive."""
    return F.transform(
        F.array_repeat(F.lit(0), count), lambda _, index: element_func(index)
    )


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums in log2(n) passes. Appending one sum at a time would copy the array n times."""

    def add_shifted_sums(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda x, index: x + or_default(F.get(sums, index - stride), 0)
        )

    def build_steps(values: Column) -> Column:
        return F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1)).cast("int"))

    return bind(
        numbers,
        lambda values: F.aggregate(build_steps(values), values, add_shifted_sums),
    )


def find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def extract_words(text: ColumnOrName) -> Column:
    return find_all(or_default(text, ""), WORD_PATTERN)


def locate_all(text: Column, pattern: str) -> Column:
    """Return the `start`, exclusive `end` and `value` of each match. `pattern` must not produce empty matches."""

    def build_span(end: Column, value: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(ends, matches, build_span)
        ).otherwise(F.array())

    return bind(find_all(text, pattern), locate_matches)


def replace_each(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of `pattern` in `text` with the n-th element of `replacements`."""
    parts = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda gap, replacement: F.concat_ws("", gap, replacement),
    )
    return F.array_join(parts, "")


def deterministic_rand(*columns: ColumnOrName) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1), so a retried task produces the same value."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
