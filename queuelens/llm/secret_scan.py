"""Find credentials in texts, in built-in functions only.

Known shapes are matched by pattern. For unknown ones, a window slides over every long run of the characters
that keys are made of. The run is a finding if the Shannon entropy in some window is as high as random text
of its character class would have, and the allow-list does not know it.
"""

import math
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.columns import or_default
from queuelens.llm.expressions import bind, locate_all


class SecretPattern(NamedTuple):
    """A match counts if its `group` has `least` characters. A text without any of the `clues` cannot match."""

    kind: str
    pattern: str
    group: int
    least: int
    clues: tuple[str, ...] = ("",)


class CharacterClass(NamedTuple):
    """Runs within the `alphabet` are suspect if `window` consecutive characters reach `bits` of entropy each."""

    alphabet: str
    window: int
    bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
        clues=(":", "="),
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", group=0, least=20, clues=("AKIA",)),
    SecretPattern("hex", "[0-9a-f]{24,}+", group=0, least=24),
)
# Narrowest first. 96 to 99 in 100 random strings of one window's length reach their class's threshold.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 24, 3.0),
    CharacterClass(string.ascii_uppercase + string.digits + "=", 20, 3.45),
    CharacterClass(string.ascii_lowercase + string.digits, 24, 3.65),
    CharacterClass(string.ascii_letters + string.digits + "+/_-=", 24, 3.95),
)
CANDIDATE_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
# Harmless runs: words, plain numbers, UUIDs, integrity hashes, placeholders, alphabets, and paths made of words.
ALLOW_LIST = (
    r"^\D+$",
    r"^[^A-Za-z]+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|dummy|changeme|xxxxx",
    r"(?i)abcdefgh|01234567",
    r"^/?(([A-Z]?[a-z]++\d{0,2}+|[A-Z]++|\d++)([/_-]|$)){3,64}$",
)
SECRET_KINDS = (*(shape.kind for shape in SECRET_PATTERNS), "entropy")
# A run is searched in overlapping stretches of this many windows, which between them hold every window.
WINDOWS_PER_SEGMENT = 128

# Sums of n * log2(n) are kept as integers of this scale, so that a million updates leave no rounding drift.
_FIXED_POINT_SCALE = 2**40


def peak_entropy(value: Column, alphabet: Column | str, window: int) -> Column:
    """The highest entropy, in bits per character, of any window of the value; null if that is shorter.

    With n_i of each character in a window of w, the entropy is log2(w) - sum(n_i * log2(n_i)) / w. A step of
    the window changes two counts, and the sum by two table entries.
    """
    weights = [
        round(_FIXED_POINT_SCALE * count * math.log2(max(count, 1)))
        for count in range(window + 1)
    ]
    gains = F.lit([after - before for before, after in zip(weights, weights[1:])])

    def steps(symbols: Column) -> Column:
        def step(symbol: Column, place: Column) -> Column:
            leaving = or_default(F.get(symbols, place - window), -1)
            return F.struct(
                symbol.alias("entering"),
                leaving.alias("leaving"),
                (place >= window - 1).alias("full"),
            )

        return F.transform(symbols, step)

    def state(counts: Column, weight: Column, lowest: Column) -> Column:
        return F.struct(
            counts.alias("counts"), weight.alias("weight"), lowest.alias("lowest")
        )

    def slide(before: Column, step: Column) -> Column:
        counts = before["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        change = gains[counts[entering]] - F.when(
            leaving >= 0, gains[counts[leaving] - 1]
        ).otherwise(0)
        weight = before["weight"] + F.when(entering == leaving, 0).otherwise(change)
        moved = F.transform(
            counts,
            lambda n, of: n
            + (of == entering).cast("int")
            - (of == leaving).cast("int"),
        )
        return state(
            moved, weight, F.when(step["full"], F.least(before["lowest"], weight))
        )

    symbols = F.transform(
        F.split(value, ""), lambda character: F.position(character, F.lit(alphabet)) - 1
    )
    no_counts = F.array_repeat(F.lit(0), F.length(F.lit(alphabet)))
    empty = state(no_counts, F.lit(0).cast("bigint"), F.lit(None).cast("bigint"))
    return math.log2(window) - F.aggregate(bind(symbols, steps), empty, slide)[
        "lowest"
    ] / float(_FIXED_POINT_SCALE * window)


def reaches_entropy(value: Column, window: int, bits: float) -> Column:
    """Whether any window of the value has at least `bits` of entropy per character.

    The search ends at the first stretch that has one, so an embedded file of megabytes costs little more than a
    key. Only the characters that a stretch holds get a count, and n of them cannot have more than log2(n) bits.
    """

    def in_stretch(stretch: Column) -> Column:
        def with_alphabet(held: Column) -> Column:
            return or_default(
                F.when(
                    F.length(held) >= 2**bits,
                    peak_entropy(stretch, held, window) >= bits,
                ),
                False,
            )

        return bind(
            F.array_join(F.array_distinct(F.split(stretch, "")), ""), with_alphabet
        )

    stretches = f"(?=(.{{{window},{WINDOWS_PER_SEGMENT + window - 1}}})).{{1,{WINDOWS_PER_SEGMENT}}}"
    return F.exists(F.regexp_extract_all(value, F.lit(stretches), 1), in_stretch)


def _is_high_entropy(value: Column, classes: Sequence[CharacterClass]) -> Column:
    def verdict(alphabet: str, window: int, bits: float) -> Column:
        fits = value.rlike(f"^[{re.escape(alphabet)}]++$")
        return F.when(fits, reaches_entropy(value, window, bits))

    return F.coalesce(*(verdict(*one) for one in classes), F.lit(False))


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """The `kind`, `start` and exclusive `end` of each finding, by start and then in the order of `KINDS`."""
    text = or_default(text, "")

    def of_shape(shape: SecretPattern) -> Column:
        def long_enough(match: Column) -> Column:
            return (
                F.length(F.regexp_extract(match["value"], shape.pattern, shape.group))
                >= shape.least
            )

        has_clue = F.exists(
            F.lit(list(shape.clues)), lambda clue: F.contains(text, clue)
        )
        return F.when(
            has_clue, F.filter(locate_all(text, shape.pattern), long_enough)
        ).otherwise(F.array())

    def suspect(match: Column) -> Column:
        allowed = F.array_contains(
            F.array(
                F.lit(False), *(match["value"].rlike(entry) for entry in allow_list)
            ),
            True,
        )
        return F.when(allowed, False).otherwise(
            _is_high_entropy(match["value"], classes)
        )

    def ranked(rank: int, matches: Column) -> Column:
        return F.transform(
            matches,
            lambda one: F.struct(one["start"], F.lit(rank).alias("rank"), one["end"]),
        )

    findings = [
        *map(of_shape, SECRET_PATTERNS),
        F.filter(locate_all(text, CANDIDATE_PATTERN), suspect),
    ]
    ordered = F.sort_array(
        F.concat(*(ranked(rank, matches) for rank, matches in enumerate(findings)))
    )
    kinds = F.lit(list(SECRET_KINDS))
    return F.transform(
        ordered,
        lambda one: F.struct(
            kinds[one["rank"]].alias("kind"), one["start"], one["end"]
        ),
    )


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """The rows with their `secret_spans`. Spans of different kinds may overlap.

    The `allow_list` holds patterns that are searched for in a run; it never hides a match of the `SHAPES`.
    A null or empty text has no spans. Repeated rows and rows without an id are scanned like any other, and so is
    a text of any length. Other columns stay, except one named `secret_spans`; no rows give no rows.
    """
    return docs.withColumn(
        "secret_spans", secret_spans(F.col("text"), classes, allow_list)
    )
