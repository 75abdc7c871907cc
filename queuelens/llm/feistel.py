"""A keyed permutation of mixed-radix numbers: a Feistel network in built-in functions."""

import hashlib
import string
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.llm.expressions import bind, find_all, replace_each

NUM_PASSES = 10
# A character is only ever exchanged for another of its own alphabet, in the same case.
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
SYMBOL_PATTERN = f"[{''.join(ALPHABETS)}{''.join(ALPHABETS[1:]).upper()}]"


class FeistelCipher(NamedTuple):
    """One permutation for each `key`, `domain` and shape of value; `backwards` gives its inverse."""

    key: str
    domain: str
    backwards: bool = False

    def of_digits(self, digits: Column, radices: Column) -> Column:
        """Permute an array of digits, each from 0 to below its radix.

        In turns, the digits at even and at odd places are shifted by a keyed hash of the others. Every such
        pass can be undone and stays within the radices, so no result has to be rejected and drawn again.
        """
        secret = F.lit(hashlib.sha256(f"{self.domain}:{self.key}".encode()).hexdigest())
        turns, direction = (
            (list(range(NUM_PASSES))[::-1], -1)
            if self.backwards
            else (list(range(NUM_PASSES)), 1)
        )

        def permuted(shape: Column) -> Column:
            def one_pass(state: Column, turn: Column) -> Column:
                def shifted(digit: Column, place: Column, pad: Column) -> Column:
                    moved = F.pmod(
                        digit
                        + direction * F.pmod(F.xxhash64(pad, place), shape[place]),
                        shape[place],
                    )
                    return F.when(place % 2 == turn % 2, moved).otherwise(digit)

                others = F.filter(state, lambda _, place: place % 2 != turn % 2)
                message = F.concat(
                    secret, *(part.cast("string") for part in (turn, shape, others))
                )
                return bind(
                    F.sha2(message, 256),
                    lambda pad: F.transform(state, lambda d, at: shifted(d, at, pad)),
                )

            return F.aggregate(F.lit(turns), digits.cast("array<bigint>"), one_pass)

        return bind(radices, permuted).cast("array<int>")

    def of_numbers(self, numbers: Column, least: Column, counts: Column) -> Column:
        """Permute an array of numbers, each within a range of its own: one of `counts` values from its `least`."""
        digits = self.of_digits(
            F.zip_with(numbers, least, lambda number, low: number - low), counts
        )
        return F.zip_with(digits, least, lambda digit, low: digit + low)

    def of_text(self, text: Column) -> Column:
        """Permute the digits and letters of a text. Case and other characters stay, and don't affect the result."""

        def classified(symbol: Column) -> Column:
            small = F.lower(symbol)
            alphabet = F.filter(
                F.lit(list(ALPHABETS)), lambda letters: F.contains(letters, small)
            )[0]
            return F.struct(
                small.alias("small"),
                alphabet.alias("alphabet"),
                (small != symbol).alias("capital"),
            )

        def spelled(old: Column, digit: Column) -> Column:
            new = F.substr(old["alphabet"], digit + 1, F.lit(1))
            return F.when(old["capital"], F.upper(new)).otherwise(new)

        def exchanged(symbols: Column) -> Column:
            digits = F.transform(
                symbols, lambda old: F.position(old["small"], old["alphabet"]) - 1
            )
            radices = F.transform(symbols, lambda old: F.length(old["alphabet"]))
            return F.zip_with(symbols, self.of_digits(digits, radices), spelled)

        return replace_each(
            text,
            SYMBOL_PATTERN,
            bind(F.transform(find_all(text, SYMBOL_PATTERN), classified), exchanged),
        )
