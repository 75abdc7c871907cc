"""Replace personal data by format-preserving pseudonyms, in built-in functions only.

A value that passes its kind's validation is sent through a keyed permutation of the valid values of its
shape. So a card number stays a card number with a right check digit, a date stays a real date, and the text
keeps its length. Equal values get equal pseudonyms in every document, however they are punctuated, and
different values never share one. The exception is a date with its month's full name: that name stays, so
such dates are linked only among themselves. No table of values is kept, and nothing is shuffled.

The key undoes the mapping, and so do the values derived from it that appear in query plans and event logs.
Keep those as private as the data.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.llm.expressions import (
    bind,
    find_all,
    locate_all,
    replace_each,
    build_array,
    total,
)
from queuelens.llm.feistel import FeistelCipher

FIRST_YEAR, YEARS = 1900, 200
MONTHS = "January February March April May June July August September October November December".split()
SHORT_MONTHS = [name[:3] for name in MONTHS]
# A date is permuted again while it is none, like 30 February. That happens to under 4% in each step.
DATE_STEPS = 16


class PiiType(NamedTuple):
    """`pseudonym` gets a match of the `pattern`, and gives null if that is not a valid value."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _rewrite_keeping_punctuation(
    rewrite: Callable[[Column], Column], value: Column
) -> Column:
    """Rewrite the digits and capitals of a value as one string, and put its punctuation back."""

    def punctuated(new: Column) -> Column:
        return replace_each(value, "[0-9A-Z]", F.split(new, ""))

    return punctuated(bind(F.regexp_replace(value, "[^0-9A-Z]", ""), rewrite))


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    return F.concat(
        cipher.of_text(F.substring_index(value, "@", 1)),
        F.lit("@"),
        F.substring_index(value, "@", -1),
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """The calling zone stays: a leading 1, or else the first two digits after a plus."""

    def rewrite(digits: Column) -> Column:
        zone = (
            F.when(value.startswith("+1"), 1)
            .when(value.startswith("+"), 2)
            .otherwise(F.length(digits) - 10)
        )
        return F.concat(
            F.left(digits, zone), cipher.of_text(F.substr(digits, zone + 1))
        )

    return _rewrite_keeping_punctuation(rewrite, value)


def _append_luhn_digit(body: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    checksum = total(
        F.transform(F.split(F.reverse(body), "").cast("array<int>"), weighted)
    )
    return F.concat(body, F.pmod(-checksum, F.lit(10)).cast("string"))


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """The first digit, which names the network, stays."""

    def rewrite(digits: Column) -> Column:
        body = F.left(digits, F.length(digits) - 1)
        new_body = F.concat(
            F.left(body, F.lit(1)), cipher.of_text(F.substr(body, F.lit(2)))
        )
        return F.when(
            _append_luhn_digit(body) == digits, bind(new_body, _append_luhn_digit)
        )

    return _rewrite_keeping_punctuation(rewrite, value)


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    def rewrite(symbols: Column) -> Column:
        country = F.left(symbols, F.lit(2))
        account = F.substr(symbols, F.lit(5))

        def completed(number: Column) -> Column:
            rearranged = F.split(F.concat(number, country, F.lit("00")), "")
            numbers = F.transform(
                rearranged, lambda symbol: F.conv(symbol, 36, 10).cast("int")
            )
            rest = F.aggregate(
                numbers,
                F.lit(0),
                lambda left, n: (left * F.when(n < 10, 10).otherwise(100) + n) % 97,
            )
            return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), number)

        return F.when(
            completed(account) == symbols, bind(cipher.of_text(account), completed)
        )

    return _rewrite_keeping_punctuation(rewrite, value)


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """No part is zero, and the areas run to 899 without 666."""
    area, group, serial = (F.split(value, "-")[place].cast("int") for place in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def written(new: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            new[0] + F.when(new[0] >= 665, 2).otherwise(1),
            new[1] + 1,
            new[2] + 1,
        )

    return F.when(
        valid, bind(cipher.of_digits(digits, F.lit([898, 99, 9999])), written)
    )


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Each octet keeps its width: it stays within 0 to 9, 10 to 99, or 100 to 255."""

    def rewrite(octets: Column) -> Column:
        def by_width(one: int, two: int, three: int) -> Column:
            return F.transform(
                octets,
                lambda octet: F.when(octet < 10, one)
                .when(octet < 100, two)
                .otherwise(three),
            )

        new = cipher.of_numbers(octets, by_width(0, 10, 100), by_width(10, 90, 156))
        return F.when(
            F.array_max(octets) <= 255, F.array_join(new.cast("array<string>"), ".")
        )

    return bind(F.split(value, r"\.").cast("array<int>"), rewrite)


def _pseudonymize_ipv6(value: Column, cipher: FeistelCipher) -> Column:
    """The first group stays, and so do the zeros that a shorter notation would leave out."""
    significant = r"[1-9a-fA-F]\p{XDigit}*"
    rest = F.substr(value, F.lit(5))
    groups, gaps = (F.regexp_count(value, F.lit(part)) for part in ("[^:]+", "::"))

    def rewrite(parts: Column) -> Column:
        numbers = F.transform(parts, lambda part: F.conv(part, 16, 10).cast("int"))
        least = F.transform(
            parts, lambda part: F.pow(16, F.length(part) - 1).cast("int")
        )
        new = cipher.of_numbers(
            numbers, least, F.transform(least, lambda low: 15 * low)
        )
        return F.transform(
            new,
            lambda number: F.printf(
                F.when(rest.rlike("[A-F]"), "%X").otherwise("%x"), number
            ),
        )

    new_rest = replace_each(
        rest, significant, bind(find_all(rest, significant), rewrite)
    )
    return F.when(
        gaps == (groups < 8).cast("int"), F.concat(F.left(value, F.lit(4)), new_rest)
    )


def _permute_date(date: Column, keeps_month: Column, cipher: FeistelCipher) -> Column:
    """Permute an array of year, month and day; null if that is no date.

    Month and day keep their number of digits, and a day that cannot be taken for a month stays such a day.
    So the result fits every notation of the date, and is read in the same order.
    """
    month, day = date[1], date[2]
    first_month = F.when(keeps_month, month).when(month < 10, 1).otherwise(10)
    months = F.when(keeps_month, 1).when(month < 10, 9).otherwise(3)
    first_day, days = (
        F.when(day < 10, a).when(day < 13, b).otherwise(c)
        for a, b, c in ((1, 10, 13), (9, 3, 19))
    )
    least = F.array(F.lit(FIRST_YEAR), first_month, first_day)
    counts = F.array(F.lit(YEARS), months, days)

    def is_real(parts: Column) -> Column:
        return (
            F.array_join(parts.cast("array<string>"), "-").try_cast("date").isNotNull()
        )

    def walk(parts: Column, step: Column) -> Column:
        return F.when((step > 1) & is_real(parts), parts).otherwise(
            cipher.of_numbers(parts, least, counts)
        )

    return F.when(
        is_real(date), F.aggregate(F.sequence(F.lit(1), F.lit(DATE_STEPS)), date, walk)
    )


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Where both orders are possible, the day comes first with dots, and the month with slashes or hyphens."""
    field, names = r"\w+", F.lit(SHORT_MONTHS)
    month_first = value.rlike(r"^(?:\D|(?:0?\d|1[0-2])[/-]\d)")
    order = (
        F.when(value.rlike(r"^\d{4}"), "ymd").when(month_first, "mdy").otherwise("dmy")
    )

    def number(part: Column) -> Column:
        old = find_all(value, field)[F.position(part, order) - 1]
        return F.coalesce(
            old.try_cast("int"),
            F.array_position(names, F.left(old, F.lit(3))).cast("int"),
        )

    def written(date: Column) -> Column:
        def spelled(old: Column, part: Column) -> Column:
            new = date[F.position(part, F.lit("ymd")) - 1]
            name = F.overlay(old, names[new - 1], 1)
            return F.when(
                old.rlike(r"\d"), F.lpad(new.cast("string"), F.length(old), "0")
            ).otherwise(name)

        fields = F.zip_with(find_all(value, field), F.split(order, ""), spelled)
        return F.when(date.isNotNull(), replace_each(value, field, fields))

    parts = F.transform(F.lit(list("ymd")), number)
    has_full_name = value.rlike("[a-z]{3}")
    return bind(
        bind(parts, lambda date: _permute_date(date, has_full_name, cipher)), written
    )


def _with_number_boundaries(pattern: str, joiner: str = "-") -> str:
    """The pattern, except where the joiner ties it to a further number."""
    return rf"(?<!\d{joiner})(?:{pattern})(?!{joiner}\d)"


_MAILBOX_CHAR_PATTERN = r"[\p{L}\p{N}._%+-]"
_OCTET_PATTERN = r"(?:0|[1-9]\d{0,2})"
_PHONE_PATTERN = r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+[1-9](?:[ -]?\(?\d\)??){7,14}"
_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_PATTERN = f"(?:{'|'.join(MONTHS + SHORT_MONTHS)})"
_DATE_PATTERNS = (
    _with_number_boundaries(
        rf"{_YEAR_PATTERN}-\d\d-\d\d|\d\d?-(?:\d\d?|{_MONTH_PATTERN})-{_YEAR_PATTERN}"
    ),
    _with_number_boundaries(
        rf"{_YEAR_PATTERN}/\d\d/\d\d|\d\d?/(?:\d\d?|{_MONTH_PATTERN})/{_YEAR_PATTERN}",
        "/",
    ),
    rf"\d\d?\.\d\d?\.{_YEAR_PATTERN}|\d\d? {_MONTH_PATTERN} {_YEAR_PATTERN}|{_MONTH_PATTERN} \d\d?,? {_YEAR_PATTERN}",
)

EMAIL_PII_TYPE = PiiType(
    "email",
    _MAILBOX_CHAR_PATTERN + r"++@(?:[\p{L}\p{N}-]++\.){1,16}\p{L}{2,}+",
    _pseudonymize_email,
)
NUMERIC_PII_TYPES = (
    PiiType(
        "iban",
        _with_number_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    PiiType(
        "card",
        _with_number_boundaries(
            r"\d{4}(?:\d{12}|(?:[ -]\d{4}){3})|[2-6]\d{3}(?:\d{9,15}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _pseudonymize_card,
    ),
    PiiType("ssn", _with_number_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiType("phone", _with_number_boundaries(_PHONE_PATTERN), _pseudonymize_phone),
    PiiType(
        "ip_address",
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
        _pseudonymize_ipv4,
    ),
    PiiType(
        "ipv6_address",
        r"[23]\p{XDigit}{3}(?:::?\p{XDigit}{1,4}){2,7}(?!:\p{XDigit})",
        _pseudonymize_ipv6,
    ),
    PiiType("date", "|".join(_DATE_PATTERNS), _pseudonymize_date),
)
# Five to seven groups of four digits may be a card number with other numbers beside it.
_EMBEDDED_CARD_PATTERN = _with_number_boundaries(r"\d{4}(?:[ -]\d{4}){4,6}(?! \d{4}\b)")
# A number is no part of a longer word or number, except that a date may be followed by its time.
_CANDIDATE_PATTERN = (
    rf"(?<!{_MAILBOX_CHAR_PATTERN}){EMAIL_PII_TYPE.pattern}|(?=[0-9A-Z+(])(?<![0-9A-Za-z])(?<!\d\.)"
    rf"(?:{_EMBEDDED_CARD_PATTERN}|{'|'.join(kind.pattern for kind in NUMERIC_PII_TYPES)})(?:(?![0-9A-Za-z]|\.\d)|(?=T\d\d:))"
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def _with_spans(text: Column, spans: Column) -> Column:
    return F.struct(text.alias("text"), spans.alias("pii_spans"))


def _candidate_substrings(groups: Column) -> Column:
    """The `offset` and `value` of every run of a match's groups: from the left, and the longest first."""

    def from_group(first: Column) -> Column:
        offset = F.length(F.array_join(F.slice(groups, 1, first), "")) + first
        left = F.size(groups) - first

        def reading(dropped: Column) -> Column:
            value = F.array_join(F.slice(groups, first + 1, left - dropped), " ")
            return F.struct(offset.alias("offset"), value.alias("value"))

        return build_array(left, reading)

    return F.flatten(build_array(F.size(groups), from_group))


def _rewrite_pii(text: Column, key: str, backwards: bool) -> Column:
    """A struct of the new `text` and its `pii_spans`."""

    def judged(value: Column) -> Column:
        def as_kind(kind: PiiType) -> Column:
            new = kind.pseudonym(value, FeistelCipher(key, kind.name, backwards))
            fits = value.rlike(f"^(?:{kind.pattern})$")
            return F.when(
                fits, F.struct(F.lit(kind.name).alias("kind"), new.alias("new"))
            )

        return F.coalesce(*map(as_kind, (EMAIL_PII_TYPE, *NUMERIC_PII_TYPES)))

    def settled(match: Column) -> Column:
        """A match that fails its validation may have swallowed a valid value, so its parts are tried as well."""

        def consider(so_far: Column, reading: Column) -> Column:
            start = match["start"] + reading["offset"]
            spans = so_far["pii_spans"]

            def applied(found: Column) -> Column:
                new = found["new"]
                span = F.struct(
                    found["kind"].alias("kind"),
                    start.alias("start"),
                    (start + F.length(new)).alias("end"),
                )
                replaced = F.overlay(so_far["text"], new, reading["offset"] + 1)
                return F.when(new.isNull(), so_far).otherwise(
                    _with_spans(replaced, F.concat(spans, F.array(span)))
                )

            is_free = F.forall(spans, lambda span: span["end"] <= start)
            return bind(F.when(is_free, judged(reading["value"])), applied)

        untouched = _with_spans(match["value"], F.array().cast(_SPANS_SCHEMA))
        return F.aggregate(
            bind(F.split(match["value"], " "), _candidate_substrings),
            untouched,
            consider,
        )

    def result(matches: Column) -> Column:
        replaced = replace_each(text, _CANDIDATE_PATTERN, matches["text"])
        spans = F.flatten(matches["pii_spans"])
        return _with_spans(F.when(F.size(spans) > 0, replaced).otherwise(text), spans)

    candidates = F.when(
        text.rlike("[0-9@]"), F.transform(locate_all(text, _CANDIDATE_PATTERN), settled)
    ).otherwise(F.array())
    return bind(candidates, result)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """The rows with pseudonyms in `text`, and `pii_spans`: the `kind`, `start` and exclusive `end` of each.

    It covers the mailboxes of email addresses, IBANs, card, social security and phone numbers, IPv4 and global
    IPv6 addresses, and dates from 1900 to 2099, in digits or with an English month. A number that fails its
    validation stays, as does all other text. A null text stays null and has no spans. Repeated rows and rows
    without an id are rewritten like any other, and so is a text of any length. Other columns stay, except one
    named `pii_spans`; no rows give no rows.
    """
    if not key:
        raise ValueError("Pseudonyms need a key.")
    rewritten = docs.withColumn(
        "text", _rewrite_pii(F.col("text"), key, backwards=False)
    )
    return rewritten.withColumns(
        {name: F.col("text")[name] for name in ("text", "pii_spans")}
    )


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Undo `pseudonymize` in the `text` column.

    An IPv6 address may come back in the other case. Where a card number or IBAN stands amid further groups of
    digits, its pseudonym can happen to validate together with those, and then comes back wrong.
    """
    return docs.withColumn(
        "text", _rewrite_pii(F.col("text"), key, backwards=True)["text"]
    )
