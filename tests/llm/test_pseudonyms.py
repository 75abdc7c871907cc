"""All names, addresses and numbers here are synthetic or are published test numbers."""

import datetime
import ipaddress
import re

import pytest
from pyspark.sql import functions as F

from queuelens.llm.feistel import FeistelCipher
from queuelens.llm.pseudonyms import pseudonymize, depseudonymize
from queuelens.llm.queries import run_pseudonyms
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted_by_id, stored

KEY = "made-up key"
PII_SAMPLES = {
    "Jörg.Doe+7@mail.example.com": "email",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.45": "ip_address",
    "2024-02-29": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
    "29/02/2024": "date",
    "2024/02/29": "date",
    "29-Feb-2024": "date",
    "Feb 29, 2024": "date",
    "1984-03-07": "date",
    "3/7/1984": "date",
    "7.3.1984": "date",
    "7 March 1984": "date",
    "March 7, 1984": "date",
    "BE68 5390 0754 7034": "iban",
}
NON_PII_TEXT = "4111111111111112, DE88370400440532013000, 666-45-6789, 192.0.2.256, 1.2.3.4.5, 2023-02-29, v2.0, a@b, 12345"


def shape(text):
    return re.sub(
        r"\w",
        lambda match: "9" if match[0].isdigit() else "A" if match[0].isupper() else "a",
        text,
    )


def passes_luhn(number):
    digits = re.findall(r"\d", number)[::-1]
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits)
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    rows = collect_sorted_by_id(
        pseudonymize(documents(spark, [f"😀 {value}." for value in PII_SAMPLES]), KEY)
    )
    expected_spans = [
        [{"kind": kind, "start": 2, "end": 2 + len(value)}]
        for value, kind in PII_SAMPLES.items()
    ]
    assert [row["pii_spans"] for row in rows] == expected_spans
    return {value: row["text"][2:-1] for value, row in zip(PII_SAMPLES, rows)}


def test_pseudonyms_differ_from_input_and_preserve_format_and_validity(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and shape(pseudonym) == shape(value)
        assert PII_SAMPLES[value] != "card" or passes_luhn(pseudonym)
        if PII_SAMPLES[value] == "iban":
            assert (
                int(
                    "".join(
                        str(int(char, 36))
                        for char in (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
                    )
                )
                % 97
                == 1
            )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0143"]) == "1" + pseudonyms[
        "202-555-0143"
    ].replace("-", "")
    date = datetime.date.fromisoformat(pseudonyms["2024-02-29"])
    assert (pseudonyms["02/29/2024"], pseudonyms["29.02.2024"]) == (
        f"{date:%m/%d/%Y}",
        f"{date:%d.%m.%Y}",
    )


def test_date_pseudonyms_are_consistent_across_field_order_padding_and_month_format(
    pseudonyms,
):
    mapped_2024, mapped_1984 = (
        datetime.date.fromisoformat(pseudonyms[value])
        for value in ("2024-02-29", "1984-03-07")
    )
    for date_format in ("%d/%m/%Y", "%Y/%m/%d", "%d-%b-%Y", "%b %d, %Y"):
        assert pseudonyms[
            datetime.date(2024, 2, 29).strftime(date_format)
        ] == mapped_2024.strftime(date_format)
    assert (
        pseudonyms["3/7/1984"]
        == f"{mapped_1984.month}/{mapped_1984.day}/{mapped_1984.year}"
    )
    assert (
        pseudonyms["7.3.1984"]
        == f"{mapped_1984.day}.{mapped_1984.month}.{mapped_1984.year}"
    )
    day, month, year = pseudonyms["7 March 1984"].split()
    assert (month, pseudonyms["March 7, 1984"]) == ("March", f"March {day}, {year}")


def test_date_pseudonyms_are_a_permutation_of_1900_to_2099(spark):
    dates_df = spark.range(73_049).selectExpr(
        "string(date_add(DATE'1900-01-01', int(id))) AS text", "text AS old"
    )
    rows = pseudonymize(dates_df, KEY).select("old", "text").collect()
    assert sorted(row.text for row in rows) == sorted(row.old for row in rows)
    assert sum(row.text == row.old for row in rows) < 30


def test_adjacent_numbers_do_not_prevent_pii_detection(spark, pseudonyms):
    card = "4111 1111 1111 1111"
    iban = "BE68 5390 0754 7034"
    address = "192.0.2.45"
    date = "29.02.2024"
    cases = [
        ("1234 {0}", card),
        ("2021 {0} 0925 0001", card),
        ("AB12 {0}", card),
        ("{0} {0}", card),
    ]
    cases += [
        ("{0} 2021", iban),
        ("{0} 12 EUR", iban),
        ("{0} {0}", iban),
        ("{0}-{0}", address),
        ("{0}-{0}", date),
    ]
    rows = collect_sorted_by_id(
        pseudonymize(
            documents(spark, [template.format(value) for template, value in cases]), KEY
        )
    )
    for (template, value), row in zip(cases, rows, strict=True):
        assert row["text"] == template.format(pseudonyms[value])
        span_texts = [
            row["text"][span["start"] : span["end"]] for span in row["pii_spans"]
        ]
        assert span_texts == [pseudonyms[value]] * template.count("{0}")


def test_ipv6_pseudonym_is_consistent_across_notations(spark):
    address = ipaddress.ip_address("2001:db8:85a3::8a2e:370:7334")
    texts = [
        address.compressed,
        address.exploded,
        address.exploded.upper(),
        "2021:10:15:32 face::add 2001::1::2",
    ]
    pseudonymized = [
        row["text"]
        for row in collect_sorted_by_id(pseudonymize(documents(spark, texts), KEY))
    ]
    (pseudonym,) = set(map(ipaddress.ip_address, pseudonymized[:3]))
    assert pseudonym != address and pseudonymized == [
        pseudonym.compressed,
        pseudonym.exploded,
        pseudonym.exploded.upper(),
        texts[3],
    ]
    assert [
        row["text"]
        for row in collect_sorted_by_id(
            depseudonymize(documents(spark, pseudonymized), KEY)
        )
    ] == texts


def test_adjacent_values_get_consistent_pseudonyms_reversible_only_with_correct_key(
    spark, pseudonyms
):
    text = " ".join([*PII_SAMPLES, NON_PII_TEXT] * 50)
    pseudonymized = pseudonymize(documents(spark, [text]), KEY).first()["text"]
    assert pseudonymized == " ".join([*pseudonyms.values(), NON_PII_TEXT] * 50)
    assert (
        depseudonymize(documents(spark, [pseudonymized]), KEY).first()["text"] == text
    )
    assert depseudonymize(documents(spark, [pseudonymized]), "another key").first()[
        "text"
    ] not in (text, pseudonymized)


def test_cipher_permutes_entire_domain(spark):
    digits = F.expr("array(id % 7, id div 7 % 10, id div 70)")
    permuted_df = spark.range(7 * 10 * 26).select(
        digits, FeistelCipher(KEY, "test").of_digits(digits, F.lit([7, 10, 26]))
    )
    plaintexts, ciphertexts = zip(*permuted_df.collect())
    assert sorted(plaintexts) == sorted(ciphertexts)
    assert (
        sum(
            plaintext == ciphertext
            for plaintext, ciphertext in zip(plaintexts, ciphertexts)
        )
        < 10
    )


def test_boundary_values_round_trip(spark):
    text = "1900-01-01 2099-12-31T23:59 001-01-0001 665-99-9999 667-01-0001 899-99-9999 0.9.10.99 100.255.0.1 a@b.co"
    pseudonymized = pseudonymize(documents(spark, [text]), KEY).first()
    assert len(pseudonymized["pii_spans"]) == 9
    assert (
        depseudonymize(documents(spark, [pseudonymized["text"]]), KEY).first()["text"]
        == text
    )


def test_edge_case_texts_without_pii_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        NON_PII_TEXT,
        NON_PII_TEXT,
        "1" * 50_000,
        "a." * 20_000 + "@",
    ]
    docs_df = documents(
        spark, texts, ids=[None] * len(texts), pii_spans="x", value="kept"
    )
    rows = pseudonymize(docs_df, KEY).collect()
    assert [tuple(row) for row in rows] == [(None, text, [], "kept") for text in texts]


def test_replaces_all_pii_in_sample_corpus(spark, corpus_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    with pytest.warns(UserWarning, match="anyone can undo"):
        result = collect_sorted_by_id(run_pseudonyms(spark, corpus_dir))
    for before, after in zip(stored(corpus_dir), result, strict=True):
        pii_values = [
            value
            for value in pii_pattern.findall(before["text"] or "")
            if not value.isdigit() or passes_luhn(value)
        ]
        assert after["n_pseudonyms"] == len(pii_values) and not any(
            value in after["text"] for value in pii_values
        )
        assert pii_pattern.sub("", after["text"] or "") == pii_pattern.sub(
            "", before["text"] or ""
        )
