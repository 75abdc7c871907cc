"""All credentials here are synthetic test data."""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from queuelens.llm.queries import run_secret_scan
from queuelens.llm.secret_scan import (
    CHARACTER_CLASSES,
    WINDOWS_PER_SEGMENT,
    peak_entropy,
    reaches_entropy,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted_by_id, stored

PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def find_reference_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, kind, end in sorted(matches)
    ]


def collect_secret_spans(spark, texts, **options):
    return [
        row["secret_spans"]
        for row in collect_sorted_by_id(
            scan_secrets(documents(spark, texts), **options)
        )
    ]


def test_known_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_key",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "Q7" * 4,
        "0a1b" * 3,
        "abc",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        *("".join(rng.choices(parts, k=60)) for _ in range(300)),
    ]
    texts.append("é secret=hunter22 " * 5000)
    for text, spans in zip(texts, collect_secret_spans(spark, texts), strict=True):
        assert [
            span for span in spans if span["kind"] != "entropy"
        ] == find_reference_spans(text)


def entropy(window):
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def test_incremental_entropy_matches_per_window_recomputation(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abcdef"[: rng.randint(1, 6)], k=rng.randint(1, 60)))
        for _ in range(200)
    ]
    rows = (
        documents(spark, texts)
        .select("text", peak_entropy(F.col("text"), "abcdef", 8))
        .collect()
    )
    for text, peak in rows:
        windows = [text[start : start + 8] for start in range(len(text) - 7)]
        assert peak == (
            pytest.approx(max(map(entropy, windows)), abs=1e-9) if windows else None
        )


def test_segmented_scan_covers_windows_at_every_offset(spark):
    rng = random.Random(4)
    length = 2 * WINDOWS_PER_SEGMENT + 10
    texts = [
        "a" * left_pad + "abcdefgh" + "h" * right_pad
        for left_pad in range(length)
        for right_pad in (0, length - left_pad)
    ]
    texts += [
        "".join(rng.choices("abcdefgh", k=rng.randint(1, 3 * length)))
        for _ in range(200)
    ]
    rows = (
        documents(spark, texts)
        .select("text", reaches_entropy(F.col("text"), 8, 2.9))
        .collect()
    )
    for text, meets_threshold in rows:
        assert meets_threshold == any(
            entropy(text[start : start + 8]) >= 2.9 for start in range(len(text) - 7)
        )
    assert {meets_threshold for _, meets_threshold in rows} == {True, False}


def test_megabyte_strings_are_fully_scanned(spark):
    high_entropy = base64.b64encode(random.Random(5).randbytes(750_000)).decode()
    low_entropy = "aB1" * 333_320
    full_span = [{"kind": "entropy", "start": 0, "end": 1_000_000}]
    assert collect_secret_spans(
        spark,
        [high_entropy, low_entropy, low_entropy + high_entropy[:40]],
        allow_list=[],
    ) == [full_span, [], full_span]


def test_detects_padded_random_keys_of_every_character_class(spark):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(char_class.alphabet.strip("="), k=40))
        for char_class in CHARACTER_CLASSES
        for _ in range(50)
    ]
    texts = [f"see {'A' * 200}{key}{'A' * 200} there" for key in keys]
    assert (
        sum(
            {"kind": "entropy", "start": 4, "end": 444} in spans
            for spans in collect_secret_spans(spark, texts)
        )
        >= 198
    )


def test_allow_list_suppresses_false_positives_but_not_known_patterns(spark):
    false_positives = [
        "sha256-qT7xZp0LmV3bN8cR1yK5wE9uH2jD4fG6",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        "docs/Quick-brown_Fox/jumps2/over-Lazy/2024",
        "wJ7alrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY",
    ]
    assert all(collect_secret_spans(spark, false_positives, allow_list=[]))
    assert not any(
        collect_secret_spans(
            spark,
            [
                *false_positives,
                "123e4567-e89b-12d3-a456-426614174000",
                "Donaudampfschifffahrt",
            ],
        )
    )
    assert collect_secret_spans(spark, ["password=changeme"], allow_list=["."]) == [
        find_reference_spans("password=changeme")
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs_df = documents(
        spark, ["token=abcdef"] * 3, ids=[1, 1, None], secret_spans="x", start="kept"
    )
    rows = collect_sorted_by_id(scan_secrets(docs_df))
    assert [(row["secret_spans"], row["start"]) for row in rows] == [
        (find_reference_spans("token=abcdef"), "kept")
    ] * 3


def test_sample_corpus_report_matches_reference_spans(spark, corpus_dir):
    for document, row in zip(
        stored(corpus_dir),
        collect_sorted_by_id(run_secret_scan(spark, corpus_dir)),
        strict=True,
    ):
        expected_spans = [
            ":".join(map(str, span.values()))
            for span in find_reference_spans(document["text"])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected_spans)
        assert set(expected_spans) <= set(row["spans"].split(",")) and bool(
            row["spans"]
        ) == bool(expected_spans)
