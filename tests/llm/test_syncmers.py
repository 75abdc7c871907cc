import itertools
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from queuelens.llm.syncmers import (
    K,
    S,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    find_shared_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    random_text,
)


def find_closed_syncmers(words, k, s):
    def hash_smer(smer):
        digest = 42
        for word in smer:
            digest = xxhash.xxh64_intdigest(word.encode(), digest)
        return struct.unpack("q", struct.pack("Q", digest))

    smer_hashes = [
        hash_smer(words[start : start + s]) for start in range(len(words) - s + 1)
    ]
    windows = (
        smer_hashes[start : start + k - s + 1] for start in range(len(words) - k + 1)
    )
    return [
        start
        for start, hashes in enumerate(windows)
        if min(hashes) in (hashes[0], hashes[-1])
    ]


def compare_document_pairs(spark, *pairs):
    left_texts, right_texts = map(list, zip(*pairs))
    pairs_df = fingerprint_documents(
        documents(spark, left_texts, other=right_texts)
    ).withColumn("other", fingerprint("other"))
    left, right = F.col("fingerprint"), F.col("other")
    return (
        pairs_df.orderBy("doc_id")
        .select(fingerprint_similarity(left, right), find_shared_passages(left, right))
        .collect()
    )


@pytest.mark.parametrize("k, s", [(K, S), (9, 1)])
def test_anchors_are_closed_syncmers_with_bounded_gaps(spark, k, s):
    texts = [random_text(1, 3000), "ha " * 40]
    for text, row in zip(
        texts,
        collect_sorted_by_id(fingerprint_documents(documents(spark, texts), k, s)),
    ):
        positions = [anchor["position"] for anchor in row["fingerprint"]]
        assert positions == find_closed_syncmers(text.split(), k, s)
        assert (
            max(
                current - previous
                for previous, current in itertools.pairwise(positions)
            )
            <= k - s
        )


def test_reordered_passages_are_found_at_correct_positions(spark):
    first = random_text(1, 80)
    second = random_text(2, 60)
    ((_, passages),) = compare_document_pairs(
        spark,
        (
            f"{random_text(3, 10)} {first} {second}",
            f"{second} {random_text(4, 25)} {first}",
        ),
    )
    assert [other_start - start for start, other_start, _ in passages] == [75, -90]
    for (start, _, length), (low, high) in zip(passages, [(10, 90), (90, 150)]):
        assert low <= start < low + K - S and high - (K - S) < start + length <= high


def test_similarity_reflects_text_overlap(spark):
    shared_text = random_text(1, 1000)
    cjk_text = "".join(map(chr, range(0x4E00, 0x5400)))
    full_overlap, half_overlap, half_overlap_cjk, no_overlap = compare_document_pairs(
        spark,
        (shared_text, shared_text.upper().replace(" ", "\n ")),
        (
            f"{shared_text} {random_text(2, 1000)}",
            f"{shared_text} {random_text(3, 1000)}",
        ),
        (cjk_text[:1024], cjk_text[512:]),
        (shared_text, random_text(2, 1000)),
    )
    assert (full_overlap[0], tuple(no_overlap)) == (1, (0, []))
    assert (half_overlap[0], half_overlap_cjk[0]) == pytest.approx(
        (1 / 3, 1 / 3), abs=0.04
    )


def test_edge_case_texts_match_themselves_but_not_unrelated_text(spark):
    rows = compare_document_pairs(
        spark,
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, ""),
        *((text, "other words") for text in EDGE_CASE_TEXTS),
    )
    assert [row[0] for row in rows] == [1] * (len(EDGE_CASE_TEXTS) + 1) + [0] * len(
        EDGE_CASE_TEXTS
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs_df = documents(
        spark, [random_text(1, 30)] * 3, ids=[1, 1, None], fingerprint="x", hash="kept"
    )
    first, *others = fingerprint_documents(docs_df).drop("doc_id").collect()
    assert (
        others == [first, first]
        and first["hash"] == "kept"
        and len(first["fingerprint"]) > 5
    )
