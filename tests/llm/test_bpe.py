import hashlib
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from queuelens.llm import bpe, tokenizer
from queuelens.llm.bpe import (
    ChunkEncoder,
    find_chunk_boundaries,
    decode_documents,
    encode_documents,
    build_shared_chunks,
)
from queuelens.llm.pieces import to_byte_buffer, from_byte_buffer, text_bytes
from queuelens.llm.queries import run_bpe_round_trip
from queuelens.llm.tokenizer import WordEncoder, default_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    random_text,
    stored,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "\x1c",
    "\x00",
    "'s",
    "'",
    "e",
    "\u0301",
    "Σ",
    "İ",
]
FRAGMENTS += [
    "7",
    "~",
    "?!",
    "😀",
    "the",
    "<|endoftext|>",
    "<|",
    "abcdefghijklmnopqrstuvwxyz",
    "漢字",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


def split_into_chunks(texts):
    data, offsets = to_byte_buffer(pa.array(texts))
    return from_byte_buffer(data, find_chunk_boundaries(data, offsets))


def encode_unchunked(hf_tokenizer, texts):
    return [
        enc.ids
        for enc in hf_tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_encoding_matches_unchunked_for_any_boundaries(file, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 4)
    monkeypatch.setattr(bpe, "HASH_WINDOW", 2)
    monkeypatch.setattr(tokenizer, "SLOT_BITS", 4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    hf_tokenizer = Tokenizer.from_file(path)
    encoder = WordEncoder(path)

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(TEXTS, min_size=1), st.integers(1, 2))
    def check(texts, margin):
        chunks = split_into_chunks(texts[:1])
        chunk_encoder = ChunkEncoder(
            encoder, pa.table({"text": chunks, "words": encoder.encode_words(chunks)})
        )
        ids = chunk_encoder.encode(pa.array(texts), margin)
        expected = encode_unchunked(hf_tokenizer, texts)
        assert ids.to_pylist() == expected
        assert encoder.decode(ids).to_pylist() == hf_tokenizer.decode_batch(
            expected, skip_special_tokens=False
        )

    check()


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = random_text(1, 2000)
    standalone = split_into_chunks([passage]).to_pylist()
    embedded = split_into_chunks(
        ["ä", f"{random_text(2, 33)} {passage} end"]
    ).to_pylist()
    assert len(standalone) > 30 and set(standalone[2:-1]) <= set(embedded)


def test_shared_chunks_are_recurring_deduplicated_and_within_size_limit(spark):
    passage = random_text(1, 2000)
    texts_df = documents(
        spark, [f"{random_text(seed, 300)} {passage}" for seed in range(2, 8)]
    ).select(text_bytes())
    encoder = spark.sparkContext.broadcast(WordEncoder())
    chunks = build_shared_chunks(texts_df, encoder).toArrow()["text"].to_pylist()
    assert len(chunks) == len(set(chunks)) and all(
        chunk.decode() in f" {passage}" for chunk in chunks
    )
    assert sum(map(len, chunks)) > 0.9 * len(passage.encode())
    assert (
        0
        < sum(
            map(
                len,
                build_shared_chunks(texts_df, encoder, 4000)
                .toArrow()["text"]
                .to_pylist(),
            )
        )
        <= 4000
    )


def test_sample_corpus_round_trip_matches_reference_tokenizer(spark, corpus_dir):
    hf_tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = encode_unchunked(
        hf_tokenizer, [row["text"] for row in stored(corpus_dir)]
    )
    for ids, row in zip(
        expected,
        collect_sorted_by_id(run_bpe_round_trip(spark, corpus_dir)),
        strict=True,
    ):
        decoded = hf_tokenizer.decode(ids, skip_special_tokens=False)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_byte_level_round_trip_preserves_edge_case_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*EDGE_CASE_TEXTS, "again", "again", "no id"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    encoded_df = encode_documents(
        documents(spark, texts, ids, token_ids="x", hash="x"), path
    )
    assert collect_sorted_by_id(decode_documents(encoded_df, path)) == [
        {"doc_id": doc_id, "decoded": text or ""} for doc_id, text in zip(ids, texts)
    ]


def test_rejects_tokenizer_whose_tokens_span_whitespace(tmp_path):
    config = json.loads(Path(default_tokenizer_path()).read_text("utf-8")) | {
        "pre_tokenizer": None
    }
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(str(tmp_path / "unsplit.json"))
