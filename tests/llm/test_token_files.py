import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from queuelens.llm.queries import run_token_files
from queuelens.llm.token_files import (
    TokenShard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from queuelens.llm.tokenizer import default_tokenizer_path
from tests.helpers import settings
from tests.llm.corpus import documents, collect_sorted_by_id, random_text, stored

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def encode_with_eos(texts):
    encodings = Tokenizer.from_file(default_tokenizer_path()).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    """Write tiny sequences and batches; return the directory and expected token IDs. One text contains the EOS ID."""
    texts = [
        "no id",
        "twice",
        "twice",
        None,
        "",
        '"$"#"',
        *(random_text(seed, seed**2 % 50) for seed in range(60)),
    ]
    docs_df = documents(
        spark, texts, [None, -3, -3, *range(len(texts) - 3)], shard="x", start="x"
    ).repartition(3)
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    with settings(spark, NO_COALESCE_CONF):
        write_token_files(
            docs_df, str(output_dir), end_id=1, sequence_length=8, batch_sequences=3
        )
    return output_dir, encode_with_eos(texts)


def test_reads_documents_in_order_and_ignores_orphan_files(spark, dataset):
    output_dir, expected = dataset
    (output_dir / "tokens-000000-of-a-lost-task.arrow").write_bytes(b"ARROW1")
    rows = collect_sorted_by_id(read_token_files(spark, str(output_dir)), "start")
    assert 1 in expected[5][:-1]
    assert [np.frombuffer(row["token_ids"], "<u4").tolist() for row in rows] == expected
    assert [row["doc_id"] for row in rows] == [None, -3, -3, *range(len(rows) - 3)]


def test_random_access_is_zero_copy_and_only_last_sequence_per_shard_is_padded(
    spark, dataset
):
    output_dir, expected = dataset
    manifest = collect_sorted_by_id(read_manifest(spark, str(output_dir)), "shard")
    token_stream = []
    for entry in manifest:
        shard, allocated_bytes = (
            TokenShard(str(output_dir / entry["file"])),
            pa.total_allocated_bytes(),
        )
        sequences = [shard[index] for index in reversed(range(len(shard)))][::-1]
        assert pa.total_allocated_bytes() <= allocated_bytes and entry["start"] == len(
            token_stream
        )
        assert all(len(ids) == 8 and not ids.flags.owndata for ids, _ in sequences)
        assert all(mask.true_count == 8 for _, mask in sequences[:-1])
        token_stream += [
            token_id for ids, mask in sequences for token_id in ids[: mask.true_count]
        ]
        with pytest.raises(IndexError):
            shard[len(shard)]
    assert len(manifest) > 3 and token_stream == [
        token_id for ids in expected for token_id in ids
    ]


def test_write_raises_if_output_directory_exists(spark, dataset):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["x"]), str(dataset[0]), end_id=1)


def test_sample_corpus_round_trips(spark, corpus_dir):
    with settings(spark, NO_COALESCE_CONF):
        rows, offset = collect_sorted_by_id(run_token_files(spark, corpus_dir)), 0
    for ids, row in zip(
        encode_with_eos([row["text"] for row in stored(corpus_dir)]), rows, strict=True
    ):
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (
            offset,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
        offset += len(ids)
