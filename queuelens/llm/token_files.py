"""Read and write Arrow files of token ids, packed into fixed-length sequences for training.

A dataset is a folder of shards and a `manifest`, a Parquet table that lists them in order. A shard is an
Arrow IPC file: a stream of uncompressed record batches and a footer with their offsets. Each row is a
sequence, with these columns:

    input_ids       fixed-size list of uint16, or uint32 for a large vocabulary
    attention_mask  fixed-size list of bits, false for the padding in a shard's last sequence
    doc_ids         ids of the documents that end in this sequence
    doc_ends        exclusive end offset of each of those documents within the sequence

Each task attempt writes to a unique file name, and Spark commits the manifest. A lost executor can
therefore leave an orphaned file, but readers never see it.
"""

import itertools
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.pieces import slice_batches, from_byte_buffer, text_bytes
from queuelens.llm.tokenizer import WordEncoder
from queuelens.operators.ordered import Total, with_running_totals
from queuelens.sinks.filesystem import Location
from queuelens.sinks.workspace import materialize
from queuelens.tasks import (
    repartition_work_items,
    create_file,
    iter_rows,
    map_partitions,
    open_file,
)

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
_MANIFEST_SCHEMA = "shard bigint, file string, n_documents bigint, n_tokens bigint"


class TokenShard:
    """Random-access reader for a shard's sequences. Local files are memory-mapped for zero-copy access to token ids."""

    def __init__(self, path: str):
        self._reader = pa.ipc.open_file(open_file(path))
        self._batch_sequences = int(self._reader.schema.metadata[b"batch_sequences"])
        self.sequence_length = self._reader.schema.field("input_ids").type.list_size

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return (
            last_index * self._batch_sequences
            + self._reader.get_batch(last_index).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence."""
        batch_index, row = divmod(index, self._batch_sequences)
        if not 0 <= batch_index < self._reader.num_record_batches:
            raise IndexError(index)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the document ids, concatenated token ids and offsets of the documents that end in each batch."""
        pending = []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            n_pending = sum(map(len, pending))
            pending.append(
                batch["input_ids"].values.to_numpy()[
                    : batch["attention_mask"].values.true_count
                ]
            )
            ends = batch["doc_ends"]
            if len(ends.values):
                token_ids = np.concatenate(pending)
                ends = (
                    n_pending
                    + ends.value_parent_indices().to_numpy() * self.sequence_length
                    + ends.values.to_numpy()
                )
                yield batch["doc_ids"].values, token_ids[: ends[-1]], np.concatenate(
                    [[0], ends]
                )
                pending = [token_ids[ends[-1] :]]


def _build_sequence_batch(
    token_ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padded = np.pad(token_ids, (0, -len(token_ids) % length))
    list_offsets = np.searchsorted(ends, np.arange(0, len(padded) + 1, length), "right")
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(token_ids), length
            ),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                list_offsets, ((ends - 1) % length + 1).astype(np.int32)
            ),
        }
    )


def _pack_batches(
    encoded: Iterable[tuple[pa.Array, pa.ListArray]],
    end_id: int,
    length: int,
    batch_sequences: int,
) -> Iterator[pa.RecordBatch]:
    """Append `end_id` to each document and yield full batches of token ids, then a final batch with any remainder."""
    capacity = length * batch_sequences
    token_ids = np.empty(0, np.uint16)
    doc_ids = pa.array([], pa.int64())
    ends = np.empty(0, np.int64)
    for new_doc_ids, token_lists in encoded:
        offsets = token_lists.offsets.to_numpy()[1:]
        ends = np.concatenate(
            [ends, len(token_ids) + offsets + np.arange(1, len(token_lists) + 1)]
        )
        token_ids = np.concatenate(
            [token_ids, np.insert(token_lists.values.to_numpy(), offsets, end_id)]
        )
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        while len(token_ids) >= capacity:
            n_complete = int(np.searchsorted(ends, capacity, "right"))
            yield _build_sequence_batch(
                token_ids[:capacity], doc_ids[:n_complete], ends[:n_complete], length
            )
            token_ids = token_ids[capacity:]
            doc_ids = doc_ids[n_complete:]
            ends = ends[n_complete:] - capacity
    if len(token_ids):
        yield _build_sequence_batch(token_ids, doc_ids, ends, length)


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    batch_sequences: int = BATCH_SEQUENCES,
) -> None:
    """Tokenize documents, append the EOS token `end_id` to each, and write them to a new folder in `doc_id` order.

    Null or empty text produces only the EOS token. Long texts span as many sequences as needed. Null ids
    sort first, and rows with duplicate ids are all written, ordered by a hash of their text.
    Other columns are ignored. Empty input produces a dataset with no shards.
    """
    spark = docs.sparkSession
    root = Location(spark, folder).create_new_folder().path
    encoder = spark.sparkContext.broadcast(WordEncoder(tokenizer_path))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, chunks in itertools.groupby(
            slice_batches(batches), lambda chunk: chunk["shard"][0].as_py()
        ):
            encoded = (
                (chunk["doc_id"], encoder.value.encode(chunk["text"]))
                for chunk in chunks
            )
            packed = _pack_batches(encoded, end_id, sequence_length, batch_sequences)
            first = next(packed)
            name = f"tokens-{shard:06d}-{uuid.uuid4().hex}.arrow"
            n_docs = 0
            n_tokens = 0
            schema = first.schema.with_metadata(
                {"end_id": str(end_id), "batch_sequences": str(batch_sequences)}
            )
            with create_file(f"{root}/{name}") as file, pa.ipc.new_file(
                file, schema
            ) as writer:
                for batch in itertools.chain([first], packed):
                    writer.write_batch(batch)
                    n_docs += len(batch["doc_ids"].values)
                    n_tokens += batch["attention_mask"].values.true_count
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "file": [name],
                    "n_documents": [n_docs],
                    "n_tokens": [n_tokens],
                }
            )

    order = ("doc_id", F.xxhash64("text"))
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes())
    ordered = (
        texts.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("shard", F.spark_partition_id())
    )
    shards = materialize(map_partitions(ordered, write_shard, _MANIFEST_SCHEMA))
    totals = {"start": Total("sum", "n_tokens")}
    with_running_totals(
        shards, [], ["shard"], block=F.expr("shard div 4096"), before=totals
    ).write.parquet(f"{root}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per `shard`, with its `file` name, `n_documents`, `n_tokens` and global token offset `start`."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with its `doc_id`, global token offset `start`, `n_tokens` and `token_ids`.

    Token ids are little-endian uint32 and include the EOS token. Padding is excluded from ids, counts and offsets.
    """
    root = Location(spark, folder).qualified().path

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_rows(batches):
            start = shard["start"]
            for doc_ids, token_ids, offsets in TokenShard(
                f"{root}/{shard['file']}"
            ).documents():
                columns = {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    columns
                    | {
                        "token_ids": from_byte_buffer(
                            token_ids.astype("<u4"), 4 * offsets
                        )
                    }
                )
                start += len(token_ids)
            if start != shard["start"] + shard["n_tokens"]:
                raise ValueError(
                    f"{shard['file']} does not hold the ids that the manifest lists for it."
                )

    shards = repartition_work_items(read_manifest(spark, folder))
    return map_partitions(
        shards,
        read_shards,
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
    )
