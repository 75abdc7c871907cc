"""BPE encoding and decoding, with content-defined chunking to reuse the encodings of repeated passages.

A rolling hash splits each text into chunks, so a passage gets the same boundaries in every document that
contains it. Chunks are counted across the corpus, and repeated ones are encoded once and broadcast.
Each document is assembled from its chunks' token ids. A boundary inside a word changes the ids, so the
text around every boundary is re-encoded in a window that expands until both ends match the chunk
encodings. The result is identical to encoding the whole text, and documents are never shuffled.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm.pieces import (
    merge_by_mask,
    to_byte_buffer,
    map_texts,
    sizes_to_offsets,
    from_byte_buffer,
    text_bytes,
)
from queuelens.llm.tokenizer import (
    WordEncoder,
    group_ids_by_text,
    pack_token_ids,
    unpack_token_ids,
)
from queuelens.sinks.workspace import materialize

CHUNK_BYTES = 256
HASH_WINDOW = 32
SHARED_CHUNK_BYTES = 8 * 1024**2
# Keep the word cache small (25 MB) because every worker also holds the shared chunks.
WORD_SLOT_BITS = 19
# Initial number of words to re-encode on each side of a chunk boundary: the split word, plus one to verify a match.
MARGIN_WORDS = 2

_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


def find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the chunk offsets for the output of `to_byte_buffer`. No chunk splits a character or spans two texts."""
    rolling_hashes, span = _GEAR_TABLE[data], 1
    while span < HASH_WINDOW:
        rolling_hashes[span:] += rolling_hashes[:-span] << np.uint32(span)
        span *= 2
    boundaries = np.flatnonzero(rolling_hashes[:-1] < 2**32 // CHUNK_BYTES) + 1
    window_within_text = (
        boundaries - offsets[np.searchsorted(offsets, boundaries, "right") - 1]
        >= HASH_WINDOW
    )
    boundaries = boundaries[window_within_text & (data[boundaries] & 0xC0 != 0x80)]
    # Enforce a minimum gap between boundaries; periodic text could otherwise be split at every byte.
    return np.union1d(
        boundaries[np.diff(boundaries, prepend=0) >= HASH_WINDOW], offsets
    )


def _chunk_and_hash(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    chunks = from_byte_buffer(data, find_chunk_boundaries(data, offsets))
    return chunks, np.fromiter(
        map(xxhash.xxh3_64_intdigest, chunks.to_pylist()), np.uint64
    ).view(np.int64)


class ChunkEncoder:
    """Encodes texts using `shared_chunks`, a lookup table from chunk `text` to encoded `words`."""

    def __init__(self, encoder: WordEncoder, shared_chunks: pa.Table):
        self.encoder = encoder
        self._shared = shared_chunks

    @cached_property
    def _places(self) -> dict[bytes, int]:
        return {
            text: index for index, text in enumerate(self._shared["text"].to_pylist())
        }

    def encode(self, texts: pa.Array, margin: int = MARGIN_WORDS) -> pa.ListArray:
        data, offsets = to_byte_buffer(texts)
        boundaries = find_chunk_boundaries(data, offsets)
        chunks = self._encode_chunks(from_byte_buffer(data, boundaries))
        chunk_starts = chunks.offsets.to_numpy()
        text_starts = chunk_starts[np.searchsorted(boundaries, offsets)]
        return self._repaired(
            data,
            chunks.values,
            text_starts,
            np.setdiff1d(chunk_starts, text_starts),
            margin,
        )

    def _encode_chunks(self, chunks: pa.BinaryArray) -> pa.ListArray:
        cache_indices = np.array(
            [self._places.get(chunk, -1) for chunk in chunks.to_pylist()], np.int64
        )
        newly_encoded = self.encoder.encode_words(chunks.filter(cache_indices < 0))
        cached = (
            self._shared["words"]
            .take(cache_indices[cache_indices >= 0])
            .cast(newly_encoded.type)
        )
        return merge_by_mask(cache_indices >= 0, cached.combine_chunks(), newly_encoded)

    def _repaired(
        self,
        data: np.ndarray,
        words: pa.StructArray,
        text_starts: np.ndarray,
        boundaries: np.ndarray,
        margin: int,
    ) -> pa.ListArray:
        """Re-encode around chunk boundaries and return each text's token ids.

        `words` is the concatenation of all chunks' words; `text_starts` and `boundaries` index into it.
        """
        if not len(boundaries):
            return group_ids_by_text(words, text_starts)
        byte_offsets = sizes_to_offsets(words.field("size").to_numpy())
        text_indices = np.searchsorted(text_starts, boundaries, "right") - 1
        margins = np.full(len(text_starts), margin)
        while True:
            low = np.maximum(
                boundaries - margins[text_indices], text_starts[text_indices]
            )
            high = np.minimum(
                boundaries + margins[text_indices], text_starts[text_indices + 1]
            )
            is_window_start = np.concatenate([[True], low[1:] >= high[:-1]])
            low = low[is_window_start]
            high = high[np.roll(is_window_start, -1)]
            window_text_indices = text_indices[is_window_start]
            bounds = np.column_stack([low, high]).ravel()
            windows = self.encoder.encode_words(
                from_byte_buffer(data, byte_offsets[bounds]).take(
                    np.arange(0, len(bounds), 2)
                )
            )
            window_offsets = windows.offsets.to_numpy()
            left_matches = (low == text_starts[window_text_indices]) | _words_equal(
                windows.values.take(window_offsets[:-1]), words.take(low)
            )
            right_matches = (
                high == text_starts[window_text_indices + 1]
            ) | _words_equal(
                windows.values.take(window_offsets[1:] - 1), words.take(high - 1)
            )
            if (left_matches & right_matches).all():
                return _splice_windows(
                    words,
                    text_starts,
                    low,
                    high,
                    group_ids_by_text(windows.values, window_offsets),
                )
            margins[window_text_indices[~(left_matches & right_matches)]] *= 2


def _words_equal(words: pa.StructArray, others: pa.StructArray) -> np.ndarray:
    same_ids = pc.equal(
        pack_token_ids(words.field("ids")), pack_token_ids(others.field("ids"))
    )
    return pc.and_(
        same_ids, pc.equal(words.field("size"), others.field("size"))
    ).to_numpy(zero_copy_only=False)


def _splice_windows(
    words: pa.StructArray,
    text_starts: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    windows: pa.ListArray,
) -> pa.ListArray:
    """Return each text's token ids, replacing each word range [`low`, `high`) with the ids of its window."""
    bounds = np.unique(np.concatenate([text_starts, low, high]))
    segment_indices = np.arange(len(bounds) - 1)
    segment_indices[np.searchsorted(bounds, low)] = len(segment_indices) + np.arange(
        len(low)
    )
    spliced = pa.concat_arrays([group_ids_by_text(words, bounds), windows]).take(
        segment_indices
    )
    return pa.ListArray.from_arrays(
        spliced.offsets.take(np.searchsorted(bounds, text_starts)), spliced.values
    )


def build_shared_chunks(
    texts: DataFrame, encoder: Broadcast, shared_bytes: int = SHARED_CHUNK_BYTES
) -> DataFrame:
    """Return the `text` and encoded `words` of the most frequently repeated chunks that fit in `shared_bytes`.

    The first pass counts only hashes. A second pass retrieves the text of the selected chunks.
    """

    def hash_chunks(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        chunks, hashes = _chunk_and_hash(batch["text"])
        return {"hash": pa.array(hashes), "size": pc.binary_length(chunks)}

    chunks = map_texts(
        texts.select("text"), hash_chunks, "hash bigint, size int"
    ).filter(F.col("size") >= HASH_WINDOW)
    counts = (
        chunks.groupBy("hash")
        .agg(F.count("*").alias("copies"), F.max("size").alias("size"))
        .filter("copies > 1")
    )
    # At most 16,384 priority buckets: four per doubling of the frequency, each split into 64 by hash.
    bucket = F.floor(4 * F.log2("copies")) * 64 + F.col("hash").bitwiseAND(63)
    repeated_chunks = materialize(counts.select("hash", "size", bucket.alias("grade")))
    bucket_sizes = sorted(
        repeated_chunks.groupBy("grade").agg(F.sum("size")).collect(), reverse=True
    )
    cutoff_index = int(
        np.searchsorted(
            np.cumsum([size for _, size in bucket_sizes]), shared_bytes, "right"
        )
    )
    selected = repeated_chunks.filter(
        F.col("grade")
        > (bucket_sizes[cutoff_index][0] if cutoff_index < len(bucket_sizes) else 0)
    )
    selected_hashes = texts.sparkSession.sparkContext.broadcast(
        frozenset(selected.select("hash").toArrow()["hash"].to_pylist())
    )

    def extract_selected_chunks(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        chunks, hashes = _chunk_and_hash(batch["text"])
        return {
            "text": chunks.filter(
                np.fromiter(
                    map(selected_hashes.value.__contains__, hashes.tolist()), bool
                )
            ).unique()
        }

    def encode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        signed_type = pa.list_(
            pa.struct({"size": pa.int32(), "ids": pa.list_(pa.int32())})
        )
        return {
            "text": batch["text"],
            "words": encoder.value.encode_words(batch["text"]).cast(signed_type),
        }

    distinct_chunks = map_texts(
        texts.select("text"), extract_selected_chunks, "text binary"
    ).distinct()
    return map_texts(
        distinct_chunks,
        encode,
        "text binary, words array<struct<size: int, ids: array<int>>>",
    )


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    with_decoded: bool = False,
    shared_bytes: int = SHARED_CHUNK_BYTES,
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, `token_ids` and, optionally, the round-tripped `decoded` text.

    `token_ids` holds little-endian unsigned 32-bit integers and is empty for null or empty text. Duplicate rows,
    rows with a null id and texts of any length are encoded normally. Other columns are ignored, and empty input
    gives empty output. Repeated chunks that do not fit in `shared_bytes` are encoded inline, with the same result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes())
    sc = docs.sparkSession.sparkContext
    encoder = WordEncoder(tokenizer_path, WORD_SLOT_BITS)
    shared_chunks = (
        build_shared_chunks(texts, sc.broadcast(encoder), shared_bytes)
        .toArrow()
        .combine_chunks()
    )
    chunk_encoder = sc.broadcast(ChunkEncoder(encoder, shared_chunks))

    def encode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        ids = chunk_encoder.value.encode(batch["text"])
        counts = ids.value_lengths().cast(pa.int64())
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": counts,
            "token_ids": pack_token_ids(ids),
        }
        return columns | (
            {"decoded": chunk_encoder.value.encoder.decode(ids)} if with_decoded else {}
        )

    schema = "doc_id bigint, n_tokens bigint, token_ids binary"
    return map_texts(
        texts, encode, f"{schema}, decoded string" if with_decoded else schema
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and `decoded`. Null token ids decode to an empty string."""
    encoder = encoded.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer_path))

    def decode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {
            "doc_id": batch["doc_id"],
            "decoded": encoder.value.decode(unpack_token_ids(batch["text"])),
        }

    rows = encoded.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("token_ids", F.lit(b"")).alias("text"),
    )
    return map_texts(rows, decode, "doc_id bigint, decoded string")
