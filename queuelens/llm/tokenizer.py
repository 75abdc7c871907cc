"""Word-level wrapper around a `tokenizers` tokenizer, backed by a fixed-size cache.

BPE tokenizers split on whitespace before applying merges. A text can therefore be split before the last space
or line feed of each whitespace run, and concatenating the token ids of the segments ("words") gives the ids of
the full text. Most words repeat, and a cache lookup is about ten times faster than re-encoding.
"""

import json
import os
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from queuelens.llm.pieces import (
    merge_by_mask,
    to_byte_buffer,
    sizes_to_offsets,
    from_byte_buffer,
)

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# The cache has 2 ** SLOT_BITS slots by default. Each stores a word and its length, then its token ids and their count.
SLOT_BITS = 21
_KEY_BYTES = 24
_IDS_PER_SLOT = 12
_KEY_MASKS = np.tril(np.full((_KEY_BYTES + 1, _KEY_BYTES), 255, np.uint8), -1).view(
    np.uint64
)
_KEY_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
# Bytes that cannot start a UTF-8 whitespace character.
_IS_WORD_START_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_MARK, _LINE_WORDS = b" ~", 256
_PROBE_TEXT = "It's  12 o'clock in the\n\nmorning , e\u0301h?\t \u00a0 of the END.\nSo "


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from JSON. Each takes about 60 MB, so encoders in the same process share one instance."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def group_ids_by_text(words: pa.StructArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate per-word token ids into one list per text. `offsets` gives the index of each text's first word."""
    ids = words.field("ids")
    return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


def pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    return from_byte_buffer(
        ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
    )


def unpack_token_ids(ids: pa.Array) -> pa.ListArray:
    data, offsets = to_byte_buffer(ids)
    return pa.ListArray.from_arrays(offsets // 4, data.view("<u4"))


class WordEncoder:
    """Encodes and decodes text with a JSON-defined tokenizer, without adding special tokens, padding or truncating.

    Broadcast the encoder so that each Python worker reuses its word cache across tasks.
    """

    def __init__(self, path: str | None = None, slot_bits: int | None = None):
        self._slot_bits = slot_bits or SLOT_BITS
        self._definition = Path(path or default_tokenizer_path()).read_text("utf-8")
        added_tokens = json.loads(self._definition)["added_tokens"]
        spans_words = any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in added_tokens
        )
        if spans_words or self.encode(pa.array([_PROBE_TEXT])) != self._encode_each(
            [_PROBE_TEXT.encode()]
        ):
            raise ValueError(
                f"The tokenizer in {path} does not split texts at white space."
            )

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_slot_bits": self._slot_bits}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self._definition)

    @cached_property
    def _tokens(self) -> pa.StringArray:
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        return pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )

    @property
    def id_type(self) -> np.dtype:
        return np.dtype(np.uint16 if len(self._tokens) <= 2**16 else np.uint32)

    @cached_property
    def _memory(self) -> np.ndarray:
        return np.zeros(
            2**self._slot_bits,
            [("key", np.uint64, _KEY_BYTES // 8), ("ids", self.id_type, _IDS_PER_SLOT)],
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words = self.encode_words(texts)
        return group_ids_by_text(words.values, words.offsets.to_numpy())

    def encode_words(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words and return each word's `size` in bytes and token `ids`."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
        is_boundary[space_positions[_IS_WORD_START_BYTE[data[space_positions + 1]]]] = (
            True
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.StructArray.from_arrays(
            [np.diff(boundaries).astype(np.int32), self._ids(data, boundaries)],
            ["size", "ids"],
        )
        return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), words)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, including special tokens."""
        if self._tokenizer.decoder is None:
            return pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, self._tokens.take(ids.values)),
                " ",
            )
        return pa.array(
            self._tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False),
            pa.string(),
        )

    def _encode_each(self, texts: list[bytes]) -> pa.ListArray:
        decoded = [text.decode(errors="replace") for text in texts]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.list_(pa.from_numpy_dtype(self.id_type)))

    def _encode_in_lines(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode words batched into delimited lines, since the per-input overhead costs as much as encoding a word."""
        is_batchable = pc.and_not(
            pc.starts_with(words, " "), pc.match_substring(words, _MARK.strip())
        )
        batchable = words.filter(is_batchable).to_pylist()
        lines = [
            _MARK.join(batchable[start : start + _LINE_WORDS]) + _MARK
            for start in range(0, len(batchable), _LINE_WORDS)
        ]
        ids, delimiter_ids = (
            self._encode_each(texts).values.to_numpy() for texts in (lines, [_MARK])
        )
        ends = np.flatnonzero(np.isin(ids, delimiter_ids))
        if len(delimiter_ids) != 1 or len(ends) != len(batchable):
            return self._encode_each(words.to_pylist())
        batched_ids = pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )
        unbatched_ids = self._encode_each(
            words.filter(pc.invert(is_batchable)).to_pylist()
        )
        return merge_by_mask(
            is_batchable.to_numpy(zero_copy_only=False), batched_ids, unbatched_ids
        )

    def _ids(self, data: np.ndarray, boundaries: np.ndarray) -> pa.ListArray:
        """Return the token ids of the words between `boundaries`. A cache hit requires an exact byte match."""
        sizes = np.diff(boundaries)
        keys = _build_cache_keys(data, boundaries[:-1], sizes)
        slots = (
            (keys @ _KEY_HASH_MULTIPLIERS) >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)
        cached = self._memory.take(slots)
        head_differs, middle_differs, tail_differs = (cached["key"] != keys).T
        misses = np.flatnonzero(
            head_differs | middle_differs | tail_differs | (sizes >= _KEY_BYTES)
        )

        new_words = from_byte_buffer(data, boundaries).take(misses).dictionary_encode()
        encoded = self._encode_in_lines(new_words.dictionary)
        new_offsets = encoded.offsets.to_numpy()
        dict_indices = new_words.indices.to_numpy()

        id_buffer = np.concatenate(
            [
                cached["ids"].ravel(),
                encoded.values.to_numpy(),
                np.zeros(_IDS_PER_SLOT, self.id_type),
            ]
        )
        starts = np.arange(len(sizes)) * _IDS_PER_SLOT
        counts = cached["ids"][:, -1].astype(np.int64)
        starts[misses], counts[misses] = (
            cached["ids"].size + new_offsets[dict_indices],
            np.diff(new_offsets)[dict_indices],
        )

        cacheable = misses[
            (sizes[misses] < _KEY_BYTES) & (counts[misses] < _IDS_PER_SLOT)
        ]
        entries = np.empty(len(cacheable), self._memory.dtype)
        entries["key"], entries["ids"] = (
            keys[cacheable],
            id_buffer[starts[cacheable, None] + np.arange(_IDS_PER_SLOT)],
        )
        entries["ids"][:, -1] = counts[cacheable]
        self._memory[slots[cacheable]] = entries

        offsets = sizes_to_offsets(counts)
        gather_indices = np.repeat(starts - offsets[:-1], counts) + np.arange(
            offsets[-1]
        )
        return pa.ListArray.from_arrays(offsets, id_buffer[gather_indices])


def _build_cache_keys(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Build each word's cache key as 64-bit integers: its zero-padded bytes, with its size in the last byte."""
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=1)
    keys = sliding_windows[starts].view(np.uint64).reshape(-1, _KEY_BYTES // 8)
    keys &= _KEY_MASKS.take(np.minimum(sizes, _KEY_BYTES), axis=0)
    keys.view(np.uint8)[:, -1] = np.minimum(sizes, _KEY_BYTES)
    return keys
