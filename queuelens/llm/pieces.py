"""Run NumPy and Arrow code on text columns inside Spark tasks, one small batch slice at a time."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from queuelens.functions.columns import or_default
from queuelens.tasks import map_partitions

MAX_SLICE_BYTES = 1024**2
MAX_SLICE_ROWS = 1024


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8, keeping its name. Nulls become empty byte strings."""
    return or_default(column, "").cast("binary").alias(column)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict[str, pa.Array]], schema: str
) -> DataFrame:
    """Apply `func` to each batch slice of a DataFrame with a `text` column to produce the output columns."""
    return map_partitions(
        df,
        lambda batches: (
            pa.record_batch(func(batch)) for batch in slice_batches(batches)
        ),
        schema,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `MAX_SLICE_ROWS` rows and `MAX_SLICE_BYTES` bytes in `column`.

    An oversized row gets its own slice. Intermediate arrays are many times larger than the input text, so
    processing whole batches would take gigabytes of memory.
    """
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + MAX_SLICE_BYTES, "right"))
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), MAX_SLICE_ROWS)
            yield batch.slice(start, num_rows)
            start += num_rows


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and their offsets into that buffer."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a buffer and byte offsets. This is the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def merge_by_mask(
    mask: np.ndarray, where_true: pa.Array, where_false: pa.Array
) -> pa.Array:
    """Merge the results for the two parts of an array split by `mask`, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(where_true) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([where_true, where_false]).take(indices)
