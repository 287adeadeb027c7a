"""NumPy and Arrow helpers for processing batches of texts within a Spark task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from factloom.llm.documents import sanitize_text

# Intermediate arrays use tens of bytes per byte of text, so Spark's batches are split into smaller slices.
SLICE_BYTES = 2 << 20


class SortedArrayMap:
    """A read-only map with integer keys, backed by two parallel arrays and binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.values = values[order]

    def get(self, lookup_keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(lookup_keys), default, self.values.dtype)
        indices = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        return np.where(
            self.keys[indices] == lookup_keys, self.values[indices], default
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and each text's offset into it. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. Inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices_by_size(
    sizes: pa.Array, max_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices whose `sizes` sum to at most `max_size`. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes.to_numpy())
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split batches of texts into slices of bounded size."""
    return (
        texts[row_slice]
        for texts in batches
        for row_slice in iter_slices_by_size(pc.binary_length(texts))
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `func` as an Arrow UDF. It receives slices of complete, non-null texts and returns one value per text."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, iter_text_slices(batches))

    return F.arrow_udf(map_batches, return_type)(sanitize_text(text))
