"""NumPy views of Arrow text batches, for vectorised processing on executors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = b"\t\n\v\f\r "


def make_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(byte_values))


WORD_BYTES = ~make_byte_mask(WHITESPACE)


class ByteRuns(NamedTuple):
    """Ordered byte ranges in a batch, with the start offset, end offset and row index of each."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary array."""
    _, offsets, data = texts.buffers()
    large = texts.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets, np.int64 if large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a byte buffer as an Arrow binary array with rows delimited by `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy byte ranges into a binary array. Ranges must be in ascending order and may overlap."""
    if not len(starts):
        return pa.array([], pa.large_binary())
    # Odd entries span from the end of one range to the start of the next and are never read.
    interleaved = unflatten(data, np.column_stack([starts, ends]).ravel())
    return interleaved.take(np.arange(0, len(interleaved), 2))


def uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """View each sliding window of eight bytes as a uint64."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading 0."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def row_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices of at most `limit` elements. An oversized row gets its own slice."""
    start, num_rows = 0, len(offsets) - 1
    while start < num_rows:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> ByteRuns:
    """Find the maximal runs of bytes where `mask` is true. Runs never cross row boundaries."""
    boundary = np.ones(len(mask) + 1, bool)
    boundary[1:-1] = mask[1:] != mask[:-1]
    boundary[offsets] = True
    starts = np.flatnonzero(mask & boundary[:-1])
    ends = np.flatnonzero(mask & boundary[1:]) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    return ByteRuns(starts, ends, np.repeat(np.arange(len(counts)), counts))


def count_by_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true elements of `mask` in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `flatten`, but with values and offsets in code points instead of bytes."""
    data, offsets = flatten(texts)
    characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return characters, offsets - sizes_to_offsets(
        count_by_row(~is_code_point_start(data), offsets)
    )


def batch_by_length(
    offsets: np.ndarray, limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group rows of equal length into batches of about `limit` elements.

    Yields each batch's row indices and a matrix of its element indices.
    """
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        batch_size = limit // max(1, length) + 1
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            yield batch_rows, offsets[batch_rows, None] + np.arange(length)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, a bijective bit mixer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    return values ^ (values >> 31)
