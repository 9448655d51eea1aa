"""Numpy building blocks for ragged arrays and hashing, used inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these lengths start, followed by where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive segments of these lengths, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of integers with these starts and lengths, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of rows that agree in all the columns."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(opens))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the integers or truth values in each segment, empty ones included."""
    return np.diff(lengths_to_offsets(values)[bounds])


def distinct_per_segment(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct values of each segment, how often each occurs, and the new bounds."""
    ordered = values.copy()
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        ordered[start:stop].sort()
    starts, counts = runs(ordered, lengths_to_segment_ids(np.diff(bounds)))
    return ordered[starts], counts, np.searchsorted(starts, bounds)


def iter_segment_batches(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole segments with at most `size` elements, or with one longer segment."""
    first = 0
    while first < len(bounds) - 1:
        stop = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        )
        yield first, stop
        first = stop


def hash_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice. Made for many short slices, which it reads 8 bytes at a time."""
    eight_bytes = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = stops - starts
    heads = eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    longer = np.flatnonzero(lengths > 8)
    counts = (lengths[longer] - 1) >> 3
    owner = np.repeat(longer, counts)
    offset = 8 * ranges(1, counts)
    tails = (
        eight_bytes[starts[owner] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[owner] - offset, 8)]
    )
    np.add.at(hashes, owner, mix64(tails - offset.astype(np.uint64) * GOLDEN_RATIO_64))
    return hashes


def digest_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The 128-bit XXH3 digests of the slices, as two rows of 64-bit integers."""
    slices = map(data.__getitem__, map(slice, starts.tolist(), stops.tolist()))
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, slices)), np.int64)
        .reshape(-1, 2)
        .T
    )


def to_binary(values: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """The bytes of each segment as an Arrow array, without copying them."""
    width = 1 if isinstance(values, bytes) else values.itemsize
    data = (
        values
        if isinstance(values, bytes)
        else np.ascontiguousarray(values).view(np.uint8)
    )
    offsets = pa.array(bounds * width, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a binary column without nulls; the inverse of `to_binary`."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The segments as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a column of lists without nulls; the inverse of `to_lists`."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().to_numpy()
    )
