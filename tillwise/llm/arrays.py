"""Shared vectorized helpers for ragged arrays, stored as one flat array plus the length of each sequence."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# SplitMix64 constants: 2^64 divided by the golden ratio, and the two multipliers.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


class Groups(NamedTuple):
    """An array's sort `order`, with a representative index (`example`) and a count (`sizes`) per distinct value."""

    order: np.ndarray
    example: np.ndarray
    sizes: np.ndarray

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Map per-group values back to the elements of the original array."""
        result = np.empty(len(self.order), group_values.dtype)
        result[self.order] = np.repeat(group_values, self.sizes)
        return result


def group_hashes(hashes: np.ndarray) -> Groups:
    """Group equal 64-bit `hashes`, several times faster than `numpy.unique`.

    Sorting values is much cheaper than an argsort, so each index is packed into the low bits of its hash. A stable
    sort then corrects, in linear time, the few positions where the overwritten bits affected the order.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        order = order[correction]
        sorted_hashes = sorted_hashes[correction]
    offsets = run_bounds(sorted_hashes)
    return Groups(order, order[offsets[:-1]], np.diff(offsets))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence in the flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def sequence_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each sequence, returning 0 for empty sequences."""
    totals = np.zeros(
        len(lengths), np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = lengths > 0
    totals[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def chunk_slices(lengths: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Slice consecutive sequences into chunks, each under `chunk_size` elements excluding its last sequence."""
    offsets = run_bounds(lengths_to_offsets(lengths)[:-1] // chunk_size).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixer, so every output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` values by recursively combining half-window hashes."""
    if width == 1:
        return values.astype(np.uint64, copy=False) * GOLDEN_RATIO
    half_width = (width + 1) // 2
    half_hashes = window_hashes(values, half_width)
    step = width - half_width
    left = half_hashes[:-step]
    combined = left >> np.uint64(29)
    combined ^= left
    combined *= np.uint64(_FIRST)
    combined += half_hashes[step:]
    return combined


def text_hashes(texts: pa.Array) -> np.ndarray:
    """Compute the 64-bit XXH3 hash of each text."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(texts)), np.uint64, len(texts)
    )


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert `texts` to an array of Python `bytes` objects."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points of `texts` and the count per text. The input must be valid UTF-8."""
    decoded = flatten_bytes(texts)[0].tobytes().decode()
    return (
        np.frombuffer(decoded.encode("utf-32-le"), "<u4"),
        pc.utf8_length(texts).to_numpy(),
    )


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. The input must not contain nulls."""
    binary = (
        texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    ).cast(pa.binary())
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(binary) + 1, 4 * binary.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and sequence `lengths`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
