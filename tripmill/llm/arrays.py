"""NumPy helpers for hashing and for ragged arrays, stored as flat values split into rows by `offsets`."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Hash width for words and shingles. A hash of this size fits in an eight-byte varint.
HASH_BITS = 56

# Number of values per chunk, small enough for intermediate arrays to stay in the CPU cache.
_CHUNK_SIZE = 1 << 14
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def apply_in_chunks(
    func: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """Evaluate an element-wise `func(*columns)` in chunks, which is about twice as fast for multi-step functions."""
    starts = range(0, max(len(columns[0]), 1), _CHUNK_SIZE)
    return np.concatenate(
        [
            func(*(column[start : start + _CHUNK_SIZE] for column in columns))
            for start in starts
        ]
    )


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the stable `argsort` of non-negative integers. Sorting digits packed with their indices is much faster."""
    values, indices = values.astype(np.uint64, copy=False), np.arange(
        len(values), dtype=np.uint64
    )
    index_bits, order = len(values).bit_length(), None
    for shift in range(0, int(values.max(initial=1)).bit_length(), 64 - index_bits):
        digits = values if order is None else values.take(order) >> shift
        permutation = (
            np.sort(digits << index_bits | indices) & (1 << index_bits) - 1
        ).view(np.int64)
        order = permutation if order is None else order.take(permutation)
    return order


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of a non-negative integer array, and the inverse indices into them."""
    order = stable_argsort(values)
    inverse = np.empty(len(values), np.int64)
    sorted_values = values.take(order)
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    inverse[order] = is_first.cumsum() - 1
    return sorted_values.take(np.flatnonzero(is_first)), inverse


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each pair of 64-bit integers."""
    return apply_in_chunks(
        lambda a, b: a + mix64(b), first.view(np.uint64), second.view(np.uint64)
    )


def find_representative_indices(values: np.ndarray) -> np.ndarray:
    """Group unsigned 64-bit integers without sorting: equal values all map to the index of one representative."""
    slots = _hash_slots(values, len(values))
    representatives = _build_slot_table(slots).take(slots).astype(np.int64)
    collided = np.flatnonzero(values.take(representatives) != values)
    if len(collided):
        representatives[collided] = collided.take(
            find_representative_indices(mix64(values.take(collided)))
        )
    return representatives


def build_hash_lookup(keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping uint64 values to their indices in `keys`, or -1. Much faster than binary search."""
    slots = _hash_slots(keys, len(keys))
    slot_table = _build_slot_table(slots)
    padded_keys = np.append(keys, np.uint64(0))
    stored_indices = slot_table.take(slots)
    overflow, has_collision = np.flatnonzero(
        keys.take(stored_indices) != keys
    ), np.zeros(len(padded_keys), bool)
    has_collision[stored_indices.take(overflow)] = True
    overflow_lookup = (
        build_hash_lookup(mix64(keys.take(overflow))) if len(overflow) else None
    )
    overflow = np.append(overflow, -1)

    def lookup(values: np.ndarray) -> np.ndarray:
        indices = slot_table.take(_hash_slots(values, len(keys))).astype(np.int64)
        is_miss = padded_keys.take(indices) != values
        retry_indices = np.flatnonzero(is_miss & has_collision.take(indices))
        indices |= -is_miss.view(np.int8)
        if len(retry_indices):
            indices[retry_indices] = overflow.take(
                overflow_lookup(mix64(values.take(retry_indices)))
            )
        return indices

    return lookup


def make_byte_reader(
    data: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that reads up to eight bytes of `data` per start and length, as little-endian integers."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    return lambda starts, lengths: uint64_view[starts] & _LOW_BYTE_MASKS.take(
        lengths, mode="clip"
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal rows. A new run starts wherever any column changes."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def get_bytes_and_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    array = array.cast(pa.large_binary())
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _hash_slots(values: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each value's slot in a hash table sized for `num_keys` keys at a load factor of at most 0.5."""
    slots = values * 0x9E3779B97F4A7C15
    slots >>= 63 - num_keys.bit_length()
    return slots.view(np.int64)


def _build_slot_table(slots: np.ndarray) -> np.ndarray:
    """Map each hash table slot to the index of one key that hashes to it, or -1 if it is empty."""
    slot_table = np.full(2 << len(slots).bit_length(), -1, np.int32)
    slot_table[slots] = np.arange(len(slots), dtype=np.int32)
    return slot_table
