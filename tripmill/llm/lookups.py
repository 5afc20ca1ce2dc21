"""Distributed lookup of document tokens in stored shards, using messages that are fast to encode and decode.

`shards.pack` produces the most compact cells, for sorted rows. The cells here hold columns in any row order, which
avoids sorting, and are split into byte planes (all first bytes, all second bytes, ...), so small integers are cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripmill.llm.arrays import (
    get_bytes_and_offsets,
    find_representative_indices,
    hash_pairs,
    run_offsets,
)
from tripmill.llm.shards import exchange_shard_messages

ColumnArrays = Sequence[np.ndarray]

# Maximum varint bytes per integer, each with 7 data bits and a continuation bit. Remaining bits go in a uint32.
_SINGLE_BYTES = 4


class LookupRequest(NamedTuple):
    """A block's request: two `keys` columns, each key's shard in `shards`, and context for the merge in `note`."""

    keys: ColumnArrays
    shards: np.ndarray
    note: ColumnArrays


def distributed_lookup(
    texts: DataFrame,
    shards_df: DataFrame,
    build_request: Callable[[pa.Array], LookupRequest],
    lookup_keys: Callable[[np.ndarray, np.ndarray, pa.Array], ColumnArrays],
    merge_results: Callable[[pa.Table, ColumnArrays, ColumnArrays], pa.Table],
    schema: str,
) -> DataFrame:
    """Look up the keys that `build_request` gives for each block of `texts`, and return the `merge_results` output.

    Keys are deduplicated within each block before sending. `lookup_keys(*keys, bodies)` receives the keys routed to
    one shard and that shard's `body` cells from `shards_df`, and returns two columns with one row per key.
    `merge_results(rows, note, results)` receives a block's rows without their text, its `note`, and a result per key.
    """

    def encode_requests(block: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        keys, shards, context = build_request(block)
        representatives = find_representative_indices(hash_pairs(*keys))
        unique_indices = np.flatnonzero(
            representatives == np.arange(len(representatives))
        )
        duplicate_refs = representatives + 1
        duplicate_refs[unique_indices], shards = 0, shards.take(unique_indices)
        return *partition_columns(
            [key.take(unique_indices) for key in keys], shards
        ), pack_columns([duplicate_refs, shards, *context])

    def handle_requests(requests: pa.Array, shard_cells: pa.Array) -> pa.Array:
        keys, offsets = unpack_columns(requests)
        return pack_columns(lookup_keys(*keys, shard_cells), offsets)

    def decode_responses(
        rows: pa.Table, block_state: pa.Array, responses: pa.Array
    ) -> pa.Table:
        duplicate_refs, shards, *context = unpack_columns(block_state)[0]
        unique_indices = np.flatnonzero(duplicate_refs == 0)
        duplicate_indices = np.flatnonzero(duplicate_refs > 0)
        result_indices = np.empty(len(duplicate_refs), np.int64)
        result_indices[unique_indices.take(_argsort_shards(shards))] = np.arange(
            len(unique_indices)
        )
        result_indices[duplicate_indices] = result_indices.take(
            duplicate_refs.take(duplicate_indices) - 1
        )
        results = (
            unpack_columns(responses)[0]
            if len(responses)
            else np.zeros((2, 0), np.int64)
        )
        return merge_results(
            rows, context, [column.take(result_indices) for column in results]
        )

    return exchange_shard_messages(
        texts, encode_requests, handle_requests, decode_responses, schema, shards_df
    )


def partition_columns(
    columns: Iterable[np.ndarray], shards: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Partition rows by shard. Return the non-empty shard ids in ascending order and one packed cell for each."""
    order = _argsort_shards(shards)
    offsets = run_offsets(shards.take(order))
    return shards[order[offsets[:-1]]].astype(np.int64), pack_columns(
        (column.take(order) for column in columns), offsets
    )


def pack_columns(
    columns: Iterable[np.ndarray], offsets: np.ndarray | None = None
) -> pa.Array:
    """Encode integers in [0, 2^60) as binary cells split at `offsets`, or as one cell of columns of any lengths."""
    planes = [
        plane
        for column in columns
        for plane in _split_byte_planes(
            column, np.array([0, len(column)]) if offsets is None else offsets
        )
    ]
    # Each cell begins with a header holding the start offsets of its byte planes.
    header_sizes = np.full(len(planes[0]), 4 * len(planes))
    starts = (
        np.column_stack([header_sizes, *map(pc.binary_length, planes[:-1])])
        .cumsum(axis=1)
        .astype("<u4")
    )
    headers = _to_binary_array(
        starts.ravel(), np.arange(len(header_sizes) + 1) * len(planes)
    )
    return pc.binary_join_element_wise(
        headers, *planes, pa.scalar(b"", pa.large_binary())
    ).cast(pa.binary())


def unpack_columns(cells: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode one or more `pack_columns` cells into int64 columns, plus each cell's offsets in the first column."""
    data, cell_offsets = get_bytes_and_offsets(cells)
    starts = (
        data[cell_offsets[:-1, None] + np.arange(data[:4].view("<u4")[0])].view("<u4")
        + cell_offsets[:-1, None]
    )
    segments = _to_binary_array(
        data, np.append(np.column_stack([cell_offsets[:-1], starts]), cell_offsets[-1])
    )
    stride = starts.shape[1] + 1
    planes, offsets = zip(
        *(
            get_bytes_and_offsets(segments.take(np.arange(i, len(segments), stride)))
            for i in range(1, stride)
        )
    )
    return [
        _merge_byte_planes(*planes[i : i + _SINGLE_BYTES + 1])
        for i in range(0, len(planes), _SINGLE_BYTES + 1)
    ], offsets[0]


def _split_byte_planes(values: np.ndarray, offsets: np.ndarray) -> Iterator[pa.Array]:
    for _ in range(_SINGLE_BYTES):
        has_more = values > 127
        yield _to_binary_array(
            values.astype(np.uint8) | has_more.view(np.uint8) << 7, offsets
        )
        if not has_more.all():
            remaining = np.flatnonzero(has_more)
            values = values.take(remaining)
            offsets = np.searchsorted(remaining, offsets)
        values = values >> 7
    yield _to_binary_array(values.astype("<u4"), offsets)


def _merge_byte_planes(*planes: np.ndarray) -> np.ndarray:
    values = planes[-1].view("<u4").astype(np.int64)
    for plane in reversed(planes[:-1]):
        values <<= 7
        if len(values) < len(plane):
            high_bits = values
            values = np.zeros(len(plane), np.int64)
            values[np.flatnonzero(plane > 127)] = high_bits
        values |= plane & 127
    return values


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _argsort_shards(shards: np.ndarray) -> np.ndarray:
    """Return a stable argsort of shard ids, downcasting first because NumPy radix-sorts narrow integer types."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0)), copy=False),
        kind="stable",
    )
