"""Join document tokens with corpus counts that are too large to broadcast.

Exploding to one row per token would shuffle many times the size of the corpus. Instead, each block of documents
deduplicates its lookup keys and sends one packed request to each shard of the counts. The responses are shuffled
back to the block and mapped onto its tokens. The text itself is never shuffled, and even the most frequent token
costs only one lookup per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tripmill.llm.arrays import (
    make_byte_reader,
    get_bytes_and_offsets,
    apply_in_chunks,
    run_offsets,
)
from tripmill.llm.documents import iter_text_blocks
from tripmill.session import overridden
from tripmill.workspace import materialize

# Bytes of input text per shard. Each shard is processed as a single group and must fit in one task's memory.
SHARD_BYTES = 8 << 20

_MESSAGE_SCHEMA = "shard bigint, block bigint, body binary, rows binary, sent bigint"

# A varint stores seven bits per byte, least significant first, with the top bit set in its last byte.
# Each step splits the bit groups in half and is given as (mask of the upper halves, shift applied to them).
_VARINT_SPREAD_STEPS = (
    (0x00FFFFFFF0000000, 4),
    (0x0FFFC0000FFFC000, 2),
    (0x3F803F803F803F80, 1),
)
_PAYLOAD_BITS = 0x7F7F7F7F7F7F7F7F
_TOP_BITS = 0x8080808080808080


@dataclass(frozen=True)
class ShardRequests:
    """A block's distinct lookup keys, as rows of unsigned integers sorted ascending by the first column.

    `shards` holds each key's target shard. Token `i` belongs to document `owners[i]` and looks up `keys[asked[i]]`.
    """

    keys: np.ndarray
    shards: np.ndarray
    owners: np.ndarray
    asked: np.ndarray


def estimate_shard_count(texts_df: DataFrame) -> int:
    """Estimate the number of shards needed for the tokens in `texts_df`."""
    (size,) = texts_df.agg(F.sum(octet_length("text") + 1)).first()
    return shard_count_for_bytes(size)


def shard_count_for_bytes(size: float | None) -> int:
    """Return the number of shards needed for `size` bytes of text, which includes one terminator byte per text."""
    return math.ceil((size or 1) / SHARD_BYTES)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted when a query ends, not at a later garbage collection."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def query_shards(
    texts_df: DataFrame,
    build_requests: Callable[[pa.Array], ShardRequests],
    lookup: Callable[[np.ndarray, pa.Array], np.ndarray],
    build_output: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
    stored_df: DataFrame | None = None,
) -> DataFrame:
    """Run a sharded lookup for each block of `texts_df` and return the rows produced by `build_output`.

    `lookup(keys, bodies)` receives all keys sent to one shard and that shard's `body` values from `stored_df`.
    It returns one result per key; keys and results are both pairs of unsigned integers.
    `build_output(rows, doc_indices, results)` receives a block's rows without the text column, plus each token's
    document index and result, ordered by document.
    """

    def encode_requests(block: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        requests = build_requests(block)
        token_refs = np.sort(
            requests.owners * len(requests.keys)
            + _shard_sort_positions(requests.shards)[requests.asked]
        )
        return *pack_by_shard(requests.keys, requests.shards), pack(
            token_refs.astype(np.uint64)[:, None], np.array([0, len(token_refs)])
        )

    def handle_requests(bodies: pa.Array, stored_bodies: pa.Array) -> pa.Array:
        keys, offsets = unpack(bodies, 2)
        return pack(lookup(keys, stored_bodies), offsets, ascending=False)

    def decode_responses(
        rows: pa.Table, block_state: pa.Array, bodies: pa.Array
    ) -> pa.Table:
        results, _ = unpack(bodies, 2, ascending=False)
        token_refs, _ = unpack(block_state, 1)
        doc_indices, key_indices = np.divmod(
            token_refs[:, 0].astype(np.int64), max(len(results), 1)
        )
        return build_output(rows, doc_indices, results.take(key_indices, axis=0))

    return exchange_shard_messages(
        texts_df, encode_requests, handle_requests, decode_responses, schema, stored_df
    )


def exchange_shard_messages(
    texts_df: DataFrame,
    encode_requests: Callable[[pa.Array], tuple[np.ndarray, pa.Array, pa.Array]],
    handle_requests: Callable[[pa.Array, pa.Array], pa.Array],
    decode_responses: Callable[[pa.Table, pa.Array, pa.Array], pa.Table],
    schema: str,
    stored_df: DataFrame | None = None,
) -> DataFrame:
    """Send binary requests from each block of `texts_df` to the shards and return the decoded responses.

    `encode_requests(texts)` returns ascending shard IDs, one request per shard, and one binary value of block state.
    `handle_requests(requests, bodies)` returns a response for each request to one shard, given that shard's `body`
    values from `stored_df`.
    `decode_responses(rows, block_state, responses)` receives a block's rows without the text column, its state, and
    its responses ordered by shard.
    """

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(
            iter_text_blocks(batches), TaskContext.get().partitionId() << 32
        ):
            (shards, bodies, block_state), rows = encode_requests(
                block["text"]
            ), _serialize(block.drop_columns("text"))
            block_id = (
                xxhash.xxh3_64_intdigest(
                    rows + block_state[0].as_py(), seed=block_index
                )
                >> 1
            )
            yield _messages(shards, np.full(len(shards), block_id), bodies)
            yield _messages([-1 - block_id], [block_id], block_state, rows, len(shards))

    def serve_shard(messages: pa.Table) -> pa.Table:
        if messages["rows"][0].is_valid:
            return messages
        requests = messages.filter(pc.is_valid(messages["block"]))
        if not len(requests):
            return requests
        stored_bodies = (
            messages["body"].filter(pc.is_null(messages["block"])).combine_chunks()
        )
        return requests.set_column(
            2, "body", handle_requests(requests["body"].combine_chunks(), stored_bodies)
        )

    def receive_responses(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("shard")
        if messages["sent"][0].as_py() != len(messages) - 1:
            raise RuntimeError("the input changed between two attempts of a task")
        rows = pa.ipc.open_stream(messages["rows"][0].as_py()).read_all()
        bodies = messages["body"].combine_chunks()
        return decode_responses(rows, bodies[:1], bodies[1:])

    messages_df = _ensure_deterministic_order(texts_df).mapInArrow(
        send_requests, _MESSAGE_SCHEMA
    )
    if stored_df is not None:
        messages_df = messages_df.unionByName(stored_df, allowMissingColumns=True)
    return (
        messages_df.groupBy("shard")
        .applyInArrow(serve_shard, _MESSAGE_SCHEMA)
        .groupBy("block")
        .applyInArrow(receive_responses, schema)
    )


def pack_by_shard(rows: np.ndarray, shards: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Group `rows` by shard and return the non-empty shard IDs in ascending order, with one packed value for each."""
    order = np.argsort(shards, kind="stable")
    offsets = run_offsets(shards[order])
    return shards[order[offsets[:-1]]].astype(np.int64), pack(
        rows.take(order, axis=0), offsets
    )


def pack(rows: np.ndarray, offsets: np.ndarray, ascending: bool = True) -> pa.Array:
    """Varint-encode rows of integers below 2^56 into binary values delimited by `offsets`.

    If `ascending` is true, the first column is delta-encoded.
    """
    if ascending:
        first_column, rows = rows[:, 0], rows.copy()
        rows[1:, 0] -= first_column[:-1]
        starts = offsets[offsets < len(rows)]
        rows[starts, 0] = first_column[starts]
    data = apply_in_chunks(_encode_varints, rows.ravel())
    byte_offsets = (
        np.append(-1, np.flatnonzero(data > 127))[offsets * rows.shape[1]] + 1
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def unpack(
    packed: pa.Array, num_columns: int, ascending: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into the original rows and offsets."""
    data, byte_offsets = get_bytes_and_offsets(packed)
    read_bytes = make_byte_reader(data)
    ends = np.append(-1, np.flatnonzero(data > 127))
    values = apply_in_chunks(
        lambda prev_end, end: _decode_varints(read_bytes(prev_end + 1, end - prev_end)),
        ends[:-1],
        ends[1:],
    )
    rows = values.reshape(-1, num_columns)
    offsets = np.searchsorted(ends[1:], byte_offsets) // num_columns
    if ascending:
        prefix_sums = np.append(np.uint64(0), rows[:, 0].cumsum())
        rows[:, 0] = prefix_sums[1:] - np.repeat(
            prefix_sums[offsets[:-1]], np.diff(offsets)
        )
    return rows, offsets


def _encode_varints(values: np.ndarray) -> np.ndarray:
    for upper_mask, shift in _VARINT_SPREAD_STEPS:
        values = values + (values & upper_mask) * ((1 << shift) - 1)
    used_mask = (values + _PAYLOAD_BITS) & _TOP_BITS | 0x80
    for shift in (8, 16, 32):
        used_mask |= used_mask >> shift
    return (
        (values | used_mask ^ used_mask >> 8)
        .view(np.uint8)
        .take(np.flatnonzero((used_mask >> 7).view(bool)))
    )


def _decode_varints(values: np.ndarray) -> np.ndarray:
    values = values & _PAYLOAD_BITS
    for upper_mask, shift in reversed(_VARINT_SPREAD_STEPS):
        values -= (values >> shift & upper_mask) * ((1 << shift) - 1)
    return values


def _shard_sort_positions(shards: np.ndarray) -> np.ndarray:
    """Return each row's position after the stable sort by shard in `pack_by_shard`."""
    positions = np.empty(len(shards), np.int64)
    positions[np.argsort(shards, kind="stable")] = np.arange(len(shards))
    return positions


def _messages(
    shards,
    block_ids,
    bodies: pa.Array,
    rows: bytes | None = None,
    count: int | None = None,
) -> pa.RecordBatch:
    """Build shard requests, or a block's state message with its `rows`, request `count` and token-to-key mapping."""
    return pa.record_batch(
        {
            "shard": pa.array(shards, pa.int64()),
            "block": pa.array(block_ids, pa.int64()),
            "body": bodies,
            "rows": pa.repeat(pa.scalar(rows, pa.binary()), len(bodies)),
            "sent": pa.repeat(pa.scalar(count, pa.int64()), len(bodies)),
        }
    )


def _serialize(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write(rows)
    return sink.getvalue().to_pybytes()


def _ensure_deterministic_order(rows: DataFrame) -> DataFrame:
    """Materialize `rows` if its plan contains a shuffle, so that a retried task produces the same blocks.

    File scans return rows in a deterministic order, but shuffles do not.
    """
    return (
        materialize(rows)
        if "Exchange " in rows._jdf.queryExecution().executedPlan().toString()
        else rows
    )
