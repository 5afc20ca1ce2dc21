"""Test hash-based grouping and lookup, column packing, and distributed key lookups in stored shards."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents
from tripmill.llm.arrays import (
    find_representative_indices,
    build_hash_lookup,
    lengths_to_offsets,
)
from tripmill.llm.documents import select_texts
from tripmill.llm.lookups import (
    LookupRequest,
    distributed_lookup,
    pack_columns,
    unpack_columns,
)

hypothesis_settings = settings(deadline=None, database=None)
keys = st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1))
any_width_integers = st.integers(0, 60).flatmap(
    lambda bits: st.integers(2**bits // 2, 2**bits - 1)
)


@hypothesis_settings
@given(keys)
def test_equal_values_share_one_representative(values):
    representatives = find_representative_indices(np.array(values, np.uint64)).tolist()
    assert [values[index] for index in representatives] == values
    assert len(set(representatives)) == len(set(values))


@hypothesis_settings
@given(keys, keys)
def test_hash_lookup_finds_only_known_keys(known_keys, other_keys):
    indices = build_hash_lookup(np.array(known_keys, np.uint64))(
        np.array(known_keys + other_keys, np.uint64)
    )
    assert [[*known_keys, None][index] for index in indices] == [
        key if key in known_keys else None for key in known_keys + other_keys
    ]


def test_lookup_and_grouping_handle_large_key_sets():
    values = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    assert build_hash_lookup(values[:100_000])(values).tolist() == [
        *range(100_000),
        *[-1] * 100_000,
    ]
    assert (find_representative_indices(np.tile(values, 2)) % len(values)).tolist() == [
        *range(len(values))
    ] * 2


@hypothesis_settings
@given(
    st.lists(st.lists(st.tuples(any_width_integers, any_width_integers)), min_size=1)
)
def test_packed_columns_round_trip_from_sliced_cells(cells):
    rows = np.array([row for cell in [[(1, 2)], *cells] for row in cell], np.int64)
    packed = pack_columns(rows.T, lengths_to_offsets(np.array([1, *map(len, cells)])))
    columns, offsets = unpack_columns(packed[1:])
    assert np.column_stack(columns).tolist() == rows[1:].tolist()
    assert np.diff(offsets).tolist() == list(map(len, cells))


@hypothesis_settings
@given(st.lists(st.lists(any_width_integers), min_size=1))
def test_single_cell_round_trips_columns_of_different_lengths(columns):
    unpacked, _ = unpack_columns(
        pack_columns(np.array(column, np.int64) for column in columns)
    )
    assert [column.tolist() for column in unpacked] == columns


def test_duplicate_keys_are_sent_once_and_resolved_for_every_row(spark):
    def build_request(block):
        numbers = np.array(block.to_pylist()).astype(np.int64)
        return LookupRequest([numbers, numbers % 2], numbers % 3, [numbers])

    def lookup_in_shard(numbers, _, cells):
        return numbers * len(cells[0].as_py()), np.full(len(numbers), len(numbers))

    def merge_responses(rows, context, responses):
        return pa.table(
            [rows["doc_id"], *context, *responses],
            ["doc_id", "number", "product", "asked"],
        )

    texts_df = select_texts(
        documents(spark, [(doc_id, str(doc_id % 12)) for doc_id in range(100)])
    ).repartition(1)
    shards_df = spark.createDataFrame(
        [(shard, bytes(shard + 1)) for shard in range(4)], "shard bigint, body binary"
    )
    result_df = distributed_lookup(
        texts_df,
        shards_df,
        build_request,
        lookup_in_shard,
        merge_responses,
        "doc_id bigint, number bigint, product bigint, asked bigint",
    )
    assert sorted(result_df.collect()) == [
        (doc_id, doc_id % 12, doc_id % 12 * (doc_id % 3 + 1), 4)
        for doc_id in range(100)
    ]
