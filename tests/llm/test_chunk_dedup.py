"""Test that chunks and recipes round-trip exactly, and that duplicate groups match grouping directly by text."""

import random
import re
from collections import defaultdict
from hashlib import sha256

from pyspark.sql.functions import col

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    fetch_sql_rows,
)
from tripmill.llm import chunk_dedup
from tripmill.llm.chunk_dedup import (
    build_chunk_store,
    content_defined_chunks,
    find_exact_duplicates,
    build_chunk_recipes,
    find_collision_free_id_bytes,
)
from tripmill.llm.duckdb_sql import EXACT_DUPLICATE_GROUPS
from tripmill.llm.queries import exact_duplicate_groups


def encode_without_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()


def test_insertion_changes_only_nearby_chunks_in_ascii_and_cjk_text(spark):
    rng = random.Random(0)
    texts = [
        generate_text(20_000, 1),
        "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(40_000)),
    ]
    rows = list(
        enumerate(version for text in texts for version in (text, "Inserted: " + text))
    )
    chunks_per_doc = [
        row[0]
        for row in documents(spark, rows)
        .select(content_defined_chunks(col("text")))
        .collect()
    ]
    for before, after in zip(chunks_per_doc[::2], chunks_per_doc[1::2]):
        assert len(before) > 30 and len(set(after) - set(before)) <= 2
        assert all(
            chunk_dedup.MIN_CHUNK_BYTES <= len(chunk) <= chunk_dedup.MAX_CHUNK_BYTES
            for chunk in before[:-1]
        )


def test_recipes_and_chunk_store_round_trip_without_python_udfs(spark):
    docs = documents(spark, make_edge_case_rows())
    store = dict(build_chunk_store(docs).collect())
    restored = [
        b"".join(store[chunk_id] for chunk_id in row.recipe)
        for row in build_chunk_recipes(docs).collect()
    ]
    assert restored == [
        encode_without_whitespace(text) for _, text in make_edge_case_rows()
    ]
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(build_chunk_store(docs))
        + get_physical_plan(build_chunk_recipes(docs)),
    )


def test_duplicate_groups_are_exact_despite_chunk_id_collisions(spark):
    first = generate_text(1500, "first")
    second = generate_text(1500, "second")
    texts = [
        first + second,
        second + first,
        f"{first} \n{second}",
        f"{first}\t\t{second}",
        first + second + ".",
    ]
    texts += ["ab c", "a bc", "abc", "a bc", "ABC"] + [f"text {i}" for i in range(100)]
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, "ab c")]
    docs = documents(spark, rows)
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[encode_without_whitespace(text)].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    expected = [
        (member[2], min(members)[2], len(members), rank == 0, sha256(text).hexdigest())
        for text, members in groups.items()
        for rank, member in enumerate(sorted(members))
    ]
    assert find_collision_free_id_bytes(docs, 1) > 1
    assert collect_sorted_rows(
        find_exact_duplicates(docs, id_bytes=1).drop("row_key")
    ) == sort_rows(expected)


def test_sample_duplicate_groups_match_sql(spark, data_dir):
    assert collect_sorted_rows(
        exact_duplicate_groups(spark, data_dir)
    ) == fetch_sql_rows(EXACT_DUPLICATE_GROUPS, data_dir)
