"""Fingerprint and diff documents with Merkle trees. Equal roots mean equal texts; differing subtrees locate edits.

The leaves are paragraphs, meaning lines including their line breaks, so they cover the entire text. A section is a
run of paragraphs that ends at a blank line or at a paragraph selected by its digest. Section boundaries are thus
content-defined, so inserting a paragraph changes only its own subtree. The root hashes the section digests in order.

A *detailed* tree also stores short content-defined chunks of its paragraphs in `pieces`. They do not affect the root
and are compared only within differing leaves, to narrow an edit from a whole paragraph down to a few words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tripmill.llm.arrays import mix64
from tripmill.llm.documents import map_texts

DIGEST_BYTES = 16
# Average number of paragraphs per section in text without blank lines.
SECTION_PARAGRAPHS = 8
# One in PIECE_ODDS code points is a candidate chunk boundary, skipped if less than MIN_PIECE after the last candidate.
PIECE_ODDS, MIN_PIECE = 12, 6

# `leaves` holds the concatenated digests of a section's paragraphs, and `lengths` their lengths in code points.
_SECTION_TYPE = pa.struct(
    {"digest": pa.binary(), "leaves": pa.binary(), "lengths": pa.list_(pa.int32())}
)
# `pieces` holds each chunk's end offset and digest as 32-bit integers. It is null unless the tree is detailed.
TREE_TYPE = pa.struct(
    {"root": pa.string(), "sections": pa.list_(_SECTION_TYPE), "pieces": pa.binary()}
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
TREE_DIFF_TYPE = pa.struct(
    {"likeness": pa.float64(), "removed": _SPANS_TYPE, "added": _SPANS_TYPE}
)

_PARAGRAPH_PATTERN = re.compile(r"[^\n]*\n|[^\n]+")
# A chunk's digest is the sum of its code points, each weighted by the odd multiplier for its position in the chunk.
_HASH_MULTIPLIERS = mix64(np.arange(1, 1025, dtype=np.uint64)).astype(np.uint32) | 1


def merkle_tree(text: Column | str, detailed: bool = False) -> Column:
    """Return the full text's Merkle tree as `TREE_TYPE`. Null and empty texts have the same root and no sections.

    The chunks of a `detailed` tree take nearly half a byte per code point.
    """
    return map_texts(
        text,
        lambda block: pa.array(
            [_build_tree(doc, detailed) for doc in block.to_pylist()], TREE_TYPE
        ),
        TREE_TYPE,
    )


def compute_fingerprints(docs: DataFrame, detailed: bool = False) -> DataFrame:
    """Return `doc_id` and `tree` for every row, including duplicates and null ids. `tree.root` is the fingerprint."""
    return docs.select("doc_id", merkle_tree("text", detailed).alias("tree"))


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two trees without reading their texts. Return a `TREE_DIFF_TYPE` column, null if either tree is null.

    `removed` and `added` are the code point spans, in the old and new text respectively, of paragraphs missing from
    the other text. Duplicate paragraphs are matched earliest first, and a move does not count as an edit. `likeness`
    is the fraction of both texts outside those spans, or 1 for two empty texts. If both trees are detailed, the
    chunks of those paragraphs are matched in the same way, and only unmatched chunks remain in the spans.
    """

    @arrow_udf(from_arrow_type(TREE_DIFF_TYPE))
    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        return pa.array(
            map(_diff_trees, _trees_to_dicts(old_trees), _trees_to_dicts(new_trees)),
            TREE_DIFF_TYPE,
        )

    return compare(old, new)


def _digest(content: bytes, level: bytes) -> bytes:
    return blake2b(content, digest_size=DIGEST_BYTES, person=level).digest()


def _build_tree(text: str, detailed: bool) -> dict:
    paragraphs = _PARAGRAPH_PATTERN.findall(text)
    leaves = [_digest(paragraph.encode(), b"paragraph") for paragraph in paragraphs]
    section_ends = [
        paragraph_no
        for paragraph_no, (paragraph, leaf) in enumerate(zip(paragraphs, leaves), 1)
        if leaf[0] % SECTION_PARAGRAPHS == 0
        or paragraph.isspace()
        or paragraph_no == len(leaves)
    ]
    sections = []
    for start, end in pairwise([0, *section_ends]):
        leaf_bytes = b"".join(leaves[start:end])
        lengths = list(map(len, paragraphs[start:end]))
        sections.append(
            {
                "digest": _digest(leaf_bytes, b"section"),
                "leaves": leaf_bytes,
                "lengths": lengths,
            }
        )
    root = _digest(b"".join(section["digest"] for section in sections), b"document")
    return {
        "root": root.hex(),
        "sections": sections,
        "pieces": _hash_chunks(text) if detailed else None,
    }


def _hash_chunks(text: str) -> bytes:
    """Hash chunks that end at a paragraph end or where a rolling hash of three code points is small, in any script."""
    if not text:
        return b""
    code_points = np.frombuffer(f"\n\n{text}".encode("utf-32-le"), "<u4")
    hashes = (
        code_points[2:] * 0x9E3779B1
        + code_points[1:-1] * 0x85EBCA77
        + code_points[:-2] * 0xC2B2AE3D
    )
    candidates = np.flatnonzero(hashes < 2**32 // PIECE_ODDS)
    is_chunk_end = code_points[2:] == ord("\n")
    is_chunk_end[
        candidates[candidates - np.concatenate(([-1], candidates[:-1])) >= MIN_PIECE]
    ] = is_chunk_end[-1] = True
    ends = is_chunk_end.nonzero()[0] + 1
    starts = np.concatenate(([0], ends[:-1]))
    positions = np.arange(len(text)) - starts.repeat(ends - starts)
    digests = np.add.reduceat(
        code_points[2:]
        * _HASH_MULTIPLIERS.take(positions & len(_HASH_MULTIPLIERS) - 1),
        starts,
        dtype=np.uint32,
    )
    return np.array([ends, digests], "<u4").T.tobytes()


def _trees_to_dicts(trees: pa.StructArray) -> Iterator[dict | None]:
    """Convert trees to dicts column by column, which is many times faster than `to_pylist` for nested values."""
    roots, sections, chunks = trees.flatten()
    digests, leaves, lengths = (
        column.to_numpy(zero_copy_only=False) for column in sections.flatten().flatten()
    )
    section_dicts = (
        {"digest": a, "leaves": b, "lengths": c.tolist()}
        for a, b, c in zip(digests, leaves, lengths)
    )
    for root, num_sections, tree_chunks in zip(
        roots.to_pylist(), sections.value_lengths().to_pylist(), chunks.to_pylist()
    ):
        yield root and {
            "root": root,
            "sections": list(islice(section_dicts, num_sections)),
            "pieces": tree_chunks,
        }


def _diff_trees(old: dict | None, new: dict | None) -> dict | None:
    if old is None or new is None:
        return None
    if old["root"] == new["root"]:
        return {"likeness": 1.0, "removed": [], "added": []}
    old_leaves = list(_iter_changed_leaves(old, new))
    new_leaves = list(_iter_changed_leaves(new, old))
    removed, added = _find_unmatched_spans(
        old_leaves, new_leaves
    ), _find_unmatched_spans(new_leaves, old_leaves)
    if removed and added and old["pieces"] and new["pieces"]:
        old_chunks = _get_chunks_in_spans(old, removed)
        new_chunks = _get_chunks_in_spans(new, added)
        removed, added = _find_unmatched_chunks(
            *old_chunks, new_chunks[0]
        ), _find_unmatched_chunks(*new_chunks, old_chunks[0])
    total_length = sum(
        sum(section["lengths"]) for section in old["sections"] + new["sections"]
    )
    edited_length = sum(end - start for start, end in removed + added)
    return {
        "likeness": 1 - edited_length / total_length,
        "removed": removed,
        "added": added,
    }


def _iter_changed_leaves(tree: dict, other: dict) -> Iterator[tuple[bytes, int, int]]:
    """Yield the digest, start and end of each paragraph in sections missing from `other`, skipping matched sections."""
    remaining_counts = Counter(section["digest"] for section in other["sections"])
    start = 0
    for section in tree["sections"]:
        if remaining_counts.get(section["digest"]):
            remaining_counts[section["digest"]] -= 1
            start += sum(section["lengths"])
            continue
        for i, length in enumerate(section["lengths"]):
            yield section["leaves"][
                i * DIGEST_BYTES : (i + 1) * DIGEST_BYTES
            ], start, start + length
            start += length


def _get_chunks_in_spans(
    tree: dict, spans: list[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the digests, starts and ends of the chunks within `spans`, which must cover whole paragraphs."""
    ends, digests = np.frombuffer(tree["pieces"], "<u4").reshape(-1, 2).T
    in_span = np.array(spans).ravel().searchsorted(ends) & 1 == 1
    return digests[in_span], np.concatenate(([0], ends[:-1]))[in_span], ends[in_span]


def _find_unmatched_chunks(
    digests: np.ndarray, starts: np.ndarray, ends: np.ndarray, other_digests: np.ndarray
) -> list[tuple]:
    """Vectorized version of `_find_unmatched_spans`, needed because a text has far more chunks than paragraphs."""
    order = digests.argsort(kind="stable")
    other_digests = np.sort(other_digests)
    sorted_digests = digests[order]
    match_indices = (
        other_digests.searchsorted(sorted_digests)
        + np.arange(len(order))
        - sorted_digests.searchsorted(sorted_digests)
    )
    unmatched = np.sort(
        order[
            (match_indices >= len(other_digests))
            | (other_digests.take(match_indices, mode="clip") != sorted_digests)
        ]
    )
    starts, ends = starts[unmatched], ends[unmatched]
    gaps = starts[1:] != ends[:-1]
    return list(
        zip(
            starts[:1].tolist() + starts[1:][gaps].tolist(),
            ends[:-1][gaps].tolist() + ends[-1:].tolist(),
        )
    )


def _find_unmatched_spans(
    leaves: list[tuple[bytes, int, int]], other_leaves: list[tuple[bytes, int, int]]
) -> list[tuple]:
    remaining_counts = Counter(digest for digest, _, _ in other_leaves)
    spans = []
    for digest, start, end in leaves:
        if remaining_counts.get(digest):
            remaining_counts[digest] -= 1
        else:
            spans.append(
                (spans.pop()[0] if spans and spans[-1][1] == start else start, end)
            )
    return spans
