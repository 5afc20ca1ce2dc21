"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Compute each shingle's document frequency and sort each set rarest first. Shingles that occur in one document
   add to its set size but can never match, so a document reduces to its *profile*: its size and its shared shingles.
   Most documents have too few shared shingles to reach the threshold and are pruned here.
2. Collapse documents with the same profile into one weighted set. This covers exact duplicates, and near-duplicates
   that differ only in their unique shingles, however many there are.
3. Partition the sets into *cells* of bounded size, keyed by the most frequent shingle in each prefix. Two cells with
   overlapping prefixes form a *tile*, so a large cluster is spread over many tasks and each pair of sets has one tile.
4. Join each tile with a `SkippingIndex`, emitting link counts and a spanning forest instead of the matching pairs.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tripmill.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from tripmill.llm.documents import row_key, select_texts
from tripmill.llm.set_skipping import SkippingIndex
from tripmill.llm.shards import (
    ShardRequests,
    query_shards,
    estimate_shard_count,
    shuffle_cleanup,
)
from tripmill.llm.words import hash_words
from tripmill.operators.graphs import connected_components
from tripmill.workspace import materialize

# Shingle hash width. The probability of a collision between two 20,000-word texts is about 1 in 10^8.
SHINGLE_BITS = 56
# Approximate limits on the shingles and sets per cell. A single large set may exceed the shingle limit.
SHINGLES_PER_CELL = 300_000
CELL_SETS = 1_000


def find_jaccard_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`; one row per row of `docs`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words is a
    single shingle; a null or blank text has no shingles and no links. Long texts are not truncated, and duplicate
    rows are linked to each other.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest ID in the connected component, null if all are null),
    `n_links` (the number of other rows linked to this one), and `kept` and `row_key` for `filter_by_decisions`.
    `kept` marks the row that supplies the component ID, and any exact duplicate of that row.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a Jaccard join needs shingle_words >= 1 and a threshold above 0 and at most 1"
        )
    min_sim = Fraction(threshold).limit_denominator(10**6)
    with shuffle_cleanup(docs.sparkSession):
        profiles = materialize(
            _build_shingle_profiles(
                select_texts(docs, row_key().alias("row_key")), shingle_words, min_sim
            )
        )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    candidates = profiles.filter("profile IS NOT NULL")
    sets = materialize(
        candidates.groupBy("profile", "n_shingles")
        .agg(
            first("shared").alias("shared"),
            count("*").alias("copies"),
            F.min(sort_key).alias("leader"),
        )
        .withColumns(
            {
                "set_id": monotonically_increasing_id(),
                "n_shared": F.size("shared").cast("bigint"),
            }
        )
    )
    components = materialize(
        _resolve_components(
            sets,
            materialize(_join_tiles(_assign_tiles(sets, min_sim), min_sim)),
            min_sim,
        )
    )
    result = candidates.join(components, "profile").unionByName(
        profiles.filter("profile IS NULL"), allowMissingColumns=True
    )
    representative = when(col("n_links") > 0, col("leader")).otherwise(sort_key)
    return result.select(
        "doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
        (representative["row_key"] == col("row_key")).alias("kept"),
        "row_key",
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles, including duplicates, and each text's offsets into them."""
    words, offsets = hash_words(texts)
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    starts = concat_ranges(offsets[:-1], counts)
    text_lengths = np.repeat(lengths, counts)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(width):
        hashes = np.where(
            position < text_lengths,
            mix64(hashes + words.take(starts + position, mode="clip")),
            hashes,
        )
    return hashes >> 64 - SHINGLE_BITS, lengths_to_offsets(counts)


def _build_shingle_profiles(
    texts: DataFrame, width: int, min_sim: Fraction
) -> DataFrame:
    """Return each document's set size and, if a match is possible, its `profile` and `shared` shingles (rarest first)."""
    n_shards = estimate_shard_count(texts)

    def build_requests(block: pa.Array) -> ShardRequests:
        hashes, offsets = hash_shingles(block, width)
        shingles, shingle_idx = np.unique(hashes, return_inverse=True)
        pair_keys = np.sort(
            offsets_to_row_indices(offsets) * len(shingles) + shingle_idx
        )
        row_idx, shingle_idx = np.divmod(
            pair_keys[run_offsets(pair_keys)[:-1]], max(len(shingles), 1)
        )
        shard_ids = ((shingles >> SHINGLE_BITS - 32) * n_shards >> 32).astype(
            np.min_scalar_type(n_shards)
        )
        return ShardRequests(
            np.column_stack([shingles, np.bincount(shingle_idx).astype(np.uint64)]),
            shard_ids,
            row_idx,
            shingle_idx,
        )

    def sum_doc_freqs(requests: np.ndarray, _: pa.Array) -> np.ndarray:
        shingle_idx = np.unique(requests[:, 0], return_inverse=True)[1]
        requests[:, 1] = np.bincount(shingle_idx, requests[:, 1])[shingle_idx]
        requests[requests[:, 1] == 1] = 0
        return requests

    def build_profiles(
        rows: pa.Table, row_idx: np.ndarray, responses: np.ndarray
    ) -> pa.Table:
        shingles, doc_freqs = responses.view(np.int64).T
        sizes = np.bincount(row_idx, minlength=len(rows))
        shared_counts = np.bincount(row_idx[doc_freqs > 0], minlength=len(rows))
        shared_counts[
            shared_counts * min_sim.denominator < sizes * min_sim.numerator
        ] = 0
        selected = np.flatnonzero((doc_freqs > 0) & (shared_counts > 0)[row_idx])
        shared = shingles[
            selected[
                np.lexsort((shingles[selected], doc_freqs[selected], row_idx[selected]))
            ]
        ]
        offsets = lengths_to_offsets(shared_counts)
        profiles = [
            (
                xxhash.xxh3_128_digest(shared[start:end], seed=size)
                if end > start
                else None
            )
            for start, end, size in zip(
                offsets.tolist(), offsets[1:].tolist(), sizes.tolist()
            )
        ]
        columns = [
            sizes,
            pa.array(profiles, pa.binary()),
            pa.ListArray.from_arrays(offsets, shared),
        ]
        return pa.table(
            [*rows.columns, *columns],
            [*rows.column_names, "n_shingles", "profile", "shared"],
        )

    schema = "doc_id bigint, row_key string, n_shingles bigint, profile binary, shared array<bigint>"
    return query_shards(texts, build_requests, sum_doc_freqs, build_profiles, schema)


def _meets_threshold(part: Column, whole: Column, min_sim: Fraction) -> Column:
    return part * min_sim.denominator >= whole * min_sim.numerator


def _assign_tiles(sets: DataFrame, min_sim: Fraction) -> DataFrame:
    """Return one row per tile and set, with the tile's `left` and `right` cells and the set's own `cell`."""
    min_overlap = expr(
        f"(n_shingles * {min_sim.numerator} + {min_sim.denominator - 1}) div {min_sim.denominator}"
    )
    prefix = F.slice("shared", 1, (col("n_shared") - min_overlap + 1).cast("int"))
    prefixes = sets.select("set_id", "n_shingles", explode(prefix).alias("shingle"))
    # Materialize counts before joining them back, because Spark only splits a skewed key between two plain shuffles.
    prefix_counts = materialize(
        prefixes.groupBy("shingle").agg(count("*").alias("listed")).filter("listed > 1")
    )
    keyed_sets = materialize(
        prefixes.join(prefix_counts, "shingle")
        .groupBy("set_id", "n_shingles")
        .agg(
            F.max(struct("listed", "shingle"))["shingle"].alias("home"),
            collect_list("shingle").alias("prefix"),
        )
    )
    load = greatest(F.sum("n_shingles") / SHINGLES_PER_CELL, count("*") / CELL_SETS)
    skewed_keys = materialize(
        keyed_sets.groupBy("home").agg(ceil(load).alias("parts")).filter("parts > 1")
    )
    salt = pmod(xxhash64("set_id"), coalesce("parts", lit(1)))
    cells = keyed_sets.join(skewed_keys, "home", "left").withColumn(
        "cell", xxhash64("home", salt)
    )

    size_ranges = (
        cells.select("cell", "n_shingles", explode("prefix").alias("shingle"))
        .groupBy("shingle", "cell")
        .agg(
            F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest")
        )
    )
    tiles = (
        size_ranges.alias("a")
        .join(size_ranges.alias("b"), "shingle")
        .filter("a.cell <= b.cell")
        .filter(_meets_threshold(col("a.largest"), col("b.smallest"), min_sim))
        .filter(_meets_threshold(col("b.largest"), col("a.smallest"), min_sim))
        .select(col("a.cell").alias("left"), col("b.cell").alias("right"))
        .distinct()
        .withColumn("cell", explode(array_distinct(array("left", "right"))))
    )
    cell_sets = sets.select("set_id", "n_shingles", "shared", "copies").join(
        cells.select("set_id", "cell"), "set_id"
    )
    return tiles.join(cell_sets, "cell")


def _join_tiles(tiles: DataFrame, min_sim: Fraction) -> DataFrame:
    """For each tile and matched set, return the number of linked documents and the `root` of its spanning tree."""

    def join_tile(tile: pa.Table) -> pa.Table:
        ids = tile["set_id"].to_numpy()
        weights = tile["copies"].to_numpy()
        shared = tile["shared"].combine_chunks()
        offsets = lengths_to_offsets(shared.value_lengths().to_numpy())
        index = SkippingIndex(
            shared.flatten().to_numpy(), offsets, tile["n_shingles"].to_numpy(), min_sim
        )
        side_masks = [
            tile["cell"].to_numpy() == tile[side][0].as_py()
            for side in ("left", "right")
        ]
        is_probe, is_target = sorted(side_masks, key=np.count_nonzero)
        link_counts = np.zeros(len(ids), np.int64)
        roots = ids.copy()
        for probe_idx, matches in index.answers(np.flatnonzero(is_probe)):
            matches = matches[
                is_target[matches] & (~is_probe[matches] | (matches > probe_idx))
            ]
            link_counts[probe_idx] += weights[matches].sum()
            link_counts[matches] += weights[probe_idx]
            if (roots[matches] != roots[probe_idx]).any():
                merged_roots = np.append(roots[matches], roots[probe_idx])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        return pa.table({"set_id": ids, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    return tiles.groupBy("left", "right").applyInArrow(
        join_tile, "set_id bigint, root bigint, links bigint"
    )


def _resolve_components(
    sets: DataFrame, edges: DataFrame, min_sim: Fraction
) -> DataFrame:
    """For each `profile`, return its per-document `n_links` and its component's representative row (`leader`)."""
    components = connected_components(edges.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )
    degrees = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
    is_self_match = _meets_threshold(
        col("n_shared"), 2 * col("n_shingles") - col("n_shared"), min_sim
    )
    assignments = materialize(
        sets.join(degrees, "set_id", "left")
        .join(components, "set_id", "left")
        .select(
            "profile",
            "leader",
            coalesce("component", "set_id").alias("component"),
            (
                zeroifnull("links")
                + when(is_self_match, col("copies") - 1).otherwise(0)
            ).alias("n_links"),
        )
    )
    representatives = materialize(
        assignments.groupBy("component").agg(F.min("leader").alias("leader"))
    )
    return (
        assignments.drop("leader").join(representatives, "component").drop("component")
    )
