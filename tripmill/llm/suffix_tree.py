"""A word-level language model in the form of a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A node is a context: the words preceding a token. Its parent is that context without its oldest word, and the root is
the empty context. The number of contexts above a minimum relative frequency is bounded regardless of corpus size.
They form the trunk, whose structure is broadcast and whose next-word counts are sharded. Every other context belongs
to a branch, a subtree rooted one word beyond the trunk. Branches are infrequent, so each one can be counted, pruned
and stored within a single shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, explode, lit, pmod, sequence, xxhash64

from tripmill.filesystem import escape_glob
from tripmill.llm.arrays import (
    HASH_BITS,
    find_representative_indices,
    build_hash_lookup,
    apply_in_chunks,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    hash_pairs,
    concat_ranges,
    run_offsets,
    stable_argsort,
)
from tripmill.llm.documents import (
    row_key,
    iter_text_blocks,
    select_texts,
    sanitize_text,
)
from tripmill.llm.lookups import (
    ColumnArrays,
    LookupRequest,
    partition_columns,
    distributed_lookup,
    pack_columns,
    unpack_columns,
)
from tripmill.llm.shards import (
    pack,
    estimate_shard_count,
    shard_count_for_bytes,
    shuffle_cleanup,
    unpack,
)
from tripmill.llm.words import hash_words
from tripmill.operators.columns import union_all
from tripmill.workspace import checkpoint, temporary_folder

# End-of-text token. As the oldest word of a context, it marks the start of a text instead.
BOUNDARY_TOKEN = np.uint64(2**HASH_BITS - 1)
# Candidate weights for interpolating a context's own counts with its parent's distribution.
CANDIDATE_WEIGHTS = (0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9, 0.99)
# Quantization step for the log10 ratios returned by shard lookups.
_PRECISION = 1e-7
_COUNTS_SCHEMA = "shard bigint, body binary"
# After counting, a trunk shard has `body` and `repeats`, and a branch shard may have `candidates`.
_SHARD_STATS_SCHEMA = "shard bigint, body binary, repeats binary, candidates binary"
# Each row holds a whole shard, so the Parquet writer must check its buffer size after every row.
PER_ROW_PAGE_CHECK_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
# This bit is set in every branch context ID and never in a trunk node ID.
_BRANCH_FLAG = 1 << HASH_BITS - 1
# Size in 64-bit words of the Bloom filter that avoids unnecessary branch lookups: per shard, and the overall cap.
_FILTER_WORDS = 1 << 13
_MOST_FILTER_WORDS = 1 << 22
# Approximate number of shards that an aggregation-only task processes, one at a time.
_SHARDS_PER_TASK = 16
# Tokens with their contexts are several times larger than the source text, so they are shuffled in passes, each
# freeing its scratch space before the next starts. Counting takes two passes: the trunk plus this fraction of the
# branch shards, then the rest.
_FIRST_BRANCHES = 0.45
# Maximum number of scoring passes.
_SCORING_PASSES = 3


class _TrunkExits(NamedTuple):
    """The point at which each token's context leaves the trunk.

    `nodes` is the deepest trunk node, `older` is the position of the next older word, and `steps` is the number of
    words by which the context can still be extended.
    """

    nodes: np.ndarray
    older: np.ndarray
    steps: np.ndarray


class _BranchCandidates(NamedTuple):
    """Candidate contexts at one branch level of a shard, with their IDs in `names` and row counts in `sizes`.

    Each row holds a next word in `symbols` and its count in `seen`. Rows with a count above one have `links` to their
    parent: a trunk node at the first level, and after that an index into the previous level's repeated rows.
    """

    names: np.ndarray
    sizes: np.ndarray
    symbols: np.ndarray
    seen: np.ndarray
    links: np.ndarray


@dataclass(frozen=True)
class TrunkContexts:
    """The trunk nodes of a suffix tree, ordered by depth with the root first.

    `keys` are context hashes, `totals` are occurrence counts, and `weights` are the interpolation weights of each
    node's own counts. A weight of 0 marks a context that failed the divergence test. `shards` is the number of trunk
    shards. The branches, which end at `max_depth`, use the same number of additional shards.
    """

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    totals: np.ndarray
    weights: np.ndarray
    shards: int
    max_depth: int
    vocabulary_size: int = 0

    @cached_property
    def _find(self) -> Callable[[np.ndarray], np.ndarray]:
        return build_hash_lookup(self.keys)

    def walk(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and the deepest trunk node that matches its context.

        A word's symbol is the node ID of its one-word context if there is one, and its hash otherwise.
        """

        def find_children(keys: np.ndarray, older_words: np.ndarray) -> np.ndarray:
            return np.maximum(self._find(_extend_context_keys(keys, older_words)), 0)

        is_internal = (np.bincount(self.parents, minlength=len(self.keys)) > 0) & (
            self.depths > 0
        )
        word_nodes = apply_in_chunks(
            find_children, np.zeros(len(tokens), np.uint64), tokens
        )
        deepest = np.roll(word_nodes, 1)
        positions = np.flatnonzero(is_internal.take(deepest))
        for depth in range(2, self.depths.max() + 1):
            parent_nodes = deepest.take(positions)
            nodes = apply_in_chunks(
                find_children,
                self.keys.take(parent_nodes),
                tokens.take(positions - depth),
            )
            deepest[positions] = np.maximum(nodes, parent_nodes)
            positions = positions.take(np.flatnonzero(is_internal.take(nodes)))
        return np.where(word_nodes > 0, word_nodes, tokens.view(np.int64)), deepest

    def states(self, nodes: np.ndarray) -> np.ndarray:
        """Return the longest retained suffix of each node, falling back to the root."""
        states = np.arange(len(self.keys))
        for _ in range(self.depths.max()):
            states = np.where(self.weights[states] > 0, states, self.parents[states])
        return states.take(nodes)

    def shard_of(self, symbols: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the trunk shard of each (symbol, node) pair.

        All counts of a rare word go to the same shard. Frequent words are salted with the preceding word.
        """
        last_word = np.arange(len(self.keys))
        for _ in range(1, self.depths.max()):
            last_word = np.where(
                self.depths[last_word] > 1, self.parents[last_word], last_word
            )
        salts = self.keys[last_word]
        dtype = np.min_scalar_type(self.shards)

        def assign_shards(symbols: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            salted = symbols.view(np.uint64) + salts.take(nodes) * (
                symbols < len(salts)
            )
            return ((mix64(salted) >> 32) * self.shards >> 32).astype(dtype)

        return apply_in_chunks(assign_shards, symbols, nodes)

    def leave_trunk(self, nodes: np.ndarray, offsets: np.ndarray) -> _TrunkExits:
        """Return where each context from `walk` enters a branch. Contexts that end in the trunk have zero steps."""
        max_lengths = np.minimum(
            concat_ranges(np.ones(len(offsets) - 1, np.int64), np.diff(offsets)),
            self.max_depth,
        )
        depths = self.depths.take(nodes)
        return _TrunkExits(
            nodes, np.arange(-1, len(nodes) - 1) - depths, max_lengths - depths
        )

    def branch_shard_of(
        self, nodes: np.ndarray, older_symbols: np.ndarray
    ) -> np.ndarray:
        """Return the one shard that holds each branch, keyed by its trunk node and the next older symbol."""
        keys = _extend_context_keys(self.keys.take(nodes), older_symbols)
        return (self.shards + ((keys >> 32) * self.shards >> 32)).astype(
            np.min_scalar_type(2 * self.shards)
        )

    def root_probability(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Return add-one smoothed unigram probabilities, with one extra count shared by all unknown words."""
        return (counts + 1.0 - left_out) / (
            self.totals[0] + self.vocabulary_size + 1 - left_out
        )


class _ShardCounts:
    """The next-word counts of one shard, which also holds each word's counts for all shorter contexts."""

    def __init__(
        self,
        contexts: TrunkContexts,
        symbols: np.ndarray,
        nodes: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        self.contexts = contexts
        self.symbols = symbols
        self.nodes = nodes
        self.counts = counts
        self._counts = np.append(self.counts, 0)

    @cached_property
    def _find(self) -> Callable[[np.ndarray], np.ndarray]:
        return build_hash_lookup(
            self.symbols.view(np.uint64) + self.contexts.keys.take(self.nodes)
        )

    def word_counts(self, symbols: np.ndarray) -> np.ndarray:
        """Return unigram counts. A frequent word uses the total of its one-word context, which every shard has."""
        totals = self.contexts.totals
        root_counts = self._counts.take(self._find(symbols.view(np.uint64)))
        return np.where(
            symbols < len(totals), totals.take(symbols, mode="clip"), root_counts
        )

    def probability(
        self,
        symbols: np.ndarray,
        nodes: np.ndarray,
        root_probs: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Return each word's smoothed probability given its context, holding out `left_out` occurrences."""
        contexts = self.contexts
        non_root = np.flatnonzero(nodes > 0)
        result = root_probs.copy()
        if len(non_root):
            symbols = symbols.take(non_root)
            nodes = nodes.take(non_root)
            counts = self._counts.take(
                self._find(symbols.view(np.uint64) + contexts.keys.take(nodes))
            )
            empirical_probs = (counts - left_out) / (
                contexts.totals.take(nodes) - left_out
            )
            parent_probs = self.probability(
                symbols,
                contexts.parents.take(nodes),
                root_probs.take(non_root),
                left_out,
            )
            result[non_root] = parent_probs + contexts.weights.take(nodes) * (
                empirical_probs - parent_probs
            )
        return result


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model. Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended."""

    contexts: TrunkContexts
    counts: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_depth: int = 4,
        min_share: float = 1e-5,
        min_count: int = 5,
        min_gain: float = 3.0,
    ) -> SuffixTree:
        """Fit the model on all tokens in `text`. Duplicate rows each count, and empty input gives a root-only tree.

        Every context of up to `max_depth` words that occurs at least `min_count` times is tested. The statistic is its
        count times the Kullback-Leibler divergence of its smoothed next-word distribution from its parent's, and must
        reach `min_gain` nats. Both distributions use leave-one-out estimates, since otherwise every rare word would
        look significant. Smoothing interpolates with the parent, using the weight that maximizes this gain.

        `min_share` only controls where a context is stored. At most `2 * max_depth / min_share` contexts are collected
        for the trunk, and each tested branch covers less than `min_share` of all tokens.
        """
        if max_depth < 1 or min_count < 2 or min_share <= 0:
            raise ValueError(
                "a suffix tree needs max_depth >= 1, min_count >= 2 and min_share > 0"
            )
        spark = docs.sparkSession
        texts = docs.select(sanitize_text().alias("text"))
        with shuffle_cleanup(spark), temporary_folder(spark) as folder:
            contexts = _find_frequent_contexts(texts, max_depth, min_share, min_count)
            pass_bounds = {
                0,
                math.ceil((1 + _FIRST_BRANCHES) * contexts.shards),
                2 * contexts.shards,
            }
            for start, stop in pairwise(sorted(pass_bounds)):
                pass_stats = _count_shards(
                    texts, contexts, range(start, stop), min_count, min_gain
                )
                pass_stats.write.options(**PER_ROW_PAGE_CHECK_OPTIONS).parquet(
                    f"{folder}/counted", "append", compression="none"
                )
            shard_stats = spark.read.schema(_SHARD_STATS_SCHEMA).parquet(
                escape_glob(f"{folder}/counted")
            )
            trunk, repeats, candidates = (
                shard_stats.select("shard", col(name).alias("body")).filter(
                    "body IS NOT NULL"
                )
                for name in ("body", "repeats", "candidates")
            )
            contexts = _fit_trunk_weights(contexts, repeats, min_count, min_gain)
            return cls(
                contexts,
                checkpoint(
                    trunk.union(
                        _prune_branches(candidates, contexts, repeats, min_gain)
                    )
                ),
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of `docs`. A null or empty text is a single end-of-text token, and no text is truncated.

        `score` is the log10 probability of the text, with each token predicted from the longest retained suffix of
        the preceding words. `base_score` is the same using only the root. `n_known` is how many of the `n_tokens`
        occur in the training corpus, whose size is `train_tokens`. A large corpus is scored in several passes, and
        only the last is lazy.
        """
        contexts = self.contexts
        num_shards = 2 * contexts.shards
        bloom_filter = _build_branch_bloom_filter(contexts, self.counts)
        required_shards = estimate_shard_count(select_texts(docs))
        num_passes = min(_SCORING_PASSES, required_shards)
        # Replicate each shard when a pass is larger than the training corpus, so that groups stay small.
        num_replicas = math.ceil(required_shards / num_passes / (1.5 * contexts.shards))

        def build_request(block: pa.Array) -> LookupRequest:
            """Request a trunk lookup for every token, and record which tokens also query each branch level."""
            tokens, offsets = _tokenize(block)
            symbols, nodes = contexts.walk(tokens)
            states = contexts.states(nodes)
            exits = contexts.leave_trunk(nodes, offsets)
            queries = [(symbols, states, contexts.shard_of(symbols, states))]
            metadata = [np.diff(offsets)]
            for positions, context_ids, shard_ids in _probe_branch_bloom_filter(
                contexts, symbols, exits, bloom_filter
            ):
                queries.append((symbols.take(positions), context_ids, shard_ids))
                metadata.append(np.diff(positions, prepend=0))
            *keys, shard_ids = map(np.concatenate, zip(*queries))
            shard_ids = (
                shard_ids.astype(np.min_scalar_type(num_replicas * num_shards))
                + int(tokens.sum()) % num_replicas * num_shards
            )
            return LookupRequest(keys, shard_ids, metadata)

        def query_shard(
            symbols: np.ndarray, states: np.ndarray, payloads: pa.Array
        ) -> ColumnArrays:
            if states[0] & _BRANCH_FLAG:
                return _lookup_branch_counts(symbols, states, payloads)
            shard = _ShardCounts(contexts, *unpack(payloads, 3)[0].view(np.int64).T)
            counts = apply_in_chunks(shard.word_counts, symbols)

            def encode_log_ratios(
                symbols: np.ndarray, states: np.ndarray, root_probs: np.ndarray
            ) -> np.ndarray:
                quantized = np.rint(
                    np.log10(
                        shard.probability(symbols, states, root_probs) / root_probs
                    )
                    / _PRECISION
                )
                return 2 * np.abs(quantized).astype(int) + (quantized < 0)

            return counts, apply_in_chunks(
                encode_log_ratios, symbols, states, contexts.root_probability(counts)
            )

        def aggregate_scores(
            rows: pa.Table, metadata: ColumnArrays, responses: ColumnArrays
        ) -> pa.Table:
            doc_indices = offsets_to_row_indices(lengths_to_offsets(metadata[0]))
            level_positions = [deltas.cumsum() for deltas in metadata[1:]]
            split_points = np.cumsum([len(doc_indices), *map(len, level_positions)])[
                :-1
            ]
            (counts, encoded_ratios), *level_responses = zip(
                *(np.split(column, split_points) for column in responses)
            )
            root_probs = contexts.root_probability(counts)
            log_ratios = np.where(encoded_ratios & 1, -_PRECISION, _PRECISION) * (
                encoded_ratios >> 1
            )
            for positions, (branch_counts, packed_stats) in zip(
                level_positions, level_responses
            ):
                hits = np.flatnonzero(packed_stats > 0)
                totals, weight_indices = np.divmod(
                    packed_stats[hits], len(CANDIDATE_WEIGHTS)
                )
                hit_positions = positions[hits]
                weights = np.array(CANDIDATE_WEIGHTS)[weight_indices]
                empirical_probs = branch_counts[hits] / totals
                log_ratios[hit_positions] = np.log10(
                    weights * empirical_probs / root_probs[hit_positions]
                    + (1 - weights) * 10 ** log_ratios[hit_positions]
                )
            base_scores = np.bincount(doc_indices, np.log10(root_probs))
            return pa.table(
                {
                    "doc_id": rows["doc_id"],
                    "n_tokens": np.bincount(doc_indices),
                    "n_known": np.bincount(
                        doc_indices[counts > 0], minlength=len(rows)
                    ),
                    "train_tokens": np.full(len(rows), contexts.totals[0]),
                    "base_score": base_scores,
                    "score": base_scores + np.bincount(doc_indices, log_ratios),
                }
            )

        replica_ids = sequence(
            "shard",
            col("shard") + (num_replicas - 1) * num_shards,
            lit(num_shards).cast("bigint"),
        )
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
        replicated_counts = self.counts.withColumn("shard", explode(replica_ids))
        pass_bucket = pmod(xxhash64(row_key()), num_passes)

        def score_pass(pass_index: int) -> DataFrame:
            return distributed_lookup(
                select_texts(docs.filter(pass_bucket == pass_index)),
                replicated_counts,
                build_request,
                query_shard,
                aggregate_scores,
                schema,
            )

        with shuffle_cleanup(docs.sparkSession):
            checkpointed_passes = [
                checkpoint(score_pass(pass_index))
                for pass_index in range(num_passes - 1)
            ]
        return union_all([*checkpointed_passes, score_pass(num_passes - 1)])


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's tokens and per-text offsets. The last boundary token, at index -1, also starts the first text."""
    words, offsets = hash_words(texts)
    return np.insert(words, offsets[1:], BOUNDARY_TOKEN), offsets + np.arange(
        len(offsets)
    )


def _extend_context_keys(keys: np.ndarray, older_words: np.ndarray) -> np.ndarray:
    """Return the keys of the contexts extended by one older word. The root's key is 0."""
    return apply_in_chunks(
        lambda keys, words: mix64(keys + words), keys, older_words.view(np.uint64)
    )


def _coalesce_shards(counts: DataFrame, contexts: TrunkContexts) -> DataFrame:
    """Coalesce shards into fewer tasks, since reading a shard costs less than starting a task and merging its result."""
    return counts.coalesce(
        max(
            counts.sparkSession.sparkContext.defaultParallelism,
            contexts.shards // _SHARDS_PER_TASK,
        )
    )


def _find_frequent_contexts(
    texts: DataFrame, max_depth: int, min_share: float, min_count: int
) -> TrunkContexts:
    """Build the trunk: all contexts that reach `min_share` and `min_count`, plus some at least half as frequent.

    Each block emits only a context's surplus over half of `min_share` within that block. The summed surplus
    underestimates the true count by at most half of `min_share` of the corpus, so there are no false negatives.
    """

    def emit_surpluses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = ["depth", "key", "parent", "surplus"]
        for block in iter_text_blocks(batches):
            tokens, _ = _tokenize(block["text"])
            num_bytes = pc.sum(pc.binary_length(block["text"])).as_py() + len(block)
            yield pa.record_batch(
                [[0, -1], [0, 0], [0, 0], [float(len(tokens)), float(num_bytes)]],
                column_names,
            )
            positions = np.arange(len(tokens))
            keys = np.zeros(len(tokens), np.uint64)
            for depth in range(1, max_depth + 1):
                older_words = tokens.take(positions - depth)
                child_keys = _extend_context_keys(keys, older_words)
                representatives = find_representative_indices(child_keys)
                surplus = np.bincount(representatives) - min_share / 2 * len(tokens)
                frequent = np.flatnonzero(surplus > 0)
                frequent_keys = child_keys[frequent].view(np.int64)
                parent_keys = keys[frequent].view(np.int64)
                yield pa.record_batch(
                    [
                        np.full(len(frequent_keys), depth),
                        frequent_keys,
                        parent_keys,
                        surplus[frequent],
                    ],
                    column_names,
                )
                extendable = np.flatnonzero(
                    (surplus > 0).take(representatives)
                    & (older_words != BOUNDARY_TOKEN)
                )
                positions = positions.take(extendable)
                keys = child_keys.take(extendable)

    block_surpluses = texts.mapInArrow(
        emit_surpluses, "depth bigint, key bigint, parent bigint, surplus double"
    )
    total_surpluses = checkpoint(
        block_surpluses.groupBy("depth", "key", "parent").agg(
            F.sum("surplus").alias("surplus")
        )
    )
    # Depth 0 holds the corpus token count, and depth -1 its size in bytes.
    corpus_sizes = dict(
        total_surpluses.filter("depth <= 0").select("depth", "surplus").collect()
    )
    num_tokens = corpus_sizes.get(0, 0)
    min_surplus = max(min_count, min_share * num_tokens) - min_share / 2 * num_tokens
    trunk_table = total_surpluses.filter(
        (col("depth") > 0) & (col("surplus") >= min_surplus * (1 - 1e-9))
    ).toArrow()
    trunk_table = trunk_table.sort_by(
        [("depth", "ascending"), ("surplus", "descending"), ("key", "ascending")]
    )
    depths, keys, parent_keys = (
        np.append(0, trunk_table[name].to_numpy())
        for name in ("depth", "key", "parent")
    )
    keys, zeros, num_shards = (
        keys.view(np.uint64),
        np.zeros(len(keys)),
        shard_count_for_bytes(corpus_sizes.get(-1)),
    )
    return TrunkContexts(
        keys,
        build_hash_lookup(keys)(parent_keys.view(np.uint64)),
        depths,
        zeros,
        zeros,
        num_shards,
        max_depth,
    )


def _count_shards(
    texts: DataFrame,
    contexts: TrunkContexts,
    shard_range: range,
    min_count: int,
    min_gain: float,
) -> DataFrame:
    """Return one row of counts per non-empty shard in `shard_range`, which must cover all trunk shards or none."""

    def partition_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            tokens, offsets = _tokenize(block["text"])
            symbols, nodes = contexts.walk(tokens)
            if 0 in shard_range:
                yield pa.record_batch(
                    list(_partition_next_word_counts(contexts, symbols, nodes)),
                    ["shard", "body"],
                )
            exits = contexts.leave_trunk(nodes, offsets)
            yield pa.record_batch(
                list(_partition_branch_events(contexts, symbols, exits, shard_range)),
                ["shard", "body"],
            )

    def aggregate_shard(group: pa.Table) -> pa.Table:
        columns, _ = unpack_columns(group["body"].combine_chunks())
        body = repeats = candidates = pa.nulls(1, pa.binary())
        if group["shard"][0].as_py() < contexts.shards:
            body, repeats = _merge_next_word_counts(contexts, columns)
        else:
            levels = list(
                _find_branch_candidates(contexts, columns, min_count, min_gain)
            )
            candidates = (
                pack_columns(chain(*levels)) if len(levels[0].names) else candidates
            )
        return pa.table(
            {
                "shard": group["shard"][:1],
                "body": body,
                "repeats": repeats,
                "candidates": candidates,
            }
        )

    return (
        texts.mapInArrow(partition_blocks, _COUNTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(aggregate_shard, _SHARD_STATS_SCHEMA)
    )


def _sum_pair_counts(
    contexts: TrunkContexts,
    symbols: np.ndarray,
    nodes: np.ndarray,
    counts: np.ndarray | None = None,
) -> ColumnArrays:
    """Group by (symbol, node) and sum `counts`, or count occurrences if `counts` is omitted."""
    sums = np.bincount(
        find_representative_indices(
            symbols.view(np.uint64) + contexts.keys.take(nodes)
        ),
        counts,
    )
    rows = np.flatnonzero(sums > 0)
    return symbols.take(rows), nodes.take(rows), sums.take(rows).astype(np.int64)


def _partition_next_word_counts(
    contexts: TrunkContexts, symbols: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Pre-aggregate a block into (word, deepest node, count) triples and partition them by trunk shard.

    Each shard rolls these up to the shorter contexts. Only a frequent word's root count belongs to another shard.
    """
    num_nodes, (symbols, nodes, counts) = len(contexts.keys), _sum_pair_counts(
        contexts, symbols, nodes
    )
    root_counts = np.bincount(np.minimum(symbols, num_nodes), counts * (nodes > 0))[
        :num_nodes
    ].astype(np.int64)
    frequent_words = np.flatnonzero(root_counts)
    triples = list(
        map(
            np.append,
            (symbols, nodes, counts),
            (
                frequent_words,
                np.zeros_like(frequent_words),
                root_counts[frequent_words],
            ),
        )
    )
    return partition_columns(triples, contexts.shard_of(*triples[:2]))


def _merge_next_word_counts(
    contexts: TrunkContexts, partial_counts: ColumnArrays
) -> tuple[pa.Array, pa.Array]:
    """Merge a shard's partial counts and return its packed (word, context, count) triples and its `repeats`.

    `repeats` is all that the divergence test needs: the columns of the triples with a count above one, and the
    number of singletons per node.
    """
    depths = contexts.depths.take(partial_counts[1])
    levels = []
    rolled_up = np.zeros((3, 0), np.int64)
    for depth in range(depths.max(), -1, -1):
        level_rows = np.flatnonzero(depths == depth)
        symbols, nodes, counts = _sum_pair_counts(
            contexts,
            *map(
                np.append,
                (column.take(level_rows) for column in partial_counts),
                rolled_up,
            ),
        )
        levels.append((symbols, nodes, counts))
        rollup_rows = np.flatnonzero((symbols >= len(contexts.keys)) | (depth > 1))
        rolled_up = (
            symbols.take(rollup_rows),
            contexts.parents.take(nodes.take(rollup_rows)),
            counts.take(rollup_rows),
        )
    symbols, nodes, counts = triples = list(map(np.concatenate, zip(*reversed(levels))))
    order = stable_argsort(symbols)
    repeated = np.flatnonzero(counts > 1)
    singleton_counts = np.bincount(nodes[counts == 1], minlength=len(contexts.keys))
    body = _pack_shard(np.column_stack([column.take(order) for column in triples]))
    return body, pack_columns(
        [*(column.take(repeated) for column in triples), singleton_counts]
    )


def _pack_shard(rows: np.ndarray) -> pa.Array:
    """Serialize a shard. `rows` must be in ascending order of the first column."""
    return pack(rows.view(np.uint64), np.array([0, len(rows)]))


def _sum_by_node(
    contexts: TrunkContexts, repeats: DataFrame, metric_fn, num_metrics: int
) -> np.ndarray:
    """Sum across shards the `num_metrics` per-node columns returned by `metric_fn(shard, singleton_counts)`."""
    num_nodes = len(contexts.keys)
    value_columns = [f"value_{i}" for i in range(num_metrics)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_metrics, num_nodes))
        for batch in batches:
            for row in range(len(batch)):
                *triples, singleton_counts = unpack_columns(
                    batch["body"][row : row + 1]
                )[0]
                sums += metric_fn(_ShardCounts(contexts, *triples), singleton_counts)
        nonzero_nodes = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_nodes, *sums[:, nonzero_nodes]], ["node", *value_columns]
        )

    schema = ", ".join(["node bigint", *(f"{name} double" for name in value_columns)])
    partial_sums = _coalesce_shards(repeats, contexts).mapInArrow(sum_partition, schema)
    node_sums = (
        partial_sums.groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in value_columns))
        .toArrow()
    )
    sums = np.zeros((num_nodes, num_metrics))
    sums[node_sums["node"].to_numpy()] = np.column_stack(
        [node_sums[name].to_numpy() for name in value_columns]
    )
    return sums


def _fit_trunk_weights(
    contexts: TrunkContexts, repeats: DataFrame, min_count: int, min_gain: float
) -> TrunkContexts:
    """Compute the trunk's totals, then fit weights depth by depth for the nodes that pass the divergence test."""

    def count_total_and_distinct(
        shard: _ShardCounts, singleton_counts: np.ndarray
    ) -> ColumnArrays:
        return [
            singleton_counts + np.bincount(shard.nodes, counts, len(singleton_counts))
            for counts in (shard.counts, None)
        ]

    sums = _sum_by_node(contexts, repeats, count_total_and_distinct, 2)
    contexts = replace(
        contexts, totals=sums[:, 0].astype(np.int64), vocabulary_size=int(sums[0, 1])
    )
    is_candidate = contexts.totals >= min_count
    for depth in range(1, contexts.depths[is_candidate].max(initial=0) + 1):
        gains = _compute_trunk_gains(
            contexts, repeats, is_candidate & (contexts.depths == depth)
        )
        best_weights = np.array(CANDIDATE_WEIGHTS)[gains.argmax(axis=1)]
        contexts = replace(
            contexts,
            weights=np.where(
                gains.max(axis=1) >= min_gain, best_weights, contexts.weights
            ),
        )
    return contexts


def _compute_trunk_gains(
    contexts: TrunkContexts, repeats: DataFrame, is_candidate: np.ndarray
) -> np.ndarray:
    """Sum `_compute_likelihood_gains` across shards for the candidate nodes, returning one row per trunk node."""

    def compute_shard_gains(
        shard: _ShardCounts, singleton_counts: np.ndarray
    ) -> np.ndarray:
        rows = np.flatnonzero(is_candidate[shard.nodes])
        symbols = shard.symbols[rows]
        nodes = shard.nodes[rows]
        counts = shard.counts[rows]
        root_probs = contexts.root_probability(shard.word_counts(symbols), left_out=1)
        parent_probs = shard.probability(
            symbols, contexts.parents[nodes], root_probs, left_out=1
        )
        return _compute_likelihood_gains(
            nodes,
            counts,
            (counts - 1) / (contexts.totals[nodes] - 1) / parent_probs - 1,
            singleton_counts * is_candidate,
        )

    return np.where(
        is_candidate[:, None],
        _sum_by_node(contexts, repeats, compute_shard_gains, len(CANDIDATE_WEIGHTS)),
        -np.inf,
    )


def _compute_likelihood_gains(
    nodes: np.ndarray,
    counts: np.ndarray,
    relative_lift: np.ndarray,
    singleton_counts: np.ndarray,
) -> np.ndarray:
    """Return the leave-one-out log-likelihood gain over the parent, for each candidate weight and node.

    `nodes`, `counts` and `relative_lift` describe the words seen more than once after a context. `relative_lift` is
    the relative increase in a word's probability over the parent's estimate. Singletons have no count left once held
    out, so they keep only the parent's term of the interpolation.
    """
    return np.array(
        [
            np.bincount(
                nodes, counts * np.log1p(weight * relative_lift), len(singleton_counts)
            )
            + singleton_counts * np.log1p(-weight)
            for weight in CANDIDATE_WEIGHTS
        ]
    )


def _branch_context_ids(keys: np.ndarray) -> np.ndarray:
    return (keys >> 64 - HASH_BITS | _BRANCH_FLAG).view(np.int64)


def _partition_branch_events(
    contexts: TrunkContexts, symbols: np.ndarray, exits: _TrunkExits, shard_range: range
) -> tuple[np.ndarray, pa.Array]:
    """Partition a block's events by branch shard, with one event per token whose context falls in `shard_range`.

    An event holds a token's symbol, its deepest trunk node, and the symbols preceding that node's context, most
    recent first. Positions beyond `max_depth` or the start of the text are padded with 0.
    """
    shard_ids = contexts.branch_shard_of(
        exits.nodes, symbols.take(exits.older, mode="wrap")
    )
    positions = np.flatnonzero(
        (shard_ids >= shard_range.start)
        & (shard_ids < shard_range.stop)
        & (exits.steps > 0)
    )
    nodes, older_positions, num_levels = (column.take(positions) for column in exits)
    history = (
        symbols.take(older_positions - level, mode="wrap") * (level < num_levels)
        for level in range(contexts.max_depth)
    )
    return partition_columns(
        chain([symbols.take(positions), nodes], history), shard_ids.take(positions)
    )


def _find_branch_candidates(
    contexts: TrunkContexts, events: ColumnArrays, min_count: int, min_gain: float
) -> Iterator[_BranchCandidates]:
    """Yield, for each branch level, the contexts that occur at least `min_count` times and could reach `min_gain`.

    A context followed only by singletons assigns zero empirical probability to the held-out word. Its gain is thus
    negative at every weight, regardless of the parent's distribution, and the same holds for all its extensions.
    """
    symbols, parent_links, *history = events
    positions, keys = np.arange(len(symbols)), contexts.keys.take(parent_links)
    for column in history:
        older_symbols = column.take(positions)
        keys = _extend_context_keys(keys, older_symbols)
        context_groups = find_representative_indices(keys)
        selected = np.flatnonzero(
            (np.bincount(context_groups) >= min_count).take(context_groups)
            & (older_symbols > 0)
        )
        positions, keys, parent_links, context_groups = (
            array.take(selected)
            for array in (positions, keys, parent_links, context_groups)
        )
        next_words = symbols.take(positions)
        pair_groups = find_representative_indices(keys + next_words.view(np.uint64))
        counts = np.bincount(pair_groups, minlength=len(positions))
        is_candidate = np.full(len(older_symbols), min_gain < 0)
        is_candidate[context_groups[counts > 1]] = True
        selected = np.flatnonzero(is_candidate.take(context_groups))
        rows = selected[counts.take(selected) > 0]
        rows = rows.take(stable_argsort(context_groups.take(rows)))
        offsets = run_offsets(context_groups.take(rows))
        counts = counts.take(rows)
        repeated = rows[counts > 1]
        yield _BranchCandidates(
            _branch_context_ids(keys[rows[offsets[:-1]]]),
            np.diff(offsets),
            next_words.take(rows),
            counts,
            parent_links[repeated],
        )
        parent_links[repeated] = np.arange(len(repeated))
        positions, keys, parent_links = (
            positions.take(selected),
            keys.take(selected),
            parent_links.take(pair_groups.take(selected)),
        )


def _prune_branches(
    candidates: DataFrame, contexts: TrunkContexts, repeats: DataFrame, min_gain: float
) -> DataFrame:
    """Return one row per branch shard, packing (context ID, word, count, weight index) for its retained contexts.

    First looks up in the trunk's `repeats` each repeated word's probability at the node where its branch starts.
    """

    def unpack_levels(payloads: pa.Array) -> Iterator[list[_BranchCandidates]]:
        for row in range(len(payloads)):
            columns, _ = unpack_columns(payloads[row : row + 1])
            yield [
                _BranchCandidates(*level)
                for level in batched(columns, len(_BranchCandidates._fields))
            ]

    def build_request(payloads: pa.Array) -> LookupRequest:
        symbols, nodes = zip(
            *(
                (first_level.symbols[first_level.seen > 1], first_level.links)
                for first_level, *_ in unpack_levels(payloads)
            )
        )
        keys = np.concatenate(symbols), np.concatenate(nodes)
        return LookupRequest(
            keys, contexts.shard_of(*keys), [np.cumsum(list(map(len, nodes)))]
        )

    def query_shard(
        symbols: np.ndarray, nodes: np.ndarray, payloads: pa.Array
    ) -> ColumnArrays:
        shard = _ShardCounts(contexts, *unpack_columns(payloads)[0][:3])
        root_probs = contexts.root_probability(shard.word_counts(symbols), left_out=1)
        # Encode each float64 probability as its high and low 32 bits.
        return np.divmod(
            shard.probability(symbols, nodes, root_probs, left_out=1).view(np.int64),
            1 << 32,
        )

    def prune_candidates(
        rows: pa.Table, metadata: ColumnArrays, responses: ColumnArrays
    ) -> pa.Table:
        probs_by_shard = np.split(
            (responses[0] << 32 | responses[1]).view(np.float64), metadata[0]
        )
        shards = zip(unpack_levels(rows["body"].combine_chunks()), probs_by_shard)
        bodies = pa.concat_arrays(
            [
                _pack_shard(_select_retained_rows(levels, trunk_probs, min_gain))
                for levels, trunk_probs in shards
            ]
        )
        return pa.table({"shard": rows["shard"], "body": bodies})

    return distributed_lookup(
        candidates.withColumn("text", col("body")),
        repeats,
        build_request,
        query_shard,
        prune_candidates,
        _COUNTS_SCHEMA,
    )


def _select_retained_rows(
    levels: list[_BranchCandidates], probs: np.ndarray, min_gain: float
) -> np.ndarray:
    """Return the rows of the candidates that reach `min_gain`, given the trunk's `probs` for the first level's links."""
    level_results = []
    for level, (context_ids, sizes, symbols, counts, parent_links) in enumerate(levels):
        context_indices = offsets_to_row_indices(lengths_to_offsets(sizes))
        repeated = np.flatnonzero(counts > 1)
        nodes = context_indices.take(repeated)
        repeated_counts = counts.take(repeated)
        parent_probs = probs.take(parent_links) if level else probs
        singleton_counts = sizes - np.bincount(nodes, minlength=len(context_ids))
        totals = singleton_counts + np.bincount(
            nodes, repeated_counts, len(context_ids)
        )
        relative_lift = (repeated_counts - 1) / (totals[nodes] - 1) / parent_probs - 1
        gains = _compute_likelihood_gains(
            nodes, repeated_counts, relative_lift, singleton_counts
        )
        weight_indices = gains.argmax(axis=0)
        is_retained = gains.max(axis=0) >= min_gain
        probs = parent_probs * (
            1
            + (is_retained * np.array(CANDIDATE_WEIGHTS)[weight_indices])[nodes]
            * relative_lift
        )
        level_results.append(
            (context_ids, sizes, symbols, counts, weight_indices, is_retained)
        )
    context_ids, sizes, symbols, counts, weight_indices, is_retained = map(
        np.concatenate, zip(*level_results)
    )
    retained = np.flatnonzero(is_retained).take(
        stable_argsort(context_ids[is_retained])
    )
    rows = concat_ranges(lengths_to_offsets(sizes)[retained], sizes[retained])
    context_indices = np.repeat(retained, sizes[retained])
    return np.column_stack(
        [
            context_ids.take(context_indices),
            symbols.take(rows),
            counts.take(rows),
            weight_indices.take(context_indices),
        ]
    )


def _bloom_filter_bits(
    context_ids: np.ndarray, filter_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's word index and two-bit mask in a Bloom filter of `filter_size` 64-bit words."""
    return (context_ids >> 12 & 0xFFFFFFFF) * filter_size >> 32, 1 << (
        context_ids & 63
    ) | 1 << (context_ids >> 6 & 63)


def _build_branch_bloom_filter(
    contexts: TrunkContexts, counts: DataFrame
) -> np.ndarray:
    """Build a Bloom filter of the retained branch contexts. A false positive only costs an unnecessary lookup."""
    bloom_filter = np.zeros(
        min(contexts.shards * _FILTER_WORDS, _MOST_FILTER_WORDS), np.int64
    )
    filter_size = len(bloom_filter)

    def build_partial_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_filter = np.zeros(filter_size, np.int64)
        for batch in batches:
            for row in range(len(batch)):
                context_ids = unpack(batch["body"][row : row + 1], 4)[0][:, 0]
                np.bitwise_or.at(
                    partial_filter,
                    *_bloom_filter_bits(
                        context_ids[run_offsets(context_ids)[:-1]].view(np.int64),
                        filter_size,
                    ),
                )
        word_indices = np.flatnonzero(partial_filter)
        yield pa.record_batch(
            [word_indices, partial_filter[word_indices]], ["word", "bits"]
        )

    branches = _coalesce_shards(
        counts.filter(col("shard") >= contexts.shards), contexts
    )
    partial_filters = branches.mapInArrow(
        build_partial_filter, "word bigint, bits bigint"
    )
    merged = partial_filters.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    bloom_filter[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return bloom_filter


def _probe_branch_bloom_filter(
    contexts: TrunkContexts,
    symbols: np.ndarray,
    exits: _TrunkExits,
    bloom_filter: np.ndarray,
) -> Iterator[ColumnArrays]:
    """Yield, for each branch level, the token positions, context IDs and shards of the Bloom filter hits."""

    def might_contain(keys: np.ndarray) -> np.ndarray:
        word_indices, masks = _bloom_filter_bits(
            _branch_context_ids(keys), len(bloom_filter)
        )
        return bloom_filter.take(word_indices) & masks == masks

    keys = contexts.keys.take(exits.nodes)
    for level in range(contexts.max_depth):
        keys = _extend_context_keys(
            keys, symbols.take(exits.older - level, mode="wrap")
        )
        hits = np.flatnonzero(
            apply_in_chunks(might_contain, keys) & (exits.steps > level)
        )
        shard_ids = contexts.branch_shard_of(
            exits.nodes.take(hits), symbols.take(exits.older.take(hits))
        )
        yield hits, _branch_context_ids(keys.take(hits)), shard_ids


def _lookup_branch_counts(
    query_symbols: np.ndarray, query_context_ids: np.ndarray, payloads: pa.Array
) -> ColumnArrays:
    """Return each word's count after its context, and the context's total and weight index packed into one integer.

    Both are 0 if the context was not retained.
    """
    context_ids, symbols, counts, weight_indices = (
        unpack(payloads, 4)[0].view(np.int64).T
    )
    starts = run_offsets(context_ids)[:-1]
    packed_stats = (
        np.add.reduceat(counts, starts) * len(CANDIDATE_WEIGHTS)
        + weight_indices[starts]
    )
    rows = build_hash_lookup(hash_pairs(symbols, context_ids))(
        hash_pairs(query_symbols, query_context_ids)
    )
    nodes = build_hash_lookup(context_ids[starts].view(np.uint64))(
        query_context_ids.view(np.uint64)
    )
    return np.append(counts, 0).take(rows), np.append(packed_stats, 0).take(nodes)
