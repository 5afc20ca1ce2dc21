"""Find similar sets within one tile of a Jaccard join, sharing computation between related sets.

Implements the two skipping techniques from Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set
similarity join" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tripmill.llm.arrays import offsets_to_row_indices, concat_ranges, run_offsets

# A probe also returns sets that miss the required overlap by up to this fraction of the pivot's size. Sets that
# differ from the pivot by no more than that can then reuse its results instead of probing the index again.
MAX_SKIP_FRACTION = 0.1


class SkippingIndex:
    """Inverted index over sets whose tokens follow a single global order.

    `tokens`, delimited by `offsets`, holds the suffix of each set. The omitted tokens count towards `sizes` but
    occur in no other set. Each posting list is split into blocks by set size, and each block is sorted by the
    token's position within the set.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ) -> None:
        self.offsets = offsets
        self.sizes = sizes
        self.threshold = threshold
        unique_tokens, self.tokens = np.unique(tokens, return_inverse=True)
        set_ids = offsets_to_row_indices(offsets)
        positions = sizes[set_ids] - (offsets[set_ids + 1] - np.arange(len(tokens)))
        order = np.lexsort((positions, sizes[set_ids], self.tokens))
        self.entries, sorted_tokens = set_ids[order], self.tokens[order]
        self.lists = run_offsets(sorted_tokens)
        self.blocks = run_offsets(sorted_tokens, sizes[self.entries])
        self.first_block = np.searchsorted(self.blocks, self.lists)
        self.stride = sizes.max() + 1
        self.block_and_position = (
            offsets_to_row_indices(self.blocks) * self.stride + positions[order]
        )
        self.marked = np.zeros(len(unique_tokens), bool)

    def answers(self, probe_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set in `probe_ids` once, with all other sets that meet the similarity threshold."""
        pending = np.zeros(len(self.sizes), bool)
        pending[probe_ids] = True
        for pivot in probe_ids:
            if not pending[pivot]:
                continue
            slack = int(MAX_SKIP_FRACTION * self.sizes[pivot])
            neighbors, overlaps = self.probe(pivot, slack)
            # A set's overlaps exceed the pivot's by at most the tokens it adds, and a smaller set needs less overlap.
            max_gain = (
                np.diff(self.offsets)[neighbors]
                - overlaps
                + self.needed(self.sizes[pivot], -self.sizes[neighbors])
            )
            for set_id in neighbors[pending[neighbors] & (max_gain <= slack)]:
                pending[set_id] = False
                derived_overlaps = overlaps + self._change(pivot, set_id)[neighbors]
                is_similar = derived_overlaps >= self.needed(
                    self.sizes[set_id], self.sizes[neighbors]
                )
                yield set_id, neighbors[is_similar & (neighbors != set_id)]

    def needed(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for sets of these sizes to meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-numerator * (size + other_sizes) // (numerator + denominator))

    def probe(self, pivot: int, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the pivot and the sets that miss the required overlap by at most `slack`, with their overlaps."""
        pivot_tokens = self._tokens_of(pivot)
        candidates = np.union1d(self.candidates(pivot, slack), [pivot])
        lengths = np.diff(self.offsets)[candidates]
        is_shared = self._among(
            self.tokens[concat_ranges(self.offsets[candidates], lengths)], pivot_tokens
        )
        overlaps = np.add.reduceat(
            is_shared, lengths.cumsum() - lengths, dtype=np.int64
        )
        is_near = (
            overlaps + slack >= self.needed(self.sizes[pivot], self.sizes[candidates])
        ) | (candidates == pivot)
        return candidates[is_near], overlaps[is_near]

    def candidates(self, pivot: int, slack: int) -> np.ndarray:
        """Return the sets that pass the prefix filter, i.e. share a token with the pivot early enough in both sets.

        From the first common token onward, both sets must have enough tokens left to reach the required overlap.
        A block is skipped entirely if the pivot fails this check, and otherwise from the first entry that fails it.
        """
        pivot_tokens = self._tokens_of(pivot)
        block_counts = (
            self.first_block[pivot_tokens + 1] - self.first_block[pivot_tokens]
        )
        blocks = concat_ranges(self.first_block[pivot_tokens], block_counts)
        set_sizes = self.sizes[self.entries[self.blocks[blocks]]]
        min_overlap = self.needed(self.sizes[pivot], set_sizes) - slack
        should_scan = (
            np.repeat(np.arange(len(pivot_tokens), 0, -1), block_counts) >= min_overlap
        )
        blocks = blocks[should_scan]
        last_position = np.clip(set_sizes - min_overlap, -1, set_sizes)[should_scan]
        ends = np.searchsorted(
            self.block_and_position, blocks * self.stride + last_position, side="right"
        )
        # With a low threshold, the slack can cover the whole required overlap, so a set may need no common token.
        is_candidate = self.needed(self.sizes[pivot], self.sizes) <= slack
        is_candidate[
            self.entries[concat_ranges(self.blocks[blocks], ends - self.blocks[blocks])]
        ] = True
        return np.flatnonzero(is_candidate)

    def _change(self, pivot: int, set_id: int) -> np.ndarray:
        """Return each set's overlap with `set_id` minus its overlap with `pivot`, scanning only differing tokens."""
        old = self._tokens_of(pivot)
        new = self._tokens_of(set_id)
        return self._holders(new[~self._among(new, old)]) - self._holders(
            old[~self._among(old, new)]
        )

    def _holders(self, tokens: np.ndarray) -> np.ndarray:
        entry_indices = concat_ranges(
            self.lists[tokens], self.lists[tokens + 1] - self.lists[tokens]
        )
        return np.bincount(self.entries[entry_indices], minlength=len(self.sizes))

    def _among(self, tokens: np.ndarray, other_tokens: np.ndarray) -> np.ndarray:
        self.marked[other_tokens] = True
        is_member = self.marked[tokens]
        self.marked[other_tokens] = False
        return is_member

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self.tokens[self.offsets[set_id] : self.offsets[set_id + 1]]
