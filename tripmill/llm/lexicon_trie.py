"""Fuzzy-match words against a lexicon by intersecting Levenshtein automata with a trie."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from tripmill.llm.words import Vocabulary

# Term length is limited because automaton states with the same edit count share one 32-bit bitmask.
MAX_TERM_LENGTH = 28
_STATE_BITS = 32


class Term(NamedTuple):
    """A lowercase lexicon entry. Matches words within edit distance `edits`, or word prefixes if `stem` is set."""

    text: str
    edits: int = 0
    stem: bool = False


@dataclass
class _TrieNode:
    children: dict[int, _TrieNode] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    most_edits: int = 0


class LexiconTrie:
    """A character trie of terms. Each node stores the maximum edit distance allowed by any term in its subtree."""

    def __init__(self, terms: Sequence[Term]) -> None:
        self.terms, self.root = list(terms), _TrieNode()
        self.alphabet = np.array(
            sorted({ord(letter) for term in terms for letter in term.text}), np.uint32
        )
        for term_id, term in enumerate(terms):
            if (
                not 0 < len(term.text) <= MAX_TERM_LENGTH
                or not 0 <= term.edits < _STATE_BITS - MAX_TERM_LENGTH
            ):
                raise ValueError(
                    f"a term has 1 to {MAX_TERM_LENGTH} letters and allows at most 3 edits: {term}"
                )
            path = [self.root]
            for letter in np.searchsorted(
                self.alphabet, list(map(ord, term.text))
            ).tolist():
                path.append(path[-1].children.setdefault(letter, _TrieNode()))
            path[-1].terms.append(term_id)
            for node in path:
                node.most_edits = max(node.most_edits, term.edits)

    def match(self, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (-1 if none) and edit distance. Ties go to the first term listed.

        Each word has a Levenshtein automaton whose state `(i, e)` means that the letters read so far are within `e`
        edits of the word's first `i` letters. All automata traverse the trie together as bit vectors (Wu and Manber,
        1992), and each is pruned from a branch once it has no active states. Few get past the second letter.
        """
        lengths = np.diff(vocabulary.offsets)
        letter_masks = self._letter_places(vocabulary)
        accept_masks = np.where(
            lengths < _STATE_BITS, 1 << lengths % _STATE_BITS, 0
        ).astype(np.uint32)
        best_match = np.full(len(vocabulary), np.iinfo(np.int64).max)
        initial_states = [
            np.full(len(vocabulary), (2 << edits) - 1, np.uint32)
            for edits in range(self.root.most_edits + 1)
        ]
        stack = [(self.root, np.arange(len(vocabulary)), initial_states)]
        while stack:
            node, word_ids, states = stack.pop()
            for term_id in node.terms:
                term = self.terms[term_id]
                for edits in range(term.edits + 1):
                    accepted = word_ids[
                        (
                            states[edits]
                            if term.stem
                            else states[edits] & accept_masks[word_ids]
                        )
                        != 0
                    ]
                    best_match[accepted] = np.minimum(
                        best_match[accepted], edits << 32 | term_id
                    )
            for letter, child in node.children.items():
                next_states = _advance_states(
                    states[: child.most_edits + 1], letter_masks[letter][word_ids]
                )
                active = np.flatnonzero(next_states[-1] != 0)
                if len(active) == len(word_ids):
                    stack.append((child, word_ids, next_states))
                elif len(active):
                    stack.append(
                        (
                            child,
                            word_ids[active],
                            [state[active] for state in next_states],
                        )
                    )
        matched = best_match < np.iinfo(np.int64).max
        return np.where(matched, best_match & 0xFFFFFFFF, -1), np.where(
            matched, best_match >> 32, 0
        )

    def _letter_places(self, vocabulary: Vocabulary) -> np.ndarray:
        """Return a bitmask per alphabet letter and word, with bit `i` set if the letter is at 1-based position `i`."""
        letter_ids = np.full(
            max(vocabulary.letters.max(initial=0), self.alphabet.max(initial=0)) + 1,
            len(self.alphabet),
        )
        letter_ids[self.alphabet] = np.arange(len(self.alphabet))
        masks = np.zeros((len(self.alphabet) + 1, len(vocabulary)), np.uint32)
        word_ids = np.arange(len(vocabulary))
        lengths = np.diff(vocabulary.offsets)
        for position in range(1, _STATE_BITS):
            word_ids = word_ids[lengths[word_ids] >= position]
            masks[
                letter_ids[
                    vocabulary.letters[vocabulary.offsets[word_ids] + position - 1]
                ],
                word_ids,
            ] |= (
                1 << position
            )
        return masks


def _advance_states(
    states: list[np.ndarray], letter_masks: np.ndarray
) -> list[np.ndarray]:
    """Advance the automata by one letter, applying match, insertion, substitution and deletion transitions."""
    next_states = [states[0] << 1 & letter_masks]
    for fewer_edits, same_edits in zip(states, states[1:]):
        next_states.append(
            same_edits << 1 & letter_masks
            | fewer_edits
            | (fewer_edits | next_states[-1]) << 1
        )
    return next_states
