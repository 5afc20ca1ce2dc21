"""Estimate password strength as the number of guesses needed by an attacker who knows common password patterns.

The password is split into segments, each a word, date, repeat, keyboard walk or brute-force span, and dynamic
programming finds the minimum-cost segmentation (after Wheeler, "zxcvbn", 2016). Costs are log10 guesses.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Placeholders and common passwords, most likely first. A word's guess count is its rank.
COMMON_WORDS = """
    password changeme example secret none null true false required optional redacted placeholder undefined default
    hidden string token key your my here test admin user root pass login guest demo dummy sample abc qwerty welcome
    letmein iloveyou love monkey dragon master hello sunshine princess football baseball soccer hockey shadow
    superman batman starwars freedom whatever trustno computer internet server database access summer winter spring
    autumn michael jennifer jordan daniel thomas robert charlie hunter ranger killer tiger pepper cookie cheese
    orange banana apple purple silver golden flower angel happy money correct horse battery staple blue red green
    black white dog cat
""".split()

# US keyboard rows as (unshifted keys, shifted keys, indent in half-key widths).
KEYBOARD_LAYOUT = [
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
]

# Per-segment penalty for choosing one of the five pattern types.
SEGMENT_COST = math.log10(5)
# Longer keyboard walks and repeated units are split into multiple segments.
MAX_PATTERN_LENGTH = 32

_KEY_POSITIONS = {
    key: (row, indent + 2 * column, shifted)
    for row, (*layers, indent) in enumerate(KEYBOARD_LAYOUT)
    for shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
}
_NEIGHBOUR_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}
_UNLEET_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ@4310$57!", "abcdefghijklmnopqrstuvwxyzaaeiossti"
)
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
# A regex for each date format, paired with the number of dates that it can represent.
_DATE_PATTERNS = [(re.compile(f"(?=({_YEAR}))"), 200)] + [
    (
        re.compile(rf"(?=({first}({separator}){second}\2{third}))"),
        365 * n_years * n_separators,
    )
    for year, n_years in ((_YEAR, 200), ("[0-9]{2}", 100))
    for first, second, third in (
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
        (year, _MONTH, _DAY),
    )
    for separator, n_separators in (("", 1), ("[-/._]", 4))
]
_REPEAT_PATTERNS = [
    re.compile(rf"(.{{1,{MAX_PATTERN_LENGTH}}}{lazy})\1++", re.DOTALL)
    for lazy in ("?", "")
]


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    cost: float


def character_cost(character: str) -> float:
    """Return the brute-force cost of a character's class: 10 digits, 26 letters per case, 33 symbols or 100 others."""
    if not character.isascii():
        return 2.0
    return math.log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


class GuessCostEstimator:
    """Estimate guess costs for a dictionary attack that tries `words` in order."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS) -> None:
        self.ranks: dict[str, int] = {}
        for rank, word in enumerate(words, 1):
            self.ranks.setdefault(word.translate(_UNLEET_TABLE), rank)
        self.beginnings = {
            word[:length] for word in self.ranks for length in range(1, len(word) + 1)
        }

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum cost of `value` and the corresponding segmentation. Runs in linear time."""
        segments_by_end = defaultdict(list)
        for segment in self.patterns(value):
            segments_by_end[segment.end].append(segment)
        min_costs, backpointers = [0.0], [None]
        brute_force = Segment("brute_force", 0, 0, 0.0)
        for start, char in enumerate(value):
            if min_costs[start] < min_costs[brute_force.start] + brute_force.cost:
                brute_force = Segment("brute_force", start, start, 0.0)
            brute_force = Segment(
                "brute_force",
                brute_force.start,
                start + 1,
                brute_force.cost + character_cost(char),
            )
            candidates = [brute_force, *segments_by_end.pop(start + 1, ())]
            backpointers.append(
                min(
                    candidates,
                    key=lambda segment: min_costs[segment.start] + segment.cost,
                )
            )
            min_costs.append(
                min_costs[backpointers[-1].start] + backpointers[-1].cost + SEGMENT_COST
            )
        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return min_costs[-1], segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Yield the word, date, repeat and keyboard walk matches in `value`, including overlapping ones."""
        yield from self._words(value)
        yield from _find_keyboard_walks(value)
        for date_regex, guesses in _DATE_PATTERNS:
            yield from (
                Segment("date", *match.span(1), math.log10(guesses))
                for match in date_regex.finditer(value)
            )
        for repeat_regex in _REPEAT_PATTERNS:
            for match in repeat_regex.finditer(value):
                count = len(match[0]) // len(match[1])
                yield Segment(
                    "repeat",
                    *match.span(),
                    self.cheapest(match[1])[0] - SEGMENT_COST + math.log10(count),
                )

    def _words(self, value: str) -> Iterator[Segment]:
        """Yield dictionary matches. Each leet substitution or capital doubles the guesses; all caps counts once."""
        normalized = value.translate(_UNLEET_TABLE)
        for start in range(len(value)):
            end = start + 1
            while (
                end <= len(value) and (word := normalized[start:end]) in self.beginnings
            ):
                if word in self.ranks:
                    original = value[start:end]
                    n_capitals = (
                        1 if original.isupper() else sum(map(str.isupper, original))
                    )
                    n_substitutions = sum(
                        a != b for a, b in zip(original.lower(), word)
                    )
                    yield Segment(
                        "word",
                        start,
                        end,
                        math.log10(self.ranks[word] << n_capitals + n_substitutions),
                    )
                end += 1


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys, scored by starting key, length, turns and shift changes."""
    moves = []
    for a, b in pairwise(map(_KEY_POSITIONS.get, value)):
        direction = a and b and (b[0] - a[0], b[1] - a[1])
        moves.append(
            (direction, a[2] != b[2]) if direction in _NEIGHBOUR_OFFSETS else None
        )
    for start in range(len(moves)):
        guesses = len(_KEY_POSITIONS)
        prev_direction = None
        for n_keys, move in enumerate(moves[start : start + MAX_PATTERN_LENGTH - 1], 2):
            if move is None:
                break
            direction, shift_changed = move
            guesses *= (
                1 if direction == prev_direction else len(_NEIGHBOUR_OFFSETS)
            ) * (2 if shift_changed else 1)
            prev_direction = direction
            if n_keys >= 3:
                yield Segment(
                    "keyboard_walk", start, start + n_keys, math.log10(guesses * n_keys)
                )
