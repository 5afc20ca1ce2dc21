"""Tests for secret scanning, checking guess costs against exhaustive segmentation. All credentials are fake."""

import random
import re
from hashlib import sha256

import pytest
from tests.llm.corpora import documents
from tripmill.llm.guess_cost import SEGMENT_COST, GuessCostEstimator, character_cost


def enumerate_segmentation_costs(value, patterns, start=0):
    if start == len(value):
        yield 0.0
    spans = [
        (end, sum(map(character_cost, value[start:end])))
        for end in range(start + 1, len(value) + 1)
    ]
    for end, cost in spans + [
        (match.end, match.cost) for match in patterns if match.start == start
    ]:
        yield from (
            cost + SEGMENT_COST + suffix_cost
            for suffix_cost in enumerate_segmentation_costs(value, patterns, end)
        )


def test_segmentation_has_minimum_cost():
    rng = random.Random(0)
    estimator = GuessCostEstimator()
    for _ in range(60):
        value = "".join(
            rng.choices(
                ["Cat", "l0ve", "1987", "qwe", "r", "77", "7", "é", "#", "abab"], k=4
            )
        )[:11]
        cost, segments = estimator.cheapest(value)
        assert cost == pytest.approx(
            min(enumerate_segmentation_costs(value, list(estimator.patterns(value))))
        )
        assert cost == pytest.approx(
            sum(segment.cost + SEGMENT_COST for segment in segments)
        )
        assert (
            "".join(value[segment.start : segment.end] for segment in segments) == value
        )


def test_detects_all_five_pattern_types():
    expected = {
        "word": "Dr@gon",
        "date": "24.12.1999",
        "keyboard_walk": "zxcvbn",
        "brute_force": "Q7m",
    }
    expected["repeat"] = "k9" * 5
    value = "".join(expected.values())
    assert {
        segment.pattern: value[segment.start : segment.end]
        for segment in GuessCostEstimator().cheapest(value)[1]
    } == expected
    assert GuessCostEstimator().cheapest("") == (0, [])
    assert GuessCostEstimator().cheapest("ab" * 50_000)[0] < 10


def find_reference_matches(text):
    """Return the full matches of each secret pattern, checking minimum lengths after the regex match."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]
