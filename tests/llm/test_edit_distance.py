"""Test edit distance thresholds on synthetic strings too long for the full DP table."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from clickspark.llm import edit_distance as distances
from clickspark.llm.edit_distance import edit_distance, pairs_within_edits, within_edits


def test_long_shifted_copy_matches_despite_edited_anchors():
    letters = random.Random(0).choices("abcdefgh", k=21_000)
    left = "".join(letters[:20_000])
    letters[10_005] = letters[6_670] = "x"
    right = "".join(letters[1000:])
    assert within_edits(left, right, 3000)
    distance = edit_distance(left, right)
    assert within_edits(left, right, distance) and not within_edits(
        left, right, distance - 1
    )


def test_banded_check_matches_full_edit_distance(monkeypatch):
    monkeypatch.setattr(distances, "_STRIP_CHARS", 3)
    rng = random.Random(0)
    for _ in range(300):
        left, right = (
            "".join(rng.choices("abé", k=rng.randrange(30))) for _ in range(2)
        )
        distance = edit_distance(left, right)
        for limit in range(abs(len(left) - len(right)), 30):
            assert distances._within_band(left, right, limit) == (distance <= limit)


@pytest.mark.parametrize("n_chars", [3, 64, 130, 700])
def test_batched_check_matches_exact_distances(monkeypatch, n_chars):
    monkeypatch.setattr(distances, "within_edits", None)
    monkeypatch.setattr(distances, "_FEWEST_PAIRS", -100)
    rng = random.Random(n_chars)
    strings = ["".join(rng.choices("abé ", k=n_chars))]
    for _ in range(25):
        string = rng.choice(strings)
        for _ in range(3):
            pos = rng.randint(0, len(string))
            insertion = "".join(rng.choices("ab", k=9))
            string = (
                string[:pos]
                + insertion[: rng.randrange(9)]
                + string[pos + rng.randrange(9) :]
            )
        strings.append(string)
    left, right = np.array(list(itertools.combinations(range(len(strings)), 2))).T
    exact = np.array(
        [edit_distance(strings[a], strings[b]) for a, b in zip(left, right)]
    )
    for limits in (
        exact,
        exact - 1,
        *(np.full(len(exact), limit) for limit in range(0, 40, 3)),
    ):
        assert (
            pairs_within_edits(strings, left, right, limits) == (exact <= limits)
        ).all()


def test_few_long_pairs_are_batched_with_shorter_pairs(monkeypatch):
    rng = random.Random(0)
    strings = [
        "".join(rng.choices("abcé ", k=n_chars)) for n_chars in range(400, 1000, 5)
    ]
    strings += [string[9:].replace("aa", "b") for string in strings]
    left, right = np.arange(len(strings)).reshape(2, -1)
    exact = np.array(
        [edit_distance(strings[a], strings[b]) for a, b in zip(left, right)]
    )
    monkeypatch.setattr(distances, "within_edits", None)
    assert (
        pairs_within_edits(strings, left, right, exact - left % 2) == (left % 2 == 0)
    ).all()
