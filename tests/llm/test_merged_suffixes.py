"""Merged suffix orders against plain grouping."""

from __future__ import annotations

import numpy as np
import pytest

from subscope.llm import merged_suffixes


@pytest.mark.parametrize("shard", [40, 300, 1 << 20])
@pytest.mark.parametrize("length", [10, 18, 50])
def test_groups_are_those_of_equal_prefixes(monkeypatch, shard, length):
    monkeypatch.setattr(merged_suffixes, "_SHARD", shard)
    random = np.random.default_rng(3)
    base = random.integers(1, 4, 200).astype(np.uint8)
    strings = [base[a:a + n] for a, n in zip(random.integers(0, 100, 40), random.integers(1, 100, 40))]
    strings += [random.integers(1, 256, 70).astype(np.uint8), np.array([255], np.uint8)]
    text = np.concatenate([np.r_[x, np.uint8(0)] for x in strings])
    ends = np.cumsum([len(x) + 1 for x in strings])
    order, begins = merged_suffixes.repeated_groups(text, ends, length)
    assert sorted(order) == list(range(len(text)))
    found = {frozenset(group.tolist()) for group in np.split(order, begins[1:])}
    inside = {}
    for start, string in zip(np.r_[0, ends[:-1]], strings):
        for i in range(len(string) - length + 1):
            inside.setdefault(string[i:i + length].tobytes(), set()).add(int(start + i))
    assert {frozenset(x) for x in inside.values()} <= found
