"""Repeated strings across shards, from merged Burrows-Wheeler transforms.

Every shard sorts its own suffixes once.  To merge shards, only the interleave is
computed: which shard each row of the common order comes from.  It starts with
the shards one after the other and is refined by distributing its rows by the
eight symbols before them, which makes it right for eight more symbols per
round.  Rows that are separated in a round differ within that many symbols, so
the rounds also give the common prefixes, and with them the intervals of
repeated strings.
"""

from __future__ import annotations

import numpy as np

#: Symbols that a shard's transform covers; a sort of this size stays in the processor's cache.
_SHARD = 1 << 18
_STEP = 8


def _order(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable order of ranks below 2 ** 32, and the ranks in that order.

    Sorting rank and position as one number is much faster than argsort.
    """
    keys = ranks.astype(np.uint64) << np.uint64(32) | np.arange(len(ranks), dtype=np.uint64)
    keys.sort()
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), (keys >> np.uint64(32)).astype(np.uint32)


def _pair_ranks(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense ranks of pairs, and their order."""
    order, _ = _order(second)
    then, ordered = _order(first[order])
    order = order[then]
    other = second[order]
    new = (ordered[1:] != ordered[:-1]) | (other[1:] != other[:-1])
    ranks = np.empty(len(order), np.uint32)
    ranks[order] = np.r_[0, np.cumsum(new)]
    return ranks, order


def _grams(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The four symbols from each position on, and the four after those; the text is a ring."""
    ring, four = np.r_[text, np.resize(text, _STEP)].astype(np.uint32), np.uint32(0)
    for i in range(4):
        four = four << np.uint32(8) | ring[i:len(text) + 4 + i]
    return four[:len(text)], four[4:]


def repeated_groups(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Group all positions of ``text`` by the ``length`` symbols that follow.

    ``text`` is strings of symbols from 1 to 255, each followed by a zero;
    ``ends`` are the positions after the zeros.  Returns the positions in sorted
    order and where in that order each group of equal prefixes begins.
    ``length`` is from 9 to 64, and 0 to 4 more than a multiple of 8.
    """
    bounds = [0]
    while bounds[-1] < len(text):
        last = np.searchsorted(ends, bounds[-1] + _SHARD, side="right") - 1
        bounds.append(int(max(ends[max(last, 0)], ends[np.searchsorted(ends, bounds[-1], side="right")])))
    shards = list(zip(bounds[:-1], bounds[1:]))
    high, low = (np.concatenate(x) for x in zip(*(_grams(text[a:b]) for a, b in shards)))
    eight, _ = _pair_ranks(high, low)
    del low

    orders, before = [], []
    for a, b in shards:
        ranks, size = eight[a:b], _STEP
        while size < length:
            ranks, order = _pair_ranks(ranks, np.roll(ranks, -size))
            size *= 2
        orders.append(order + a)
        # The transform holds the eight symbols before each suffix, as one.
        before.append(eight[a:b][order - _STEP] if b - a >= _STEP else eight[a:b][(order - _STEP) % (b - a)])
    symbols, positions = np.concatenate(before), np.concatenate(orders)
    del before, orders, eight
    shard = np.repeat(np.arange(len(shards), dtype=np.int64), [b - a for a, b in shards])
    row, begins = np.arange(len(text)), np.zeros(len(text), bool)
    rest = length % _STEP
    for turn in range(length // _STEP + bool(rest)):
        if turn == length // _STEP:
            # What is missing to the full length are the few symbols right before each suffix.
            near = np.empty_like(high)
            for a, b in shards:
                near[a:b] = np.roll(high[a:b], rest) >> np.uint32(8 * (4 - rest))
            symbols = near[positions]
        merged = np.empty_like(symbols)
        merged[row] = symbols
        order, merged = _order(merged)
        # Block and shard of a row travel together.
        both = (np.cumsum(begins) << 16 | shard)[order]
        block, shard = both >> 16, both & 0xFFFF
        begins[1:] = (merged[1:] != merged[:-1]) | (block[1:] != block[:-1])
        if len(shards) > 1:
            row = np.argsort(shard.astype(np.uint16 if len(shards) > 256 else np.uint8), kind="stable")
    begins[:1] = True
    found = np.empty_like(positions)
    found[row] = positions
    return found, np.flatnonzero(begins)
