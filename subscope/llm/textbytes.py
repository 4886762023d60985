"""Text columns as flat byte arrays, so that whole batches are handled by numpy.

A batch of texts is one array of UTF-8 bytes plus offsets.  Words are found and
hashed for the whole batch at once; nothing here loops over characters or words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SLICE_BYTES = 1 << 20
#: Bytes that are hashed at a time, and the most powers that are kept for the next call.
_HASH_BYTES, _KEPT_POWERS = 1 << 17, 1 << 18
_powers: dict[int, np.ndarray] = {}


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or a single longer text."""
    for batch in batches:
        ends = np.cumsum(_lengths(batch.column(text)))
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def _lengths(column: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and where each text starts (with the end as the last entry); null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_codes(fold_case: bool) -> np.ndarray:
    """A random 64-bit code per byte value; with ``fold_case`` A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _RADIX)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def _power(base: np.uint64, count: int) -> np.ndarray:
    """base ** 0, 1, 2 ... modulo 2 ** 64."""
    have = _powers.get(int(base))
    if have is None or len(have) < count:
        steps = np.full(max(count, _KEPT_POWERS), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps)
        if len(have) == _KEPT_POWERS:
            _powers[int(base)] = have
    return have[:count]


def hash_spans(data: np.ndarray, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the symbols from each start to its end, wherever they stand; starts must ascend.

    It is a polynomial in the symbols' codes, taken from running sums, so its
    cost does not depend on lengths.  The sums are made for one stretch of data
    at a time, so memory does not grow with it.
    """
    found, first = np.empty(len(start), np.uint64), 0
    while first < len(start):
        base = int(start[first])
        last = int(np.searchsorted(start, base + _HASH_BYTES))
        begin, stop = start[first:last] - base, end[first:last] - base
        size = int(stop.max())
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[base:base + size]] * _power(_RADIX, size), out=sums[1:])
        found[first:last] = (sums[stop] - sums[begin]) * _power(_INVERSE, size + 1)[begin]
        first = last
    return mix(found)


class Words(NamedTuple):
    """Words of a batch: first byte, end byte, text number, 64-bit hash; and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, codes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` (a table of 256 booleans) within each text."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    begins[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = hash_spans(data, codes, start, end)
    first = np.searchsorted(start, offsets)
    return Words(start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), hashes, first)


def cut_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The bytes outside ``spans`` (sorted, disjoint)."""
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at:start])
        at = end
    kept.append(data[at:])
    return b"".join(kept)


def covered_runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of intervals as disjoint runs in ascending order; touching intervals are joined."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, starts[1:] > reach[:-1]]
    return starts[new], reach[np.r_[np.flatnonzero(new)[1:] - 1, len(starts) - 1]]
