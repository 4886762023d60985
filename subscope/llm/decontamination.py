"""Find and remove passages of benchmarks in training texts.

Each batch of texts is one shard.  Stretches of a shard in which every two
neighbouring words also stand next to each other in a benchmark window are
indexed; no window can lie elsewhere.  The windows are then searched backwards
in the shard's index, located, and merged into spans.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from subscope.llm.fm_index import FMIndex
from subscope.llm.textbytes import Words, byte_codes, covered_runs, cut_spans, find_words, slices, utf8

WINDOW_WORDS = 10
#: Benchmark text that is searched for in one pass over the documents.
_BLOCK_BYTES = 16 << 20

#: ASCII letters and digits and everything beyond ASCII.
_IS_WORD = np.zeros(256, bool)
_IS_WORD[np.r_[48:58, 65:91, 97:123, 128:256]] = True
_CODES = byte_codes(fold_case=True)
#: Hits of a text as a column, for Arrow and for Spark.
_NOTES = pa.struct([("items", pa.list_(pa.string())), ("first", pa.list_(pa.int64())), ("last", pa.list_(pa.int64()))])
_NOTES_TYPE = StructType([StructField("items", ArrayType(StringType())), StructField("first", ArrayType(LongType())),
                          StructField("last", ArrayType(LongType()))])


class _Windows(NamedTuple):
    """Distinct windows of benchmark items by length, as word numbers, with the items that hold each."""

    words: np.ndarray
    pairs: np.ndarray
    shortest: int
    by_length: list[tuple[np.ndarray, list[list[str]]]]


def _windows(items: list[tuple[str, str]]) -> _Windows:
    data, offsets = utf8(pa.array([text for _, text in items], pa.string()))
    words = find_words(data, offsets, _IS_WORD, _CODES)
    known, number = np.unique(words.hash, return_inverse=True)
    found: dict[int, dict[tuple, set]] = {}
    for (item, _), a, b in zip(items, words.first[:-1], words.first[1:]):
        size = min(WINDOW_WORDS, int(b - a))
        for i in range(a, b - size + 1) if size else ():
            found.setdefault(size, {}).setdefault(tuple(number[i:i + size].tolist()), set()).add(item)
    by_length = [(np.array(list(x), np.int64) + 1, [sorted(v) for v in x.values()]) for _, x in sorted(found.items())]
    pairs = [(w[:, :-1] * (len(known) + 1) + w[:, 1:]).ravel() for w, _ in by_length]
    return _Windows(known, np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.int64), min(found, default=0), by_length)


def _member(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in the sorted array, and whether it is there."""
    if not len(among):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return at, among[at] == values


class _Hits(NamedTuple):
    """Runs of covered words of a shard, each within one text, and the items found in each text."""

    first: np.ndarray
    last: np.ndarray
    items: list[set[str]]


def _runs(words: Words, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of intervals of words, cut where texts begin."""
    first, last = covered_runs(starts, ends)
    edges = words.first[1:-1]
    inner = edges[(np.searchsorted(first, edges, side="left") > np.searchsorted(last, edges, side="right"))]
    first, last = np.sort(np.r_[first, inner]), np.sort(np.r_[last, inner])
    keep = last > first
    return first[keep], last[keep]


def _search(words: Words, wanted: _Windows) -> _Hits:
    at, known = _member(words.hash, wanted.words)
    number = np.where(known, at + 1, 0)
    neighbours = number[:-1] * (len(wanted.words) + 1) + number[1:]
    joined = known[:-1] & known[1:] & (words.text[:-1] == words.text[1:])
    possible = np.flatnonzero(joined)
    joined[possible] = _member(neighbours[possible], wanted.pairs)[1]
    begin = np.flatnonzero(known & ~np.r_[False, joined][:len(known)])
    end = np.flatnonzero(known & ~np.r_[joined, False][:len(known)]) + 1
    long_enough = end - begin >= max(1, wanted.shortest)
    begin, end = begin[long_enough], end[long_enough]
    starts, ends = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    items: list[set[str]] = [set() for _ in words.first[1:]]
    if len(begin):
        # A run is followed by a zero, here a symbol of its own, which no window contains.
        sizes = end - begin + 1
        word = np.repeat(begin - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
        symbols = number[np.minimum(word, len(number) - 1)] + 1
        symbols[np.cumsum(sizes) - 1] = 1
        index = FMIndex(symbols)
        for windows, holders in wanted.by_length:
            low, high = index.search(windows + 1)
            some = np.flatnonzero(high > low)
            counts = (high - low)[some]
            rows = np.repeat(low[some] - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
            first = word[index.locate(rows)]
            starts.append(first)
            ends.append(first + windows.shape[1])
            for doc, window in set(zip(words.text[first].tolist(), np.repeat(some, counts).tolist())):
                items[doc].update(holders[window])
    return _Hits(*_runs(words, np.concatenate(starts), np.concatenate(ends)), items)


def _noted(words: Words, hits: _Hits) -> pa.Array:
    """Hits as a column, with words counted from each text's first."""
    begin, bounds = words.first, np.searchsorted(hits.first, words.first)
    return pa.array([{"items": list(x), "first": (hits.first[a:b] - at).tolist(), "last": (hits.last[a:b] - at).tolist()}
                     for x, at, a, b in zip(hits.items, begin, bounds[:-1], bounds[1:])], _NOTES)


def _joined(words: Words, hits: _Hits, notes: pa.Array) -> _Hits:
    """Hits together with those noted before."""
    notes = notes.to_pylist()
    starts, ends = (np.concatenate([now, *(np.array(x[key], np.int64) + at for x, at in zip(notes, words.first))])
                    for key, now in (("first", hits.first), ("last", hits.last)))
    return _Hits(*_runs(words, starts, ends), [now | set(x["items"]) for now, x in zip(hits.items, notes)])


def _spans(words: Words, offsets: np.ndarray, hits: _Hits) -> list[list[tuple[int, int]]]:
    """Covered bytes of each text, from its start."""
    spans: list[list[tuple[int, int]]] = [[] for _ in hits.items]
    if len(hits.first):
        doc = words.text[hits.first]
        for d, a, b in zip(doc.tolist(), (words.start[hits.first] - offsets[doc]).tolist(),
                           (words.end[hits.last - 1] - offsets[doc]).tolist()):
            spans[d].append((a, b))
    return spans


def _blocks(benchmark: DataFrame) -> list[_Windows]:
    """The benchmark's windows, in blocks of bounded size."""
    items = benchmark.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(size / _BLOCK_BYTES))
    part = F.pmod(F.xxhash64("text"), F.lit(count))
    return [_windows([tuple(x) for x in items.where(part == i).collect()]) for i in range(count)]


def _search_all(docs: DataFrame, benchmark: DataFrame, schema: StructType | str,
                finish: Callable[[pa.RecordBatch, Words, np.ndarray, _Hits], pa.RecordBatch]) -> DataFrame:
    """What ``finish`` makes of every batch of ``docs`` and its hits.

    All blocks of the benchmark are searched in the unchanged texts.  The hits
    of earlier blocks travel with their row, so the number of blocks and rows
    with equal ids make no difference.
    """
    blocks = _blocks(benchmark)
    width, final = len(docs.columns), len(blocks) - 1
    notes = max(docs.columns, key=len) + "_hits"
    noted = StructType([*docs.schema.fields, StructField(notes, _NOTES_TYPE)])
    for number, wanted in enumerate(blocks):
        def search(batches: Iterator[pa.RecordBatch], wanted: _Windows = wanted, number: int = number) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                data, offsets = utf8(batch.column("text"))
                words = find_words(data, offsets, _IS_WORD, _CODES)
                hits = _search(words, wanted)
                if number:
                    hits, batch = _joined(words, hits, batch.column(notes)), batch.select(list(range(width)))
                yield finish(batch, words, offsets, hits) if number == final else batch.append_column(notes, _noted(words, hits))
        docs = docs.mapInArrow(search, schema if number == final else noted)
    return docs


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of ``docs`` (doc_id, text) that lie in a window of ``benchmark`` (item_id, text).

    One row per document: doc_id, n_words, n_hit, items (whose windows occur, as
    sorted strings) and spans (bytes from start to end of every hit passage).
    A window is ten consecutive words, or all words of a shorter item.  Null and
    wordless texts have no words, null and wordless items no windows.

    The benchmark is searched for in blocks of 16 MB, whose hits are merged by row.
    """
    def finish(batch: pa.RecordBatch, words: Words, offsets: np.ndarray, hits: _Hits) -> pa.RecordBatch:
        covered = np.zeros(batch.num_rows, np.int64)
        np.add.at(covered, words.text[hits.first], hits.last - hits.first)
        spans = [[{"start": a, "end": b} for a, b in x] for x in _spans(words, offsets, hits)]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(covered),
             pa.array([sorted(x) for x in hits.items], pa.list_(pa.string())),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["doc_id", "n_words", "n_hit", "items", "spans"])

    return _search_all(docs.select(F.col("doc_id").cast("long"), "text"), benchmark,
                       "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>",
                       finish)


def remove_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; all columns and rows stay.

    A column n_chars, where there is one, is set to the new length of changed texts.
    """
    def finish(batch: pa.RecordBatch, words: Words, offsets: np.ndarray, hits: _Hits) -> pa.RecordBatch:
        if not len(hits.first):
            return batch
        text, spans = batch.column("text"), _spans(words, offsets, hits)
        new = [cut_spans(t.as_py().encode(), s).decode() if s else t.as_py() for t, s in zip(text, spans)]
        return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(new, text.type))

    docs = _search_all(docs, benchmark, docs.schema, finish)
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs
