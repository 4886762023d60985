"""Remove runs of words that stand anywhere else too, by prefix-partitioned suffix trees.

The suffixes of all texts, one from each word on and 35 words deep, are dealt
into small trees by their first words.  How many words that takes differs:

1. One in eight sequences of seven words is a mark.  The texts, in groups of a
   few megabytes, report their marks, which are counted.
2. A suffix with a mark that nothing else has is unique and drops out.  Of the
   others, the prefix runs to the end of the first mark that few places have, or over
   all 35 words if there is none.  So a prefix grows until its tree fits in
   memory, whatever texts have in common.
3. Each group sends its distinct suffixes to the trees of their prefixes.  An
   edge of a tree is seven words.  The inner nodes five edges deep are the
   repeated runs; longer repeats are chains of them.
4. The groups get back which suffixes are repeated and cut their texts.

Equal suffixes travel once per group however often they occur, so a text that
many documents copy or a very common line costs little.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.dealing import cut_by, group_count, group_number, joined, to_table
from subscope.llm.textbytes import byte_codes, find_words, hash_spans, mix, utf8

#: Words of an edge, edges of a run, and words of a run.
_EDGE, _EDGES = 7, 5
RUN_WORDS = _EDGE * _EDGES
_MARKED = np.uint64(8)
#: Places from which on a mark does not end a prefix.
_FREQUENT = 10_000
#: Text of a group of documents, and text per tree and per table of marks.
_GROUP_BYTES, _TREE_BYTES = 2 << 20, 4 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_CODES = byte_codes(fold_case=False)
_FACTORS = mix(np.arange(21, 21 + _EDGE, dtype=np.uint64)) | np.uint64(1)

_MARKS = "tree long, docs long, marks binary, places binary"
_KNOWN = "docs long, shared binary, frequent binary"
_SUFFIXES = "tree long, docs long, edges binary, places binary"
_REPEATED = "docs long, suffixes binary"


class _Group(NamedTuple):
    """Word hashes of a group of texts, the hash of the edge from each word on, and whether a suffix begins there."""

    first: np.ndarray
    words: np.ndarray
    edges: np.ndarray
    full: np.ndarray


def _read(docs: pa.Table) -> _Group:
    data, offsets = utf8(docs.column("text").cast(pa.large_string()).combine_chunks())
    words = find_words(data, offsets, _IS_WORD, _CODES)
    count = len(words.hash)
    padded = np.r_[words.hash, np.zeros(_EDGE, np.uint64)]
    edges = mix(sum(padded[j:count + j] * _FACTORS[j] for j in range(_EDGE)))
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(count)
    return _Group(words.first, words.hash, edges, left >= RUN_WORDS)


def _marked(group: _Group) -> np.ndarray:
    """Where the marks of suffixes begin."""
    inside = np.zeros(len(group.full) + RUN_WORDS, bool)
    starts = np.flatnonzero(group.full)
    # A text's last suffix holds the edges that begin up to four edges further on.
    inside[starts] = True
    last = starts[np.r_[np.diff(starts) > 1, True]] if len(starts) else starts
    for step in range(1, RUN_WORDS - _EDGE + 1):
        inside[last + step] = True
    return np.flatnonzero(inside[:len(group.full)] & (group.edges % _MARKED == 0))


def _suffix_edges(group: _Group, starts: np.ndarray) -> np.ndarray:
    """The five edges of each suffix, in 32 bits each."""
    return np.stack([group.edges[starts + e * _EDGE] >> np.uint64(32) for e in range(_EDGES)], axis=1).astype(np.uint32)


def _names(edges: np.ndarray) -> np.ndarray:
    """One 64-bit name per suffix, from its edges."""
    name = np.zeros(len(edges), np.uint64)
    for e in range(_EDGES):
        name = mix(name + edges[:, e] + np.uint64(e + 1))
    return name


def _send_marks(trees: int):
    def send(key: tuple, docs: pa.Table) -> pa.Table:
        group = _read(docs)
        marks, places = np.unique(group.edges[_marked(group)], return_counts=True)
        tree = (marks // _MARKED % np.uint64(trees)).astype(np.int64)
        return to_table(_MARKS, [(t, key[0].as_py(), *x) for t, x in cut_by(tree, marks, places.astype(np.uint32))])
    return send


def _count_marks(key: tuple, sent: pa.Table) -> pa.Table:
    """Tell each group which of its marks stand in several places, and which of them in very many."""
    marks, places = joined(sent, "marks", "<u8"), joined(sent, "places", "<u4")
    docs = np.repeat(sent.column("docs").to_numpy(), [len(x) // 8 for x in sent.column("marks").to_pylist()])
    _, number = np.unique(marks, return_inverse=True)
    total = np.bincount(number, places)[number]
    shared = total > 1
    return to_table(_KNOWN, [(d, m, f) for d, (m, f) in cut_by(docs[shared], marks[shared], total[shared] >= _FREQUENT)])


def _send_suffixes(trees: int):
    def send(key: tuple, docs: pa.Table, known: pa.Table) -> pa.Table:
        group = _read(docs)
        at = _marked(group)
        shared, frequent = joined(known, "shared", "<u8"), joined(known, "frequent", "?")
        order = np.argsort(shared)
        shared, frequent = np.append(shared[order], ~np.uint64(0)), np.append(frequent[order], False)
        found = np.searchsorted(shared, group.edges[at])
        is_shared = shared[found] == group.edges[at]
        count, reach = len(group.words), RUN_WORDS - _EDGE + 1
        alone = np.zeros(count + 1, np.int64)
        alone[at[~is_shared] + 1] = 1
        alone = np.cumsum(alone)
        starts = np.flatnonzero(group.full)
        starts = starts[alone[starts + reach] == alone[starts]]
        edges = _suffix_edges(group, starts)
        _, one, places = np.unique(_names(edges), return_index=True, return_counts=True)
        order = np.argsort(one)
        one, places = one[order], places[order]
        starts = starts[one]
        ending = np.append(at[is_shared & ~frequent[found]], count + RUN_WORDS)
        prefix = ending[np.searchsorted(ending, starts)] + _EDGE
        prefix = np.where(prefix <= starts + RUN_WORDS, prefix, starts + RUN_WORDS)
        tree = (hash_spans(np.arange(count), group.words, starts, prefix) % np.uint64(trees)).astype(np.int64)
        return to_table(_SUFFIXES, [(t, key[0].as_py(), *x) for t, x in cut_by(tree, edges[one], places.astype(np.uint32))])
    return send


def deep_nodes(edges: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which suffixes lie below a node of full depth that stands for at least two places.

    The tree is its leaves in order, and the edges that each shares with the leaf before it.
    """
    order = np.lexsort(edges.T[::-1])
    leaves = edges[order]
    depth = np.cumprod(leaves[1:] == leaves[:-1], axis=1).sum(axis=1)
    node = np.cumsum(np.r_[0, depth < edges.shape[1]])
    found = np.empty(len(order), bool)
    found[order] = (np.bincount(node, places[order]) > 1)[node]
    return found


def _search_tree(key: tuple, sent: pa.Table) -> pa.Table:
    """Tell each group which of its suffixes are repeated."""
    edges = joined(sent, "edges", "<u4").reshape(-1, _EDGES)
    docs = np.repeat(sent.column("docs").to_numpy(), [len(x) // 4 for x in sent.column("places").to_pylist()])
    deep = deep_nodes(edges, joined(sent, "places", "<u4"))
    return to_table(_REPEATED, [(d, *x) for d, x in cut_by(docs[deep], _names(edges[deep]))])


def _cut(key: tuple, docs: pa.Table, found: pa.Table) -> pa.Table:
    group = _read(docs)
    starts = np.flatnonzero(group.full)
    starts = starts[np.isin(_names(_suffix_edges(group, starts)), joined(found, "suffixes", "<u8"))]
    change = np.zeros(len(group.words) + 1, np.int64)
    change[starts] += 1
    change[starts + RUN_WORDS] -= 1
    kept = np.cumsum(change[:-1]) == 0
    left = np.r_[0, np.cumsum(kept)]
    n_words = np.diff(group.first)
    removed = n_words - np.diff(left[group.first])
    texts = []
    for text, cut, a, b in zip(docs.column("text"), removed.tolist(), group.first[:-1], group.first[1:]):
        words = (text.as_py() or "").encode().split()
        texts.append(b" ".join([w for w, keep in zip(words, kept[a:b].tolist()) if keep] if cut else words))
    return pa.table({"doc_id": docs.column("doc_id"), "n_words": n_words, "n_removed": removed,
                     "kept": pa.array(texts, pa.binary()).cast(pa.string())})


def remove_repeated_runs(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without any 35 consecutive words that also start anywhere else.

    Columns: doc_id, n_words, n_removed and ``kept``, the words that are left,
    joined by single spaces.  All places of a repeated run lose it, also within
    one document and in repeated rows; runs are judged on the whole texts, not
    on what is left.  Words are what white space (ASCII) separates.  A null text
    has no words.  Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    groups, trees = group_count(docs, _GROUP_BYTES), group_count(docs, _TREE_BYTES)
    dealt = docs.withColumn("docs", group_number(groups)).groupBy("docs")
    known = dealt.applyInArrow(_send_marks(trees), _MARKS).groupBy("tree").applyInArrow(_count_marks, _KNOWN)
    suffixes = dealt.cogroup(known.groupBy("docs")).applyInArrow(_send_suffixes(trees), _SUFFIXES)
    repeated = suffixes.groupBy("tree").applyInArrow(_search_tree, _REPEATED)
    return dealt.cogroup(repeated.groupBy("docs")).applyInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")
