"""Remove passages that also stand in an earlier document.

A passage of 50 bytes is removed from a document if it starts anywhere in a
document with a smaller doc_id.  Documents are dealt into groups, and the work
goes back and forth between groups of documents and buckets of strings:

1. Every 50-byte window has an anchor, the smallest hash of the 16-byte strings
   in it.  Equal windows have equal anchors, so windows whose anchor no other
   document has are unique and drop out.
2. The windows that share an anchor in a row form a piece of text.  Every group
   sends each distinct piece once, with the smallest doc_id that has it, to the
   bucket of its anchor.
3. A bucket merges the suffix orders of its pieces and finds, for every window,
   the smallest doc_id that has it.
4. The groups read the answers and cut their documents.

However many documents share a passage, a bucket gets it once per group.  The
documents are shuffled once; all steps read that shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.dealing import cut_by, group_count, group_number, joined, to_table
from subscope.llm.merged_suffixes import repeated_groups
from subscope.llm.textbytes import byte_codes, covered_runs, hash_spans, mix, utf8

PASSAGE_BYTES = 50
_ANCHOR_BYTES = 16
#: First bytes of a window that must stand elsewhere before it is searched for.
_FIRST_BYTES = 32
_CODES = byte_codes(fold_case=False)
_RADIX = 0x9E3779B97F4A7C15
#: Text of a group of documents, and text per bucket of strings.
_GROUP_BYTES = 2 << 20
_LAST_ID = np.iinfo(np.int64).max
_CHUNK = 1 << 18


def _strings(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every string of ``length`` bytes, a power of two."""
    value, size, radix = _CODES[data], 1, _RADIX
    while size < length:
        value = value[:-size] * np.uint64(radix) + value[size:]
        size, radix = 2 * size, radix * radix % 2**64
    return mix(value)


def _rolling(data: np.ndarray) -> np.ndarray:
    """Smallest 16-byte hash within each 50-byte window of ``data``."""
    value = _strings(data, _ANCHOR_BYTES)
    width, size = PASSAGE_BYTES - _ANCHOR_BYTES + 1, 1
    while 2 * size <= width:
        value, size = np.minimum(value[:-size], value[size:]), 2 * size
    rest = width - size
    return np.minimum(value[:-rest], value[rest:]) if rest else value


class _Group:
    """Texts of a group of documents, and their pieces: first window, windows, document and anchor of each."""

    def __init__(self, docs: pa.Table):
        self.data, self.offsets = utf8(docs.column("text").combine_chunks() if docs.num_rows else pa.array([], pa.string()))
        self.ids = docs.column("doc_id").fill_null(_LAST_ID).to_numpy()
        count = max(0, len(self.data) - PASSAGE_BYTES + 1)
        parts = [_rolling(self.data[a:a + _CHUNK + PASSAGE_BYTES - 1]) for a in range(0, count, _CHUNK)]
        anchors = np.concatenate(parts) if parts else np.empty(0, np.uint64)
        begins, whole = np.zeros(count + 1, bool), np.zeros(count + 1, np.int32)
        begins[1:-1] = anchors[1:] != anchors[:-1]
        ends = np.maximum(self.offsets[1:] - PASSAGE_BYTES + 1, self.offsets[:-1])
        long_enough = ends > self.offsets[:-1]
        for at in (self.offsets[:-1][long_enough], ends[long_enough]):
            begins[at] = True
        whole[self.offsets[:-1][long_enough]] += 1
        np.subtract.at(whole, ends[long_enough], 1)
        start = np.flatnonzero(begins)
        windows = np.diff(np.r_[start, count])
        inside = (np.cumsum(whole)[start] > 0) & (windows > 0)
        self.start, self.windows = start[inside], windows[inside]
        self.anchor = anchors[self.start]
        self.doc = np.searchsorted(self.offsets, self.start, side="right") - 1

    def keep(self, some: np.ndarray) -> None:
        self.start, self.windows, self.anchor, self.doc = (x[some] for x in (self.start, self.windows, self.anchor, self.doc))

    def keys(self) -> np.ndarray:
        """A 64-bit hash of each piece's bytes."""
        return hash_spans(self.data, _CODES, self.start, self.start + self.windows + PASSAGE_BYTES - 1)


_ANCHORS = "bucket long, docs long, anchors binary, shared binary"
_COMMON = "docs long, anchors binary"
_PIECES = "bucket long, docs long, keys binary, first_ids binary, shared binary, sizes binary, bytes binary"
_ANSWERS = "docs long, keys binary, runs binary, windows binary, first_ids binary"


def _send_anchors(buckets: int):
    def send(key: tuple, docs: pa.Table) -> pa.Table:
        """Distinct anchors of a group, and whether two of its documents have them."""
        group = _Group(docs)
        order = np.argsort(group.anchor, kind="stable")
        anchor, doc = group.anchor[order], group.doc[order]
        if not len(anchor):
            return to_table(_ANCHORS, [])
        at = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        last = np.r_[at[1:], len(anchor)] - 1
        anchor, shared = anchor[at], doc[at] != doc[last]
        bucket = (anchor % np.uint64(buckets)).astype(np.int64)
        rows = cut_by(bucket, (anchor >> np.uint64(32)).astype(np.uint32), shared)
        return to_table(_ANCHORS, [(b, key[0].as_py(), *x) for b, x in rows])
    return send


def _find_common(key: tuple, sent: pa.Table) -> pa.Table:
    """The anchors that several documents have, for each group that sent them."""
    anchors, shared = joined(sent, "anchors", "<u4"), joined(sent, "shared", "?")
    sizes = [len(x) for x in sent.column("shared").to_pylist()]
    _, number, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    common = (counts > 1) | (np.bincount(number, shared, len(counts)) > 0)
    keep, groups = common[number], np.repeat(sent.column("docs").to_numpy(), sizes)
    full = anchors[keep].astype(np.uint64) << np.uint64(32) | np.uint64(key[0].as_py())
    return to_table(_COMMON, [(g, *x) for g, x in cut_by(groups[keep], full)])


def _common_pieces(docs: pa.Table, common: np.ndarray, buckets: int) -> tuple[_Group, np.ndarray]:
    """Pieces whose anchor other documents have too, with the bucket of each."""
    group = _Group(docs)
    bucket = group.anchor % np.uint64(buckets)
    short = group.anchor >> np.uint64(32) << np.uint64(32) | bucket
    known = np.sort(common)
    at = np.minimum(np.searchsorted(known, short), max(0, len(known) - 1))
    some = known[at] == short if len(known) else np.zeros(len(short), bool)
    group.keep(some)
    return group, bucket[some].astype(np.int64)


def _send_pieces(buckets: int):
    def send(key: tuple, docs: pa.Table, common: pa.Table) -> pa.Table:
        """Distinct common pieces of a group, with the smallest doc_id that has each and whether others have it too."""
        group, bucket = _common_pieces(docs, joined(common, "anchors", "<u8"), buckets)
        keys, ids = group.keys(), group.ids[group.doc]
        order = np.lexsort((ids, keys, bucket))
        at = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]]) if len(order) else np.empty(0, np.int64)
        shared = np.diff(np.r_[at, len(order)]) > 1
        order = order[at]
        start, size = group.start[order], group.windows[order] + PASSAGE_BYTES - 1
        rows, raw = [], group.data.tobytes()
        texts = np.array([raw[a:a + n] for a, n in zip(start.tolist(), size.tolist())] + [None], object)[:-1]
        bounds = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0, True]) if len(order) else np.zeros(1, np.int64)
        for a, b in zip(bounds[:-1], bounds[1:]):
            rows.append((int(bucket[order[a]]), key[0].as_py(), keys[order[a:b]].tobytes(), ids[order[a:b]].tobytes(),
                         shared[a:b].tobytes(), size[a:b].astype(np.uint32).tobytes(), b"".join(texts[a:b])))
        return to_table(_PIECES, rows)
    return send


def _lay_out(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of ``data`` one after the other, as symbols from 1 with a zero behind each, and the ends of the zeros."""
    end = np.cumsum(size + 1)
    text = np.zeros(int(end[-1]), np.uint8)
    place = np.arange(len(text) - len(size)) - np.repeat(np.cumsum(size) - size, size)
    text[np.repeat(end - size - 1, size) + place] = data[np.repeat(begin, size) + place] + np.uint8(1)
    return text, end


def _places(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` places from each ``begin`` on."""
    return np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())


def _answer(key: tuple, sent: pa.Table) -> pa.Table:
    """For every piece sent that may hold repeats: runs of windows with the smallest doc_id that has them."""
    keys, ids = joined(sent, "keys", "<u8"), joined(sent, "first_ids", "<i8")
    sizes, data = joined(sent, "sizes", "<u4").astype(np.int64), joined(sent, "bytes", "u1")
    _, one, number, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    first = np.full(len(one), _LAST_ID)
    np.minimum.at(first, number, ids)
    size, begin = sizes[one], (np.cumsum(sizes) - sizes)[one]
    # A piece that one document has needs no search if the first bytes of its windows stand nowhere else.
    text, end = _lay_out(data, begin, size)
    windows = size - PASSAGE_BYTES + 1
    _, string, times = np.unique(_strings(text, _FIRST_BYTES)[_places(end - size - 1, windows)], return_inverse=True, return_counts=True)
    open_ = (count > 1) | (np.bincount(number, joined(sent, "shared", "?"), len(one)) > 0)
    open_ |= np.add.reduceat(times[string] > 1, np.cumsum(windows) - windows) > 0
    if not open_.any():
        return to_table(_ANSWERS, [])
    number = np.where(open_, np.cumsum(open_) - 1, -1)[number]
    first, windows = first[open_], windows[open_]
    text, end = _lay_out(data, begin[open_], size[open_])
    at = np.r_[0, end[:-1]]
    order, groups = repeated_groups(text, end, PASSAGE_BYTES)
    owner = np.full(len(text), _LAST_ID)
    window = _places(at, windows)
    owner[window] = np.repeat(first, windows)
    smallest = np.minimum.reduceat(owner[order], groups)
    owner[order] = np.repeat(smallest, np.diff(np.r_[groups, len(order)]))
    owner, piece = owner[window], np.repeat(np.arange(len(at)), windows)
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (piece[1:] != piece[:-1])])
    run_windows, run_owner = np.diff(np.r_[new, len(owner)]), owner[new]
    runs = np.bincount(piece[new], minlength=len(at))
    run_at = np.cumsum(runs) - runs
    rows, done = [], 0
    for docs, blob in zip(sent.column("docs").to_pylist(), sent.column("keys").to_pylist()):
        mine = number[done:done + len(blob) // 8]
        asked = keys[done:done + len(mine)][mine >= 0]
        done, mine = done + len(mine), mine[mine >= 0]
        some = _places(run_at[mine], runs[mine])
        rows.append((docs, asked.tobytes(), runs[mine].astype(np.uint32).tobytes(), run_windows[some].astype(np.uint32).tobytes(),
                     run_owner[some].tobytes()))
    return to_table(_ANSWERS, rows)


def _cut(buckets: int):
    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        """The documents of a group without the passages that earlier documents have."""
        keys = joined(answers, "keys", "<u8")
        runs, windows = (joined(answers, c, "<u4").astype(np.int64) for c in ("runs", "windows"))
        owner, group = joined(answers, "first_ids", "<i8"), _Group(docs)
        # Pieces without an answer are unique.
        order = np.argsort(keys, kind="stable")
        mine = group.keys()
        at = np.minimum(np.searchsorted(keys[order], mine), max(0, len(keys) - 1))
        some = keys[order][at] == mine if len(keys) else np.zeros(len(mine), bool)
        group.keep(some)
        piece = order[at[some]] if len(keys) else np.empty(0, np.int64)
        run_at, count = np.cumsum(runs) - runs, runs[piece]
        run = _places(run_at[piece], count)
        passed = np.cumsum(windows) - windows
        first = np.repeat(group.start - passed[run_at[piece]], count) + passed[run]
        doc = np.repeat(group.doc, count)
        late = owner[run] < group.ids[doc]
        # One more place per document keeps the spans of neighbours apart.
        start = first[late] + doc[late]
        start, end = covered_runs(start, start + windows[run][late] + PASSAGE_BYTES - 1)
        owner_doc = np.searchsorted(group.offsets[:-1] + np.arange(len(group.ids)), start, side="right") - 1
        start, end = start - owner_doc, end - owner_doc
        spans = np.bincount(owner_doc, minlength=len(group.ids))
        removed = np.bincount(owner_doc, end - start, len(group.ids)).astype(np.int64)
        marks = np.zeros(len(group.data) + 1, np.int8)
        np.add.at(marks, start, 1)
        np.subtract.at(marks, end, 1)
        left = group.data[np.cumsum(marks[:-1], dtype=np.int8) == 0].tobytes()
        sizes = np.diff(group.offsets) - removed
        kept = [left[e - n:e] for e, n in zip(np.cumsum(sizes).tolist(), sizes.tolist())]
        text = docs.column("text").to_pylist()
        text = [k.decode(errors="ignore") if r else t for k, r, t in zip(kept, removed.tolist(), text)]
        docs = docs.drop_columns(["docs"])
        docs = docs.set_column(docs.schema.get_field_index("text"), "text", pa.array(text, pa.string()))
        for name, values in (("n_bytes", np.diff(group.offsets)), ("n_removed", removed), ("n_spans", spans)):
            docs = docs.append_column(name, pa.array(values.astype(np.int64)))
        return docs.append_column("kept", pa.array(kept, pa.binary()))
    return cut


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without passages of earlier documents.

    ``text`` loses every byte covered by a 50-byte string that also starts in a
    document with a smaller doc_id; characters cut in half go as a whole.  New
    columns: n_bytes of the whole text, n_removed, n_spans (maximal removed
    runs) and ``kept``, the exact bytes that are left.  They, and ``docs``,
    replace columns of the same names.  A null text stays null and counts as
    empty.  Rows with the same doc_id don't cut each other; rows without one
    count as later than all others.
    """
    count = group_count(docs, _GROUP_BYTES)
    docs = docs.drop("docs", "n_bytes", "n_removed", "n_spans", "kept").withColumn("doc_id", F.col("doc_id").cast("long"))
    dealt = docs.withColumn("docs", group_number(count))
    groups = dealt.groupBy("docs")
    common = groups.applyInArrow(_send_anchors(count), _ANCHORS).groupBy("bucket").applyInArrow(_find_common, _COMMON)
    pieces = groups.cogroup(common.groupBy("docs")).applyInArrow(_send_pieces(count), _PIECES)
    answers = pieces.groupBy("bucket").applyInArrow(_answer, _ANSWERS)
    schema = docs.schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return groups.cogroup(answers.groupBy("docs")).applyInArrow(_cut(count), schema)
