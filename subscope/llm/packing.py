"""Pack documents into training sequences of a fixed length, keeping their order.

Where sequences end is chosen by dynamic programming over the ends of documents
and sentences: the total of padding tokens and penalties for cut documents is
minimal.  The best predecessor of every possible end lies within one sequence
length before it, so a monotone queue finds it in constant time.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.encoding import encoder
from subscope.llm.textbytes import slices

#: What a cut costs, in padding tokens: between sentences, and inside one.
SENTENCE_CUT, WORD_CUT = 8, 64
#: A cut inside a sentence is considered at every so many tokens.
_WORD_STEP = 256
#: Tokens that are packed together, and bytes of text encoded at a time; they bound a task's memory.
_STRETCH, _SLICE = 1_000_000, 4 << 20

_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
           "sequence_id long, offset long, tokens array<int>")


def _last_lengths(rest: int, length: int) -> list[int]:
    """Lengths of the sequences that end a stretch.

    A sequence whose length is a power of two needs no padding, so the rest is
    cut into powers of two where that costs less than padding it.
    """
    powers = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    return powers if (len(powers) - 1) * WORD_CUT < length - rest else [rest]


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Ends of sequences of at most ``length`` tokens, chosen from ``places``.

    ``places`` are ascending token positions no more than ``length`` apart that
    end with the last token; ``penalties`` is the cost of a cut at each.  The
    cost of a sequence is its padding.
    """
    position, cost = [0, *places.tolist()], [0.0, *penalties.tolist()]
    best, before = [0.0] * len(position), [0] * len(position)
    queue = deque([0])
    for j in range(1, len(position)):
        at = position[j]
        while at - position[queue[0]] > length:
            queue.popleft()
        i = queue[0]
        before[j], best[j] = i, best[i] + length - (at - position[i]) + cost[j]
        key = best[j] + at
        while queue and best[queue[-1]] + position[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    end = position[-1]
    first = int(np.searchsorted(np.array(position), end - length))
    lasts = {i: _last_lengths(end - position[i], length) for i in range(first, len(position) - 1)}
    waste = {i: best[i] + (length - x[0] if len(x) == 1 and x[0] & (x[0] - 1) else (len(x) - 1) * WORD_CUT)
             for i, x in lasts.items()}
    i = min(waste, key=waste.get)
    tail = (position[i] + np.cumsum(lasts[i])).tolist()
    cuts = []
    while i:
        cuts.append(position[i])
        i = before[i]
    return cuts[::-1] + tail


def _pack(doc_ids: list, encoded: list[bytes], stops: np.ndarray, length: int, first: int, tokens: bool) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(encoded), "<u4")
    ends = np.cumsum([len(x) // 4 for x in encoded])
    begins = np.r_[0, ends[:-1]]
    penalty = np.full(len(ids) + 1, -1, np.int32)
    penalty[_WORD_STEP::_WORD_STEP] = WORD_CUT
    penalty[1:][stops[ids]] = SENTENCE_CUT
    penalty[ends] = 0
    penalty[0] = -1
    places = np.flatnonzero(penalty >= 0)
    cuts = np.array(choose_cuts(places, penalty[places], length))
    at = np.union1d(np.r_[0, cuts[:-1]], begins)
    size = np.diff(np.r_[at, len(ids)])
    doc = np.searchsorted(ends, at, side="right")
    sequence = np.searchsorted(cuts, at, side="right")
    raw = ids.tobytes()
    columns = [pa.array([doc_ids[i] for i in doc], pa.int64()), pa.array(at - begins[doc]), pa.array(size),
               pa.array([zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(at.tolist(), size.tolist())], pa.int64()),
               pa.array((ends - begins)[doc]), pa.array(sequence + first), pa.array(at - np.r_[0, cuts][sequence])]
    held = pa.ListArray.from_arrays(np.r_[at, len(ids)].astype(np.int32), ids.astype(np.int32)) if tokens \
        else pa.nulls(len(at), pa.list_(pa.int32()))
    return pa.RecordBatch.from_arrays([*columns, held], [x.split()[0] for x in _PIECES.split(", ")])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, tokens: bool = True) -> DataFrame:
    """Pack whole documents into sequences of at most ``length`` tokens, one row per piece.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A
    document's tokens are those of ``tokenizer`` (a file for the tokenizers
    library) and then ``end_id``, which also stands alone for null and empty
    texts.  Every token is in exactly one piece.  Pieces with the same
    ``sequence_id`` lie one after the other at ``offset``.  Sequences are meant
    to be padded to ``length`` unless their length is a power of two.  An empty
    table has no pieces.  Rows with equal or null ids are separate documents.

    Each input partition is packed on its own, so nothing is shuffled.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        names = {i: t.removesuffix("</w>") for t, i in encode.tokenizer.get_vocab().items()}
        stops = np.zeros(max(max(names), end_id) + 1, bool)
        stops[[i for i, t in names.items() if t and not t.strip(".!?")]] = True
        end, made = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId() << 33
        doc_ids, encoded, size = [], [], 0
        for batch in slices(batches, "text", _SLICE):
            doc_ids += batch.column("doc_id").to_pylist()
            new = [x + end for x in encode.encode(batch.column("text"))]
            encoded, size = encoded + new, size + sum(map(len, new)) // 4
            if size >= _STRETCH:
                yield (out := _pack(doc_ids, encoded, stops, length, made, tokens))
                made = out.column("sequence_id")[-1].as_py() + 1
                doc_ids, encoded, size = [], [], 0
        if encoded:
            yield _pack(doc_ids, encoded, stops, length, made, tokens)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _PIECES)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
