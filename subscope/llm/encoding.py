"""Token ids of whole texts from a public tokenizer file, fast enough for large corpora."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from subscope.llm.textbytes import utf8

#: Parts of texts that a worker process remembers, and the bytes of the longest that it does.
_REMEMBERED, _LONGEST = 500_000, 64
#: Words encoded as one text, and texts in one call, which bounds the memory for their results.
_WORDS, _BATCH = 200, 50

_LETTER, _SIGN, _SOLID = (np.zeros(256, bool) for _ in range(3))
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SIGN[[x for x in b"!#$%&()*+,-./:;<=>?@" + b'"']] = True
_SOLID[33:] = True
_SOLID[127] = False
#: White space beyond ASCII, as UTF-8 bytes read as one number.
_BLANKS = [int.from_bytes(chr(x).encode()) for x in range(128, 0x3001) if chr(x).isspace()]
_BLANK_LEADS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])

# Spark already keeps every core busy.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


def cut_parts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that no token crosses a cut; the end is the last entry.

    The supported tokenizers never form a token across a single space or line
    feed, nor across the border of a word and punctuation.  A space belongs to
    what follows it.  Beside other white space, apostrophes, digits and letters
    beyond ASCII the rules are less simple, so nothing is cut there.
    """
    n = len(data)
    padded = np.r_[data, np.zeros(2, np.uint8)]
    solid = _SOLID[padded]
    lead = np.flatnonzero(_BLANK_LEADS[data])
    two = padded[lead].astype(np.int64) << 8 | padded[lead + 1]
    three = two << 8 | padded[np.minimum(lead + 2, n)]
    for length, blank in ((2, lead[np.isin(two, _BLANKS)]), (3, lead[np.isin(three, _BLANKS)])):
        for i in range(length):
            solid[blank + i] = False
    cut = np.zeros(n + 1, bool)
    letter, sign = _LETTER[data], _SIGN[data]
    cut[1:-1] = letter[:-1] & sign[1:] | sign[:-1] & letter[1:]
    feed = data == 10
    single = np.flatnonzero(solid[:n - 1] & ((data == 32) | feed)[1:] & solid[2:n + 1]) + 1 if n > 1 else np.empty(0, np.int64)
    cut[single] = True
    cut[single[feed[single]] + 1] = True
    cut[offsets] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts as ``Tokenizer.encode(..., add_special_tokens=False)`` does.

    Texts are cut into parts that have their tokens to themselves.  Each distinct
    part of a batch is looked up once, and only those not seen before are encoded.
    The string of an added token such as an end mark becomes that token wherever
    it stands; what lies before and after it is encoded as if it were a text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}
        added = sorted((x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self._added = [re.compile(b"|".join(map(re.escape, added)))] if added else []
        vocabulary = self.tokenizer.get_vocab()
        self._marks_ends = any(x.endswith("</w>") for x in vocabulary)
        #: Tokens that end a word, or those that begin with a space if the vocabulary doesn't mark ends.
        self._edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self._edge[[i for x, i in vocabulary.items() if (x.endswith("</w>") if self._marks_ends else x[0] == "\u0120")]] = True

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where texts can be cut; every added token is a part of its own."""
        found = np.array([x.span() for p in self._added for x in p.finditer(data)], np.int64).reshape(-1, 2)
        text = np.searchsorted(offsets, found[:, 0], side="right")
        found = found[found[:, 1] <= offsets[text]]  # no token reaches into the next text
        if not len(found):
            return cut_parts(data, offsets)
        cuts = cut_parts(data, np.union1d(offsets, found))
        return cuts[np.searchsorted(found[:, 0], cuts) <= np.searchsorted(found[:, 1], cuts, side="right")]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        found = []
        for at in range(0, len(texts), _BATCH):
            found += [x.ids for x in self.tokenizer.encode_batch_fast(texts[at:at + _BATCH], add_special_tokens=False)]
        return found

    def _new(self, parts: list[bytes]) -> dict[bytes, bytes]:
        """Ids of parts; words after a space go many at a time, which saves most of the cost of a call."""
        texts = [x.decode() for x in parts]
        words = [x for x in texts if x[0] == " " and x[1:].isalpha()]
        alone, found = [x for x in texts if x[0] != " " or not x[1:].isalpha()], {}
        groups = [words[i:i + _WORDS] for i in range(0, len(words), _WORDS)]
        for group, ids in zip(groups, self._ids(["".join(x) for x in groups])):
            ids = np.array(ids, "<u4")
            edges = np.flatnonzero(self._edge[ids]) + self._marks_ends
            if len(edges) != len(group):  # some letter became more than one word
                alone += group
                continue
            bounds, raw = (4 * (np.r_[0, edges] if self._marks_ends else np.r_[edges, len(ids)])).tolist(), ids.tobytes()
            found.update(zip(group, [raw[a:b] for a, b in zip(bounds[:-1], bounds[1:])]))
        found.update(zip(alone, [np.array(x, "<u4").tobytes() for x in self._ids(alone)]))
        return {p: found[x] for p, x in zip(parts, texts)}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text is empty."""
        data, offsets = utf8(texts)
        if not len(data):
            return [b""] * len(texts)
        cuts = self._cuts(data, offsets)
        parts = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        parts = parts.dictionary_encode()
        data, bounds = utf8(parts.dictionary)
        raw, bounds, number = data.tobytes(), bounds.tolist(), parts.indices.to_numpy()
        distinct = [raw[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        ids = list(map(self._known.get, distinct))
        if new := [p for p, x in zip(distinct, ids) if x is None]:
            found = self._new(new)
            ids = [found[p] if x is None else x for p, x in zip(distinct, ids)]
            if len(self._known) + len(found) <= _REMEMBERED:
                self._known.update((p, x) for p, x in found.items() if len(p) <= _LONGEST)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        count = sizes[number]
        ends = np.r_[0, np.cumsum(count)]
        place = np.repeat((np.cumsum(sizes) - sizes)[number] - ends[:-1], count) + np.arange(ends[-1])
        raw = np.frombuffer(b"".join(ids), "<u4")[place].tobytes()
        bounds = (4 * ends[np.searchsorted(cuts, offsets)]).tolist()
        return [raw[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker process's encoder for a tokenizer file, with what it remembers from earlier tasks."""
    return Encoder(path)
