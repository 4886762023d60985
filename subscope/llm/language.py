"""Language identification by unigram pieces over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word sums over all ways to cut it into pieces, by a forward
pass along its bytes.  Distinct words of a batch are passed once, many at the
same time; a text's score is the sum over its words.  Words of any length are
passed whole, and pieces are found by walking a trie of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.textbytes import byte_codes, find_words, slices, utf8

UNDETERMINED = "und"
_SMOOTHING = 0.5
#: Words times languages that are passed at a time, piece positions counted at a time, and steps between rescalings.
_PASSED, _COUNTED, _RESCALED = 1 << 17, 1 << 20, 16

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[np.r_[97:123, 128:256]] = True
_CODES = byte_codes(fold_case=False)


class Vocabulary(NamedTuple):
    """Pieces as a trie: sorted (node, byte) keys, the node each leads to, and the piece that ends at each node or -1."""

    edges: np.ndarray
    targets: np.ndarray
    piece: np.ndarray
    count: int
    longest: int


class LanguageModel(NamedTuple):
    """Pieces, languages, and piece probabilities by piece and language."""

    vocabulary: Vocabulary
    languages: list[str]
    probabilities: np.ndarray


def vocabulary(path: str) -> Vocabulary:
    """The pieces of a sentencepiece model that lower-case text can hold, and every single byte."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return piece_trie({bytes([b]) for b in range(256)} | {x.encode() for x in texts if x == x.lower()})


def piece_trie(pieces: set[bytes]) -> Vocabulary:
    """The trie of ``pieces``, which are numbered in byte order."""
    nodes, ordered = {b"": 0}, sorted(pieces)
    for piece in ordered:
        for end in range(1, len(piece) + 1):
            nodes.setdefault(piece[:end], len(nodes))
    edges = np.array([nodes[x[:-1]] << 8 | x[-1] for x in nodes if x], np.int64)
    order = np.argsort(edges)
    at = np.full(len(nodes), -1)
    at[[nodes[x] for x in ordered]] = np.arange(len(ordered))
    return Vocabulary(edges[order], order + 1, at, len(ordered), max(map(len, ordered)))


class _Words(NamedTuple):
    """Distinct words of a batch, longest first, and the words of each text as numbers of them.

    A word is a space and the bytes at its place in ``data``; ``length`` counts the space.
    """

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    number: np.ndarray
    text: np.ndarray

    def block(self, first: int, last: int) -> _Words:
        return self._replace(start=self.start[first:last], length=self.length[first:last])

    def at_least(self, length: int) -> int:
        """How many words have this length or more."""
        return int(np.searchsorted(-self.length, -length, side="right"))


def _words(text: pa.Array) -> _Words:
    """Lower-case words."""
    lower = pa.array([None if x is None else x.lower() for x in text.to_pylist()], pa.string())
    data, offsets = utf8(lower)
    words = find_words(data, offsets, _IS_LETTER, _CODES)
    number, distinct = pd.factorize(words.hash)
    at = np.zeros(len(distinct), np.int64)
    at[number[::-1]] = np.arange(len(number))[::-1]
    length = words.end[at] - words.start[at] + 1
    order = np.argsort(-length, kind="stable")
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    return _Words(data, words.start[at[order]], length[order], back[number], words.text)


def _pieces(words: _Words, begin: int, pieces: Vocabulary) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every piece that begins at byte ``begin`` of the words: end byte, words and piece numbers."""
    word = np.arange(words.at_least(begin + 1))
    node = np.zeros(len(word), np.int64)
    for end in range(begin + 1, begin + pieces.longest + 1):
        some = np.searchsorted(word, words.at_least(end))
        word, node = word[:some], node[:some]
        key = node << 8 | (words.data[words.start[word] + end - 2] if end > 1 else 32)
        at = np.minimum(np.searchsorted(pieces.edges, key), len(pieces.edges) - 1)
        found = pieces.edges[at] == key
        word, node = word[found], pieces.targets[at[found]]
        if not len(word):
            return
        piece = pieces.piece[node]
        hit = piece >= 0
        yield end, word[hit], piece[hit]


def _count_pieces(words: _Words, weights: np.ndarray, pieces: Vocabulary) -> np.ndarray:
    """How often each piece stands anywhere in the words, for every row of word ``weights``."""
    total, found, size = np.zeros((len(weights), pieces.count)), [], 0
    longest = int(words.length.max(initial=0))
    for begin in range(longest):
        for _, word, piece in _pieces(words, begin, pieces):
            found.append((word, piece))
            size += len(word)
        if found and (size > _COUNTED or begin == longest - 1):
            word, piece = map(np.concatenate, zip(*found))
            for row, weight in zip(total, weights):
                row += np.bincount(piece, weight[word], pieces.count)
            found, size = [], 0
    return total


def word_scores(words: _Words, model: LanguageModel) -> np.ndarray:
    """Log probability of every word in every language, summed over all its segmentations.

    Only as many positions as the longest piece has bytes are held at a time.
    They are rescaled on the way, so that long words don't vanish.
    """
    pieces, rows = model.vocabulary, model.vocabulary.longest + 1
    forward = np.zeros((rows, len(words.length), len(model.languages)))
    forward[0] = 1
    scale, result = np.zeros(forward.shape[1:]), np.empty(forward.shape[1:])
    for at in range(int(words.length.max(initial=0)) + 1):
        here, live = forward[at % rows], words.at_least(at + 1)
        ended = slice(live, words.at_least(at))
        result[ended] = np.log(np.maximum(here[ended], np.finfo(float).tiny)) + scale[ended]
        if at % _RESCALED == _RESCALED - 1:
            top = forward[:, :live].max(axis=0)
            forward[:, :live] /= top
            scale[:live] += np.log(top)
        for end, word, piece in _pieces(words, at, pieces):
            forward[end % rows, word] += here[word] * model.probabilities[piece]
        here[:] = 0
    return result


def train_language_model(docs: DataFrame, pieces: Vocabulary) -> LanguageModel:
    """Learn piece probabilities from all ``docs`` (text, lang); rows without either are left out.

    The counts that reach the driver are one per piece and language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            words = _words(batch.column("text"))
            number, names = pd.factorize(np.array(batch.column("lang").to_pylist(), object))
            weights = np.zeros((len(names), len(words.length)))
            np.add.at(weights, (number[words.text], words.number), 1)
            for name, counts in zip(names, _count_pieces(words, weights, pieces)):
                total[name] = total.get(name, 0) + counts
        for name, counts in total.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(counts[some])],
                                             ["lang", "piece", "count"])

    usable = docs.select("text", F.col("lang").cast("string")).where("text is not null and lang is not null")
    counts = usable.mapInArrow(count, "lang string, piece long, count double").groupBy("lang", "piece") \
        .agg(F.sum("count").alias("count")).toPandas()
    languages = sorted(counts.lang.unique())
    found = np.full((pieces.count, len(languages)), _SMOOTHING)
    np.add.at(found, (counts.piece.to_numpy(np.int64), np.searchsorted(np.array(languages, object), counts.lang) if languages else []),
              counts["count"].to_numpy(float))
    return LanguageModel(pieces, languages, found / found.sum(axis=0))


def _score(text: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    words = _words(text)
    step = max(1, _PASSED // len(model.languages))
    word = np.concatenate([word_scores(words.block(i, i + step), model) for i in range(0, max(1, len(words.length)), step)])
    total = np.stack([np.bincount(words.text, x[words.number], len(text)) for x in word.T], axis=1)
    share = np.exp(total - total.max(axis=1, keepdims=True))
    best = share.argmax(axis=1)
    found = [model.languages[i] for i in best]
    score = 1 / share.sum(axis=1)
    with_words = np.bincount(words.text, minlength=len(text)) > 0
    for i, value in enumerate(text):
        if not with_words[i] or not any(map(str.isalpha, value.as_py())):
            found[i], score[i] = UNDETERMINED, 0.0
    return found, score


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text of ``docs`` (doc_id, text): doc_id, lang_pred, score.

    The score is the probability of the predicted language, all languages being
    equally likely before.  Null texts and texts without letters are ``und`` with
    score 0, and so is everything if the model knows no language.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, score = _score(batch.column("text"), model) if model.languages else \
                ([UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")
