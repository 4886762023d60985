"""Text quality by supervised subword embeddings.

A document is the average of learned vectors of its hashed words and character
n-grams; a softmax over that average gives the probability of good quality.
The vectors are trained by stochastic gradient descent in numpy on a bounded
sample of labelled documents.  For scoring, vectors and output layer collapse
into one number per hash bucket, so a document costs a table lookup per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.textbytes import byte_codes, find_words, mix, slices, utf8

#: Labelled documents that are learned from, per label value.
SAMPLE_PER_LABEL = 2500
#: Scores from here on count as good quality.
ACCEPTED = 0.7

_GRAMS = (3, 4)
_BITS = 16
#: Buckets: words, each n-gram size, and one for a word that repeats the word before it.
_BUCKETS = (1 + len(_GRAMS) << _BITS) + 1
_DIMENSIONS, _EPOCHS, _RATE = 8, 4, 2.0
_IS_WORD = np.arange(256) > 32


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Series of hash buckets over a batch of texts, each with the first entry of every text.

    They come one at a time, so that only one is held.
    """
    words = find_words(data, offsets, _IS_WORD, byte_codes(fold_case=False))
    word = (words.hash >> np.uint64(64 - _BITS)).astype(np.int32)
    again = np.zeros(len(word), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    yield np.where(again, _BUCKETS - 1, word), words.first
    del words, word, again
    code, size = data.astype(np.uint32), 1
    for k, gram in enumerate(_GRAMS, 1):
        while size < gram:
            code, size = code[:-1] | data[size:].astype(np.uint32) << np.uint32(8 * size), size + 1
        bucket = (code * np.uint32(0x9E3779B1) >> np.uint32(32 - _BITS)).astype(np.int32) + (k << _BITS)
        ends = np.maximum(offsets[1:] - gram + 1, offsets[:-1])
        inside = np.zeros(len(data) + 1, np.int32)
        np.add.at(inside, offsets[:-1], 1)
        np.add.at(inside, ends, -1)
        keep = np.cumsum(inside)[:len(bucket)] > 0
        yield bucket[keep], np.r_[0, np.cumsum(ends - offsets[:-1])]


def _train(features: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray) -> np.ndarray:
    """One logit per bucket and a bias, learned from (buckets, weights) of each document."""
    random = np.random.default_rng(7)
    vectors = random.normal(0, 0.1, (_BUCKETS, _DIMENSIONS)).astype(np.float32)
    output, bias = random.normal(0, 0.1, (_DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    steps, done = _EPOCHS * len(good), 0
    for _ in range(_EPOCHS):
        for i in random.permutation(len(good)):
            rate, done = _RATE * (1 - done / steps), done + 1
            buckets, weights = features[i]
            average = weights @ vectors[buckets]
            logits = average @ output + bias
            share = np.exp(logits - logits.max())
            error = share / share.sum() - np.array([1 - good[i], good[i]], np.float32)
            back = output @ error
            output -= rate * np.outer(average, error)
            bias -= rate * 0.1 * error
            vectors[buckets] -= rate * weights[:, None] * back
    return np.append(vectors @ (output[:, 1] - output[:, 0]), bias[1] - bias[0]).astype(np.float32)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features, good = [], []
    for batch in slices(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        series = list(_features(data, offsets))
        for i in range(batch.num_rows):
            ids = np.concatenate([x[at[i]:at[i + 1]] for x, at in series])
            buckets, counts = np.unique(ids, return_counts=True)
            features.append((buckets, (counts / max(1, len(ids))).astype(np.float32)))
        good += batch.column("quality").to_pylist()
    if good:
        both = 0 < sum(good) < len(good)
        model = _train(features, np.array(good, np.float32)) if both else \
            np.append(np.zeros(_BUCKETS), 50.0 if good[0] else -50.0).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()], pa.binary())], ["model"])


def train_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> np.ndarray:
    """Learn text quality from ``labels`` (doc_id, quality 0 or 1) over ``docs`` (doc_id, text).

    At most ``per_label`` documents of each label value are used, chosen by a
    hash of their id.  With labels of one kind only, every text gets that kind;
    without labels, every text is good.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()) \
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = None
    for value in (0, 1):
        part = usable.where(F.col("quality") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = part if chosen is None else chosen.unionByName(part)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # Only the sample moves to the one task that learns; the order there decides the model.
    sample = sample.repartition(1).sortWithinPartitions("doc_id", "quality", "text")
    found = sample.select("text", "quality").mapInArrow(_learn, "model binary").collect()
    return np.frombuffer(found[0].model, np.float32) if found else np.append(np.zeros(_BUCKETS), 50).astype(np.float32)


def score_quality(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """``docs`` with a column ``score``, the probability from 0 to 1 that the text is of good quality.

    All other columns stay as they are; a column named score is replaced.  Null
    and empty texts get the score of the model's bias.
    """
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            total, count = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for buckets, at in _features(*utf8(batch.column("text"))):
                sums = np.r_[0, np.cumsum(model[buckets], dtype=np.float64)]
                total += sums[at[1:]] - sums[at[:-1]]
                count += np.diff(at)
            logit = total / np.maximum(count, 1) + model[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(logit, -50, 50))))],
                                             [*batch.schema.names, "score"])

    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, score double")
