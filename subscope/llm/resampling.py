"""Resample a corpus so that it resembles a target set of texts.

Words and word n-grams are hashed into a fixed number of buckets, and the share
of each bucket in the target is compared with its share in the corpus.  A
document's weight is the sum of these log ratios over its features.  Adding
Gumbel noise to the weights and taking the highest sums draws documents without
replacement, each in proportion to the exponential of its weight.

A text is a byte string here: one translation table lower-cases it and blanks
everything between words, so ``bytes.split`` gives the words, and the checksum
of an n-gram continues the checksum of its first words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.plans.workspace import persist_table, run_folder

#: ASCII letters and digits and all bytes of other characters make words; the rest is blank.
_FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Bytes of a text that are split into words at a time.
_CHUNK = 1 << 20


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists of bounded size."""
    text, at = text.translate(_FOLDED), 0
    while at < len(text):
        cut = text.find(b" ", at + _CHUNK)
        end = cut if cut >= 0 else len(text)
        yield text[at:end].split()
        at = end


def count_features(text: bytes, max_words: int) -> tuple[int, Counter[int]]:
    """Number of words, and how often each checksum of 1 to ``max_words`` consecutive words occurs."""
    total, found, before = 0, Counter(), []
    for words in _words(text):
        total += len(words)
        known, words = len(before), before + words
        sums = list(map(crc32, words))
        found.update(sums[known:])
        for size in range(2, max_words + 1):
            sums = [crc32(b" " + word, start) for start, word in zip(sums, words[size - 1:])]
            found.update(sums[max(0, known - size + 1):])
        before = words[len(words) - max_words + 1:] if max_words > 1 else []
    return total, found


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (x.as_buffer().to_pybytes() if x.is_valid else b"" for x in batch.column("text").cast(pa.large_binary()))


def bucket_counts(texts: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """Features of all ``texts`` per bucket; every partition sends one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in _texts(batch):
                _, found = count_features(text, max_words)
                sums = np.fromiter(found.keys(), np.int64, len(found))
                np.add.at(total, sums % buckets, np.fromiter(found.values(), np.int64, len(found)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket] = row.n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, target over corpus."""
    size, in_corpus, in_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (in_corpus + size) / ((s + 1.0) * (in_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def score_for_target(docs: DataFrame, target: DataFrame, seed: int, max_words: int = 1, buckets: int = 10000) -> DataFrame:
    """How much each of ``docs`` (doc_id, text) resembles ``target`` (text), and its noisy score.

    Columns: doc_id, n_words, n_features, weight, score.  The noise depends on
    ``seed`` and doc_id alone, so a run can be repeated; rows with equal ids
    share it, and a missing id counts as an empty one.  Null and wordless texts
    have no features and weight 0.  Other columns are ignored.  Only the
    ``buckets`` counts of corpus and target reach the driver.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    gains = bucket_gains(bucket_counts(docs, max_words, buckets), bucket_counts(target, max_words, buckets)).tolist()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch):
                words, found = count_features(text, max_words)
                rows.append((words, found.total(), sum(gains[x % buckets] * n for x, n in found.items())))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, np.array(rows, np.int64).reshape(-1, 3).T)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                               1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    return docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long") \
        .withColumn("score", F.col("weight") + noise)


def draw_for_target(docs: DataFrame, target: DataFrame, seed: int, percent: int = 10, min_words: int = 20,
                    max_words: int = 1, buckets: int = 10000) -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``min_words`` words so that they resemble ``target``.

    All rows of :func:`score_for_target` with a ``rank`` from 1 for the drawn
    ones, highest score first and smaller doc_id first among equals, and null
    for the others.  The order is made in ranges of scores, each sorted by
    itself, so no task sees all documents.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "resampling")
    scored = persist_table(score_for_target(docs, target, seed, max_words, buckets), f"{folder}/scores")
    able = scored.where(F.col("n_words") >= min_words)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ranges = able.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
    ranges = persist_table(ranges.withColumn("range", F.spark_partition_id()), f"{folder}/ranges")
    # One row per range: how many documents come before it.
    sizes = ranges.groupBy("range").agg(F.count("*").alias("size"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    wanted = able.count() * percent // 100
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    ranked = ranges.join(F.broadcast(sizes), "range").withColumn("place", place)
    ranked = ranked.withColumn("rank", F.when(F.col("place") <= wanted, F.col("place")))
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(rest.columns).unionByName(rest)
