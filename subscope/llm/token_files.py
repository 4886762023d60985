"""Token ids of a corpus in compact binary files.

A file is a series of blocks.  Within a block, ids are replaced by their rank
by frequency, so the common ones fit one byte.  Ranks take one to four bytes;
the sizes, two bits each, are kept apart in control bytes.  Reading looks the
four sizes of every control byte up in a table, which places all ranks at once.

Block: header (little-endian unsigned 64-bit: file part, block number,
documents, tokens, distinct ids, data bytes), then doc_ids (signed 64-bit),
tokens per document (64-bit), ids by rank (32-bit), control bytes, data bytes
and a line feed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscope.llm.encoding import encoder
from subscope.llm.textbytes import slices

_HEADER = 6
#: Text per block, in bytes.
_SLICE = 2 << 20
#: Blocks per file, so that files stay small enough to be read whole.
_BLOCKS_PER_FILE = 8
#: How a missing doc_id is written.
_NO_ID = np.iinfo(np.int64).min
_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids by rank, control bytes and data bytes of a series of token ids."""
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
    rank_of = np.zeros(len(counts), "<u4")
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = rank_of[ids]
    sizes = 1 + (ranks >= 1 << 8).astype(np.int64) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    ends = np.cumsum(sizes)
    data = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    for b in range(4):
        more = sizes > b
        data[(ends - sizes)[more] + b] = (ranks[more] >> np.uint32(8 * b)).astype(np.uint8)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[:len(ids)] = sizes - 1
    return by_rank, codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8), data


def decode_ids(by_rank: np.ndarray, control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` token ids that ``encode_ids`` has encoded."""
    sizes = _SIZES[control].ravel()[:count]
    starts = np.cumsum(sizes) - sizes
    ranks = data[starts].astype(np.uint32)
    for b in range(1, 4):
        more = np.flatnonzero(sizes > b)
        ranks[more] |= data[starts[more] + b].astype(np.uint32) << np.uint32(8 * b)
    return by_rank[ranks]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text and write the ids to ``folder`` in ascending doc_id order.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Each
    document's ids are followed by ``end_id``, which stands alone for null and
    empty texts.  Rows with a null doc_id come first; rows with equal ids stay
    together.  Spark's text writer puts the blocks on any file system it knows.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, part = encoder(tokenizer), np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, "text", _SLICE)):
            encoded = [x + end for x in encode.encode(batch.column("text"))]
            ids = np.frombuffer(b"".join(encoded), "<u4")
            by_rank, control, data = encode_ids(ids)
            header = np.array([part, number, len(encoded), len(ids), len(by_rank), len(data)], "<u8")
            doc_ids = np.array([_NO_ID if x is None else x for x in batch.column("doc_id").to_pylist()], "<i8")
            lengths = np.array([len(x) // 4 for x in encoded], "<u8")
            block = b"".join(x.tobytes() for x in (header, doc_ids, lengths, by_rank, control, data))
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (rows.mapInArrow(blocks, "block binary").select(F.col("block").cast("string"))
     .write.option("maxRecordsPerFile", _BLOCKS_PER_FILE).text(folder))


def _documents(batches: Iterator[pa.RecordBatch], tokens: bool) -> Iterator[pa.RecordBatch]:
    names = ["part", "block", "place", "doc_id", "start", "n_tokens", "ids_crc32", "tokens"]
    for batch in batches:
        for content in batch.column("content"):
            raw, at = memoryview(content.as_buffer()), 0

            def take(kind: str, count: int) -> np.ndarray:
                nonlocal at
                found = np.frombuffer(raw, kind, count, at)
                at += found.nbytes
                return found

            while at < len(raw):
                part, number, docs, count, distinct, size = take("<u8", _HEADER).tolist()
                doc_ids, lengths = take("<i8", docs), take("<u8", docs).astype(np.int64)
                by_rank, control = take("<u4", distinct), take("u1", -(-count // 4))
                ids = decode_ids(by_rank, control, take("u1", size), count)
                at += 1
                ends = np.cumsum(lengths)
                begins = ends - lengths
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
                held = pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), ids.astype(np.int32)) if tokens \
                    else pa.nulls(docs, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(docs, part)), pa.array(np.full(docs, number)), pa.array(np.arange(docs)),
                     pa.array(doc_ids, mask=doc_ids == _NO_ID), pa.array(begins), pa.array(lengths),
                     pa.array(sums, pa.int64()), held], names)


def read_token_files(spark: SparkSession, folder: str, tokens: bool = True) -> DataFrame:
    """Documents of token files: doc_id, start, n_tokens, ids_crc32 and the tokens themselves.

    ``start`` counts the tokens of all documents before; ids_crc32 is the CRC-32
    of the ids as little-endian unsigned 32-bit integers.  Without ``tokens``
    that column is null.
    """
    docs = (spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        lambda batches: _documents(batches, tokens),
        "part long, block long, place long, doc_id long, start long, n_tokens long, ids_crc32 long, tokens array<int>"))
    sizes = docs.groupBy("part", "block").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return docs.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32", "tokens")
