"""Near-duplicate documents by b-bit MinHash.

A document is its set of distinct five-word shingles.  Each set gets 128
minima under different hash functions.  Four minima together form a band key;
documents that share one of the 32 keys are candidates.  Of every minimum only
the two low bits are kept, packed into four 64-bit words: counting equal bit
pairs and correcting for chance collisions estimates the similarity of a pair.
Pairs that pass the estimate are confirmed on the full shingle sets.

Groups stay cheap however large they are.  Documents with equal sets are one
class from the start.  Within a bucket every member is first compared with the
bucket's smallest document only; members that are then connected need no
further comparison, and what is left is compared across components alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.components import connected_components
from subscope.llm.textbytes import byte_codes, find_words, mix, slices, utf8
from subscope.plans.workspace import persist_table, run_folder

SHINGLE_WORDS = 5
SIMILARITY = 75
BANDS, ROWS = 32, 4
_MINIMA = BANDS * ROWS
#: An estimate this far below the threshold is about five standard errors of 128 two-bit samples away.
_ESTIMATE_MARGIN = 0.2
#: Documents of a large bucket that are compared with each other in one task.
_BLOCK = 1000

_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>"


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and where each text's begin.

    A text of fewer words than a shingle has one shingle, its whole word
    sequence; a text without words has none.
    """
    words = find_words(data, offsets, _IS_WORD, byte_codes(fold_case=True))
    counts = np.diff(words.first)
    factors = mix(np.arange(11, 11 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)
    padded = np.r_[words.hash, np.zeros(SHINGLE_WORDS, np.uint64)]
    whole = sum(padded[j:len(words.hash) + j] * factors[j] for j in range(SHINGLE_WORDS))
    whole = mix(whole) if len(words.hash) else words.hash
    parts, sizes = [], np.zeros(len(counts), np.int64)
    for i in np.flatnonzero(counts):
        at, n = words.first[i], counts[i]
        if n >= SHINGLE_WORDS:
            found = np.sort(whole[at:at + n - SHINGLE_WORDS + 1])
            found = found[np.r_[True, found[1:] != found[:-1]]]
        else:
            found = mix(np.array([np.sum(words.hash[at:at + n] * factors[:n])], np.uint64) + np.uint64(n))
        parts.append(found)
        sizes[i] = len(found)
    return (np.concatenate(parts) if parts else np.empty(0, np.uint64)), np.r_[0, np.cumsum(sizes)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = (mix(np.arange(1001, 1001 + _MINIMA, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
    shifts = mix(np.arange(5001, 5001 + _MINIMA, dtype=np.uint64)).astype(np.uint32)
    places = np.uint64(1) << np.arange(64, dtype=np.uint64)
    for batch in slices(batches, "text"):
        members, at = shingle_sets(*utf8(batch.column("text")))
        sizes = np.diff(at)
        some = np.flatnonzero(sizes)
        begin = at[some]
        minima = np.zeros((len(sizes), _MINIMA), np.uint32)
        digest = np.zeros((2, len(sizes)), np.uint64)
        if len(some):
            low = (members >> np.uint64(32)).astype(np.uint32)
            for j in range(_MINIMA):
                minima[some, j] = np.minimum.reduceat(low * factors[j] + shifts[j], begin)
            digest[0, some] = np.add.reduceat(members, begin)
            digest[1, some] = np.add.reduceat(mix(members), begin)
        keys = np.zeros((len(sizes), BANDS), np.uint64)
        for r in range(ROWS):
            keys = mix(keys + minima[:, r::ROWS] + np.uint64(r + 1))
        keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
        halves = minima.astype(np.uint64).reshape(len(sizes), 2, 64)
        bits = np.concatenate([((halves >> np.uint64(p)) & np.uint64(1)) @ places for p in (0, 1)], axis=1)
        lists = [pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.view(np.int64).ravel())
                 for x in (np.ascontiguousarray(keys), np.ascontiguousarray(bits))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(digest[0].view(np.int64)),
             pa.array(digest[1].view(np.int64)), *lists],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        members, at = shingle_sets(*utf8(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([members[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())],
            ["doc_id", "members"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("members_a"), batch.column("members_b")):
            x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]), kind="stable")
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * common >= SIMILARITY * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _likely(a: str, b: str) -> F.Column:
    """Whether the packed low bits of two documents allow the wanted similarity.

    Two unequal minima agree in two bits one time in four; the estimate takes
    that share out.
    """
    def differing(half: int) -> F.Column:
        planes = [F.col(a)[half + 2 * p].bitwiseXOR(F.col(b)[half + 2 * p]) for p in (0, 1)]
        return F.bit_count(planes[0].bitwiseOR(planes[1]))
    equal = 1 - (differing(0) + differing(1)) / F.lit(float(_MINIMA))
    return (equal - 0.25) / 0.75 >= SIMILARITY / 100 - _ESTIMATE_MARGIN


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents: doc_id, n_shingles, component_id, kept.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  The
    component is the smallest doc_id that can be reached over links.  Documents
    without words (null or blank texts) have n_shingles 0 and are linked with
    nothing.  Rows with the same doc_id are one document to the links and each
    give a row.  A row without a doc_id cannot be named by a group: it is linked
    with nothing, has no component_id and is kept.  An empty table gives an
    empty result.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near_duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketch = persist_table(docs.mapInArrow(_sketch, _SKETCH), f"{folder}/sketch")
    classes = (sketch.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
               .agg(F.min(F.struct("doc_id", "bands", "bits")).alias("one")).select("set_a", "set_b", "one.*"))
    classes = persist_table(classes, f"{folder}/classes")
    members = classes.select(F.explode("bands").alias("key"), "doc_id")
    leaders = members.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")) \
        .where("leader < last").drop("last")
    shared = persist_table(members.join(leaders, "key"), f"{folder}/shared")
    bits = classes.select("doc_id", "bits")
    # Only documents that share a bucket are read again.
    docs = persist_table(docs.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]),
                         f"{folder}/candidates")

    first = shared.where("doc_id > leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    first = (first.join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
             .where(_likely("bits_a", "bits_b")).select("a", "b"))
    links = persist_table(_confirmed(docs, persist_table(first, f"{folder}/first")), f"{folder}/links")
    found = connected_components(links, f"{folder}/components")

    more = persist_table(_links_across(docs, shared, found, bits, folder), f"{folder}/more_links")
    if not more.isEmpty():
        found = connected_components(links.unionByName(more), f"{folder}/all_components")

    ids = classes.select("set_a", "set_b", F.col("doc_id").alias("one"))
    ids = ids.join(found.toDF("one", "component"), "one", "left") \
        .select("set_a", "set_b", F.coalesce("component", "one").alias("component"))
    return (sketch.join(ids, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.col("component"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def _confirmed(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) that are links, judged on their full shingle sets."""
    sets = _members_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    return (pairs.join(sets.toDF("a", "members_a"), "a").join(sets.toDF("b", "members_b"), "b")
            .select("a", "b", "members_a", "members_b").mapInArrow(_confirm, "a long, b long"))


def _members_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    return docs.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, members binary")


def _links_across(docs: DataFrame, shared: DataFrame, found: DataFrame, bits: DataFrame, folder: str) -> DataFrame:
    """Links (a, b) between documents that share a bucket but not yet a component.

    Only documents with a likely partner in another component of their bucket
    take part.  Buckets that have such documents in common form a neighbourhood.
    A large neighbourhood is cut into blocks, and every pair of blocks is one
    small task, so no task holds all of it and no pair becomes a row unless it
    joins two components.
    """
    split = (shared.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
             .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    mixed = split.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("key")
    split = split.join(mixed, "key").join(bits, "doc_id")
    other = split.select(F.col("key").alias("key_2"), F.col("component").alias("component_2"),
                         F.col("bits").alias("bits_2"))
    split = split.join(other, (F.col("key") == F.col("key_2")) & (F.col("component") != F.col("component_2"))
                       & _likely("bits", "bits_2"), "left_semi")
    split = persist_table(split.select("key", "doc_id", "component"), f"{folder}/open")

    hubs = split.groupBy("key").agg(F.min("doc_id").alias("a"))
    near = split.join(hubs, "key").where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    near = connected_components(near, f"{folder}/neighbourhoods").toDF("doc_id", "hood")
    members = persist_table(split.select("doc_id", "component").distinct().join(near, "doc_id"), f"{folder}/members")
    blocks = members.groupBy("hood").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    cells = (members.join(blocks, "hood").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("hood", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("col"),
                     "doc_id", "component"))
    sets = _members_of(docs, members.select("doc_id"))
    return cells.join(sets, "doc_id").groupBy("hood", "row", "col").applyInArrow(_join_components, "a long, b long") \
        .distinct()


def _join_components(block: pa.Table) -> pa.Table:
    """Links that connect different components of a block, no more than it takes to connect them."""
    ids, component = (block.column(c).to_numpy() for c in ("doc_id", "component"))
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block.column("members")]
    sizes = np.array([len(x) for x in sets])
    at = np.r_[0, np.cumsum(sizes)[:-1]]
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    flags, links = np.zeros(len(codes), np.int32), []
    for i in range(len(ids)):
        if (component == component[i]).all():
            continue
        mine = codes[at[i]:at[i] + sizes[i]]
        flags[mine] = 1
        common = np.add.reduceat(flags[codes], at)
        flags[mine] = 0
        alike = 100 * common >= SIMILARITY * (sizes[i] + sizes - common)
        for c in np.unique(component[alike & (component != component[i])]):
            j = np.flatnonzero(alike & (component == c))[0]
            links.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
            component = np.where(component == c, component[i], component)
    return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})
