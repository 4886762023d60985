"""Document fingerprints from closed syncmers, in DataFrame operations only.

A text is a series of words; a run of more than 32 bytes without white space, as in
Japanese or encoded text, counts as a series of characters instead.  Four neighbouring words are chosen as an anchor if
the smallest hash of two neighbouring words among them is that of the first or
the last two.  The choice depends on nothing outside the four words, so common
passages give common anchors wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_WORD_BYTES = 32


def with_anchors(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the anchors of column ``text`` in order, as 32-bit hashes, in column ``name``.

    A text without any, such as one of fewer than four words, is one anchor as a
    whole.  Every step is a column of its own, so that none is computed twice.
    """
    words, pairs, found = (F.col(f"{name}_{x}") for x in ("words", "pairs", "found"))
    docs = docs.withColumn(f"{name}_words", F.split(text, "\\s+"))
    long = lambda w: F.octet_length(w) > _WORD_BYTES
    characters = F.flatten(F.transform(words, lambda w: F.when(long(w), F.split(w, "")).otherwise(F.array(w))))
    docs = docs.withColumn(f"{name}_words", F.when(F.exists(words, long), characters).otherwise(words))
    docs = docs.withColumn(f"{name}_words", F.transform(words, lambda w: F.xxhash64(w)))
    docs = docs.withColumn(f"{name}_pairs", F.transform(
        F.slice(words, 1, F.size(words) - 1), lambda w, i: F.xxhash64(w, F.get(words, i + 1))))
    docs = docs.withColumn(f"{name}_found", F.array_compact(F.transform(
        F.slice(pairs, 1, F.greatest(F.size(pairs) - 2, F.lit(0))),
        lambda p, i: F.when(F.least(p, F.get(pairs, i + 2)) <= F.get(pairs, i + 1), F.hash(p, F.get(pairs, i + 2))))))
    docs = docs.withColumn(name, F.when(F.size(found) > 0, found).otherwise(F.array(F.hash(text))))
    return docs.drop(f"{name}_words", f"{name}_pairs", f"{name}_found")


def likeness(one: F.Column, two: F.Column) -> F.Column:
    """Share of distinct anchors that two texts have in common, from 0 to 1."""
    return 2.0 * F.size(F.array_intersect(one, two)) / (F.size(F.array_distinct(one)) + F.size(F.array_distinct(two)))


def with_next_document(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with its anchors, and text and anchors of the next document by descending doc_id.

    After the last comes the first; rows without an id have no next document.
    Ids are cut into ranges of about equally many documents; the largest document
    of each range is also sent to the range above, so that neighbours are found
    within ranges and texts are shuffled once.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 100 * ranges)).first()[0] or []))
    reached = F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda b: b < F.col("doc_id")))
    docs = docs.withColumn("range", F.when(F.col("doc_id").isNotNull(), reached).otherwise(-1))
    tops = docs.where("doc_id is not null").groupBy("range").agg(F.max("doc_id").alias("doc_id"))
    order = Window.orderBy("range")
    tops = tops.select("doc_id", F.coalesce(F.lead("range").over(order), F.first("range").over(order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))).alias("above"))
    # One row per range.
    copies = docs.join(F.broadcast(tops), "doc_id").select("doc_id", "text", F.col("above").alias("range"), F.lit(True).alias("copy"))
    rows = docs.select("doc_id", "text", "range", F.lit(False).alias("copy")).unionByName(copies)
    rows = with_anchors(rows.repartition("range"), "text", "anchors")
    order = Window.partitionBy("range").orderBy("copy", F.desc_nulls_last("doc_id"))
    following = lambda c: F.when(F.col("doc_id").isNotNull(), F.lead(c).over(order))
    return (rows.withColumn("next_text", following("text")).withColumn("next_anchors", following("anchors"))
            .where("not copy").drop("copy", "range"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text), an edited version of it, and compare.

    The edited text has its last half replaced by the beginning of the next
    document.  Returns doc_id, n_chars, edited_text, fingerprint and
    edited_fingerprint (anchors in order), near_edited and near_next.  Null texts
    are empty; other columns are ignored.
    """
    docs = with_next_document(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    following = F.coalesce("next_text", F.lit(""))
    edited = F.concat(F.left("text", (F.col("n_chars") - half).cast("int")), F.left(following, half))
    docs = docs.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited_text", edited)
    docs = with_anchors(docs, "edited_text", "edited_anchors")
    text = lambda c: F.array_join(F.col(c).cast("array<string>"), ",")
    return docs.select(
        "doc_id", "n_chars", "edited_text", text("anchors").alias("fingerprint"), text("edited_anchors").alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        F.coalesce(likeness(F.col("anchors"), F.col("next_anchors")), F.lit(0.0)).alias("near_next"))
