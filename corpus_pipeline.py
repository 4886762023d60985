"""Prepare a corpus for training: from raw documents to packed token sequences."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm.decontamination import remove_contamination
from subscope.llm.near_duplicates import near_duplicate_groups
from subscope.llm.packing import pack_documents, tokenizer_file
from subscope.llm.quality import ACCEPTED, score_quality, train_quality_model
from subscope.llm.queries import held_out, table
from subscope.llm.repeated_passages import remove_repeated_passages
from subscope.plans.workspace import persist_table, run_folder


def with_own_names(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``work`` makes of ``docs``, while all columns but doc_id and text have names that clash with nothing."""
    aside = {c: c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)}
    quoted = {c: f"`{c.replace('`', '``')}`" for c in docs.columns}
    done = work(docs.select([F.col(quoted[c]).alias(aside[c]) for c in docs.columns]))
    return done.select([F.col(aside[c]).alias(c) for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    It learns from the unfiltered documents of the folder and their labels.
    """
    model = train_quality_model(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out()))
    return with_own_names(docs, lambda x: score_quality(x, model).where(F.col("score") >= ACCEPTED))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest doc_id."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of earlier ones; those with nothing left go."""
    cut = with_own_names(docs, lambda x: remove_repeated_passages(x).where("n_removed = 0 or octet_length(kept) > 0"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of benchmark items."""
    return remove_contamination(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences with their tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each is written before the next reads it."""
    docs, target = table(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = persist_table(stage(spark, docs, folder), f"{target}/{number}")
    return docs
