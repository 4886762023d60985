"""The text operators applied to whole tables of a data folder.

Each function takes the session and the folder, and returns one row per document
or page (or per piece of one) with digests that are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm.decontamination import find_contamination
from subscope.llm.fingerprints import compare_with_edits
from subscope.llm.language import identify_language, train_language_model, vocabulary
from subscope.llm.near_duplicates import near_duplicate_groups
from subscope.llm.packing import pack_documents, tokenizer_file
from subscope.llm.quality import ACCEPTED, score_quality, train_quality_model
from subscope.llm.repeated_passages import remove_repeated_passages
from subscope.llm.repeated_runs import remove_repeated_runs
from subscope.llm.resampling import draw_for_target
from subscope.llm.token_files import read_token_files, write_token_files
from subscope.llm.url_filter import Rule, judge_urls
from subscope.llm.warc import read_archives, write_archives
from subscope.plans.workspace import run_folder

URL_RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> F.Column:
    """Whether a document is kept from training: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a benchmark passage, and the items it comes from."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and list what the files hold of each."""
    files = run_folder(spark, "token_files")
    write_token_files(table(spark, folder, "documents"), files, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, files, tokens=False).drop("tokens")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list what the archives hold of each."""
    files = run_folder(spark, "warc")
    write_archives(table(spark, folder, "pages"), files)
    return read_archives(spark, files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens and list the pieces."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2,
                          tokens=False).drop("tokens")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = table(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out()), vocabulary(tokenizer_file("piece_bpe_32k.model")))
    return identify_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from labels that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality_model(docs, table(spark, folder, "labels").where(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                             (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    found = compare_with_edits(table(spark, folder, "documents"))
    return found.withColumn("edited_text", F.sha2("edited_text", 256)).withColumnRenamed("edited_text", "edited_sha256")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    found = remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without word sequences that stand anywhere else too."""
    found = remove_repeated_runs(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the longer documents so that their words resemble those of the benchmark."""
    drawn = draw_for_target(table(spark, folder, "documents"), table(spark, folder, "benchmark"), seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
