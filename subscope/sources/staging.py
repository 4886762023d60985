"""Staging of CSV exports as all-text tables with provenance.

A table may arrive as several files (for example a main export and a later
one).  Staging reads every file of a table with one all-text schema taken from
the first file's header, refuses the table when any file's header differs in
names or order, tags each row with the name of the file it came from, and
reconciles row counts: every file must yield exactly its line count minus the
header.  A path may be a single CSV file or a folder of CSV part files that
together form one export; the export's name is the last path component.

CSV rules: NULL is an unquoted empty field, an empty string is ``""`` and
quotes inside values are doubled.  Values are kept byte for byte (no trimming).
Quoted line breaks inside values are not supported by the row reconciliation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscope.sources.sinks import CSV_READ


class HeaderMismatch(ValueError):
    """Files of one table do not share the same header."""


class RowCountMismatch(RuntimeError):
    """A file did not stage exactly its data lines."""


def source_name(path: str) -> str:
    return os.path.basename(os.path.normpath(path))


def csv_header(spark: SparkSession, path: str) -> list:
    """Column names in the header line of ``path`` (its first file when it is a folder)."""
    return spark.read.options(**{**CSV_READ, "inferSchema": "false"}).csv(path).columns


def check_headers(spark: SparkSession, paths: list) -> list:
    """The common header of ``paths``; raises :class:`HeaderMismatch` when one differs."""
    first = csv_header(spark, paths[0])
    for p in paths[1:]:
        h = csv_header(spark, p)
        if h != first:
            raise HeaderMismatch("{} has header {} but {} has {}".format(source_name(p), h, source_name(paths[0]),
                                                                     first))
    return first


def stage_csv(spark: SparkSession, paths: list) -> DataFrame:
    """Union of the files as text columns plus ``_source_file``.

    Reading with ``enforceSchema=false`` makes Spark check the header of every
    part file against the schema while it scans, so a folder whose parts
    disagree is refused as well.  A missing path is an error.
    """
    header = check_headers(spark, paths)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    staged = None
    for p in paths:
        df = (spark.read.schema(schema).options(**CSV_READ).option("enforceSchema", "false").csv(p)
              .withColumn("_source_file", F.lit(source_name(p))))
        staged = df if staged is None else staged.unionByName(df)
    return staged


def file_line_counts(spark: SparkSession, paths: list) -> DataFrame:
    """Data lines per export (lines minus one header per non-empty physical file)."""
    counts = None
    for p in paths:
        per_file = (spark.read.text(p).select(F.col("_metadata.file_path").alias("_f"))
                    .groupBy("_f").agg(F.count("*").alias("_lines")))
        c = per_file.agg(F.coalesce(F.sum(F.col("_lines") - 1), F.lit(0)).cast("long").alias("file_rows")) \
            .select(F.lit(source_name(p)).alias("source_file"), "file_rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def reconcile_row_counts(spark: SparkSession, staged: DataFrame, paths: list) -> DataFrame:
    """Per export: data lines, staged rows and whether they match."""
    staged_counts = staged.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count("*").cast("long").alias("staged_rows"))
    return (file_line_counts(spark, paths).join(staged_counts, "source_file", "left")
            .select("source_file", "file_rows", F.coalesce("staged_rows", F.lit(0)).alias("staged_rows"))
            .withColumn("rows_match", F.col("file_rows") == F.col("staged_rows")))


def stage_exports(spark: SparkSession, exports: dict, out_dir: str) -> DataFrame:
    """Stage each table's exports, write the staging tables, and return the reconciliation.

    ``exports`` maps a table name to its export paths.  Each staging table is
    written to ``out_dir/<table>`` as Parquet and reconciled against the files;
    a mismatch raises :class:`RowCountMismatch` after the report is built.
    """
    report = None
    for table, paths in exports.items():
        staged = stage_csv(spark, paths)
        target = os.path.join(out_dir, table)
        staged.write.mode("overwrite").parquet(target)
        rec = reconcile_row_counts(spark, spark.read.parquet(target), paths).select(
            F.lit(table).alias("table_name"), "source_file", "file_rows", "staged_rows", "rows_match")
        report = rec if report is None else report.unionByName(rec)
    rows = report.collect()
    bad = [(r["table_name"], r["source_file"]) for r in rows if not r["rows_match"]]
    if bad:
        raise RowCountMismatch("staged rows differ from file lines for {}".format(bad))
    return spark.createDataFrame(rows, report.schema)
