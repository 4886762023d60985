"""Profiles of delivered files that are stored once and merged later.

Every column of a file is kept as counts, an integer range and a sketch of its
distinct values.  Sketches merge, so totals over many files come from the stored
profiles alone: a new file is read once and earlier files are never read again.
Each file has a folder of its own, so profiling a file again replaces its profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscope.functions.parsing import SIGNED_DIGITS

#: Distinct counts have a relative standard error of 0.8 %; a sketch takes at most 8 KB.
SKETCH_LOG_SIZE = 14

_STORED = ("table_name string, source_file string, column_name string, rows long, missing long, min_int long, max_int long, "
           "sketch binary, file_key string")


def profile_files(delivered: DataFrame, table_name: str) -> DataFrame:
    """Mergeable profile of every file and column of ``delivered`` (text columns and ``_source_file``).

    Missing values are NULL or empty.  The integer range is NULL where a file's
    column has no integers or one that does not fit 64 bits.
    """
    columns = [c for c in delivered.columns if c != "_source_file"]
    value = F.col("value")
    filled = F.when(value != "", value)
    is_int = value.rlike(SIGNED_DIGITS)
    number = F.when(is_int, value.try_cast("long"))
    counted = delivered.unpivot("_source_file", columns, "column_name", "value").groupBy("_source_file", "column_name").agg(
        F.count("*").alias("rows"), F.count_if(filled.isNull()).alias("missing"), F.min(number).alias("low"), F.max(number).alias("high"),
        F.count_if(is_int & number.isNull()).alias("too_big"), F.hll_sketch_agg(filled, SKETCH_LOG_SIZE).alias("sketch"))
    fits = F.col("too_big") == 0
    return counted.select(F.lit(table_name).alias("table_name"), F.col("_source_file").alias("source_file"), "column_name", "rows", "missing",
                          F.when(fits, F.col("low")).alias("min_int"), F.when(fits, F.col("high")).alias("max_int"), "sketch")


def store_profiles(delivered: DataFrame, table_name: str, store: str) -> None:
    """Profile the files in ``delivered`` and keep the profiles in the folder ``store``."""
    file_key = F.sha2(F.concat_ws("/", "table_name", "source_file"), 256)
    (profile_files(delivered, table_name).withColumn("file_key", file_key).repartition("file_key").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file_key").parquet(store))


def read_profiles(spark: SparkSession, store: str) -> DataFrame:
    """All stored profiles, with distinct values of each file and over it and all files before it by name."""
    so_far = Window.partitionBy("table_name", "column_name").orderBy("source_file")
    return spark.read.schema(_STORED).parquet(store).select(
        "table_name", "source_file", "column_name", "rows", "missing", "min_int", "max_int",
        F.hll_sketch_estimate("sketch").alias("distinct_values"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("distinct_so_far"))
