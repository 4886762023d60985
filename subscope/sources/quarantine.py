"""Loading billing exports that hold unreadable values.

The clean billing job refuses an export with a value that is no number or date.
Here such rows are set aside with the names of their bad columns, and all other
rows are loaded, so one bad cell does not stop a delivery.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.functions.parsing import guarded_signed_int, guarded_yyyymmdd
from subscope.operators.cleaning import clean_transactions

_INTEGERS = {"payment_method_id": "smallint", "payment_plan_days": "smallint", "plan_list_price": "int", "actual_amount_paid": "int"}
_DATES = ("transaction_date", "membership_expire_date")


def unreadable_columns(columns: list[str]) -> Column:
    """Names of a raw billing row's cells that hold text of the wrong kind, in the order of ``columns``.

    NULL and empty cells are readable, and so is everything in columns that stay text or codes.
    """
    typed = {c: guarded_signed_int(c, kind) for c, kind in _INTEGERS.items()} | {c: guarded_yyyymmdd(c) for c in _DATES}
    return F.array_compact(F.array(*[F.when((F.col(c) != "") & typed[c].isNull(), F.lit(c)) for c in columns if c in typed]))


def load_readable_billing(raw_transactions: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean transactions and the quarantined rows under ``out_dir``; returns both, read back.

    A quarantined row keeps its text as delivered, once, with ``copies`` (how
    often it came) and ``bad_columns`` (names joined by commas).
    """
    spark, columns = raw_transactions.sparkSession, raw_transactions.columns
    bad = unreadable_columns(columns)
    clean_transactions(raw_transactions.where(F.size(bad) == 0)).write.parquet(os.path.join(out_dir, "transactions"))
    aside = raw_transactions.where(F.size(bad) > 0).groupBy(*columns).agg(F.count("*").alias("copies"))
    aside.withColumn("bad_columns", F.array_join(bad, ",")).write.parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "transactions")), spark.read.parquet(os.path.join(out_dir, "quarantine"))
