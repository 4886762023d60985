"""Schemas of the raw and derived tables, and readers for a folder of Parquet tables.

Raw tables are staging copies of CSV exports: every column is text and
``_source_file`` names the export file a row came from.  Reading them with an
explicit schema keeps the types fixed and lets Parquet prune columns.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


RAW_TRANSACTIONS = _strings(
    "msno", "payment_method_id", "payment_plan_days", "plan_list_price", "actual_amount_paid",
    "is_auto_renew", "transaction_date", "membership_expire_date", "is_cancel", "_source_file")
RAW_MEMBERS = _strings(
    "msno", "city", "bd", "gender", "registered_via", "registration_init_time", "_source_file")
RAW_TRAIN = _strings("msno", "is_churn", "_source_file")

METRIC_SNAPSHOTS = T.StructType([
    T.StructField("as_of_date", T.DateType()),
    T.StructField("active_customers", T.IntegerType()),
    *[T.StructField(n, T.DecimalType(20, 4)) for n in (
        "mrr", "arpu", "monthly_churn_rate", "avg_lifetime_months", "ltv", "arr")],
    T.StructField("computed_at", T.TimestampNTZType()),
])

RAW_SCHEMAS = {
    "raw_transactions": RAW_TRANSACTIONS,
    "raw_members": RAW_MEMBERS,
    "raw_train": RAW_TRAIN,
    "metric_snapshots": METRIC_SNAPSHOTS,
}

# The nine billing columns of an export row, in staging order.
BILLING_COLUMNS = [f.name for f in RAW_TRANSACTIONS.fields if f.name != "_source_file"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, name + ".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class RawTables(NamedTuple):
    transactions: DataFrame
    members: DataFrame
    labels: DataFrame


def read_raw(spark: SparkSession, data_dir: str) -> RawTables:
    """The three staged exports of one delivery."""
    return RawTables(read_table(spark, data_dir, "raw_transactions"),
                     read_table(spark, data_dir, "raw_members"),
                     read_table(spark, data_dir, "raw_train"))
