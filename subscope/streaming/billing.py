"""Incremental billing jobs on Structured Streaming.

Billing exports land as Parquet files in a source folder (all-text staging
schema).  Each job reads them as a file stream and processes whatever has
arrived (``availableNow``), so it can be stopped and started again at any time:

* Progress is the stream checkpoint: a batch's offsets are logged before it
  runs and committed after, so a restart resumes at the first uncommitted batch
  and never skips or repeats one.
* Every write is keyed by the batch id and overwrites exactly that batch's
  partitions (dynamic partition overwrite).  A batch replayed after a crash
  therefore replaces its own earlier output instead of adding to it.

``ingest_billing`` keeps the clean transaction table: rows typed and flagged
like the batch clean, minus rows already ingested by an earlier batch (a
null-safe anti join on the nine typed columns, restricted by partition pruning
to the months the batch touches).

``daily_billing_totals`` keeps per-(day, customer) partial counts per batch
and re-aggregates only the months a batch touches, so late rows update their
own day.

``live_active_snapshot`` keeps each customer's current subscription at the
cutoff as streaming state: the greatest (purchase date, expiry, value), which
duplicates and arrival order cannot change.  When it moves, only the difference
is added to the totals, so a small batch costs in proportion to itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from subscope.functions.calendar import month_start
from subscope.functions.parsing import strict_int, strict_yyyymmdd
from subscope.operators.cleaning import CLEAN_BILLING_COLUMNS, TYPED_BILLING_COLUMNS, flag_transactions, \
    type_transactions
from subscope.operators.economics import CUTOFF, active_subscriptions, snapshot_of_totals, subscription_value
from subscope.sources.tables import RAW_TRANSACTIONS

LATE_FILE = "transactions_v2.csv"
LATE_BEFORE = date(2017, 3, 1)

CLEAN_TABLE = T.StructType([
    T.StructField("msno", T.StringType()), T.StructField("payment_method_id", T.ShortType()),
    T.StructField("payment_plan_days", T.ShortType()), T.StructField("plan_list_price", T.IntegerType()),
    T.StructField("actual_amount_paid", T.IntegerType()), T.StructField("is_auto_renew", T.BooleanType()),
    T.StructField("is_cancel", T.BooleanType()), T.StructField("transaction_date", T.DateType()),
    T.StructField("membership_expire_date", T.DateType()), T.StructField("expire_date_valid", T.BooleanType()),
    T.StructField("plan_days_valid", T.BooleanType()), T.StructField("delivered_expire_date", T.DateType()),
    T.StructField("transaction_month", T.DateType()), T.StructField("ingest_batch", T.LongType())])

DAILY_PARTIALS = T.StructType([
    T.StructField("billing_date", T.DateType()), T.StructField("msno", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("paying_rows", T.LongType()),
    T.StructField("amount_paid", T.LongType()), T.StructField("late_rows", T.LongType()),
    T.StructField("billing_month", T.DateType()), T.StructField("ingest_batch", T.LongType())])

DAILY_TOTALS = T.StructType([
    T.StructField("billing_date", T.DateType()), T.StructField("rows", T.LongType()),
    T.StructField("distinct_customers", T.LongType()), T.StructField("paying_rows", T.LongType()),
    T.StructField("amount_paid", T.LongType()), T.StructField("late_rows", T.LongType()),
    T.StructField("billing_month", T.DateType())])

# A customer's current subscription: days since 1970 and the monthly value in 10**-4 units, compared left to right.
_LIVE_ORDER = ["bought", "expires", "value_units"]
_VALUE_DIGITS, _NO_VALUE = 4, -(1 << 63)

LIVE_ROWS = T.StructType([T.StructField("msno", T.StringType()), *[T.StructField(c, T.LongType()) for c in _LIVE_ORDER],
                          T.StructField("ingest_batch", T.LongType())])

LIVE_TOTALS = T.StructType([*[T.StructField(c, T.DecimalType(28, 0)) for c in ("customers", "valued", "value_units")],
                            T.StructField("ingest_batch", T.LongType())])


def billing_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The billing exports under ``source`` as a stream (a folder, or a glob over folders)."""
    reader = spark.readStream.schema(RAW_TRANSACTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    query = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _write_batch(df: DataFrame, path: str, partitions: list) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_clean_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested clean billing fact, with the same columns as the batch clean."""
    return _read(spark, table, CLEAN_TABLE).select(*CLEAN_BILLING_COLUMNS)


def ingest_billing(spark: SparkSession, source: str, table: str, checkpoint: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Ingest newly arrived exports into the clean table at ``table``; returns the whole table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = type_transactions(batch).distinct()
        months = [r[0] for r in typed.select(month_start("transaction_date")).distinct().collect()]
        if not months:
            return
        earlier = (_read(spark, table, CLEAN_TABLE)
                   .where(F.col("transaction_month").isin(months) & (F.col("ingest_batch") < batch_id))
                   .select(*[F.col("delivered_expire_date" if c == "membership_expire_date" else c)
                             .alias("_e_" + c) for c in TYPED_BILLING_COLUMNS]))
        same = [F.col(c).eqNullSafe(F.col("_e_" + c)) for c in TYPED_BILLING_COLUMNS]
        fresh = typed.join(earlier, same, "left_anti")
        rows = flag_transactions(fresh.withColumn("delivered_expire_date", F.col("membership_expire_date")),
                                 carry=("delivered_expire_date",))
        out = rows.select("*", month_start("transaction_date").alias("transaction_month"),
                          F.lit(batch_id).cast("long").alias("ingest_batch"))
        _write_batch(out.select(*CLEAN_TABLE.fieldNames()), table, ["transaction_month", "ingest_batch"])

    _run(billing_stream(spark, source, files_per_batch), handle, checkpoint)
    return read_clean_table(spark, table)


def _daily_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("billing_date").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count_distinct("msno").cast("long").alias("distinct_customers"),
        F.sum("paying_rows").cast("long").alias("paying_rows"),
        F.sum("amount_paid").cast("long").alias("amount_paid"),
        F.sum("late_rows").cast("long").alias("late_rows"))


def read_daily_totals(spark: SparkSession, totals: str) -> DataFrame:
    return _read(spark, totals, DAILY_TOTALS).drop("billing_month")


def daily_billing_totals(spark: SparkSession, source: str, state: str, checkpoint: str,
                         late_file: str = LATE_FILE, late_before: date = LATE_BEFORE,
                         files_per_batch: int | None = None) -> DataFrame:
    """Per billing day: rows, distinct customers, paying rows, amount paid and late rows."""
    partials_path, totals_path = state + "/partials", state + "/totals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        day = strict_yyyymmdd("transaction_date")
        paid = strict_int("actual_amount_paid", "int")
        late = (F.col("_source_file") == late_file) & (day < F.lit(late_before))
        partial = batch.groupBy(day.alias("billing_date"), "msno").agg(
            F.count("*").alias("rows"), F.count_if(paid > 0).alias("paying_rows"),
            F.sum(paid).alias("amount_paid"), F.count_if(late).alias("late_rows"))
        partial = partial.select("*", month_start("billing_date").alias("billing_month"),
                                 F.lit(batch_id).cast("long").alias("ingest_batch"))
        _write_batch(partial.select(*DAILY_PARTIALS.fieldNames()), partials_path, ["billing_month", "ingest_batch"])
        months = [r[0] for r in partial.select("billing_month").distinct().collect()]
        touched = _read(spark, partials_path, DAILY_PARTIALS).where(F.col("billing_month").isin(months))
        totals = _daily_totals(touched).withColumn("billing_month", month_start("billing_date"))
        _write_batch(totals.select(*DAILY_TOTALS.fieldNames()), totals_path, ["billing_month"])

    _run(billing_stream(spark, source, files_per_batch), handle, checkpoint)
    return read_daily_totals(spark, totals_path)


def _live_change(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Move a customer's current subscription forward and give what that changes in the totals."""
    old = state.get if state.exists else None
    new = max(row for batch in batches for row in batch[_LIVE_ORDER].itertuples(index=False, name=None))
    if old is None or new > old:
        state.update(new)
        before, after = (_NO_VALUE if old is None else old[2]), new[2]
        yield pd.DataFrame({"customers": [int(old is None)], "valued": [int(after != _NO_VALUE) - int(before != _NO_VALUE)],
                            "value_units": [(after if after != _NO_VALUE else 0) - (before if before != _NO_VALUE else 0)]})


def live_active_snapshot(spark: SparkSession, source: str, state: str, checkpoint: str,
                         cutoff: date = CUTOFF, files_per_batch: int | None = None) -> DataFrame:
    """Active customers, MRR and ARPU at ``cutoff`` over every billing row seen so far.

    A first stream reduces each batch to one row per customer, so a busy account
    is merged before it is shuffled.  A second one compares those rows with the
    customer's state and adds the differences to the totals.
    """
    latest, totals = state + "/latest", state + "/totals"

    def reduce_batch(batch: DataFrame, batch_id: int) -> None:
        current = active_subscriptions(subscription_value(flag_transactions(type_transactions(batch))), cutoff)
        units = (F.col("monthly_value") * 10**_VALUE_DIGITS).cast("long")
        rows = current.select("msno", F.unix_date("transaction_date").cast("long").alias("bought"),
                              F.unix_date("membership_expire_date").cast("long").alias("expires"),
                              F.coalesce(units, F.lit(_NO_VALUE)).alias("value_units"), F.lit(batch_id).cast("long").alias("ingest_batch"))
        _write_batch(rows, latest, ["ingest_batch"])

    def add_changes(changes: DataFrame, batch_id: int) -> None:
        sums = changes.agg(*[F.coalesce(F.sum(F.col(c).cast("decimal(28,0)")), F.lit(0)).cast("decimal(28,0)").alias(c)
                             for c in ("customers", "valued", "value_units")])
        _write_batch(sums.withColumn("ingest_batch", F.lit(batch_id).cast("long")), totals, ["ingest_batch"])

    _run(billing_stream(spark, source, files_per_batch), reduce_batch, checkpoint + "/latest")
    if _exists(spark, latest):
        changes = spark.readStream.schema(LIVE_ROWS).parquet(latest).groupBy("msno").applyInPandasWithState(
            _live_change, "customers long, valued long, value_units long", "bought long, expires long, value_units long",
            "update", GroupStateTimeout.NoTimeout)
        _run(changes, add_changes, checkpoint + "/totals", output_mode="update")
    return read_live_snapshot(spark, state)


def read_live_snapshot(spark: SparkSession, state: str) -> DataFrame:
    """The MRR snapshot from the totals, which hold one row per batch."""
    sums = _read(spark, state + "/totals", LIVE_TOTALS).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("customers", "valued", "value_units")])
    total = (F.col("value_units").cast("decimal(28,0)") / 10**_VALUE_DIGITS).cast(f"decimal(28,{_VALUE_DIGITS})")
    return snapshot_of_totals(sums.select(F.col("customers").cast("long").alias("n"), F.when(F.col("valued") > 0, total).alias("total"),
                                          F.col("valued").cast("long").alias("valued")))
