"""Profiling of the raw exports and early clean tables.

These are the measurements used to decide the cleaning rules: missing values,
integer ranges, code combinations, payment anomalies, duplicates, label files
and their overlaps.  Each one is a single aggregate (or one aggregate after a
small pre-aggregation), so it reads its input once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions.calendar import month_start
from subscope.functions.frames import for_each_name
from subscope.functions.parsing import SIGNED_DIGITS, strict_int
from subscope.operators.cleaning import AGE_RANGE, CANONICAL_LABEL_FILE, customer_universe
from subscope.sources.tables import BILLING_COLUMNS

EARLIER_LABEL_FILE = "train.csv"


def _share(part, whole):
    return F.when(whole > 0, part / whole).cast("double")


def profile_columns(df: DataFrame, columns=None) -> DataFrame:
    """Per column: rows, missing (NULL or empty) and share, distinct non-missing values, integer range.

    Integers are an optional ``-`` then ASCII digits; the range is NULL when
    there are none or when one does not fit 64 bits.  The columns are unpivoted
    to one long (column, value) table and aggregated once.
    """
    columns = list(columns or df.columns)
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value")
    v = F.col("value")
    missing = v.isNull() | (v == "")
    is_int = v.rlike(SIGNED_DIGITS)
    as_long = F.when(is_int, v.try_cast("long"))
    agg = long.groupBy("column_name").agg(
        F.count("*").cast("long").alias("rows"),
        F.count_if(missing).cast("long").alias("missing"),
        F.count_distinct(F.when(~missing, v)).cast("long").alias("distinct_values"),
        F.count_if(is_int).cast("long").alias("integer_values"),
        F.count_if(is_int & as_long.isNull()).alias("_too_big"),
        F.min(as_long).alias("_min"), F.max(as_long).alias("_max"))
    agg = for_each_name(agg, columns, rows=0, missing=0, distinct_values=0, integer_values=0)
    fits = F.col("_too_big") == 0
    return agg.select(
        "column_name", "rows", "missing", _share(F.col("missing"), F.col("rows")).alias("missing_share"),
        "distinct_values", "integer_values",
        F.when(fits, F.col("_min")).alias("min_int"), F.when(fits, F.col("_max")).alias("max_int"))


def profile_range(df: DataFrame, column: str = "bd", lo: int = AGE_RANGE[0], hi: int = AGE_RANGE[1]) -> DataFrame:
    """Guarded integer parse of one text column and counts below, inside and above ``[lo, hi]``."""
    v = F.col(column)
    parsed = F.when(v.rlike(SIGNED_DIGITS), v.try_cast("int"))
    return df.agg(
        F.count("*").cast("long").alias("rows"),
        F.count(parsed).cast("long").alias("parsed"),
        F.count_if(parsed.isNull()).cast("long").alias("unparsed"),
        F.min(parsed).alias("min_age"), F.max(parsed).alias("max_age"),
        F.count_if(parsed < lo).cast("long").alias("below"),
        F.count_if(parsed.between(lo, hi)).cast("long").alias("inside"),
        F.count_if(parsed > hi).cast("long").alias("above"))


def value_counts(df: DataFrame, columns) -> DataFrame:
    """Rows per distinct combination of ``columns`` (NULL is a value) and their share of all rows."""
    counts = df.groupBy(*columns).agg(F.count("*").cast("long").alias("rows"))
    return counts.withColumn("share", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).cast("double"))


def profile_payments(raw_transactions: DataFrame) -> DataFrame:
    """Free, negative and off-list-price rows with shares, and the price range over both columns."""
    price, paid = strict_int("plan_list_price", "int"), strict_int("actual_amount_paid", "int")
    agg = raw_transactions.select(price.alias("p"), paid.alias("a")).agg(
        F.count("*").cast("long").alias("rows"),
        F.count_if(F.col("a") == 0).cast("long").alias("zero_paid"),
        F.count_if(F.col("a") < 0).cast("long").alias("negative_paid"),
        F.count_if(F.col("a") != F.col("p")).cast("long").alias("off_list"),
        F.min("p").alias("_pmin"), F.min("a").alias("_amin"), F.max("p").alias("_pmax"), F.max("a").alias("_amax"))
    return agg.select(
        "rows", "zero_paid", _share(F.col("zero_paid"), F.col("rows")).alias("zero_paid_share"),
        "negative_paid", "off_list", _share(F.col("off_list"), F.col("rows")).alias("off_list_share"),
        F.least("_pmin", "_amin").alias("min_price"), F.greatest("_pmax", "_amax").alias("max_price"))


def profile_duplicates(raw_transactions: DataFrame, keys=BILLING_COLUMNS) -> DataFrame:
    """Rows, distinct tuples of ``keys``, repeated tuples, surplus rows and tuples repeated across files."""
    groups = raw_transactions.groupBy(*keys).agg(
        F.count("*").alias("_n"), F.min("_source_file").alias("_f0"), F.max("_source_file").alias("_f1"))
    agg = groups.agg(
        F.sum("_n").cast("long").alias("rows"), F.count("*").cast("long").alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).cast("long").alias("duplicate_groups"),
        F.count_if((F.col("_n") > 1) & (F.col("_f0") != F.col("_f1"))).cast("long").alias("cross_file_groups"))
    return agg.select("rows", "distinct_rows", "duplicate_groups",
                      (F.col("rows") - F.col("distinct_rows")).alias("surplus_rows"), "cross_file_groups")


def label_rate_by_window(raw_train: DataFrame) -> DataFrame:
    """Rows, labelled, churned and churn rate per label file."""
    agg = raw_train.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count("*").cast("long").alias("rows"), F.count("is_churn").cast("long").alias("labelled"),
        F.count_if(F.col("is_churn") == "1").cast("long").alias("churned"))
    return agg.select("source_file", "rows", "labelled", "churned",
                      _share(F.col("churned"), F.col("labelled")).alias("churn_rate"))


def label_conflicts(raw_train: DataFrame, first: str = EARLIER_LABEL_FILE,
                    second: str = CANONICAL_LABEL_FILE) -> DataFrame:
    """Accounts in both label files and how many carry two different non-NULL labels."""
    a = raw_train.where(F.col("_source_file") == first).select("msno", F.col("is_churn").alias("_a"))
    b = raw_train.where(F.col("_source_file") == second).select("msno", F.col("is_churn").alias("_b"))
    agg = a.join(b, "msno").agg(
        F.count("*").cast("long").alias("in_both"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull() & (F.col("_a") != F.col("_b")))
        .cast("long").alias("conflicting"))
    return agg.select("in_both", "conflicting", _share(F.col("conflicting"), F.col("in_both")).alias("conflict_share"))


def audit_labels(raw_train: DataFrame, derived: DataFrame, source: str = EARLIER_LABEL_FILE) -> DataFrame:
    """Accounts per combination of delivered label (one label file) and derived label (msno, is_churn).

    Both are ``churned``, ``stayed``, ``unknown`` (no label given) or ``absent``
    (the account is not on that side).  An account delivered with several labels
    counts as churned if one of them says so.
    """
    def named(labels: DataFrame, churned, name: str) -> DataFrame:
        flag = F.max(churned)
        return labels.groupBy("msno").agg(F.when(flag, "churned").when(~flag, "stayed").otherwise("unknown").alias(name))

    delivered = named(raw_train.where(F.col("_source_file") == source), F.col("is_churn") == "1", "delivered")
    both = delivered.join(named(derived, F.col("is_churn"), "derived"), "msno", "full")
    return (both.fillna("absent", ["delivered", "derived"]).groupBy("delivered", "derived")
            .agg(F.count("*").cast("long").alias("accounts")))


def key_coverage(raw_train: DataFrame, raw_transactions: DataFrame, raw_members: DataFrame,
                 source: str = CANONICAL_LABEL_FILE) -> DataFrame:
    """Canonically labelled accounts, and how many lack billing rows or a member row.

    Billing rows are reduced to distinct accounts before the anti joins.
    """
    labelled = raw_train.where(F.col("_source_file") == source).select("msno").distinct()
    no_tx = labelled.join(customer_universe(raw_transactions), "msno", "left_anti")
    no_member = labelled.join(raw_members.select("msno").distinct(), "msno", "left_anti")
    flagged = (labelled.withColumn("_k", F.lit(0))
               .unionByName(no_tx.withColumn("_k", F.lit(1)))
               .unionByName(no_member.withColumn("_k", F.lit(2))))
    return flagged.agg(
        F.count_if(F.col("_k") == 0).cast("long").alias("labelled"),
        F.count_if(F.col("_k") == 1).cast("long").alias("without_transactions"),
        F.count_if(F.col("_k") == 2).cast("long").alias("without_member"))


def expiry_histogram(transactions: DataFrame, raw_train: DataFrame,
                     source: str = CANONICAL_LABEL_FILE) -> DataFrame:
    """Valid expiry months of canonically labelled accounts' billing rows, with row counts.

    Rows are counted per account, purchase date and month first, so the join with
    the label file sees a calendar-bounded number of rows per account.  Clean rows
    already lie together by account and date, so counting them shuffles nothing.
    """
    per_account = (transactions.where(F.col("membership_expire_date").isNotNull())
                   .groupBy("msno", "transaction_date", month_start("membership_expire_date").alias("expire_month"))
                   .agg(F.count("*").alias("_n")))
    labelled = raw_train.where(F.col("_source_file") == source).select("msno").distinct()
    return (per_account.join(labelled, "msno", "left_semi").groupBy("expire_month")
            .agg(F.sum("_n").cast("long").alias("transactions")))


def plan_rate_profile(transactions: DataFrame, period_days: int = 30) -> DataFrame:
    """Per positive plan length: rows, mean list price, mean paid and mean 30-day rate (unrounded)."""
    days, paid = F.col("payment_plan_days"), F.col("actual_amount_paid")
    return (transactions.where(days > 0).groupBy("payment_plan_days").agg(
        F.count("*").cast("long").alias("transactions"),
        F.avg("plan_list_price").cast("double").alias("avg_list_price"),
        F.avg(paid).cast("double").alias("avg_paid"),
        F.avg(paid.cast("double") * period_days / days).cast("double").alias("avg_rate_30")))
