"""Cleaning: typed customer dimension and billing fact, with their checks.

* Members are parsed behind guards (bad values become NULL).
* Billing rows are parsed strictly, deduplicated on the nine typed columns
  regardless of which file delivered them, and then flagged: an expiry outside
  the plausible range is nulled with ``expire_date_valid = false`` and a
  non-positive plan length gives ``plan_days_valid = false``.  No billing row is
  dropped by flagging.  Flags are three-valued: a NULL input gives a NULL flag.
* The customer dimension is every account that transacts, with its profile
  and the label of the canonical (later) prediction window.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.functions.exact import percent_rounded
from subscope.functions.frames import side_by_side
from subscope.functions.parsing import (code_flag, guarded_code, guarded_signed_int,
                                        guarded_yyyymmdd, strict_int, strict_yyyymmdd)

CANONICAL_LABEL_FILE = "train_v2.csv"
AGE_RANGE = (1, 100)
EXPIRY_RANGE = (date(2015, 1, 1), date(2018, 12, 31))
VALID_GENDERS = ("male", "female")

CUSTOMER_COLUMNS = ["msno", "city", "bd_clean", "gender", "registered_via", "registration_date", "is_churn"]
TYPED_BILLING_COLUMNS = ["msno", "payment_method_id", "payment_plan_days", "plan_list_price",
                         "actual_amount_paid", "is_auto_renew", "is_cancel", "transaction_date",
                         "membership_expire_date"]
CLEAN_BILLING_COLUMNS = TYPED_BILLING_COLUMNS + ["expire_date_valid", "plan_days_valid"]


def customer_universe(raw_transactions: DataFrame) -> DataFrame:
    """Distinct accounts that have at least one billing row (exact text)."""
    return raw_transactions.select("msno").distinct()


def canonical_labels(raw_train: DataFrame, source: str = CANONICAL_LABEL_FILE) -> DataFrame:
    """Labels of one label file as a three-valued boolean; other files are ignored."""
    return (raw_train.where(F.col("_source_file") == F.lit(source))
            .select("msno", code_flag("is_churn").alias("is_churn")))


def clean_members(raw_members: DataFrame, age_range: tuple[int, int] = AGE_RANGE) -> DataFrame:
    """Typed member profiles: guarded codes, plausible ages, empty gender as NULL, strict dates."""
    lo, hi = age_range
    age = guarded_signed_int("bd", "int")
    return raw_members.select(
        "msno",
        guarded_code("city").alias("city"),
        F.when(age.between(lo, hi), age).cast("smallint").alias("bd_clean"),
        F.nullif(F.col("gender"), F.lit("")).alias("gender"),
        guarded_code("registered_via").alias("registered_via"),
        guarded_yyyymmdd("registration_init_time").alias("registration_date"),
    )


def build_customers(raw_transactions: DataFrame, raw_members: DataFrame, raw_train: DataFrame,
                    age_range: tuple[int, int] = AGE_RANGE,
                    label_source: str = CANONICAL_LABEL_FILE) -> DataFrame:
    """The customer dimension: one row per transacting account with profile and canonical label."""
    return (customer_universe(raw_transactions)
            .join(clean_members(raw_members, age_range), "msno", "left")
            .join(canonical_labels(raw_train, label_source), "msno", "left")
            .select(*CUSTOMER_COLUMNS))


def type_transactions(raw_transactions: DataFrame) -> DataFrame:
    """The nine billing columns typed strictly; provenance is dropped."""
    return raw_transactions.select(
        "msno",
        strict_int("payment_method_id", "smallint").alias("payment_method_id"),
        strict_int("payment_plan_days", "smallint").alias("payment_plan_days"),
        strict_int("plan_list_price", "int").alias("plan_list_price"),
        strict_int("actual_amount_paid", "int").alias("actual_amount_paid"),
        code_flag("is_auto_renew").alias("is_auto_renew"),
        code_flag("is_cancel").alias("is_cancel"),
        strict_yyyymmdd("transaction_date").alias("transaction_date"),
        strict_yyyymmdd("membership_expire_date").alias("membership_expire_date"),
    )


def dedupe_transactions(raw_transactions: DataFrame, by_account: bool = False) -> DataFrame:
    """One row per distinct typed billing row (NULL equals NULL), across and within files.

    Rows move once, by account and date.  Repeats meet there, steps that group
    by account and day need no further shuffle, and the date splits a busy account.
    With ``by_account`` the rows are dealt out in ranges, so most rows of an
    account stay together.  That makes stored files small, but finding the
    ranges reads the input once more.
    """
    typed, place = type_transactions(raw_transactions), ("msno", "transaction_date")
    return (typed.repartitionByRange(*place) if by_account else typed.repartition(*place)).distinct()


def flag_transactions(typed: DataFrame, expiry_range: tuple[date, date] = EXPIRY_RANGE,
                      carry: tuple = ()) -> DataFrame:
    """Add validity flags to typed billing rows and null expiries outside the range.

    ``carry`` names extra input columns to keep after the clean columns.
    """
    lo, hi = expiry_range
    expiry = F.col("membership_expire_date")
    valid = expiry.between(F.lit(lo), F.lit(hi))
    return typed.select(
        *[c for c in TYPED_BILLING_COLUMNS if c != "membership_expire_date"],
        F.when(valid, expiry).alias("membership_expire_date"),
        valid.alias("expire_date_valid"),
        (F.col("payment_plan_days") > 0).alias("plan_days_valid"),
        *carry,
    ).select(*CLEAN_BILLING_COLUMNS, *carry)


def clean_transactions(raw_transactions: DataFrame, expiry_range: tuple[date, date] = EXPIRY_RANGE,
                       by_account: bool = False) -> DataFrame:
    """The clean billing fact: deduplicated, typed, flagged; no row dropped by flagging."""
    return flag_transactions(dedupe_transactions(raw_transactions, by_account), expiry_range)


def _rows_per_account(transactions: DataFrame) -> DataFrame:
    """Billing rows counted per account, merged map-side before any join on the account."""
    return transactions.groupBy("msno").agg(F.count("*").alias("_rows"))


def check_keys(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Primary key of customers and foreign key of transactions, as violation counts.

    Both checks are aggregates (one count-distinct, one anti join), so they
    scale with the tables and return two rows.
    """
    pk = customers.agg(
        (F.count_if(F.col("msno").isNull())
         + F.count("msno") - F.count_distinct("msno")).alias("violations"))
    orphans = (_rows_per_account(transactions)
               .join(customers.select("msno"), "msno", "left_anti")
               .agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("violations")))
    rows = (pk.select(F.lit("customers").alias("table_name"), F.lit("primary_key").alias("check_name"),
                      "violations")
            .unionByName(orphans.select(F.lit("transactions").alias("table_name"),
                                        F.lit("foreign_key").alias("check_name"), "violations")))
    return rows.select("table_name", "check_name", F.col("violations").cast("long"),
                       (F.col("violations") == 0).alias("passed"))


class CheckFailed(RuntimeError):
    """A data check failed; nothing downstream may be published."""


def require_passed(checks: DataFrame, name_col: str = "check_name") -> list:
    """Collect a small check table and raise :class:`CheckFailed` if any ``passed`` is false."""
    rows = checks.collect()
    failed = [r[name_col] for r in rows if r["passed"] is False]
    if failed:
        raise CheckFailed("checks failed: " + ", ".join(failed))
    return rows


def validate_clean(raw_transactions: DataFrame, customers: DataFrame, transactions: DataFrame,
                   age_range: tuple[int, int] = AGE_RANGE) -> DataFrame:
    """Post-build checks with observed values, plus informational counts (``passed`` NULL).

    Each table is scanned by a single aggregate; the result has ten rows.
    """
    lo, hi = age_range
    raw = raw_transactions.agg(F.count("*").alias("raw_rows"),
                               F.count_distinct("msno").alias("raw_ids"))
    cust = customers.agg(
        F.count("*").alias("customer_rows"),
        F.count_distinct("msno").alias("customer_ids"),
        F.count_if(F.col("bd_clean").isNotNull() & ~F.col("bd_clean").between(lo, hi)).alias("bad_age"),
        F.count_if(F.col("gender").isNotNull() & ~F.col("gender").isin(*VALID_GENDERS)).alias("bad_gender"),
        F.count_if(F.col("is_churn").isNotNull()).alias("labelled"),
        F.count_if(F.col("is_churn")).alias("churned"))
    tx = transactions.agg(
        F.count("*").alias("tx_rows"),
        F.count_if(F.col("expire_date_valid") == F.lit(False)).alias("bad_expiry"),
        F.count_if(F.col("plan_days_valid") == F.lit(False)).alias("zero_day"))
    orphans = (_rows_per_account(transactions).join(customers.select("msno"), "msno", "left_anti")
               .agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("orphans")))
    one = side_by_side(raw, cust, tx, orphans)
    checks = [
        ("customers_match_universe", F.col("customer_rows") - F.col("raw_ids"), "eq0"),
        ("customer_key_unique", F.col("customer_rows") - F.col("customer_ids"), "eq0"),
        ("transactions_deduplicated", F.col("raw_rows") - F.col("tx_rows"), "ge0"),
        ("no_orphan_transactions", F.col("orphans"), "eq0"),
        ("age_in_range", F.col("bad_age"), "eq0"),
        ("gender_domain", F.col("bad_gender"), "eq0"),
        ("labelled_customers", F.col("labelled"), None),
        ("churned_customers", F.col("churned"), None),
        ("bad_expiry_rows", F.col("bad_expiry"), None),
        ("zero_day_rows", F.col("zero_day"), None),
    ]
    entries = []
    for name, observed, rule in checks:
        passed = (observed == 0) if rule == "eq0" else (observed >= 0) if rule == "ge0" \
            else F.lit(None).cast("boolean")
        entries.append(F.struct(F.lit(name).alias("check_name"), passed.alias("passed"),
                                observed.cast("long").alias("observed")))
    return one.select(F.explode(F.array(*entries)).alias("c")).select("c.*")


def quality_summary(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Labelled customers, churn percentage (2 dp), flagged expiries and zero-day plans."""
    cust = customers.agg(F.count_if(F.col("is_churn").isNotNull()).alias("labelled_customers"),
                         F.count_if(F.col("is_churn")).alias("_churned"))
    tx = transactions.agg(
        F.count_if(F.col("expire_date_valid") == F.lit(False)).alias("bad_expiry_rows"),
        F.count_if(F.col("plan_days_valid") == F.lit(False)).alias("zero_day_rows"))
    return side_by_side(cust, tx).select(
        F.col("labelled_customers").cast("long"),
        percent_rounded("_churned", "labelled_customers", 2).alias("churn_pct"),
        F.col("bad_expiry_rows").cast("long"), F.col("zero_day_rows").cast("long"))
