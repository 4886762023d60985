"""Subscription economics: 30-day value, the active book at a cutoff and headline metrics.

* A billing row's monthly value is ``paid / plan days * 30`` rounded half up to
  4 places; only rows whose expiry and plan length are both valid count.
* The active subscription of a customer at a cutoff is, among rows bought on or
  before the cutoff that expire after it, the one with the latest purchase date
  (then latest expiry, then largest value).  Filtering comes first, so an older
  unexpired plan beats a newer expired one.
* MRR is the sum of active values; ARPU their mean; churn rate the share of
  canonically labelled customers who churned; lifetime is its reciprocal.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions.exact import mean_half_up, thirty_day_value
from subscope.functions.frames import side_by_side
from subscope.functions.ordering import latest_per_key

CUTOFF = date(2017, 2, 28)
PERIOD_DAYS = 30
CURRENCY = "NTD"

VALUE_COLUMNS = ["msno", "transaction_date", "membership_expire_date", "monthly_value"]


def subscription_value(transactions: DataFrame, period_days: int = PERIOD_DAYS,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """30-day-equivalent value of every row whose two validity flags are true."""
    valid = transactions.where(F.col("plan_days_valid") & F.col("expire_date_valid"))
    return valid.select(
        "msno", "transaction_date", "membership_expire_date",
        thirty_day_value("actual_amount_paid", "payment_plan_days", period_days).alias("monthly_value"),
        *keep)


def active_subscriptions(values: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Each customer's current subscription at ``cutoff`` (bought on or before, expiring after).

    The pick is a ``max(struct)`` aggregate, merged map-side, so an account with
    a large share of all rows never lands whole in one task.
    """
    live = values.where((F.col("transaction_date") <= F.lit(cutoff))
                        & (F.col("membership_expire_date") > F.lit(cutoff)))
    return latest_per_key(live, ["msno"], ["transaction_date", "membership_expire_date", "monthly_value"])


def renewal_timing(transactions: DataFrame) -> DataFrame:
    """The plan in force the day before each billing day of a customer, and whether the customer renews early.

    ``timing`` is ``first`` on the first billing day, ``renewal`` while a plan is
    in force, else ``return``.  A plan is in force as in :func:`active_subscriptions`
    at the day before, so a longer plan bought earlier counts once a newer one has ended.

    Rows are first reduced to the best plan of each (customer, day), so what a
    customer's window holds is bounded by the calendar, not by the account's billing.
    """
    days = transactions.select("msno", "transaction_date").distinct()
    plan = F.struct(F.col("membership_expire_date").alias("plan_expiry"), "monthly_value")
    plans = subscription_value(transactions).groupBy("msno", "transaction_date").agg(F.max(plan).alias("plan"))
    by_day = Window.partitionBy("msno").orderBy("transaction_date")
    bought = F.when(F.col("plan").isNotNull(), F.struct(F.col("transaction_date").alias("plan_start"), "plan.*"))
    earlier = F.collect_list(bought).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    found = days.join(plans, ["msno", "transaction_date"], "left").select(
        "msno", F.col("transaction_date").alias("billing_date"), F.lag("transaction_date").over(by_day).isNull().alias("is_first"),
        earlier.alias("earlier"))
    in_force = F.expr("try_element_at(filter(earlier, p -> p.plan_expiry >= billing_date), -1)")
    return found.withColumn("plan", in_force).select(
        "msno", "billing_date", "plan.plan_start", "plan.plan_expiry", "plan.monthly_value",
        F.datediff("plan.plan_expiry", "billing_date").alias("days_left"),
        F.when(F.col("is_first"), "first").when(F.col("plan").isNotNull(), "renewal").otherwise("return").alias("timing"))


def mrr_snapshot(active: DataFrame) -> DataFrame:
    """Active customers, MRR (0 dp) and ARPU (2 dp) from the active book; 0, NULL, NULL when empty."""
    return snapshot_of_totals(active.agg(F.count("*").alias("n"), F.sum("monthly_value").alias("total"),
                                         F.count("monthly_value").alias("valued")))


def snapshot_of_totals(totals: DataFrame) -> DataFrame:
    """The MRR snapshot from customers (n), the sum of their monthly values (total) and how many have one (valued)."""
    return totals.select(
        F.col("n").cast("long").alias("active_customers"),
        F.round("total", 0).cast("decimal(20,0)").alias("mrr"),
        mean_half_up("total", "valued", 4, 2, 20).alias("arpu"))


def churn_rate(customers: DataFrame) -> DataFrame:
    """Share of labelled customers who churned, unrounded; NULL when nobody is labelled."""
    agg = customers.agg(F.count_if(F.col("is_churn").isNotNull()).alias("labelled"),
                        F.count_if(F.col("is_churn")).alias("churned"))
    return agg.select(
        F.col("labelled").cast("long"), F.col("churned").cast("long"),
        F.when(F.col("labelled") > 0, F.col("churned") / F.col("labelled")).cast("double").alias("churn_rate"))


def business_metrics(snapshot: DataFrame, rate: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Headline metrics: lifetime = 1 / rate, LTV = rounded ARPU x lifetime, ARR = rounded MRR x 12."""
    r = F.col("churn_rate")
    lifetime = F.when(r > 0, F.lit(1.0) / r)
    return side_by_side(snapshot, rate.select("churn_rate")).select(
        F.lit(cutoff).alias("as_of_date"),
        F.col("active_customers").cast("long"),
        F.col("mrr").cast("double").alias("mrr"),
        F.col("arpu").cast("double").alias("arpu"),
        r.cast("double").alias("monthly_churn_rate"),
        lifetime.alias("avg_lifetime_months"),
        (F.col("arpu").cast("double") * lifetime).alias("ltv"),
        (F.col("mrr") * 12).cast("double").alias("arr"))


def ltv_to_cac(metrics: DataFrame, cac: float | None = None, currency: str = CURRENCY) -> DataFrame:
    """LTV against a caller-supplied acquisition cost; both NULL unless ``cac > 0``.

    The ratio is rounded half to even to 2 places.
    """
    has_cac = cac is not None and cac > 0
    cac_col = F.lit(float(cac) if has_cac else None).cast("double")
    ratio = F.bround(F.col("ltv") / cac_col, 2) if has_cac else F.lit(None)
    return metrics.select(
        "as_of_date", "ltv", F.lit(currency).alias("currency"),
        cac_col.alias("assumed_cac"), ratio.cast("double").alias("ltv_to_cac_ratio"))


def snapshot_row(metrics: DataFrame, computed_at) -> DataFrame:
    """A business-metrics row in the stored history layout: values rounded half up to 4 places."""
    dec = lambda c: F.round(F.col(c).cast("decimal(38,18)"), 4).cast("decimal(20,4)")
    return metrics.select(
        "as_of_date", F.col("active_customers").cast("int"),
        *[dec(c).alias(c) for c in ("mrr", "arpu", "monthly_churn_rate", "avg_lifetime_months", "ltv", "arr")],
        F.lit(computed_at).cast("timestamp_ntz").alias("computed_at"))

