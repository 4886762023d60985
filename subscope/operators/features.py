"""Point-in-time customer features at a cutoff.

Only billing rows dated on or before the cutoff are read, so rows added later
never change a feature (no leakage into the label window).  Rows flagged
invalid still count as behaviour.  All per-customer work is aggregation keyed
by customer, which Spark merges map-side; the "latest row" pick is a
``max(struct)`` aggregate rather than a window over a customer's rows.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions.calendar import month_start
from subscope.functions.ordering import latest_per_key
from subscope.operators.economics import CUTOFF, PERIOD_DAYS

BEHAVIOUR_COLUMNS = [
    "n_tx", "tenure_days", "recency_days", "avg_plan_days", "avg_paid", "avg_discount",
    "n_distinct_plans", "n_payment_methods", "auto_renew_share", "n_cancels", "ever_cancelled",
    "total_paid", "n_promo_tx", "avg_monthly_value"]
LAST_COLUMNS = ["last_plan_days", "last_paid", "last_auto_renew", "last_is_cancel",
                "last_payment_method", "days_to_expiry"]
PROFILE_COLUMNS = ["is_churn", "bd_clean", "gender", "city", "registered_via"]
FEATURE_COLUMNS = ["msno"] + PROFILE_COLUMNS + ["account_age_days"] + BEHAVIOUR_COLUMNS + LAST_COLUMNS

LABEL_WINDOW = (date(2017, 2, 1), date(2017, 2, 28))
GRACE_DAYS = 30
DATA_END = date(2017, 3, 31)


def _up_to(transactions: DataFrame, cutoff: date) -> DataFrame:
    return transactions.where(F.col("transaction_date") <= F.lit(cutoff))


def _behaviour_state(period_days: int) -> dict[str, Column]:
    """Aggregates over billing rows from which the behaviour features follow.

    They can be merged, so the state of several months is the state of all their rows.
    Distinct plan lengths and payment methods are kept as sets; both domains
    are a few hundred codes at most, and several ``count(distinct)`` aggregates
    would multiply the rows.
    """
    paid, days = F.col("actual_amount_paid"), F.col("payment_plan_days")
    discount = F.col("plan_list_price") - paid
    value = F.when(days > 0, paid.cast("double") * period_days / days)
    return {
        "n_tx": F.count("*"), "_first": F.min("transaction_date"), "_last": F.max("transaction_date"),
        "_days": F.sum(days), "_days_known": F.count(days), "total_paid": F.sum(paid), "_paid_known": F.count(paid),
        "_discount": F.sum(discount), "_discount_known": F.count(discount),
        "_value": F.sum(value), "_value_known": F.count(value),
        "_plans": F.collect_set(days), "_methods": F.collect_set("payment_method_id"),
        "_auto": F.count_if(F.col("is_auto_renew")), "n_cancels": F.count_if(F.col("is_cancel")),
        "n_promo_tx": F.count_if(paid == 0)}


def _behaviour_columns(cutoff: Column) -> list[Column]:
    """The behaviour features from their state at ``cutoff``."""
    mean = lambda name: F.try_divide(name, name + "_known").cast("double")
    return [
        F.col("n_tx").cast("long"),
        F.datediff(cutoff, "_first").cast("int").alias("tenure_days"),
        F.datediff(cutoff, "_last").cast("int").alias("recency_days"),
        mean("_days").alias("avg_plan_days"),
        F.try_divide("total_paid", "_paid_known").cast("double").alias("avg_paid"),
        mean("_discount").alias("avg_discount"),
        F.size("_plans").cast("long").alias("n_distinct_plans"),
        F.size("_methods").cast("long").alias("n_payment_methods"),
        (F.col("_auto") / F.col("n_tx")).cast("double").alias("auto_renew_share"),
        F.col("n_cancels").cast("long"),
        F.when(F.col("n_cancels") > 0, 1).otherwise(0).cast("int").alias("ever_cancelled"),
        F.col("total_paid").cast("long"), F.col("n_promo_tx").cast("long"),
        mean("_value").alias("avg_monthly_value")]


def behaviour_features(transactions: DataFrame, cutoff: date = CUTOFF,
                       period_days: int = PERIOD_DAYS) -> DataFrame:
    """Fourteen billing-behaviour aggregates per customer over rows dated on or before ``cutoff``."""
    state = [c.alias(name) for name, c in _behaviour_state(period_days).items()]
    return _up_to(transactions, cutoff).groupBy("msno").agg(*state).select("msno", *_behaviour_columns(F.lit(cutoff)))


#: What makes a billing row the latest of its customer; NULL is lowest.
_LATEST = ["transaction_date", "membership_expire_date", "payment_plan_days", "actual_amount_paid",
           "is_auto_renew", "is_cancel", "payment_method_id"]


def _last_columns(cutoff: Column, row: str = "") -> list[Column]:
    """The features of the latest billing row, whose columns stand under the prefix ``row``."""
    return [
        F.col(row + "payment_plan_days").alias("last_plan_days"),
        F.col(row + "actual_amount_paid").alias("last_paid"),
        F.col(row + "is_auto_renew").cast("int").alias("last_auto_renew"),
        F.col(row + "is_cancel").cast("int").alias("last_is_cancel"),
        F.col(row + "payment_method_id").alias("last_payment_method"),
        F.datediff(row + "membership_expire_date", cutoff).cast("int").alias("days_to_expiry")]


def last_transaction_features(transactions: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Attributes of each customer's latest billing row on or before ``cutoff``.

    Latest means greatest (date, expiry, plan days, paid, auto-renew, cancel,
    method), NULL lowest.  ``days_to_expiry`` is negative for a lapsed plan.
    """
    last = latest_per_key(_up_to(transactions, cutoff), ["msno"], _LATEST)
    return last.select("msno", *_last_columns(F.lit(cutoff)))


def customer_features(customers: DataFrame, transactions: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """The 27-column feature table: one row per customer with a billing row on or before ``cutoff``.

    Both feature sets are aggregates keyed by customer, so the joins reuse
    their hash partitioning on ``msno`` instead of shuffling again.
    """
    behaviour = behaviour_features(transactions, cutoff)
    last = last_transaction_features(transactions, cutoff)
    joined = customers.join(behaviour, "msno").join(last, "msno", "left")
    return joined.select(
        "msno", *PROFILE_COLUMNS,
        F.datediff(F.lit(cutoff), "registration_date").cast("int").alias("account_age_days"),
        *BEHAVIOUR_COLUMNS, *LAST_COLUMNS)


def feature_summary(features: DataFrame) -> DataFrame:
    """Rows, labelled rows and column count of a feature table."""
    return features.agg(
        F.count("*").cast("long").alias("rows"),
        F.count_if(F.col("is_churn").isNotNull()).cast("long").alias("labelled_rows"),
    ).withColumn("columns", F.lit(len(features.columns)).cast("int"))


def modal_payment_method(transactions: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Most-used payment method per customer up to ``cutoff``; ties go to the lowest code.

    Counting is per (customer, method), merged map-side; the pick is a
    ``max(struct)`` over those counts.  A customer whose rows all lack a method
    gets NULL and 0 uses.
    """
    counts = (_up_to(transactions, cutoff).groupBy("msno", "payment_method_id")
              .agg(F.count("*").alias("_n")))
    keyed = counts.select(
        "msno",
        F.col("payment_method_id").isNotNull().alias("_known"),
        F.when(F.col("payment_method_id").isNotNull(), F.col("_n")).otherwise(0).alias("_uses"),
        (-F.col("payment_method_id").cast("int")).alias("_neg_method"),
        "payment_method_id")
    best = latest_per_key(keyed, ["msno"], ["_known", "_uses", "_neg_method"], ["payment_method_id"])
    return best.select(
        "msno", F.col("payment_method_id").alias("modal_payment_method"),
        F.col("_uses").cast("long").alias("uses"))


def derive_churn_labels(transactions: DataFrame, window: tuple[date, date] = LABEL_WINDOW,
                        grace_days: int = GRACE_DAYS, data_end: date = DATA_END) -> DataFrame:
    """Churn labels from billing: expiring in ``window`` and not renewed within the grace period.

    For each customer with a valid expiry inside the window, ``window_expiry``
    is the latest such expiry.  The customer stayed if some valid row expires
    after it and was bought no later than ``window_expiry + grace_days``;
    otherwise churned.  The label is NULL when the grace period runs past the
    end of the data.  Candidate renewals are first reduced to one row per
    (customer, purchase day), which bounds a busy account by the calendar.
    """
    w_lo, w_hi = window
    valid = transactions.where(F.col("plan_days_valid") & F.col("expire_date_valid"))
    expiries = (valid.where(F.col("membership_expire_date").between(F.lit(w_lo), F.lit(w_hi)))
                .groupBy("msno").agg(F.max("membership_expire_date").alias("window_expiry")))
    latest_buy = w_hi + timedelta(days=grace_days)
    renewals = (valid.where((F.col("transaction_date") <= F.lit(latest_buy))
                            & (F.col("membership_expire_date") > F.lit(w_lo)))
                .groupBy("msno", "transaction_date")
                .agg(F.max("membership_expire_date").alias("_reach")))
    deadline = F.date_add(F.col("window_expiry"), grace_days)
    renewed = (expiries.join(renewals, "msno", "left")
               .groupBy("msno", "window_expiry")
               .agg(F.max((F.col("_reach") > F.col("window_expiry"))
                          & (F.col("transaction_date") <= deadline)).alias("_renewed")))
    return renewed.select(
        "msno", "window_expiry",
        F.when(deadline > F.lit(data_end), F.lit(None).cast("boolean"))
        .otherwise(~F.coalesce(F.col("_renewed"), F.lit(False))).alias("is_churn"))


PANEL_COLUMNS = ["as_of_date", "msno", "window_expiry", "is_churn", *PROFILE_COLUMNS[1:], "account_age_days",
                 *BEHAVIOUR_COLUMNS, *LAST_COLUMNS]


def next_month_labels(transactions: DataFrame, cutoffs: list[date], grace_days: int = GRACE_DAYS,
                      data_end: date = DATA_END) -> DataFrame:
    """:func:`derive_churn_labels` for the calendar month after each of ``cutoffs`` (month ends), in one pass.

    Columns: as_of_date (the cutoff), msno, window_expiry, is_churn.  Whether a
    customer renewed in time is read off the latest expiry bought by the end of
    the grace period: a running maximum over the customer's purchase days, which
    are at most one row per calendar day however busy the account is.
    """
    valid = transactions.where(F.col("plan_days_valid") & F.col("expire_date_valid"))
    expiry = F.col("membership_expire_date")
    asked = (valid.withColumn("as_of_date", F.date_sub(month_start(expiry), 1)).where(F.col("as_of_date").isin(cutoffs))
             .groupBy("as_of_date", "msno").agg(F.max(expiry).alias("window_expiry"))
             .withColumn("_day", F.date_add("window_expiry", grace_days)))
    bought = valid.groupBy("msno", F.col("transaction_date").alias("_day")).agg(F.max(expiry).alias("_reach"))
    reach = F.max("_reach").over(Window.partitionBy("msno").orderBy("_day"))
    answered = bought.unionByName(asked, allowMissingColumns=True).withColumn("_reach", reach).where("as_of_date is not null")
    return answered.select("as_of_date", "msno", "window_expiry",
                           F.when(F.col("_day") <= F.lit(data_end), ~F.coalesce(F.col("_reach") > F.col("window_expiry"), F.lit(False)))
                           .alias("is_churn"))


def training_panel(transactions: DataFrame, members: DataFrame, cutoffs: list[date], grace_days: int = GRACE_DAYS,
                   data_end: date = DATA_END, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Features at each of ``cutoffs`` (month ends) with the churn outcome of the month after it.

    One row per cutoff and customer who has billing rows by then and a
    membership that expires in the next month.  ``members`` are clean profiles.

    The billing rows are read once for all cutoffs: each customer's rows are
    aggregated per month, and the months are merged forward, so a cutoff sees
    exactly the rows dated on or before it.
    """
    if wrong := [c for c in cutoffs if (c + timedelta(days=1)).day != 1]:
        raise ValueError(f"cutoffs must be month ends: {wrong}")
    state = _behaviour_state(period_days) | {"_row": F.max(F.struct(*_LATEST))}
    months = transactions.groupBy("msno", month_start("transaction_date").alias("_month")) \
        .agg(*[c.alias(name) for name, c in state.items()])
    asked = next_month_labels(transactions, cutoffs, grace_days, data_end).withColumn("_month", month_start("as_of_date"))
    merge = {"_first": F.min, "_last": F.max, "_row": F.max, "_plans": F.collect_list, "_methods": F.collect_list}
    so_far = Window.partitionBy("msno").orderBy("_month")
    merged = months.unionByName(asked, allowMissingColumns=True).select(
        "as_of_date", "msno", "window_expiry", "is_churn", *[merge.get(name, F.sum)(name).over(so_far).alias(name) for name in state])
    merged = merged.where("as_of_date is not null and n_tx > 0").withColumns(
        {name: F.array_distinct(F.flatten(name)) for name in ("_plans", "_methods")})
    cutoff = F.col("as_of_date")
    return merged.join(members, "msno", "left").select(
        "as_of_date", "msno", "window_expiry", "is_churn", *PROFILE_COLUMNS[1:],
        F.datediff(cutoff, "registration_date").cast("int").alias("account_age_days"),
        *_behaviour_columns(cutoff), *_last_columns(cutoff, "_row.")).select(*PANEL_COLUMNS)


def auto_renew_conversion(panel: DataFrame, transactions: DataFrame) -> DataFrame:
    """Churn of panel customers by their auto-renewal a month before each cutoff and at it.

    0 then 1 is a manual payer who switched to auto-renewal.  NULL means that the
    customer had no billing row by then, or one without the flag.  Billing rows are
    reduced to the latest of each customer and month before months are merged forward.
    """
    months = transactions.groupBy("msno", month_start("transaction_date").alias("_month")).agg(F.max(F.struct(*_LATEST)).alias("_row"))
    month_before = F.add_months(month_start("as_of_date"), -1)
    asked = panel.select("as_of_date", "msno", "is_churn", "last_auto_renew", month_before.alias("_month"))
    row = F.max("_row").over(Window.partitionBy("msno").orderBy("_month"))
    found = months.unionByName(asked, allowMissingColumns=True).withColumn("_row", row).where("as_of_date is not null")
    counts = found.groupBy("as_of_date", F.col("_row.is_auto_renew").cast("int").alias("auto_renew_before"),
                           F.col("last_auto_renew").cast("int").alias("auto_renew_now")).agg(
        F.count("*").alias("customers"), F.count_if("is_churn").alias("churned"))
    return counts.withColumn("churn_rate", F.col("churned") / F.col("customers"))
