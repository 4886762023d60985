"""Time series and cohorts: coverage intervals, the monthly MRR series and retention.

Coverage turns each valid subscription row into a half-open interval
``[start_d, end_d)`` that starts on the purchase date and ends at the earlier of
its expiry and the customer's next purchase, lasting at least one day.

The monthly series counts every interval touching a month with its full value,
so a renewal inside a month counts twice there; it is a different measure from
the point-in-time snapshot and need not equal it.  Cohorts use the stepped
month definition of :func:`subscope.functions.calendar.stepped_months`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions.calendar import (month_start, one_month, stepped_months, touched_months,
                                         whole_month_offset)
from subscope.functions.exact import mean_half_up, percent_rounded
from subscope.functions.ordering import latest_per_key
from subscope.operators.economics import PERIOD_DAYS, subscription_value

SERIES_FIRST = date(2015, 1, 1)
SERIES_LAST = date(2017, 3, 1)
MAX_OFFSET = 18

# Columns that, with the value columns, identify a clean billing row.
_ROW_IDENTITY = ["payment_method_id", "payment_plan_days", "plan_list_price", "actual_amount_paid",
                 "is_auto_renew", "is_cancel"]


def subscription_coverage(transactions: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Coverage intervals of the valid subscription rows of clean ``transactions``.

    Rows of a customer are ordered by purchase date, expiry, value.  Only the
    last row of a (customer, day) group can reach past that day, and it ends at
    the customer's next purchase day.  So the window that finds the next
    purchase day holds the last rows only, at most one per calendar day however
    many rows a busy account has; the other rows stay in groups of their own day.
    """
    rows = subscription_value(transactions, period_days, keep=tuple(_ROW_IDENTITY)).where("msno is not null and transaction_date is not null")
    order = ["membership_expire_date", "monthly_value"] + _ROW_IDENTITY
    start, expiry = F.col("transaction_date"), F.col("membership_expire_date")
    same_day = Window.partitionBy("msno", "transaction_date").orderBy(*[F.desc(c) for c in order])
    rows = rows.select("msno", "transaction_date", "membership_expire_date", "monthly_value",
                       F.when(F.row_number().over(same_day) > 1, start).alias("_inner_day"))
    next_day = F.lead("transaction_date").over(Window.partitionBy("msno", "_inner_day").orderBy("transaction_date"))
    reach = F.greatest(F.date_add(start, 1), F.least(expiry, F.coalesce(next_day, expiry)))
    return rows.select("msno", "monthly_value", start.alias("start_d"),
                       F.when(F.col("_inner_day").isNull(), reach).otherwise(F.date_add(start, 1)).alias("end_d"))


def daily_coverage(transactions: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Coverage of each customer and purchase day, for monthly totals.

    Like ``subscription_coverage``, but the rows of a day are added up: the last
    one keeps its own interval, and the others, which end on the next day, are
    one.  No billing row is joined, so a busy account costs one row per day.
    """
    rows = subscription_value(transactions, period_days, keep=tuple(_ROW_IDENTITY))
    kind = rows.schema["monthly_value"].dataType
    order = ["membership_expire_date", "monthly_value"] + _ROW_IDENTITY
    days = rows.groupBy("msno", "transaction_date").agg(
        F.max(F.struct(*order)).alias("_last"), F.sum("monthly_value").alias("_sum"), F.count("*").alias("_rows"))
    next_day = F.lead("transaction_date").over(Window.partitionBy("msno").orderBy("transaction_date"))
    start, expiry, value = F.col("transaction_date"), F.col("_last.membership_expire_date"), F.col("_last.monthly_value")
    days = days.withColumn("_next_day", next_day)
    reach = F.greatest(F.date_add(start, 1), F.least(expiry, F.coalesce(F.col("_next_day"), expiry)))
    interval = lambda v, end: F.struct(v.cast(kind).alias("monthly_value"), start.alias("start_d"), end.alias("end_d"))
    others = F.when(F.col("_rows") > 1, interval(F.col("_sum") - F.coalesce(value, F.lit(0)), F.date_add(start, 1)))
    both = F.array_compact(F.array(interval(value, reach), others))
    return days.select("msno", F.explode(both).alias("c")).select("msno", "c.*")


def mrr_monthly(coverage: DataFrame, first: date = SERIES_FIRST, last: date = SERIES_LAST) -> DataFrame:
    """Distinct customers, MRR (0 dp) and ARPU (2 dp) per month touched by coverage.

    Each interval is exploded to the (at most a few dozen) months it touches
    inside the range, instead of joining intervals with a month table.  Months
    touched by nothing are absent.
    """
    per_month = coverage.select(
        "msno", "monthly_value",
        F.explode(touched_months("start_d", "end_d", first, last)).alias("month"))
    agg = per_month.groupBy("month").agg(F.count_distinct("msno").alias("active_customers"),
                                         F.sum("monthly_value").alias("_total"))
    return agg.select(
        "month", F.col("active_customers").cast("long"),
        F.round("_total", 0).cast("decimal(20,0)").alias("mrr"),
        mean_half_up("_total", "active_customers", 4, 2, 20).alias("arpu"))


def mrr_growth(monthly: DataFrame) -> DataFrame:
    """Change and % change (2 dp) of MRR against the previous month present in the series.

    The window has no partition key on purpose: the series has one row per
    month, so it is a few dozen rows whatever the data size.
    """
    prev = F.lag("mrr").over(Window.orderBy("month"))
    change = (F.col("mrr") - prev).cast("decimal(20,0)")
    return monthly.select(
        "month", "active_customers", "mrr", "arpu",
        change.alias("mrr_mom_change"),
        percent_rounded(change, prev, 2).alias("mrr_mom_pct"))


def customer_cohorts(transactions: DataFrame) -> DataFrame:
    """Month of each customer's first billing row, valid or not."""
    return transactions.groupBy("msno").agg(month_start(F.min("transaction_date")).alias("cohort_month"))


def active_months(coverage: DataFrame) -> DataFrame:
    """Distinct (customer, month) reached by cumulative monthly steps from each coverage start."""
    return (coverage.select("msno", F.explode(stepped_months("start_d", "end_d")).alias("active_month"))
            .distinct())


def cohort_activity(cohorts: DataFrame, months: DataFrame, max_offset: int = MAX_OFFSET) -> DataFrame:
    """Active customers per cohort and whole-month offset ``0..max_offset``.

    ``months`` has each customer and month once, and ``cohorts`` each customer once.
    """
    joined = months.join(cohorts, "msno").select(
        "msno", "cohort_month", whole_month_offset("active_month", "cohort_month").alias("month_offset"))
    return (joined.where(F.col("month_offset").between(0, max_offset))
            .groupBy("cohort_month", "month_offset")
            .agg(F.count("*").cast("long").alias("active_customers")))


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Retention triangle: offset counts as a percentage (1 dp) of the cohort's offset-0 count.

    Cohorts without an offset-0 row are dropped; percentages may exceed 100.
    The size comes from a window over each cohort's (at most ``max_offset + 1``)
    rows, so the activity table is read once.
    """
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    sized = activity.withColumn("cohort_size", size.cast("long")).where(F.col("cohort_size").isNotNull())
    return sized.select(
        "cohort_month", "month_offset", "active_customers", "cohort_size",
        percent_rounded("active_customers", "cohort_size", 1).alias("retention_pct"))


def retention_matrix(retention: DataFrame, max_offset: int = MAX_OFFSET) -> DataFrame:
    """One row per cohort, columns ``m0..m{max_offset}`` holding retention percentages."""
    offsets = list(range(max_offset + 1))
    wide = retention.groupBy("cohort_month").pivot("month_offset", offsets).agg(F.first("retention_pct"))
    return wide.select("cohort_month", *[F.col(str(k)).cast("double").alias("m{}".format(k)) for k in offsets])


def calendar_dimension(transactions: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Each day of the whole years spanned by ``date_col``, with dashboard attributes."""
    bounds = transactions.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    days = bounds.where(F.col("_lo").isNotNull()).select(F.explode(F.sequence(
        F.make_date(F.year("_lo"), F.lit(1), F.lit(1)),
        F.make_date(F.year("_hi"), F.lit(12), F.lit(31)))).alias("date"))
    return days.select(
        "date", F.year("date").alias("year"), F.month("date").alias("month_number"),
        F.date_format("date", "MMMM").alias("month_name"), F.quarter("date").alias("quarter"),
        F.concat(F.lit("Qtr "), F.quarter("date").cast("string")).alias("quarter_label"),
        F.dayofmonth("date").alias("day"))


def monthly_revenue_rollup(monthly: DataFrame) -> DataFrame:
    """MRR and customer-months rolled up year > quarter > month, with a grand total."""
    parts = monthly.select(F.year("month").alias("year"), F.quarter("month").alias("quarter"),
                           F.month("month").alias("month_number"), "mrr", "active_customers")
    rolled = parts.rollup("year", "quarter", "month_number").agg(
        F.grouping_id().alias("_gid"),
        F.sum("mrr").cast("decimal(30,0)").alias("mrr_sum"),
        F.sum("active_customers").cast("long").alias("customer_months"))
    level = (F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "quarter")
             .when(F.col("_gid") == 3, "year").otherwise("total"))
    return rolled.select(level.alias("level"), F.col("year").cast("int"), F.col("quarter").cast("int"),
                         F.col("month_number").cast("int"), "mrr_sum", "customer_months")


def date_rollup(mart: DataFrame, date_col: str, measures: tuple[str, ...] = ()) -> DataFrame:
    """Rows and sums of ``measures`` for the whole mart and for each year, quarter, month and day in it.

    ``date_col`` is a date or a timestamp, of which the date part counts.  The
    columns year, quarter, month_number and day are NULL below a row's level.
    """
    day = F.to_date(date_col)
    parts = mart.select(F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month_number"),
                        F.dayofmonth(day).alias("day"), *measures)
    rolled = parts.rollup("year", "quarter", "month_number", "day").agg(
        F.grouping_id().alias("_below"), F.count("*").alias("rows"), *[F.sum(m).alias(m) for m in measures])
    level = F.element_at(F.create_map(*[F.lit(x) for pair in (
        (0, "day"), (1, "month"), (3, "quarter"), (7, "year"), (15, "total")) for x in pair]), F.col("_below").cast("int"))
    return rolled.select(level.alias("level"), "year", "quarter", "month_number", "day", "rows", *measures)


def mrr_movements(values: DataFrame, first: date = SERIES_FIRST, last: date = date(2017, 2, 1)) -> DataFrame:
    """What changed recurring revenue between month ends, from subscription ``values``.

    ``first`` and ``last`` are the starts of the first and last month.  At every
    month end a customer counts with their current subscription.  They are new
    the first time, reactivated after a gap, churned at the first month end
    without a subscription, and otherwise expand or contract by the difference.
    Opening revenue and the movements add up to closing revenue.
    """
    held = values.withColumn("month_end", F.explode(touched_months("transaction_date", "membership_expire_date", first, last)))
    held = held.withColumn("month_end", F.last_day("month_end")).where("month_end < membership_expire_date")
    book = latest_per_key(held, ["msno", "month_end"], ["transaction_date", "membership_expire_date", "monthly_value"])
    # A customer has at most one row per month end here.
    by_customer = Window.partitionBy("msno").orderBy("month_end")
    value, end = F.coalesce("monthly_value", F.lit(0)).cast("decimal(20,4)"), F.col("month_end")
    following = F.last_day(F.add_months(end, 1))
    book = book.select("msno", "month_end", value.alias("value")).select(
        "month_end", "value", F.lag("month_end").over(by_customer).alias("seen"), F.lag("value").over(by_customer).alias("before"),
        F.lead("month_end").over(by_customer).eqNullSafe(following).alias("stays"))
    change = F.col("value") - F.col("before")
    kind = (F.when(F.col("seen").isNull(), "new").when(F.col("seen") < F.last_day(F.add_months(end, -1)), "reactivation")
            .when(change >= 0, "expansion").otherwise("contraction"))
    move = lambda at, what, amount, closing: F.struct(
        at.alias("month_end"), what.alias("kind"), amount.cast("decimal(20,4)").alias("amount"),
        closing.cast("decimal(20,4)").alias("closing"))
    here = move(end, kind, F.when(kind.isin("new", "reactivation"), F.col("value")).otherwise(change), F.col("value"))
    gone = F.when(~F.col("stays") & (following <= F.last_day(F.lit(last))),
                  move(following, F.lit("churned"), -F.col("value"), F.lit(0)))
    moves = book.select(F.explode(F.array_compact(F.array(here, gone))).alias("m")).select("m.*")
    total = lambda k: F.sum(F.when(F.col("kind") == k, F.col("amount"))).alias(f"{k}_mrr")
    count = lambda k, name: F.count(F.when(F.col("kind") == k, 1)).alias(name)
    months = moves.groupBy("month_end").agg(
        *[total(k) for k in ("new", "reactivation", "expansion", "contraction", "churned")], F.sum("closing").alias("closing_mrr"),
        count("new", "new_customers"), count("reactivation", "reactivated_customers"), count("churned", "churned_customers"),
        F.count(F.when(F.col("kind") != "churned", 1)).alias("active_customers"))
    spine = values.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), one_month())).alias("month_end"))
    months = spine.select(F.last_day("month_end").alias("month_end")).join(months, "month_end", "left")
    # One row per month, so the window over all of them is small whatever the data size.
    opening = F.coalesce(F.lag(F.coalesce("closing_mrr", F.lit(0))).over(Window.orderBy("month_end")), F.lit(0))
    money = ["new_mrr", "reactivation_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "closing_mrr"]
    counts = ["new_customers", "reactivated_customers", "churned_customers", "active_customers"]
    return months.select("month_end", opening.cast("decimal(20,4)").alias("opening_mrr"),
                         *[F.coalesce(c, F.lit(0)).cast("decimal(20,4)").alias(c) for c in money],
                         *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def membership_survival(coverage: DataFrame, last_day: date | None, grace_days: int = 30) -> DataFrame:
    """Survival curve of memberships by 30-day month: at_risk, churned, survival and mean_months so far.

    Intervals of ``coverage`` at most ``grace_days`` apart are one membership.
    Those whose end lies that many days before ``last_day``, the last day with
    billing data, have churned; the others are still open and leave the curve
    at the age they have reached.
    """
    earlier = Window.partitionBy("msno").orderBy("start_d", "end_d")
    reach = F.max("end_d").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    joined = coverage.select("msno", "start_d", "end_d", F.coalesce(F.col("start_d") > F.date_add(reach, grace_days),
                                                                   F.lit(True)).cast("int").alias("opens"))
    numbered = joined.withColumn("number", F.sum("opens").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    memberships = numbered.groupBy("msno", "number").agg(F.min("start_d").alias("start"), F.max("end_d").alias("end"))
    last = F.lit(last_day).cast("date")
    age = F.floor(F.datediff(F.least("end", F.date_add(last, 1)), "start") / PERIOD_DAYS).cast("int")
    ages = memberships.groupBy(age.alias("month")).agg(
        F.count("*").alias("left"), F.count(F.when(F.date_add("end", grace_days) <= last, 1)).alias("churned"))
    # From here on there is one row per month of age.
    months = ages.agg(F.max("month").alias("m")).where("m is not null").select(F.explode(F.sequence(F.lit(0), "m")).alias("month"))
    curve = months.join(ages, "month", "left").na.fill(0, ["left", "churned"])
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    curve = curve.withColumn("at_risk", F.sum("left").over(Window.orderBy(F.desc("month"))))
    curve = curve.withColumn("survival", F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far))
    return curve.select("month", "at_risk", "churned", "survival", F.sum("survival").over(so_far).alias("mean_months"))
