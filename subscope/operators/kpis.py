"""Dashboard measures: the headline cards, computed from one-row and band tables.

Each card table has one row.  Inputs are the single business-metrics row (the
snapshot of one cutoff), the monthly series, the risk band table and the
revenue-at-risk table, all of which are small by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.functions.frames import side_by_side

HIGH_RISK_THRESHOLD = 80


def _safe_div(a, b):
    return F.when(b != 0, a / b).cast("double")


def revenue_kpis(metrics: DataFrame, monthly: DataFrame) -> DataFrame:
    """MRR, ARPU, LTV and ARR from the snapshot, and the peak of the monthly series."""
    peak = monthly.agg(F.max("mrr").cast("double").alias("peak_mrr"))
    return side_by_side(metrics.select(*[F.col(c).cast("double") for c in ("mrr", "arpu", "ltv", "arr")]), peak)


def customer_kpis(metrics: DataFrame) -> DataFrame:
    """Active customers, churn rate, lifetime, retention rate and customers expected to be lost."""
    rate = F.col("monthly_churn_rate")
    return metrics.select(
        F.col("active_customers").cast("long"), rate.cast("double"),
        F.col("avg_lifetime_months").cast("double"),
        (F.lit(1.0) - rate).alias("retention_rate"),
        F.round(F.col("active_customers") * rate, 0).cast("long").alias("customers_lost"))


def risk_kpis(distribution: DataFrame, threshold: int = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Scored and high-risk customers, their share and the plain mean of high bands' probabilities.

    High risk means bands whose lower bound is at least ``threshold``.
    """
    high = F.col("score_lo") >= threshold
    agg = distribution.agg(
        F.coalesce(F.sum("customers"), F.lit(0)).cast("long").alias("scored_customers"),
        F.coalesce(F.sum(F.when(high, F.col("customers"))), F.lit(0)).cast("long").alias("high_risk_customers"),
        F.avg(F.when(high, F.col("avg_churn_prob"))).cast("double").alias("avg_churn_prob_high_risk"))
    return agg.select("scored_customers", "high_risk_customers",
                      _safe_div(F.col("high_risk_customers"), F.col("scored_customers")).alias("pct_high_risk"),
                      "avg_churn_prob_high_risk")


def revenue_risk_kpis(at_risk: DataFrame) -> DataFrame:
    """Revenue at risk, MRR covered, retained revenue, their shares and annual revenue at risk."""
    agg = at_risk.agg(
        F.coalesce(F.sum("expected_monthly_revenue_at_risk"), F.lit(0)).cast("double").alias("revenue_at_risk"),
        F.coalesce(F.sum("mrr_in_band"), F.lit(0)).cast("double").alias("mrr_covered"))
    r, c = F.col("revenue_at_risk"), F.col("mrr_covered")
    return agg.select(
        r, c, _safe_div(r, c).alias("pct_revenue_at_risk"), (c - r).alias("revenue_retained"),
        _safe_div(c - r, c).alias("pct_revenue_retained"), (r * 12).alias("annual_revenue_at_risk"))


def executive_kpi_board(revenue: DataFrame, customer: DataFrame, risk: DataFrame,
                        revenue_risk: DataFrame) -> DataFrame:
    """All four card tables side by side in one row."""
    return side_by_side(revenue, customer, risk, revenue_risk)
