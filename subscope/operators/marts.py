"""Reporting marts: churn by segment, risk bands, revenue at risk, ranked lists and lookups.

Risk bands are ten points wide: band = (score - 1) div 10 + 1.  Band tables
have at most ten rows, so windows over them need no partition key.  Ranked
lists sort by score, then probability, both descending, then ``msno``; Spark
plans sort + limit (+ offset) as a distributed top-k, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscope.functions.exact import div_half_even, percent_rounded

SEGMENT_TYPES = ["city", "registered_via", "gender", "auto_renew", "plan_length"]
TOP_K = 200
PAGE_BOUNDS = {"min_score": (1, 100), "limit": (1, 500)}

# Stand-in score: a fixed formula of billing behaviour, used to check every
# consumer of scores without training a model.  Weights are in thousandths.
STANDIN_BASE = 20
STANDIN_MANUAL_WEIGHT = 400
STANDIN_CANCEL_WEIGHT = 300
STANDIN_RECENCY_CAP = 280


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def risk_band(score) -> Column:
    return (F.call_function("div", _col(score).cast("int") - 1, F.lit(10)) + 1).cast("int")


def score_from_probability(p) -> Column:
    """1-100 risk score: ``1 + 99 p`` rounded half to even."""
    return F.bround(F.lit(1.0) + F.lit(99.0) * _col(p), 0).cast("smallint")


def standin_scores(features: DataFrame, scored_at) -> DataFrame:
    """Stand-in churn probability and risk score for every feature row.

    ``churn_prob = (20 + 400 (1 - last_auto_renew) + 300 last_is_cancel
    + min(recency_days, 280)) / 1000`` with NULL terms counting as 0.  The
    numerator is an integer, so the score ``1 + 99 p`` is rounded half to even
    exactly in integer arithmetic.
    """
    manual = F.coalesce(STANDIN_MANUAL_WEIGHT * (1 - F.col("last_auto_renew")), F.lit(0))
    cancel = F.coalesce(STANDIN_CANCEL_WEIGHT * F.col("last_is_cancel"), F.lit(0))
    recency = F.when(F.col("recency_days").isNotNull(),
                     F.least(F.col("recency_days"), F.lit(STANDIN_RECENCY_CAP))).otherwise(0)
    num = (F.lit(STANDIN_BASE) + manual + cancel + recency).cast("long")
    return features.select(
        "msno", (num / F.lit(1000.0)).alias("churn_prob"),
        div_half_even(num * 99 + 1000, F.lit(1000)).cast("smallint").alias("risk_score"),
        F.lit(scored_at).cast("timestamp_ntz").alias("scored_at"))


def churn_by_segment(features: DataFrame) -> DataFrame:
    """Labelled, churned and churn % (2 dp) of labelled feature rows over five segmentations.

    The five segment columns are unpivoted into one long table (NULL segments
    kept) and aggregated once, instead of scanning the features five times.
    """
    base = features.where(F.col("is_churn").isNotNull())
    share, plan = F.col("auto_renew_share"), F.col("avg_plan_days")
    segs = base.select(
        "is_churn",
        F.col("city").cast("string").alias("city"),
        F.col("registered_via").cast("string").alias("registered_via"),
        F.coalesce(F.col("gender"), F.lit("unknown")).alias("gender"),
        F.when(share >= 0.5, "mostly auto-renew").otherwise("mostly manual").alias("auto_renew"),
        F.when(plan <= 31, "1-monthly").when(plan <= 100, "2-quarterly").otherwise("3-long-term")
        .alias("plan_length"))
    long = segs.unpivot(["is_churn"], SEGMENT_TYPES, "segment_type", "segment")
    agg = long.groupBy("segment_type", "segment").agg(
        F.count("*").cast("long").alias("labeled"), F.count_if(F.col("is_churn")).cast("long").alias("churned"))
    return agg.select("segment_type", "segment", "labeled", "churned",
                      percent_rounded("churned", "labeled", 2).alias("churn_pct"))


def segment_slice(segments: DataFrame, segment_type: str) -> DataFrame:
    """Churn % by segment for one segmentation (mean over its rows)."""
    return (segments.where(F.col("segment_type") == F.lit(segment_type))
            .groupBy("segment").agg(F.avg("churn_pct").cast("double").alias("churn_pct")))


def score_band_summary(scores: DataFrame) -> DataFrame:
    """Customers and observed score range per ten-point band."""
    return scores.groupBy(risk_band("risk_score").alias("band")).agg(
        F.count("*").cast("long").alias("customers"),
        F.min("risk_score").alias("min_score"), F.max("risk_score").alias("max_score"))


def _mean_prob_4dp(p) -> Column:
    return F.round(F.avg(_col(p).cast("decimal(20,10)")), 4).cast("double")


def risk_distribution(scores: DataFrame) -> DataFrame:
    """Per band: bounds, customers, mean probability (4 dp) and % of the scored base (2 dp)."""
    bands = scores.groupBy(risk_band("risk_score").alias("band")).agg(
        F.count("*").cast("long").alias("customers"), _mean_prob_4dp("churn_prob").alias("avg_churn_prob"))
    total = F.sum("customers").over(Window.partitionBy())
    return bands.select(
        "band", ((F.col("band") - 1) * 10 + 1).cast("int").alias("score_lo"),
        (F.col("band") * 10).cast("int").alias("score_hi"), "customers", "avg_churn_prob",
        percent_rounded("customers", total, 2).alias("pct_of_base"))


def revenue_at_risk(scores: DataFrame, active: DataFrame) -> DataFrame:
    """Per band of active scored customers: count, MRR and expected lost MRR (both 0 dp).

    The expected loss is summed per customer as value x probability, in
    decimals, so the total does not depend on row order.
    """
    joined = scores.join(active, "msno").select(
        risk_band("risk_score").alias("band"), F.coalesce("monthly_value", F.lit(0)).alias("monthly_value"),
        (F.coalesce("monthly_value", F.lit(0)) * F.col("churn_prob").cast("decimal(20,10)")).alias("_at_risk"))
    agg = joined.groupBy("band").agg(
        F.count("*").cast("long").alias("active_customers"),
        F.round(F.sum("monthly_value"), 0).cast("decimal(20,0)").alias("mrr_in_band"),
        F.round(F.sum("_at_risk"), 0).cast("decimal(20,0)").alias("expected_monthly_revenue_at_risk"))
    return agg.select("band", ((F.col("band") - 1) * 10 + 1).cast("int").alias("score_lo"),
                      "active_customers", "mrr_in_band", "expected_monthly_revenue_at_risk")


def rank_order() -> list:
    """Ranked-list order: score, then probability, both descending, then ``msno``."""
    return [F.col("risk_score").desc(), F.col("churn_prob").desc(), F.col("msno").asc()]


def top_risk_customers(scores: DataFrame, features: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest-risk customers with their key behaviour fields."""
    top = scores.orderBy(*rank_order()).limit(k)
    return top.join(features, "msno").orderBy(*rank_order()).select(
        "msno", "risk_score", "churn_prob", "city", "gender", "days_to_expiry", "tenure_days",
        "auto_renew_share", "total_paid")


def _check_range(name: str, value: int, lo: int, hi: int | None) -> None:
    if value is None or value < lo or (hi is not None and value > hi):
        bound = "{}..{}".format(lo, hi) if hi is not None else ">= {}".format(lo)
        raise ValueError("{} must be {}, got {!r}".format(name, bound, value))


def high_risk_page(scores: DataFrame, features: DataFrame, min_score: int = 80, limit: int = 50,
                   offset: int = 0) -> DataFrame:
    """One page of customers with score >= ``min_score`` in ranked order, with their known label."""
    _check_range("min_score", min_score, *PAGE_BOUNDS["min_score"])
    _check_range("limit", limit, *PAGE_BOUNDS["limit"])
    _check_range("offset", offset, 0, None)
    # Only the ranking's head is joined; the rows before the page are cut off last.
    head = scores.where(F.col("risk_score") >= min_score).orderBy(*rank_order()).limit(offset + limit)
    page = head.join(features, "msno").orderBy(*rank_order())
    return (page.offset(offset) if offset else page).select(
        "msno", "risk_score", "churn_prob", "gender", "city", "days_to_expiry", "auto_renew_share",
        F.col("is_churn").alias("actual_is_churn"))


PROFILE_FIELDS = ["msno", "risk_score", "churn_prob", "scored_at", "actual_is_churn", "gender", "bd_clean",
                  "city", "registered_via", "account_age_days", "n_tx", "tenure_days", "recency_days",
                  "auto_renew_share", "n_cancels", "total_paid", "avg_monthly_value", "days_to_expiry"]


def customer_profiles(features: DataFrame, scores: DataFrame, ids: DataFrame) -> DataFrame:
    """Profile, behaviour and score for requested ids; unknown ids give no row, unscored keep NULLs."""
    wanted = features.join(ids.select("msno"), "msno", "left_semi")
    return (wanted.join(scores, "msno", "left")
            .withColumn("actual_is_churn", F.col("is_churn")).select(*PROFILE_FIELDS))


def latest_metrics(history: DataFrame) -> DataFrame:
    """The stored snapshot with the newest ``as_of_date`` (no row when empty)."""
    return history.orderBy(F.col("as_of_date").desc()).limit(1).drop("computed_at")


def calibration_table(scored_labels: DataFrame) -> DataFrame:
    """Per band of labelled scored rows: count, churned, actual churn rate and mean probability."""
    agg = scored_labels.groupBy(risk_band("risk_score").alias("band")).agg(
        F.count("*").cast("long").alias("labelled"),
        F.sum(F.col("label").cast("long")).cast("long").alias("churned"),
        F.avg(F.col("churn_prob").cast("decimal(20,10)")).cast("double").alias("avg_churn_prob"))
    return agg.select("band", "labelled", "churned",
                      (F.col("churned") / F.col("labelled")).cast("double").alias("actual_churn_rate"),
                      "avg_churn_prob")
