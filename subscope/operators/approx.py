"""Approximate versions of heavy aggregates, for interactive exploration at cluster scale.

Distinct counts use HyperLogLog++ and quantiles use Spark's Greenwald-Khanna
sketch; both merge map-side, so their cost is one pass with tiny shuffles.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.functions.calendar import touched_months
from subscope.functions.frames import for_each_name
from subscope.operators.economics import PERIOD_DAYS, subscription_value
from subscope.operators.model import NUMERIC_INPUTS
from subscope.operators.timeseries import SERIES_FIRST, SERIES_LAST

VALUE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
DISTINCT_RSD = 0.01
SKETCH_ACCURACY = 10000


def approx_monthly_active_customers(coverage: DataFrame, first: date = SERIES_FIRST,
                                    last: date = SERIES_LAST, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct customers per touched month, with the exact MRR of that month."""
    per_month = coverage.select("msno", "monthly_value",
                                F.explode(touched_months("start_d", "end_d", first, last)).alias("month"))
    return per_month.groupBy("month").agg(
        F.approx_count_distinct("msno", rsd).cast("long").alias("approx_active_customers"),
        F.round(F.sum("monthly_value"), 0).cast("decimal(20,0)").alias("mrr"))


def approx_monthly_value_quantiles(transactions: DataFrame, quantiles=VALUE_QUANTILES,
                                   accuracy: int = SKETCH_ACCURACY, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Approximate quantiles of the 30-day value per plan length (rank error about n / accuracy)."""
    values = subscription_value(transactions, period_days, keep=("payment_plan_days",))
    v = F.col("monthly_value").cast("double")
    agg = values.where(v.isNotNull()).groupBy("payment_plan_days").agg(
        F.percentile_approx(v, list(quantiles), accuracy).alias("_vals"), F.count("*").cast("long").alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("_vals").alias("value"))
    return agg.select("payment_plan_days", "n", F.explode(pairs).alias("_p")).select(
        "payment_plan_days", F.col("_p.q").alias("q"), F.col("_p.value").cast("double").alias("value"), "n")


def approx_feature_medians(fit_rows: DataFrame, columns=NUMERIC_INPUTS,
                           accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Approximate median, non-NULL count and missing flag of each numeric input over fit rows."""
    long = fit_rows.select(*columns).unpivot([], list(columns), "column_name", "value")
    found = long.groupBy("column_name").agg(
        F.percentile_approx(F.col("value").cast("double"), 0.5, accuracy).cast("double").alias("approx_median"),
        F.count("value").cast("long").alias("non_null"),
        (F.count_if(F.col("value").isNull()) > 0).alias("has_missing"))
    return for_each_name(found, list(columns), non_null=0, has_missing=False)
