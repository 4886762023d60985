"""Subscription analytics and churn scoring on Spark.

The package turns raw billing, member and label exports into clean tables,
recurring-revenue metrics, cohort triangles, point-in-time customer features,
a calibrated churn model and the reporting marts a dashboard reads.  Every
operator is a lazy ``DataFrame -> DataFrame`` function; the jobs in
:mod:`subscope.plans.jobs` wire them together and write their results.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
