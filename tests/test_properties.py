"""Properties of the queries on the shared test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from subscope.operators import marts
from subscope.plans import queries


def test_split_is_disjoint_complete_and_stratified(spark, sf001):
    split = queries.stratified_split(spark, sf001)
    frame = queries.training_frame(spark, sf001)
    assert split.count() == frame.count() == split.select("msno").distinct().count()
    for label, n in frame.groupBy("label").count().collect():
        counts = dict(split.where(F.col("label") == label).groupBy("split").count().collect())
        assert counts.get("fit", 0) == n * 6 // 10
        assert counts.get("fit", 0) + counts.get("calibrate", 0) == n * 8 // 10
    again = queries.stratified_split(spark, sf001)
    assert sorted(split.collect()) == sorted(again.collect())


def test_pages_concatenate_to_the_ranking(spark, sf001):
    w = queries.Workload(spark, sf001)
    full = marts.high_risk_page(w.scores, w.features, min_score=40, limit=100).collect()
    pages = []
    for offset in range(0, 100, 20):
        pages += marts.high_risk_page(w.scores, w.features, min_score=40, limit=20, offset=offset).collect()
    assert pages == full and len(full) == 100


def test_revenue_at_risk_adds_up_to_scored_active(spark, sf001):
    w = queries.Workload(spark, sf001)
    at_risk = w.at_risk.agg(F.sum("active_customers")).first()[0]
    assert at_risk == w.active.join(w.scores, "msno", "left_semi").count()


def test_each_segmentation_adds_up_to_the_base(spark, sf001):
    seg = queries.churn_by_segment(spark, sf001)
    base = queries.feature_summary(spark, sf001).first()["labelled_rows"]
    for _, total in seg.groupBy("segment_type").agg(F.sum("labeled")).collect():
        assert total == base


def test_approximations_are_close(spark, sf001):
    exact = {r["month"]: r["active_customers"] for r in queries.mrr_monthly(spark, sf001).collect()}
    approx = {r["month"]: r["approx_active_customers"]
              for r in queries.approx_monthly_active_customers(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n
    medians = {r["column_name"]: r["median"] for r in queries.impute_median(spark, sf001).collect()}
    for r in queries.approx_feature_medians(spark, sf001).collect():
        if medians[r["column_name"]] is not None:
            assert r["approx_median"] is not None
