"""Laws and quality of the trained churn model."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from subscope.plans import queries


def test_calibration_is_monotone_and_mean_preserving(spark, sf001):
    cal = queries.calibrate_isotonic(spark, sf001).collect()
    rows = sorted((r["forest_prob"], r["calibrated_prob"]) for r in cal)
    for (p0, c0), (p1, c1) in zip(rows, rows[1:]):
        assert c1 >= c0 - 1e-12
        if p0 == p1:
            assert c0 == c1
    calib = [r for r in cal if r["split"] == "calibrate"]
    mean_cal = sum(r["calibrated_prob"] for r in calib) / len(calib)
    rate = sum(r["label"] for r in calib) / len(calib)
    assert abs(mean_cal - rate) < 1e-9
    assert all(0.0 <= r["calibrated_prob"] <= 1.0 for r in cal)


def test_quality_on_the_largest_tables(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    w = queries.Workload(spark, sf)
    frame, split = queries._stored_split(w)
    test = frame.join(split.where(F.col("split") == "test").select("msno"), "msno", "left_semi")
    assert test.count() >= 1000
    from subscope.operators import model
    ev = {r["metric"]: r["value"] for r in
          model.evaluation_table(w.fitted.calibrated(test, ("msno", "label")), "calibrated_prob").collect()}
    assert ev["roc_auc"] >= 0.72
    assert ev["average_precision"] > ev["base_rate"]
    assert ev["tn"] + ev["fp"] + ev["fn"] + ev["tp"] == test.count()
    names = [r["feature"] for r in model.feature_importance(spark, w.fitted.forest, w.fitted.preprocessor.names)
             .orderBy("rank").collect()]
    assert set(names[:3]) & {"last_auto_renew", "auto_renew_share", "days_to_expiry", "recency_days"}
    scores = model.score_rows(w.fitted.calibrated(model.scoring_frame(w.stored_features)), "calibrated_prob",
                              queries.RUN_AT)
    agg = scores.agg(F.count("*"), F.count_distinct("msno"), F.min("risk_score"), F.max("risk_score")).first()
    assert agg[0] == agg[1] == w.stored_features.count()
    assert 1 <= agg[2] and agg[3] <= 100
