"""The saved model, the training panel, backtests and published releases."""

from __future__ import annotations

import os
from datetime import date

import pytest

from subscope.operators import features, model
from subscope.plans import queries


@pytest.fixture(scope="module")
def workload(spark, sf0001):
    return queries.Workload(spark, sf0001).stored()


@pytest.fixture(scope="module")
def fitted(workload):
    return model.fit_churn_model(workload.frame, workload.split, num_trees=5, max_depth=4)


def test_forest_keeps_the_node_of_every_row_between_levels(fitted):
    assert fitted.forest.getCacheNodeIds() and fitted.forest.getMaxMemoryInMB() == model.NODE_STATISTICS_MB


def test_fit_rows_are_worked_out_once(workload, monkeypatch):
    seen, fit = [], model.fit_forest
    monkeypatch.setattr(model, "fit_forest", lambda rows, *settings: seen.append(rows) or fit(rows, *settings))
    model.fit_churn_model(workload.frame, workload.split, num_trees=2, max_depth=2)
    assert "Exchange" not in seen[0]._jdf.queryExecution().executedPlan().toString()
    assert seen[0].count() == workload.split.where("split = 'fit'").count()
