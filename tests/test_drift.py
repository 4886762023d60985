"""Drift of model inputs and conversion to auto-renewal, against plain calculations."""

from __future__ import annotations
from datetime import timedelta

import numpy as np
import pytest

from subscope.operators import drift, features
from subscope.operators.model import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from subscope.plans import queries
from subscope.plans.workspace import persist_table, run_folder


@pytest.fixture(scope="module")
def workload(spark, sf0001):
    return queries.Workload(spark, sf0001).stored()


def test_drift_of_every_input(spark, workload):
    later = persist_table(features.customer_features(workload.customers, workload.transactions, queries.NEXT_CUTOFF),
                          run_folder(spark, "test_drift"))
    found = {r.input: r for r in drift.feature_drift(workload.features, later).collect()}
    sides = [x.toPandas() for x in (workload.features, later)]
    assert found.keys() == {*NUMERIC_INPUTS, *CATEGORICAL_INPUTS}
    for name, r in found.items():
        assert (r.baseline_missing, r.current_missing) == pytest.approx([x[name].isna().mean() for x in sides])
        if name in NUMERIC_INPUTS:
            a, b = (np.sort(x[name].dropna().astype(float).round(6)) for x in sides)
            at = np.union1d(a, b)
            expected = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        else:
            a, b = (x[name].astype(object).where(x[name].notna(), None).value_counts(normalize=True, dropna=False) for x in sides)
            expected = a.subtract(b, fill_value=0).abs().sum() / 2
        assert r.drift == pytest.approx(expected, abs=1e-9), name
    same = drift.feature_drift(later, later).collect()
    assert all(r.drift == 0 for r in same)
    empty = drift.feature_drift(later.where("false"), later).collect()
    assert len(empty) == 25 and all(r.drift is None and r.baseline_missing is None for r in empty)
