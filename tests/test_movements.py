"""Revenue movements, membership survival and the date roll-up, on hand-worked rows and against their laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subscope.operators import economics, timeseries
from subscope.plans import queries

D = dt.date


def test_movements_of_hand_worked_subscriptions(spark):
    rows = [("a", D(2015, 1, 10), D(2015, 2, 10), 100), ("a", D(2015, 2, 10), D(2015, 3, 10), 150),
            ("b", D(2015, 1, 5), D(2015, 2, 28), 50), ("b", D(2015, 3, 31), D(2015, 5, 1), 40),
            ("c", D(2015, 2, 1), D(2015, 2, 20), 70)]
    values = spark.createDataFrame([(*r[:3], Decimal(r[3])) for r in rows], "msno string, transaction_date date, "
                                   "membership_expire_date date, monthly_value decimal(20,4)")
    found = timeseries.mrr_movements(values, D(2015, 1, 1), D(2015, 6, 1)).orderBy("month_end").collect()
    assert [(r.month_end, *map(int, r[1:8]), *r[8:]) for r in found] == [
        (D(2015, 1, 31), 0, 150, 0, 0, 0, 0, 150, 2, 0, 0, 2),
        (D(2015, 2, 28), 150, 0, 0, 50, 0, -50, 150, 0, 0, 1, 1),
        (D(2015, 3, 31), 150, 0, 40, 0, 0, -150, 40, 0, 1, 1, 1),
        (D(2015, 4, 30), 40, 0, 0, 0, 0, 0, 40, 0, 0, 0, 1),
        (D(2015, 5, 31), 40, 0, 0, 0, 0, -40, 0, 0, 0, 1, 0),
        (D(2015, 6, 30), 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0)]


def test_movements_add_up_and_close_at_the_current_subscriptions(spark, sf0001):
    found = queries.mrr_movements(spark, sf0001).orderBy("month_end").collect()
    assert len(found) == 26
    for before, r in zip([None, *found], found):
        assert r.opening_mrr == (before.closing_mrr if before else 0)
        assert r.closing_mrr == sum(r[1:7])
    values = queries.Workload(spark, sf0001).values
    for r in found[::9]:
        book = economics.active_subscriptions(values, r.month_end).agg(F.count("*"), F.sum("monthly_value")).first()
        assert (r.active_customers, r.closing_mrr) == (book[0], book[1] or 0)


def test_survival_of_hand_worked_memberships(spark):
    rows = [("a", D(2016, 1, 1), D(2016, 1, 31)), ("a", D(2016, 3, 1), D(2016, 3, 31)),  # 30 days apart: one, 90 days
            ("b", D(2016, 1, 1), D(2016, 1, 11)), ("b", D(2016, 3, 1), D(2016, 3, 11)),  # 50 days apart: two
            ("c", D(2016, 5, 1), D(2017, 1, 1))]  # still open after 61 days
    coverage = spark.createDataFrame(rows, "msno string, start_d date, end_d date")
    found = timeseries.membership_survival(coverage, D(2016, 6, 30)).orderBy("month").collect()
    assert [tuple(r)[:3] for r in found] == [(0, 4, 2), (1, 2, 0), (2, 2, 0), (3, 1, 1)]
    assert [r.survival for r in found] == pytest.approx([0.5, 0.5, 0.5, 0])
    assert [r.mean_months for r in found] == pytest.approx([0.5, 1, 1.5, 1.5])
    assert timeseries.membership_survival(coverage.limit(0), None).count() == 0


def test_survival_never_rises(spark, sf0001):
    found = queries.membership_survival(spark, sf0001).orderBy("month").collect()
    assert [r.month for r in found] == list(range(len(found)))
    assert all(a.survival >= b.survival >= 0 and a.at_risk >= b.at_risk for a, b in zip(found, found[1:]))


def test_every_level_of_the_date_rollup_adds_up(spark, sf0001):
    found = queries.dashboard_date_rollup(spark, sf0001).collect()
    kinds = {(r.mart, r.date_column) for r in found}
    assert len(kinds) == 4
    for kind in kinds:
        mine = [r for r in found if (r.mart, r.date_column) == kind]
        total, = [r for r in mine if r.level == "total"]
        for i, level in enumerate(["total", "year", "quarter", "month", "day"]):
            some = [r for r in mine if r.level == level]
            assert all([x is not None for x in r[3:7]] == [j < i for j in range(4)] for r in some)
            assert sum(r.rows for r in some) == total.rows
            assert sum(r.active_customers for r in some) == total.active_customers
            assert total.mrr is None or sum(r.mrr for r in some) == total.mrr


def test_plan_in_force_equals_the_active_subscriptions_of_the_day_before(spark, sf0001):
    w = queries.Workload(spark, sf0001)
    found = economics.renewal_timing(w.transactions).cache()
    assert found.count() == w.transactions.select("msno", "transaction_date").distinct().count()
    assert found.where("days_left < 0").isEmpty()
    first = {r.msno: r.day for r in w.transactions.groupBy("msno").agg(F.min("transaction_date").alias("day")).collect()}
    assert {r.msno: r.billing_date for r in found.where("timing = 'first'").collect()} == first
    for day in (dt.date(2015, 9, 1), dt.date(2016, 8, 31), dt.date(2017, 2, 15)):
        active = {r.msno: (r.transaction_date, r.membership_expire_date, r.monthly_value)
                  for r in economics.active_subscriptions(w.values, day - dt.timedelta(days=1)).collect()}
        rows = found.where(F.col("billing_date") == F.lit(day)).collect()
        assert rows
        for r in rows:
            assert (r.plan_start, r.plan_expiry, r.monthly_value) == active.get(r.msno, (None, None, None))
            assert r.timing == ("first" if first[r.msno] == day else "renewal" if r.msno in active else "return")
