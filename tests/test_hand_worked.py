"""A hand-worked billing history and single-purpose edge cases.

The accounts a, b, c, d and all their rows are made up for these tests.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subscope.functions.calendar import stepped_months
from subscope.operators import cleaning, economics, features, marts, model, timeseries
from subscope.sources.tables import RAW_MEMBERS, RAW_TRAIN, RAW_TRANSACTIONS

CUTOFF = date(2017, 2, 28)

# msno, method, days, list, paid, auto, date, expiry, cancel, file
BILLING = [
    ("a", "41", "30", "149", "149", "1", "20170115", "20170215", "0", "transactions.csv"),
    ("a", "41", "30", "149", "149", "1", "20170215", "20170315", "0", "transactions.csv"),
    ("a", "41", "30", "149", "149", "1", "20170215", "20170315", "0", "transactions_v2.csv"),
    ("b", "32", "410", "1788", "1788", "0", "20161201", "20180115", "0", "transactions.csv"),
    ("c", "41", "0", "0", "149", "1", "20170110", "20170210", "0", "transactions.csv"),
    ("c", "41", "30", "149", "0", "1", "20170210", "19700101", "0", "transactions.csv"),
    ("d", "40", "30", "149", "149", "1", "20170305", "20170405", "0", "transactions_v2.csv"),
]
LABELS = [("a", "0", "train_v2.csv"), ("b", "0", "train_v2.csv"), ("c", "1", "train_v2.csv"),
          ("d", "0", "train_v2.csv"), ("a", "1", "train.csv")]
MEMBERS = [("a", "1", "0", "male", "7", "20150101", "members_v3.csv"),
           ("b", "13", "30", "", "9", "20160231", "members_v3.csv")]


@pytest.fixture(scope="module")
def tables(spark):
    raw_tx = spark.createDataFrame(BILLING, RAW_TRANSACTIONS)
    raw_m = spark.createDataFrame(MEMBERS, RAW_MEMBERS)
    raw_l = spark.createDataFrame(LABELS, RAW_TRAIN)
    tx = cleaning.clean_transactions(raw_tx)
    customers = cleaning.build_customers(raw_tx, raw_m, raw_l)
    return raw_tx, raw_m, raw_l, tx, customers


def test_clean_counts(tables):
    raw_tx, _, raw_l, tx, customers = tables
    assert customers.count() == 4
    assert tx.count() == 6
    q = cleaning.quality_summary(customers, tx).first()
    assert (q["bad_expiry_rows"], q["zero_day_rows"]) == (1, 1)
    from subscope.operators.profiling import label_conflicts
    assert label_conflicts(raw_l).first()["conflicting"] == 1


def test_snapshot(tables):
    *_, tx, customers = tables
    active = economics.active_subscriptions(economics.subscription_value(tx), CUTOFF)
    values = {r["msno"]: r["monthly_value"] for r in active.collect()}
    assert values == {"a": Decimal("149.0000"), "b": Decimal("130.8293")}
    snap = economics.mrr_snapshot(active)
    m = economics.business_metrics(snap, economics.churn_rate(customers), CUTOFF).first()
    assert (m["active_customers"], m["mrr"], m["arpu"]) == (2, 280.0, 139.91)
    assert m["monthly_churn_rate"] == 0.25 and m["avg_lifetime_months"] == 4.0
    assert m["ltv"] == pytest.approx(559.64) and m["arr"] == 3360.0


def test_monthly_series(tables):
    *_, tx, _ = tables
    growth = timeseries.mrr_growth(timeseries.mrr_monthly(timeseries.subscription_coverage(tx)))
    got = {r["month"]: (r["active_customers"], float(r["mrr"]), float(r["arpu"]), r["mrr_mom_pct"])
           for r in growth.collect()}
    assert got == {
        date(2016, 12, 1): (1, 131.0, 130.83, None),
        date(2017, 1, 1): (2, 280.0, 139.91, 113.74),
        date(2017, 2, 1): (2, 429.0, 214.41, 53.21),
        date(2017, 3, 1): (3, 429.0, 142.94, 0.0),
    }


def test_cohorts(tables):
    *_, tx, _ = tables
    coverage = timeseries.subscription_coverage(tx)
    act = timeseries.cohort_activity(timeseries.customer_cohorts(tx), timeseries.active_months(coverage))
    ret = timeseries.cohort_retention(act).collect()
    by = {}
    for r in ret:
        by.setdefault(r["cohort_month"], []).append((r["month_offset"], r["cohort_size"]))
    assert sorted(o for o, _ in by[date(2016, 12, 1)]) == list(range(14))
    assert sorted(by[date(2017, 1, 1)]) == [(0, 1), (1, 1)]
    assert sorted(o for o, _ in by[date(2017, 3, 1)]) == [0]


def test_features(tables):
    *_, tx, customers = tables
    f = {r["msno"]: (r["n_tx"], r["tenure_days"], r["recency_days"], r["days_to_expiry"])
         for r in features.customer_features(customers, tx, CUTOFF).collect()}
    assert f == {"a": (2, 44, 13, 15), "b": (1, 89, 89, 321), "c": (2, 49, 18, None)}


def test_no_leakage_from_later_rows(spark, tables):
    raw_tx, raw_m, raw_l, tx, customers = tables
    later = spark.createDataFrame([("a", "99", "7", "35", "1", "0", "20170301", "20170308", "1",
                                    "transactions_v2.csv")], RAW_TRANSACTIONS)
    tx2 = cleaning.clean_transactions(raw_tx.unionByName(later))
    before = features.customer_features(customers, tx, CUTOFF).collect()
    after = features.customer_features(customers, tx2, CUTOFF).collect()
    assert sorted(before) == sorted(after)


def test_member_parsing(spark):
    rows = [("m{}".format(i), city, bd, g, via, reg, "members_v3.csv") for i, (city, bd, g, via, reg) in enumerate([
        ("1", "0", "male", "-1", "20160231"), ("22", "1", "", " 4", "20160101"), (None, "100", None, "", "2016010"),
        ("5", "101", "Female", "7", "unknown"), ("6", "x", "female", "9", "20161301"), ("7", " 30", "male", "3", None),
        ("8", "-5", "male", "3", "20150101\n")])]
    out = {r["msno"]: r for r in cleaning.clean_members(spark.createDataFrame(rows, RAW_MEMBERS)).collect()}
    assert [out["m{}".format(i)]["bd_clean"] for i in range(7)] == [None, 1, 100, None, None, None, None]
    assert [out["m{}".format(i)]["registered_via"] for i in range(3)] == [None, None, None]
    assert out["m1"]["gender"] is None and out["m3"]["gender"] == "Female"
    assert out["m1"]["registration_date"] == date(2016, 1, 1)
    assert all(out["m{}".format(i)]["registration_date"] is None for i in (0, 2, 3, 4, 5, 6))


def test_expiry_range_and_cutoff_edge(spark):
    rows = [("e", "1", "30", "149", "149", "1", "20160101", exp, "0", "transactions.csv")
            for exp in ("20141231", "20150101", "20181231", "20190101", "20170228")]
    tx = cleaning.clean_transactions(spark.createDataFrame(rows, RAW_TRANSACTIONS))
    flags = [r["expire_date_valid"] for r in tx.collect()]
    assert sorted(flags) == [False, False, True, True, True]
    live = economics.active_subscriptions(economics.subscription_value(tx), CUTOFF)
    assert live.count() == 1  # expiry equal to the cutoff is not active; 2018-12-31 is


def test_expiry_before_purchase_gives_one_day(spark):
    rows = [("f", "1", "30", "149", "149", "1", "20160110", "20160105", "1", "transactions.csv")]
    cov = timeseries.subscription_coverage(cleaning.clean_transactions(spark.createDataFrame(rows, RAW_TRANSACTIONS)))
    r = cov.first()
    assert (r["start_d"], r["end_d"]) == (date(2016, 1, 10), date(2016, 1, 11))


def test_stepped_months(spark):
    df = spark.createDataFrame([(date(2015, 1, 31), date(2015, 4, 30)), (date(2017, 1, 15), date(2017, 2, 15)),
                                (date(2016, 1, 31), date(2016, 3, 29))], "s date, e date")
    got = [r[0] for r in df.select(stepped_months("s", "e")).collect()]
    assert got[0] == [date(2015, m, 1) for m in (1, 2, 3, 4)]
    assert got[1] == [date(2017, 1, 1)]
    assert got[2] == [date(2016, 1, 1), date(2016, 2, 1)]  # 31 Jan, 29 Feb, then 29 Mar is past 28 Mar


def test_score_rounding(spark):
    feats = spark.createDataFrame([("p0", 1, 0, 0), ("p1", 0, 1, 280), ("half", 1, 0, 475)],
                                  "msno string, last_auto_renew int, last_is_cancel int, recency_days int")
    s = {r["msno"]: (r["churn_prob"], r["risk_score"]) for r in marts.standin_scores(feats, None).collect()}
    assert s["p1"] == (1.0, 100)
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,)], "p double")
    assert [r[0] for r in df.select(marts.score_from_probability("p")).collect()] == [1, 50, 100]


def test_ranking_metrics_example(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "churn_prob double, label int")
    assert model.roc_auc(df).first()["roc_auc"] == pytest.approx(0.75)
    ap = model.average_precision(df).first()
    assert ap["average_precision"] == pytest.approx(0.8333333333) and ap["base_rate"] == 0.5


def test_roc_auc_ties_and_empty_class(spark):
    tied = spark.createDataFrame([(0.5, 0), (0.5, 1)], "churn_prob double, label int")
    assert model.roc_auc(tied).first()["roc_auc"] == pytest.approx(0.5)
    one = spark.createDataFrame([(0.5, 1)], "churn_prob double, label int")
    assert model.roc_auc(one).first()["roc_auc"] is None


def test_high_risk_bounds_and_score_80(spark):
    scores = spark.createDataFrame([("x", 0.8, 80, None), ("y", 0.9, 90, None)],
                                   "msno string, churn_prob double, risk_score smallint, scored_at timestamp_ntz")
    feats = spark.createDataFrame([("x", None, None, 1, 0.5, True), ("y", None, None, 2, 0.5, False)],
                                  "msno string, gender string, city smallint, days_to_expiry int, "
                                  "auto_renew_share double, is_churn boolean")
    page = marts.high_risk_page(scores, feats, min_score=80)
    assert [r["msno"] for r in page.collect()] == ["y", "x"]
    for bad in ({"min_score": 0}, {"limit": 501}, {"offset": -1}):
        with pytest.raises(ValueError):
            marts.high_risk_page(scores, feats, **bad)
    from subscope.operators.kpis import risk_kpis
    dist = marts.risk_distribution(scores)
    k = risk_kpis(dist).first()
    assert k["high_risk_customers"] == 1  # band 8 starts at 71, band 9 at 81


def test_key_checks_fail_on_orphans(spark):
    customers = spark.createDataFrame([("a",), ("a",)], "msno string")
    tx = spark.createDataFrame([("a",), ("z",)], "msno string")
    rows = {r["table_name"]: r for r in cleaning.check_keys(customers, tx).collect()}
    assert rows["customers"]["violations"] == 1 and rows["transactions"]["violations"] == 1
    with pytest.raises(cleaning.CheckFailed):
        cleaning.require_passed(cleaning.check_keys(customers, tx))


def test_strict_billing_parse_fails_on_junk(spark):
    rows = [("g", "x1", "30", "149", "149", "1", "20160101", "20160201", "0", "transactions.csv")]
    with pytest.raises(Exception):
        cleaning.clean_transactions(spark.createDataFrame(rows, RAW_TRANSACTIONS)).collect()


def test_exact_medians(spark):
    from subscope.functions.ordering import exact_medians
    rows = [("even", float(v)) for v in (1, 2, 3, 4)] + [("odd", float(v)) for v in (5, 1, 3)] + [("none", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["median"] for r in exact_medians(df, "k", "v").collect()}
    assert got["even"] == 2.5 and got["odd"] == 3.0 and "none" not in got
    big = spark.range(0, 20001).select(F.lit("g").alias("k"), ((F.col("id") * 7919) % 20001).cast("double").alias("v"))
    assert exact_medians(big, "k", "v").first()["median"] == 10000.0
