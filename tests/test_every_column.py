"""Small hand-worked tables with nulls and ties; every column of each result is checked.

The accounts and all their values are made up for these tests.
"""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

import pytest

from subscope.operators import approx, cleaning, economics, features, marts, model, profiling, timeseries
from subscope.plans import jobs
from subscope.plans.workspace import run_folder
from subscope.sources.tables import RAW_MEMBERS, RAW_TRAIN, RAW_TRANSACTIONS, RawTables

CLEAN = ("msno string, payment_method_id smallint, payment_plan_days smallint, plan_list_price int, actual_amount_paid int, "
         "is_auto_renew boolean, is_cancel boolean, transaction_date date, membership_expire_date date, "
         "expire_date_valid boolean, plan_days_valid boolean")


def bill(msno, method, days, price, paid, auto, cancel, bought, expiry):
    return msno, method, days, price, paid, auto, cancel, bought, expiry, expiry is not None, days > 0


@pytest.fixture(scope="module")
def billing(spark):
    jan, feb = date(2017, 1, 10), date(2017, 2, 20)
    rows = [bill("a", 41, 30, 150, 120, True, False, jan, date(2017, 2, 10)),
            bill("a", 40, 60, 300, 300, None, False, feb, date(2017, 4, 20)),
            bill("a", 41, 60, 300, 300, False, True, feb, date(2017, 4, 20)),
            bill("a", 41, 30, 1, 1, True, True, date(2017, 3, 1), date(2017, 5, 1)),
            bill("b", None, 0, 0, 0, False, False, jan, None),
            bill("b", None, 0, 0, 150, False, False, jan, None)]
    return spark.createDataFrame(rows, CLEAN)


def rows_of(df, key=0):
    return {r[key]: tuple(r)[:key] + tuple(r)[key + 1:] for r in df.collect()}


def test_behaviour_features(billing):
    found = features.behaviour_features(billing)
    assert found.columns == ["msno", *features.BEHAVIOUR_COLUMNS]
    assert rows_of(found) == {
        "a": (3, 49, 8, 50.0, 240.0, 10.0, 2, 2, pytest.approx(1 / 3), 1, 1, 720, 0, 140.0),
        "b": (2, 49, 49, 0.0, 75.0, -75.0, 1, 0, 0.0, 0, 0, 150, 1, None)}


def test_last_transaction_features(billing):
    found = features.last_transaction_features(billing)
    assert found.columns == ["msno", *features.LAST_COLUMNS]
    # Both rows of "a" tie up to auto-renewal, where unknown is lowest; those of "b" up to the price paid.
    assert rows_of(found) == {"a": (60, 300, 0, 1, 41, 51), "b": (0, 150, 0, 0, None, None)}


def test_modal_payment_method(billing):
    assert rows_of(features.modal_payment_method(billing)) == {"a": (41, 2), "b": (None, 0)}
    tied = billing.where("msno = 'a' and transaction_date = '2017-02-20'")
    assert rows_of(features.modal_payment_method(tied)) == {"a": (40, 1)}


def test_derived_churn_labels(spark):
    expiring = lambda msno, bought, expiry, days=30: bill(msno, 1, days, 1, 1, True, False, bought, expiry)
    end = date(2017, 2, 10)
    rows = [expiring("renewed on the last day", date(2017, 1, 10), end), expiring("renewed on the last day", date(2017, 3, 12), date(2017, 4, 12)),
            expiring("a day late", date(2017, 1, 10), end), expiring("a day late", date(2017, 3, 13), date(2017, 4, 13)),
            expiring("not extended", date(2017, 1, 10), end), expiring("not extended", date(2017, 2, 11), end),
            expiring("invalid renewal", date(2017, 1, 10), end), expiring("invalid renewal", date(2017, 2, 11), date(2017, 5, 1), 0),
            expiring("twice", date(2017, 1, 1), date(2017, 2, 1)), expiring("twice", date(2017, 2, 1), date(2017, 2, 28)),
            expiring("elsewhere", date(2017, 1, 1), date(2017, 3, 1))]
    rows = spark.createDataFrame(rows, CLEAN)
    assert rows_of(features.derive_churn_labels(rows)) == {
        "renewed on the last day": (end, False), "a day late": (end, True), "not extended": (end, True), "invalid renewal": (end, True),
        "twice": (date(2017, 2, 28), True)}
    early_end = features.derive_churn_labels(rows, data_end=date(2017, 3, 12))
    assert rows_of(early_end)["twice"] == (date(2017, 2, 28), None) and rows_of(early_end)["a day late"] == (end, True)


def test_categories_and_weights(spark):
    rows = spark.createDataFrame([("x", 1), ("x", 0), ("y", 0), ("NA", 0)], "gender string, label int")
    found = model.encode_categories(rows, 2, ["gender"])
    assert sorted(map(tuple, found.collect())) == [("gender", "NA", 1, "infrequent"), ("gender", "x", 2, "x"), ("gender", "y", 1, "infrequent")]
    assert rows_of(model.class_weights(rows)) == {0: (3, pytest.approx(4 / 6)), 1: (1, 2.0)}


def test_member_profile(spark):
    rows = spark.createDataFrame([("1", "x"), ("-7", ""), ("1", None), ("+2", "X"), (str(2**63), None)], "n string, t string")
    assert rows_of(profiling.profile_columns(rows)) == {"n": (5, 0, 0.0, 4, 4, None, None), "t": (5, 3, 0.6, 2, 0, None, None)}
    assert rows_of(profiling.profile_columns(rows.limit(3)))["n"] == (3, 0, 0.0, 2, 3, -7, 1)


def test_empty_tables_give_a_row_per_column(spark):
    none = spark.createDataFrame([], "n double, t double")
    assert rows_of(profiling.profile_columns(none)) == {c: (0, 0, None, 0, 0, None, None) for c in "nt"}
    assert rows_of(model.impute_median(none, ["n", "t"])) == {c: (None, False) for c in "nt"}
    assert rows_of(approx.approx_feature_medians(none, ["n", "t"])) == {c: (None, 0, False) for c in "nt"}


def test_expiry_months_and_plan_rates(spark, billing):
    labels = spark.createDataFrame([("a", "0", "train_v2.csv"), ("a", "1", "train.csv"), ("b", "1", "train_v2.csv")], RAW_TRAIN)
    assert rows_of(profiling.expiry_histogram(billing, labels)) == {date(2017, 2, 1): (1,), date(2017, 4, 1): (2,), date(2017, 5, 1): (1,)}
    assert rows_of(profiling.plan_rate_profile(billing)) == {30: (2, 75.5, 60.5, 60.5), 60: (2, 300.0, 300.0, 150.0)}


def test_calendar_and_revenue_rollup(spark, billing):
    days = rows_of(timeseries.calendar_dimension(billing))
    assert len(days) == 365 and days[date(2017, 12, 31)] == (2017, 12, "December", 4, "Qtr 4", 31)
    assert days[date(2017, 1, 1)] == (2017, 1, "January", 1, "Qtr 1", 1)
    monthly = spark.createDataFrame([(date(2016, 12, 1), Decimal(5), 1), (date(2017, 1, 1), Decimal(7), 2), (date(2017, 2, 1), None, 3)],
                                    "month date, mrr decimal(20,0), active_customers long")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in timeseries.monthly_revenue_rollup(monthly).collect()}
    assert found == {("total", None, None, None): (12, 6), ("year", 2016, None, None): (5, 1), ("year", 2017, None, None): (7, 5),
                     ("quarter", 2016, 4, None): (5, 1), ("quarter", 2017, 1, None): (7, 5), ("month", 2016, 4, 12): (5, 1),
                     ("month", 2017, 1, 1): (7, 2), ("month", 2017, 1, 2): (None, 3)}


def test_value_against_acquisition_cost(spark):
    metrics = spark.createDataFrame([(date(2017, 2, 28), 1000.5)], "as_of_date date, ltv double")
    assert tuple(economics.ltv_to_cac(metrics, 800.0, "EUR").first()) == (date(2017, 2, 28), 1000.5, "EUR", 800.0, 1.25)
    assert tuple(economics.ltv_to_cac(metrics, 0, "EUR").first()) == (date(2017, 2, 28), 1000.5, "EUR", None, None)


def test_score_bands_and_segments(spark):
    scores = spark.createDataFrame([(1,), (10,), (11,), (100,), (91,)], "risk_score smallint")
    assert rows_of(marts.score_band_summary(scores)) == {1: (2, 1, 10), 2: (1, 11, 11), 10: (2, 91, 100)}
    segments = spark.createDataFrame([("city", "1", 5.5), ("city", None, 7.0), ("gender", "1", 9.0)],
                                     "segment_type string, segment string, churn_pct double")
    assert rows_of(marts.segment_slice(segments, "city")) == {"1": (5.5,), None: (7.0,)}


def test_clean_billing_job(spark):
    line = lambda msno, days, expiry, file="transactions.csv": (msno, "41", days, "149", "149", "1", "20170115", expiry, "0", file)
    transactions = spark.createDataFrame([line("a", "30", "20170215"), line("a", "30", "20170215", "transactions_v2.csv"),
                                          line("b", "0", "19700101")], RAW_TRANSACTIONS)
    members = spark.createDataFrame([("a", "1", "0", "male", "7", "20150101", "members_v3.csv")], RAW_MEMBERS)
    labels = spark.createDataFrame([("a", "1", "train_v2.csv")], RAW_TRAIN)
    folder = run_folder(spark, "test_clean")
    job = jobs.clean_billing_job(RawTables(transactions, members, labels), folder)
    assert rows_of(job.checks) == {
        "customers_match_universe": (True, 0), "customer_key_unique": (True, 0), "transactions_deduplicated": (True, 1),
        "no_orphan_transactions": (True, 0), "age_in_range": (True, 0), "gender_domain": (True, 0), "labelled_customers": (None, 1),
        "churned_customers": (None, 1), "bad_expiry_rows": (None, 1), "zero_day_rows": (None, 1)}
    assert (spark.read.parquet(f"{folder}/customers").count(), spark.read.parquet(f"{folder}/transactions").count()) == (2, 2)
    # A member row that comes twice makes two customers of one account.
    folder = run_folder(spark, "test_clean")
    with pytest.raises(cleaning.CheckFailed):
        jobs.clean_billing_job(RawTables(transactions, members.union(members), labels), folder)
    assert not os.path.exists(f"{folder}/customers")
