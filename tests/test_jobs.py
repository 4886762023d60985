"""Jobs and whole queries: what they write, and what must hold between their results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from subscope.operators import cleaning, marts, timeseries
from subscope.plans import jobs, queries
from subscope.plans.workspace import run_folder
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def workload(spark, sf0001):
    return queries.Workload(spark, sf0001).stored()


def test_rows_of_one_day_count_in_their_month_and_the_last_reaches_on(spark):
    day = dt.date(2016, 1, 10)
    row = lambda paid, expiry: ("a", 1, 30, paid, paid, True, False, day, expiry, True, True)
    rows = [row(100, dt.date(2016, 3, 5)), row(50, dt.date(2016, 2, 28)), row(30, dt.date(2016, 1, 20))]
    rows = spark.createDataFrame(rows, "msno string, payment_method_id int, payment_plan_days int, plan_list_price int, "
                                 "actual_amount_paid int, is_auto_renew boolean, is_cancel boolean, transaction_date date, "
                                 "membership_expire_date date, plan_days_valid boolean, expire_date_valid boolean")
    found = timeseries.mrr_monthly(timeseries.daily_coverage(rows)).orderBy("month").collect()
    assert [(r.month.month, r.active_customers, r.mrr) for r in found] == \
        [(1, 1, Decimal(180)), (2, 1, Decimal(100)), (3, 1, Decimal(100))]


def test_daily_coverage_gives_the_months_of_all_rows(workload):
    one, two = (timeseries.mrr_monthly(x) for x in (workload.coverage, workload.daily_coverage))
    assert_same_rows(one.collect(), two.collect())


def test_training_writes_scores_and_reports(spark, workload):
    folder = run_folder(spark, "test_training")
    run = jobs.train_and_score_churn(workload.features, folder, queries.RUN_AT, num_trees=5, max_depth=4)
    read = lambda name: spark.read.parquet(f"{folder}/{name}").collect()
    test = read("test_scores")
    metrics = {r.metric: r.value for r in read("evaluation")}
    assert 0.5 < metrics["roc_auc"] <= 1 and sum(metrics[c] for c in ("tn", "fp", "fn", "tp")) == len(test)
    report = {r.label: r for r in read("class_report")}
    assert report["0"].support + report["1"].support == len(test)
    assert report["1"].support == sum(r.label for r in test)
    importance = read("importance")
    assert 0 < len(importance) <= 15 and sorted(r.importance for r in importance)[::-1] == \
        [r.importance for r in sorted(importance, key=lambda r: r.rank)]
    assert len(read("scores")) == workload.features.count()
    forest = {r.msno: r.forest_prob for r in read("forest_scores")}
    ordered = sorted((forest[r.msno], r.churn_prob) for r in read("scores"))
    assert len(forest) == len(ordered) and all(a[1] <= b[1] for a, b in zip(ordered, ordered[1:]))
    bands = marts.revenue_at_risk(run.scores, workload.active).collect()
    assert sum(r.active_customers for r in bands) == workload.active.count()
    table = marts.calibration_table(run.test_scores).collect()
    assert sum(r.labelled for r in table) == len(test) and sum(r.churned for r in table) == sum(r.label for r in test)


def test_feature_job_writes_its_summary(spark, workload):
    path = run_folder(spark, "test_features")
    table, _ = jobs.build_customer_features(workload.customers, workload.transactions, path, workload.cutoff)
    summary = spark.read.parquet(path + "_summary").first()
    assert tuple(summary) == (table.count(), table.where("is_churn is not null").count(), 27)


def test_top_customers_lead_the_ranking(spark, sf0001, workload):
    best = workload.scores.orderBy(*marts.rank_order()).limit(200).select("msno").collect()
    assert [r.msno for r in queries.top_risk_customers(spark, sf0001).collect()] == [r.msno for r in best]


def test_evaluation_queries_agree(spark, sf0001):
    counts = queries.confusion_matrix(spark, sf0001).first().asDict()
    report = {r.label: r for r in queries.classification_report(spark, sf0001).collect()}
    assert report["1"].support == counts["fn"] + counts["tp"]
    assert report["accuracy"].f1 == pytest.approx((counts["tn"] + counts["tp"]) / sum(counts[c] for c in ("tn", "fp", "fn", "tp")))
    assert sum(r.labelled for r in queries.calibration_table(spark, sf0001).collect()) == report["accuracy"].support


def test_board_is_its_cards_side_by_side(spark, sf0001):
    board = queries.executive_kpi_board(spark, sf0001).collect()
    assert len(board) == 1
    for card in (queries.revenue_kpis, queries.customer_kpis, queries.risk_kpis, queries.revenue_risk_kpis):
        row = card(spark, sf0001).first().asDict()
        assert {k: board[0][k] for k in row if k in board[0]} == {k: v for k, v in row.items() if k in board[0]}


def test_lookups_and_shapes(spark, sf0001):
    matrix = queries.retention_matrix(spark, sf0001).collect()
    assert matrix and all(r.m0 == 100.0 for r in matrix)
    wanted = queries.read_raw(spark, sf0001).labels.select("msno").distinct()
    profiles = queries.customer_profiles(spark, sf0001)
    assert profiles.join(wanted, "msno", "left_anti").isEmpty() and not profiles.isEmpty()
    snapshot = queries.export_customer_snapshot(spark, sf0001)
    assert_same_rows(snapshot.collect(), queries.build_customers(spark, sf0001).select(snapshot.columns).collect())


def test_a_failed_check_stops_publishing(spark, workload):
    twice = workload.customers.unionByName(workload.customers.limit(1))
    with pytest.raises(cleaning.CheckFailed):
        jobs.build_customer_features(twice, workload.transactions, run_folder(spark, "test_twice"), workload.cutoff)
