"""How often billing rows are moved between tasks."""

import glob
from datetime import date

from subscope.operators import cleaning, profiling, timeseries
from subscope.plans import jobs
from subscope.plans.workspace import run_folder
from subscope.sources.tables import RAW_TRANSACTIONS


def shuffles(df):
    """Shuffles and broadcasts in the plan of ``df``."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def billing(spark, *rows):
    """Made-up billing rows of (account, purchase date, expiry, paid) as delivered."""
    names = RAW_TRANSACTIONS.fieldNames()
    full = [{"msno": account, "payment_method_id": "41", "payment_plan_days": "30", "plan_list_price": "149", "actual_amount_paid": paid,
             "is_auto_renew": "1", "transaction_date": bought, "membership_expire_date": expires, "is_cancel": "0",
             "_source_file": "transactions.csv"} for account, bought, expires, paid in rows]
    return spark.createDataFrame([tuple(row[name] for name in names) for row in full], RAW_TRANSACTIONS)


def test_coverage_moves_rows_once_after_cleaning(spark):
    raw = billing(spark, ("a", "20170101", "20170131", "149"), ("a", "20170101", "20170131", "149"), ("a", "20170101", "20170110", "99"),
                  ("a", "20170120", "20170219", "149"), ("b", "20170105", "20170204", "149"))
    coverage = timeseries.subscription_coverage(cleaning.clean_transactions(raw))
    assert shuffles(coverage) == 2
    assert sorted((r.msno, r.start_d, r.end_d, int(r.monthly_value)) for r in coverage.collect()) == [
        ("a", date(2017, 1, 1), date(2017, 1, 2), 99), ("a", date(2017, 1, 1), date(2017, 1, 20), 149),
        ("a", date(2017, 1, 20), date(2017, 2, 19), 149), ("b", date(2017, 1, 5), date(2017, 2, 4), 149)]


def test_expiry_months_are_counted_where_the_rows_lie(spark):
    raw = billing(spark, ("a", "20170101", "20170131", "149"), ("a", "20170102", "20170131", "149"), ("b", "20170105", "20170204", "149"))
    labels = spark.createDataFrame([("a", "0", "train_v2.csv")], "msno string, is_churn string, _source_file string")
    months = profiling.expiry_histogram(cleaning.clean_transactions(raw), labels)
    assert shuffles(months) == 4
    assert [tuple(r) for r in months.collect()] == [(date(2017, 1, 1), 2)]


def test_stored_billing_rows_lie_by_account(spark):
    raw = billing(spark, *[(f"account {i % 40}", f"201701{1 + i // 40:02}", "20170228", "149") for i in range(400)])
    folder = run_folder(spark, "test_stored")
    jobs.store_clean_transactions(raw, folder)
    files = [[(r.msno, r.transaction_date) for r in spark.read.parquet(f).collect()] for f in glob.glob(folder + "/*.parquet")]
    assert sum(map(len, files)) == 400 and all(rows == sorted(rows) for rows in files)
