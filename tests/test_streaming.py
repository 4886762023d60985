"""Incremental jobs: batching, restarts and replays do not change the result.

All billing rows here are made up for the test.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from subscope.operators import cleaning, economics
from subscope.sources.tables import RAW_TRANSACTIONS
from subscope.streaming import billing

ROWS = [
    ("a", "41", "30", "149", "149", "1", "20170115", "20170215", "0", "transactions.csv"),
    ("a", "41", "30", "149", "149", "1", "20170215", "20170315", "0", "transactions.csv"),
    ("b", "32", "410", "1788", "1788", "0", "20161201", "20180115", "0", "transactions.csv"),
    ("c", "41", "30", "149", "0", "1", "20170210", "19700101", "0", "transactions.csv"),
    ("c", "41", "30", "149", "0", "1", "20170210", "20360101", "0", "transactions.csv"),
    ("a", "41", "30", "149", "149", "1", "20170215", "20170315", "0", "transactions_v2.csv"),
    ("d", "40", "30", "149", None, None, "20170305", None, "0", "transactions_v2.csv"),
    ("e", "40", "7", "35", "35", "1", "20170120", "20170127", "0", "transactions_v2.csv"),
]


def _deliver(spark, source, k, rows):
    spark.createDataFrame(rows, RAW_TRANSACTIONS).write.parquet(os.path.join(source, "arrival-{}".format(k)))


def test_ingest_equals_batch_clean_across_restarts_and_replays(spark):
    folder = tempfile.mkdtemp(prefix="ingest-test-")
    source, table, ckpt = (os.path.join(folder, x) for x in ("source", "table", "ckpt"))
    glob = os.path.join(source, "*")
    _deliver(spark, source, 0, ROWS[:4])
    billing.ingest_billing(spark, glob, table, ckpt)
    _deliver(spark, source, 1, ROWS[3:])  # row 3 arrives again in the later file
    billing.ingest_billing(spark, glob, table, ckpt)
    out = billing.ingest_billing(spark, glob, table, ckpt).collect()  # restart with nothing new
    expected = cleaning.clean_transactions(spark.createDataFrame(ROWS, RAW_TRANSACTIONS)).collect()
    assert Counter(map(tuple, out)) == Counter(map(tuple, expected))


def test_live_snapshot_and_daily_totals_match_batch(spark):
    folder = tempfile.mkdtemp(prefix="live-test-")
    source = os.path.join(folder, "source")
    glob = os.path.join(source, "*")
    _deliver(spark, source, 0, ROWS[4:])
    _deliver(spark, source, 1, ROWS[:4])
    snap = billing.live_active_snapshot(spark, glob, os.path.join(folder, "live"), os.path.join(folder, "c1"),
                                        files_per_batch=1).collect()
    raw = spark.createDataFrame(ROWS, RAW_TRANSACTIONS)
    tx = cleaning.clean_transactions(raw)
    batch = economics.mrr_snapshot(economics.active_subscriptions(economics.subscription_value(tx))).collect()
    assert snap == batch
    daily = {r["billing_date"]: r for r in billing.daily_billing_totals(
        spark, glob, os.path.join(folder, "daily"), os.path.join(folder, "c2"), files_per_batch=1).collect()}
    feb15 = daily[__import__("datetime").date(2017, 2, 15)]
    assert (feb15["rows"], feb15["distinct_customers"], feb15["late_rows"], feb15["amount_paid"]) == (2, 1, 1, 298)
    assert daily[__import__("datetime").date(2017, 3, 5)]["amount_paid"] is None
