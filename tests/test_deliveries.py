"""Profiles of delivered files, rows set aside as unreadable, and the audit of labels.

All rows here are made up for the tests; some are damaged on purpose.
"""

from __future__ import annotations

from collections import defaultdict

import pytest

from subscope.operators import cleaning, profiling
from subscope.plans import queries
from subscope.plans.workspace import run_folder
from subscope.sources.delivery_profiles import read_profiles, store_profiles
from subscope.sources.quarantine import load_readable_billing
from subscope.sources.tables import RAW_TRAIN, RAW_TRANSACTIONS, read_table

FIRST = [("a", "1", "f1"), ("a", "", "f1"), ("b", None, "f1"), ("c", "-7", "f1"), ("A", "x", "f1")]
SECOND = [("a", "99999999999999999999", "f 2/é"), ("d", "3", "f 2/é")]


def test_profiles_are_merged_without_the_files(spark):
    store = run_folder(spark, "test_profiles")
    store_profiles(spark.createDataFrame(SECOND, RAW_TRAIN), "t", store)
    alone = {(r.source_file, r.column_name): tuple(r)[3:] for r in read_profiles(spark, store).collect()}
    assert alone == {("f 2/é", "msno"): (2, 0, None, None, 2, 2), ("f 2/é", "is_churn"): (2, 0, None, None, 2, 2)}
    store_profiles(spark.createDataFrame(FIRST, RAW_TRAIN), "t", store)
    store_profiles(spark.createDataFrame(FIRST, RAW_TRAIN), "t", store)  # again: replaced, not added
    both = {(r.source_file, r.column_name): tuple(r)[3:] for r in read_profiles(spark, store).collect()}
    assert both == {
        ("f 2/é", "msno"): (2, 0, None, None, 2, 2), ("f 2/é", "is_churn"): (2, 0, None, None, 2, 2),
        ("f1", "msno"): (5, 0, None, None, 4, 5), ("f1", "is_churn"): (5, 2, -7, 1, 3, 5)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_of_whole_tables(spark, data_root, folder):
    found = {(r.table_name, r.source_file, r.column_name): r for r in queries.profile_deliveries(spark, f"{data_root}/{folder}").collect()}
    n = 0
    for name in ("raw_transactions", "raw_members", "raw_train"):
        table = read_table(spark, f"{data_root}/{folder}", name).toPandas()
        seen = defaultdict(set)
        for file, rows in sorted(table.groupby("_source_file")):
            for column in table.columns.drop("_source_file"):
                values = {v for v in rows[column] if v}
                seen[column] |= values
                r, n = found[name, file, column], n + 1
                assert (r.rows, r.missing) == (len(rows), sum(not v for v in rows[column]))
                for got, exact in ((r.distinct_values, len(values)), (r.distinct_so_far, len(seen[column]))):
                    assert abs(got - exact) <= max(2, 0.05 * exact)
    assert n == len(found)


def test_unreadable_rows_are_set_aside(spark):
    good = [("a", "41", "30", "149", "-1", "1", "20170115", "20170215", "0", "f"), ("b", None, "", None, "", "?", "20170115", "", "x", "f")]
    bad = {("c", "41", "99999", "149", "free", "1", "20170231", "20170215", "0", "f"): "payment_plan_days,actual_amount_paid,transaction_date",
           ("d", " 41", "30", "149", "1.5", "1", "20170115", "2017021", None, "f"):
               "payment_method_id,actual_amount_paid,membership_expire_date",
           ("d", "41", "30", "99999999999", "1", "1", "20170115\n", "20170215", None, "f"): "plan_list_price,transaction_date"}
    raw = spark.createDataFrame([*good, *good, *bad, *list(bad)[1:]], RAW_TRANSACTIONS)
    clean, aside = load_readable_billing(raw, run_folder(spark, "test_quarantine"))
    expected = cleaning.clean_transactions(spark.createDataFrame(good, RAW_TRANSACTIONS))
    assert sorted(map(str, clean.collect())) == sorted(map(str, expected.collect()))
    assert {tuple(r)[:10]: r.bad_columns for r in aside.collect()} == bad
    assert sorted(r.copies for r in aside.collect()) == [1, 2, 2]


def test_audit_of_labels(spark):
    delivered = [("a", "1", "train.csv"), ("a", "1", "train.csv"), ("b", "0", "train.csv"), ("c", None, "train.csv"),
                 ("d", "x", "train.csv"), ("e", "1", "train_v2.csv"), ("f", "1", "train.csv")]
    derived = spark.createDataFrame([("a", True), ("b", True), ("d", False), ("e", False), ("c", None)], "msno string, is_churn boolean")
    found = profiling.audit_labels(spark.createDataFrame(delivered, RAW_TRAIN), derived).collect()
    assert {tuple(r) for r in found} == {("churned", "churned", 1), ("stayed", "churned", 1), ("stayed", "stayed", 1),
                                         ("unknown", "unknown", 1), ("absent", "stayed", 1), ("churned", "absent", 1)}
