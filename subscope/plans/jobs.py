"""Batch jobs: the stages that build, check and publish tables.

Each job takes its inputs as DataFrames or paths and writes under an output
folder chosen by the caller.  Checks run before anything downstream is
published; a failed check raises :class:`subscope.operators.cleaning.CheckFailed`.
Written tables are read back from storage, which cuts the lineage so later
stages and retried tasks start from files instead of recomputing everything.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.functions.exact import mean_half_up
from subscope.functions.ordering import latest_per_key
from subscope.operators import cleaning, economics, features, kpis, marts, model, timeseries
from subscope.plans.workspace import persist_table, run_folder
from subscope.sources import sinks
from subscope.sources.tables import RawTables


def store_clean_transactions(raw_transactions: DataFrame, path: str) -> DataFrame:
    """Clean the billing rows and write them with those of an account next to each other.

    That makes small files, and later sums by account shuffle little.
    """
    transactions = cleaning.clean_transactions(raw_transactions, by_account=True)
    return persist_table(transactions.sortWithinPartitions("msno", "transaction_date"), path)


@dataclass
class CleanTables:
    customers: DataFrame
    transactions: DataFrame
    checks: DataFrame


def clean_billing_job(raw: RawTables, out_dir: str) -> CleanTables:
    """Build the customer and transaction tables, check them, and publish them to ``out_dir``.

    They are built once, into a folder of their own, where the key checks and
    the six post-build checks read them.  A failed check stops the job with
    nothing published.  The check table (with the informational counts) is returned.
    """
    unchecked = os.path.join(out_dir, "unchecked")
    customers = persist_table(cleaning.build_customers(raw.transactions, raw.members, raw.labels), f"{unchecked}/customers")
    transactions = store_clean_transactions(raw.transactions, f"{unchecked}/transactions")
    cleaning.require_passed(cleaning.check_keys(customers, transactions))
    checks = cleaning.validate_clean(raw.transactions, customers, transactions)
    rows = cleaning.require_passed(checks)
    customers, transactions = (persist_table(table, os.path.join(out_dir, name))
                               for name, table in (("customers", customers), ("transactions", transactions)))
    return CleanTables(customers, transactions, customers.sparkSession.createDataFrame(rows, checks.schema))


def metrics_at(customers: DataFrame, transactions: DataFrame, cutoff: date) -> DataFrame:
    """The business-metrics row at ``cutoff``."""
    active = economics.active_subscriptions(economics.subscription_value(transactions), cutoff)
    return economics.business_metrics(economics.mrr_snapshot(active), economics.churn_rate(customers), cutoff)


def compute_metrics_snapshot(customers: DataFrame, transactions: DataFrame, history_path: str,
                             cutoff: date, computed_at: datetime) -> DataFrame:
    """Upsert the snapshot at ``cutoff`` into the history at ``history_path`` and return the history."""
    row = economics.snapshot_row(metrics_at(customers, transactions, cutoff), computed_at)
    sinks.upsert_snapshot(row, history_path)
    return sinks.read_snapshot_history(customers.sparkSession, history_path)


def month_ends(first: date, last: date) -> list:
    """Month-end dates from the month of ``first`` to the month of ``last``."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(date.fromordinal(date(ny, nm, 1).toordinal() - 1))
        y, m = ny, nm
    return out


def snapshot_history_backfill(customers: DataFrame, transactions: DataFrame, history_path: str,
                              cutoffs: list, computed_at: datetime) -> DataFrame:
    """Upsert one snapshot per cutoff, all from one pass over the billing rows.

    Each valid row is paired with the cutoffs at which it is live (bought on or
    before, expiring after), so the active book of every cutoff comes from one
    aggregation keyed by (cutoff, customer).  The upsert overwrites exactly the
    partitions of these cutoffs, so a rerun or a resumed run gives the same
    history and never touches other dates.
    """
    spark = customers.sparkSession
    values = economics.subscription_value(transactions)
    cut_arr = F.array(*[F.lit(c) for c in sorted(cutoffs)])
    live = values.select("*", F.explode(F.filter(
        cut_arr, lambda c: (F.col("transaction_date") <= c) & (F.col("membership_expire_date") > c)))
        .alias("as_of_date"))
    active = latest_per_key(live, ["as_of_date", "msno"], ["transaction_date", "membership_expire_date",
                                                           "monthly_value"])
    per_cut = active.groupBy("as_of_date").agg(
        F.count("*").alias("n"), F.sum("monthly_value").alias("total"), F.count("monthly_value").alias("valued"))
    snap = per_cut.select(
        "as_of_date", F.col("n").cast("long").alias("active_customers"),
        F.round("total", 0).cast("decimal(20,0)").alias("mrr"),
        mean_half_up("total", "valued", 4, 2, 20).alias("arpu"))
    all_cuts = spark.createDataFrame([(c,) for c in sorted(cutoffs)], "as_of_date date")
    snap = all_cuts.join(snap, "as_of_date", "left").select(
        "as_of_date", F.coalesce("active_customers", F.lit(0)).alias("active_customers"), "mrr", "arpu")
    # One number for all cutoffs: the labelled-customer churn rate.
    r = F.lit(economics.churn_rate(customers).first()["churn_rate"]).cast("double")
    lifetime = F.when(r > 0, F.lit(1.0) / r)
    metrics = snap.select(
        "as_of_date", "active_customers", F.col("mrr").cast("double").alias("mrr"),
        F.col("arpu").cast("double").alias("arpu"), r.alias("monthly_churn_rate"),
        lifetime.alias("avg_lifetime_months"), (F.col("arpu").cast("double") * lifetime).alias("ltv"),
        (F.col("mrr") * 12).cast("double").alias("arr"))
    sinks.upsert_snapshot(economics.snapshot_row(metrics, computed_at), history_path)
    return sinks.read_snapshot_history(spark, history_path)


def build_customer_features(customers: DataFrame, transactions: DataFrame, path: str,
                            cutoff: date) -> tuple:
    """Write the feature table and its summary, and check the key; returns both tables.

    The summary (rows, labelled rows, columns) lies beside the table, in ``<path>_summary``.
    """
    feats = persist_table(features.customer_features(customers, transactions, cutoff), path)
    key = feats.agg((F.count("*") - F.count_distinct("msno")).alias("dups")).first()["dups"]
    if key:
        raise cleaning.CheckFailed("feature table has {} duplicate msno".format(key))
    return feats, persist_table(features.feature_summary(feats), path + "_summary")


@dataclass
class TrainingRun:
    scores: DataFrame
    test_scores: DataFrame
    evaluation: DataFrame
    class_report: DataFrame
    importance: DataFrame
    model: model.ChurnModel


def train_and_score_churn(feats: DataFrame, folder: str, scored_at: datetime,
                          num_trees: int = model.NUM_TREES, max_depth: int = model.MAX_DEPTH,
                          min_leaf: int = model.MIN_LEAF) -> TrainingRun:
    """Split, fit, calibrate, evaluate on the test split and score every feature row.

    Writes the tables scores, test_scores, evaluation, class_report and
    importance to ``folder``.  The forest sees every feature row once: its
    probabilities are written to forest_scores, for calibration, test and scores.
    """
    spark = feats.sparkSession
    frame = model.training_frame(feats)
    split = persist_table(model.stratified_split(frame), os.path.join(folder, "split"))
    prep, forest = model.fit_uncalibrated(frame, split, num_trees, max_depth, min_leaf)
    inputs = prep.transform(model.scoring_frame(feats, F.col("is_churn").cast("int").alias("label")))
    everyone = persist_table(model.forest_probability(forest, inputs), os.path.join(folder, "forest_scores"))
    labelled = everyone.where(F.col("label").isNotNull())
    fitted = model.ChurnModel(prep, forest, model.fit_isotonic(model.split_rows(labelled, split, "calibrate")))
    scored = model.apply_isotonic(fitted.calibrator, model.split_rows(labelled, split, "test")).select(
        "msno", "label", F.col("calibrated_prob").alias("churn_prob"),
        marts.score_from_probability("calibrated_prob").alias("risk_score"))
    scored = persist_table(scored, os.path.join(folder, "test_scores"))
    reports = {
        "evaluation": model.evaluation_table(scored, "churn_prob"),
        "class_report": model.classification_report(model.confusion_matrix(scored, model.THRESHOLD, "churn_prob")),
        "importance": model.feature_importance(spark, fitted.forest, fitted.preprocessor.names)}
    reports = {name: persist_table(table.coalesce(1), os.path.join(folder, name)) for name, table in reports.items()}
    probs = model.apply_isotonic(fitted.calibrator, everyone)
    scores = persist_table(model.score_rows(probs, "calibrated_prob", scored_at), os.path.join(folder, "scores"))
    return TrainingRun(scores=scores, test_scores=scored, model=fitted, **reports)


MART_NAMES = ["metrics", "mrr_monthly", "cohort_retention", "churn_by_segment", "risk_distribution",
              "revenue_at_risk", "high_risk_customers"]


def reporting_marts(customers: DataFrame, transactions: DataFrame, feats: DataFrame, scores: DataFrame,
                    history: DataFrame, cutoff: date) -> dict:
    """The seven dashboard marts as lazy DataFrames.

    Two of them read the coverage of all customers, so it is written once first.
    """
    coverage = persist_table(timeseries.daily_coverage(transactions), run_folder(transactions.sparkSession, "coverage"))
    active = economics.active_subscriptions(economics.subscription_value(transactions), cutoff)
    activity = timeseries.cohort_activity(timeseries.customer_cohorts(transactions),
                                          timeseries.active_months(coverage))
    return {
        "metrics": history,
        "mrr_monthly": timeseries.mrr_growth(timeseries.mrr_monthly(coverage)),
        "cohort_retention": timeseries.cohort_retention(activity),
        "churn_by_segment": marts.churn_by_segment(feats),
        "risk_distribution": marts.risk_distribution(scores),
        "revenue_at_risk": marts.revenue_at_risk(scores, active),
        "high_risk_customers": marts.top_risk_customers(scores, feats),
    }


def export_bi_marts(marts_by_name: dict, out_dir: str) -> DataFrame:
    """Write the marts as CSV folders and return (mart, rows) read back from the written files."""
    folders = sinks.export_marts(marts_by_name, out_dir)
    spark = next(iter(marts_by_name.values())).sparkSession
    counts = None
    for name, folder in folders.items():
        c = (spark.read.options(**sinks.CSV_READ).csv(folder)
             .agg(F.count("*").cast("long").alias("rows")).select(F.lit(name).alias("mart"), "rows"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def export_customer_snapshot(customers: DataFrame, path: str) -> DataFrame:
    """Replace the portable customer snapshot and return it read back."""
    return sinks.write_parquet_snapshot(customers.select(*cleaning.CUSTOMER_COLUMNS), path)


def executive_board(metrics: DataFrame, monthly: DataFrame, distribution: DataFrame,
                    at_risk: DataFrame) -> DataFrame:
    """The dashboard headline row from its four card tables."""
    return kpis.executive_kpi_board(kpis.revenue_kpis(metrics, monthly), kpis.customer_kpis(metrics),
                                    kpis.risk_kpis(distribution), kpis.revenue_risk_kpis(at_risk))
