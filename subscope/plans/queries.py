"""Named queries over a folder of staged tables.

Every function takes ``(spark, data_dir)``, reads the raw tables of that folder
and returns the query's result as a DataFrame.  Parameters are the
business defaults: cutoff 2017-02-28, the canonical label file, a fixed run
timestamp (so results are repeatable), and the published model settings.
Queries that publish tables write under a new folder of the session's
checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import os
from datetime import date, datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.operators import (approx, cleaning, drift, economics, features, kpis, marts, model, profiling,
                                timeseries)
from subscope.plans import jobs
from subscope.plans.workspace import persist_table, run_folder
from subscope.sources.delivery_profiles import read_profiles, store_profiles
from subscope.sources.tables import read_raw, read_table

CUTOFF = economics.CUTOFF
RUN_AT = datetime(2017, 3, 1, 0, 0, 0)
BACKFILL_RANGE = (date(2015, 1, 31), date(2017, 2, 28))
NEXT_CUTOFF = date(2017, 3, 31)
PANEL_RANGE = (date(2015, 1, 31), date(2017, 1, 31))
BACKTEST_RANGE = (date(2016, 8, 31), date(2017, 1, 31))
TEST_CAC = 500.0
SLICE_SEGMENT = "city"


class Workload:
    """Lazily built tables of one data folder, shared by the queries of one call."""

    def __init__(self, spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, run_at: datetime = RUN_AT):
        self.spark, self.data_dir, self.cutoff, self.run_at = spark, data_dir, cutoff, run_at
        self.raw = read_raw(spark, data_dir)

    def stored(self) -> Workload:
        """This workload with clean transactions, customers and features written once and read from there."""
        folder = run_folder(self.spark, "workload")
        self.transactions = jobs.store_clean_transactions(self.raw.transactions, os.path.join(folder, "transactions"))
        for name in ("customers", "features"):
            self.__dict__[name] = persist_table(getattr(self, name), os.path.join(folder, name))
        return self

    @cached_property
    def transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self.raw.transactions)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.build_customers(self.raw.transactions, self.raw.members, self.raw.labels)

    @cached_property
    def values(self) -> DataFrame:
        return economics.subscription_value(self.transactions)

    @cached_property
    def active(self) -> DataFrame:
        return economics.active_subscriptions(self.values, self.cutoff)

    @cached_property
    def metrics(self) -> DataFrame:
        return economics.business_metrics(economics.mrr_snapshot(self.active),
                                          economics.churn_rate(self.customers), self.cutoff)

    @cached_property
    def coverage(self) -> DataFrame:
        return timeseries.subscription_coverage(self.transactions)

    @cached_property
    def daily_coverage(self) -> DataFrame:
        return timeseries.daily_coverage(self.transactions)

    @cached_property
    def monthly(self) -> DataFrame:
        return timeseries.mrr_monthly(self.daily_coverage)

    @cached_property
    def activity(self) -> DataFrame:
        return timeseries.cohort_activity(timeseries.customer_cohorts(self.transactions),
                                          timeseries.active_months(self.daily_coverage))

    @cached_property
    def features(self) -> DataFrame:
        return features.customer_features(self.customers, self.transactions, self.cutoff)

    @cached_property
    def stored_features(self) -> DataFrame:
        """The feature table written once, for jobs that read it many times (model fitting)."""
        return persist_table(self.features, os.path.join(run_folder(self.spark, "features"), "customer_features"))

    @cached_property
    def scores(self) -> DataFrame:
        return marts.standin_scores(self.features, self.run_at)

    @cached_property
    def frame(self) -> DataFrame:
        return model.training_frame(self.features)

    @cached_property
    def split(self) -> DataFrame:
        return model.stratified_split(self.frame)

    def rows_of(self, name: str) -> DataFrame:
        return model.split_rows(self.frame, self.split, name)

    @cached_property
    def stored_frame(self) -> DataFrame:
        return model.training_frame(self.stored_features)

    @cached_property
    def stored_split(self) -> DataFrame:
        return model.stratified_split(self.stored_frame)

    def stored_rows_of(self, name: str) -> DataFrame:
        """Rows of one split, read from the written feature table (for multi-pass statistics)."""
        return model.split_rows(self.stored_frame, self.stored_split, name)

    @cached_property
    def test_scores(self) -> DataFrame:
        """Test-split rows with the stand-in probability and score, from the written feature table."""
        scores = marts.standin_scores(self.stored_features, self.run_at)
        return self.stored_split.where(F.col("split") == "test").select("msno", "label").join(scores, "msno")

    @cached_property
    def distribution(self) -> DataFrame:
        return marts.risk_distribution(self.scores)

    @cached_property
    def at_risk(self) -> DataFrame:
        return marts.revenue_at_risk(self.scores, self.active)

    @cached_property
    def fitted(self) -> model.ChurnModel:
        return model.fit_churn_model(self.stored_frame, self.stored_split)


# Profiling of the raw exports.

def profile_member_columns(spark, data_dir):
    return profiling.profile_columns(read_raw(spark, data_dir).members)


def age_range_profile(spark, data_dir):
    return profiling.profile_range(read_raw(spark, data_dir).members, "bd")


def billing_flag_counts(spark, data_dir):
    return profiling.value_counts(read_raw(spark, data_dir).transactions, ["is_auto_renew", "is_cancel"])


def payment_profile(spark, data_dir):
    return profiling.profile_payments(read_raw(spark, data_dir).transactions)


def duplicate_profile(spark, data_dir):
    return profiling.profile_duplicates(read_raw(spark, data_dir).transactions)


def audit_churn_labels(spark, data_dir):
    """Where the derived churn labels agree with the delivered labels of the same window."""
    w = Workload(spark, data_dir)
    return profiling.audit_labels(w.raw.labels, features.derive_churn_labels(w.transactions))


def profile_deliveries(spark, data_dir):
    """Profile every delivered file once; the totals over files come from the stored profiles."""
    store = run_folder(spark, "delivery_profiles")
    for name in ("raw_transactions", "raw_members", "raw_train"):
        store_profiles(read_table(spark, data_dir, name), name, store)
    return read_profiles(spark, store)


def label_rate_by_file(spark, data_dir):
    return profiling.label_rate_by_window(read_raw(spark, data_dir).labels)


def label_conflicts(spark, data_dir):
    return profiling.label_conflicts(read_raw(spark, data_dir).labels)


def label_key_coverage(spark, data_dir):
    raw = read_raw(spark, data_dir)
    return profiling.key_coverage(raw.labels, raw.transactions, raw.members)


def expiry_month_histogram(spark, data_dir):
    w = Workload(spark, data_dir)
    return profiling.expiry_histogram(w.transactions, w.raw.labels)


def plan_rate_profile(spark, data_dir):
    return profiling.plan_rate_profile(Workload(spark, data_dir).transactions)


# Cleaning.

def canonical_labels(spark, data_dir):
    return cleaning.canonical_labels(read_raw(spark, data_dir).labels)


def clean_members(spark, data_dir):
    return cleaning.clean_members(read_raw(spark, data_dir).members)


def build_customers(spark, data_dir):
    return Workload(spark, data_dir).customers


def dedupe_transactions(spark, data_dir):
    return cleaning.dedupe_transactions(read_raw(spark, data_dir).transactions)


def clean_transactions(spark, data_dir):
    return Workload(spark, data_dir).transactions


def check_keys(spark, data_dir):
    w = Workload(spark, data_dir)
    checks = cleaning.check_keys(w.customers, w.transactions)
    return spark.createDataFrame(cleaning.require_passed(checks), checks.schema)


def quality_summary(spark, data_dir):
    w = Workload(spark, data_dir)
    return cleaning.quality_summary(w.customers, w.transactions)


def clean_billing_job(spark, data_dir):
    return jobs.clean_billing_job(read_raw(spark, data_dir), run_folder(spark, "clean")).checks


def export_customer_snapshot(spark, data_dir):
    w = Workload(spark, data_dir)
    return jobs.export_customer_snapshot(w.customers, os.path.join(run_folder(spark, "export"), "customers"))


# Subscription economics.

def subscription_value(spark, data_dir):
    return Workload(spark, data_dir).values


def active_subscriptions(spark, data_dir):
    return Workload(spark, data_dir).active


def renewal_timing(spark, data_dir):
    return economics.renewal_timing(Workload(spark, data_dir).transactions)


def mrr_snapshot(spark, data_dir):
    return economics.mrr_snapshot(Workload(spark, data_dir).active)


def churn_rate(spark, data_dir):
    return economics.churn_rate(Workload(spark, data_dir).customers)


def business_metrics(spark, data_dir):
    return Workload(spark, data_dir).metrics


def ltv_to_cac(spark, data_dir):
    return economics.ltv_to_cac(Workload(spark, data_dir).metrics, TEST_CAC)


# Time series and cohorts.

def subscription_coverage(spark, data_dir):
    return Workload(spark, data_dir).coverage


def mrr_monthly(spark, data_dir):
    return Workload(spark, data_dir).monthly


def mrr_growth(spark, data_dir):
    return timeseries.mrr_growth(Workload(spark, data_dir).monthly)


def customer_cohorts(spark, data_dir):
    return timeseries.customer_cohorts(Workload(spark, data_dir).transactions)


def active_months(spark, data_dir):
    return timeseries.active_months(Workload(spark, data_dir).daily_coverage)


def cohort_activity(spark, data_dir):
    return Workload(spark, data_dir).activity


def cohort_retention(spark, data_dir):
    return timeseries.cohort_retention(Workload(spark, data_dir).activity)


def retention_matrix(spark, data_dir):
    return timeseries.retention_matrix(timeseries.cohort_retention(Workload(spark, data_dir).activity))


def calendar_dimension(spark, data_dir):
    return timeseries.calendar_dimension(Workload(spark, data_dir).transactions)


def monthly_revenue_rollup(spark, data_dir):
    return timeseries.monthly_revenue_rollup(Workload(spark, data_dir).monthly)


def mrr_movements(spark, data_dir):
    return timeseries.mrr_movements(Workload(spark, data_dir).values)


def membership_survival(spark, data_dir):
    w = Workload(spark, data_dir)
    last_day = w.transactions.agg(F.max("transaction_date")).first()[0]
    return timeseries.membership_survival(w.daily_coverage, last_day)


def dashboard_date_rollup(spark, data_dir):
    """Every dated mart rolled up by year, quarter, month and day."""
    w, metrics = Workload(spark, data_dir), read_table(spark, data_dir, "metric_snapshots")
    retention = timeseries.cohort_retention(w.activity).withColumn("mrr", F.lit(None).cast("decimal(20,4)"))
    dated = [("metrics", "as_of_date", metrics), ("metrics", "computed_at", metrics), ("mrr_monthly", "month", w.monthly),
             ("cohort_retention", "cohort_month", retention)]
    rolled = [timeseries.date_rollup(mart, column, ("active_customers", "mrr")).select(
        F.lit(name).alias("mart"), F.lit(column).alias("date_column"), "level", "year", "quarter", "month_number", "day",
        "rows", "active_customers", F.col("mrr").cast("decimal(30,4)").alias("mrr")) for name, column, mart in dated]
    return reduce(DataFrame.unionByName, rolled)



# Features.

def behaviour_features(spark, data_dir):
    return features.behaviour_features(Workload(spark, data_dir).transactions)


def last_transaction_features(spark, data_dir):
    return features.last_transaction_features(Workload(spark, data_dir).transactions)


def build_customer_features(spark, data_dir):
    w = Workload(spark, data_dir)
    feats, _ = jobs.build_customer_features(
        w.customers, w.transactions, os.path.join(run_folder(spark, "features"), "customer_features"), w.cutoff)
    return feats


def feature_summary(spark, data_dir):
    return features.feature_summary(Workload(spark, data_dir).features)


def modal_payment_method(spark, data_dir):
    return features.modal_payment_method(Workload(spark, data_dir).transactions)


def derive_churn_labels(spark, data_dir):
    return features.derive_churn_labels(Workload(spark, data_dir).transactions)


# Model inputs and the fitted model.

def training_frame(spark, data_dir):
    return Workload(spark, data_dir).frame


def stratified_split(spark, data_dir):
    return Workload(spark, data_dir).split


def impute_median(spark, data_dir):
    return model.impute_median(Workload(spark, data_dir).stored_rows_of("fit"))


def encode_categories(spark, data_dir):
    return model.encode_categories(Workload(spark, data_dir).stored_rows_of("fit"))


def class_weights(spark, data_dir):
    return model.class_weights(Workload(spark, data_dir).stored_rows_of("fit"))


def approx_feature_medians(spark, data_dir):
    return approx.approx_feature_medians(Workload(spark, data_dir).stored_rows_of("fit"))


def _stored_split(w: Workload):
    return w.stored_frame, w.stored_split


def train_forest(spark, data_dir):
    w = Workload(spark, data_dir)
    frame, split = _stored_split(w)
    test = model.split_rows(frame, split, "test")
    return w.fitted.forest_prob(test, ("msno", "label"))


def calibrate_isotonic(spark, data_dir):
    w = Workload(spark, data_dir)
    frame, split = _stored_split(w)
    held = frame.join(split.where(F.col("split") != "fit").select("msno", "split"), "msno")
    out = w.fitted.calibrated(held, ("msno", "split", "label"))
    return out.select("msno", "split", "label", "forest_prob", "calibrated_prob")


def feature_importance(spark, data_dir):
    w = Workload(spark, data_dir)
    fitted = w.fitted
    return model.feature_importance(spark, fitted.forest, fitted.preprocessor.names)


def churn_model_evaluation(spark, data_dir):
    w = Workload(spark, data_dir)
    frame, split = _stored_split(w)
    test = model.split_rows(frame, split, "test")
    scored = persist_table(w.fitted.calibrated(test, ("msno", "label")), os.path.join(run_folder(spark, "evaluation"), "test_scores"))
    return model.evaluation_table(scored, "calibrated_prob")


def _trained(w: Workload) -> jobs.TrainingRun:
    return jobs.train_and_score_churn(w.stored_features, run_folder(w.spark, "scores"), w.run_at)


def train_and_score_churn(spark, data_dir):
    return _trained(Workload(spark, data_dir)).scores


def revenue_at_risk_model(spark, data_dir):
    w = Workload(spark, data_dir)
    return marts.revenue_at_risk(_trained(w).scores, w.active)


def calibration_table_model(spark, data_dir):
    return marts.calibration_table(_trained(Workload(spark, data_dir)).test_scores)


def monitor_feature_drift(spark, data_dir):
    """How far every model input has moved since the month that the model was trained on."""
    w = Workload(spark, data_dir).stored()
    later = features.customer_features(w.customers, w.transactions, NEXT_CUTOFF)
    return drift.feature_drift(w.features, persist_table(later, os.path.join(run_folder(spark, "features"), "next_month")))


# Scores and their evaluation (stand-in score).

def risk_score(spark, data_dir):
    return Workload(spark, data_dir).scores


def roc_auc(spark, data_dir):
    return model.roc_auc(Workload(spark, data_dir).test_scores)


def average_precision(spark, data_dir):
    return model.average_precision(Workload(spark, data_dir).test_scores)


def confusion_matrix(spark, data_dir):
    return model.confusion_matrix(Workload(spark, data_dir).test_scores)


def classification_report(spark, data_dir):
    return model.classification_report(model.confusion_matrix(Workload(spark, data_dir).test_scores))


def score_band_summary(spark, data_dir):
    return marts.score_band_summary(Workload(spark, data_dir).scores)


def calibration_table(spark, data_dir):
    return marts.calibration_table(Workload(spark, data_dir).test_scores)


# Marts and lookups.

def churn_by_segment(spark, data_dir):
    return marts.churn_by_segment(Workload(spark, data_dir).features)


def segment_slice(spark, data_dir):
    return marts.segment_slice(marts.churn_by_segment(Workload(spark, data_dir).features), SLICE_SEGMENT)


def risk_distribution(spark, data_dir):
    return Workload(spark, data_dir).distribution


def revenue_at_risk(spark, data_dir):
    return Workload(spark, data_dir).at_risk


def top_risk_customers(spark, data_dir):
    w = Workload(spark, data_dir)
    return marts.top_risk_customers(w.scores, w.features)


def high_risk_page(spark, data_dir):
    w = Workload(spark, data_dir)
    return marts.high_risk_page(w.scores, w.features)


def customer_profiles(spark, data_dir):
    w = Workload(spark, data_dir)
    return marts.customer_profiles(w.features, w.scores, w.raw.labels.select("msno").distinct())


def latest_metrics(spark, data_dir):
    return marts.latest_metrics(read_table(spark, data_dir, "metric_snapshots"))


# Dashboard measures.

def revenue_kpis(spark, data_dir):
    w = Workload(spark, data_dir)
    return kpis.revenue_kpis(w.metrics, w.monthly)


def customer_kpis(spark, data_dir):
    return kpis.customer_kpis(Workload(spark, data_dir).metrics)


def risk_kpis(spark, data_dir):
    return kpis.risk_kpis(Workload(spark, data_dir).distribution)


def revenue_risk_kpis(spark, data_dir):
    return kpis.revenue_risk_kpis(Workload(spark, data_dir).at_risk)


def executive_kpi_board(spark, data_dir):
    w = Workload(spark, data_dir).stored()
    return jobs.executive_board(w.metrics, w.monthly, w.distribution, w.at_risk)


# Approximate exploration.

def approx_monthly_active_customers(spark, data_dir):
    return approx.approx_monthly_active_customers(Workload(spark, data_dir).daily_coverage)


def approx_monthly_value_quantiles(spark, data_dir):
    return approx.approx_monthly_value_quantiles(Workload(spark, data_dir).transactions)
