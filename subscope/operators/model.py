"""Churn model: training frame, split, preprocessing, forest, calibration and evaluation.

Everything runs on the cluster.  Only small model metadata reaches the driver:
21 medians, the category vocabulary, two class weights and the fitted trees.

* The split is exact and repeatable: within each label class rows are ranked
  by ``md5('<seed>:' || msno)``; the first 60 % fit the model, the next 20 %
  calibrate it, the rest test it.  Ranks come from per-hash-bucket counts and
  a window inside each bucket, never from one window over a whole class.
* Medians, vocabularies and class weights are learned on the fit rows only;
  the isotonic calibrator only on the calibration rows.
* Ranking metrics group rows by probability and use bucketed running totals,
  so no step orders all rows in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscope.functions.frames import for_each_name, side_by_side
from subscope.functions.ordering import exact_medians, running_totals, unit_interval_bucket
from subscope.operators.marts import score_from_probability
from subscope.plans.workspace import checkpoint_root

NUMERIC_INPUTS = [
    "bd_clean", "account_age_days", "n_tx", "tenure_days", "recency_days", "avg_plan_days", "avg_paid",
    "avg_discount", "n_distinct_plans", "n_payment_methods", "auto_renew_share", "n_cancels",
    "ever_cancelled", "total_paid", "n_promo_tx", "avg_monthly_value", "last_plan_days", "last_paid",
    "last_auto_renew", "last_is_cancel", "days_to_expiry"]
CATEGORICAL_INPUTS = ["gender", "city", "registered_via", "last_payment_method"]
MISSING_LEVEL = "NA"
INFREQUENT = "infrequent"

SEED = 42
SPLIT_FRACTIONS = (0.6, 0.2)
MIN_LEVEL_COUNT = 50
NUM_TREES = 200
MAX_DEPTH = 18
MIN_LEAF = 50
NODE_STATISTICS_MB = 512  # what a task may hold of tree nodes' statistics; less means more passes a level
THRESHOLD = 0.5
TOP_FEATURES = 15
HASH_BUCKET_CHARS = 4


def training_frame(features: DataFrame) -> DataFrame:
    """Labelled feature rows: 0/1 label, categoricals as text (``NA`` for missing), numerics as double."""
    return scoring_frame(features.where(F.col("is_churn").isNotNull()), F.col("is_churn").cast("int").alias("label"))


def scoring_frame(features: DataFrame, *keep) -> DataFrame:
    """Model inputs for every feature row, labelled or not (same encoding as the training frame)."""
    return features.select(
        "msno", *keep,
        *[F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LEVEL)).alias(c) for c in CATEGORICAL_INPUTS],
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_INPUTS])


def _cumulative_bounds(fractions) -> list[Fraction]:
    bounds, acc = [], Fraction(0)
    for f in fractions:
        acc += Fraction(str(f))
        bounds.append(acc)
    return bounds


def stratified_split(frame: DataFrame, seed: int = SEED, fractions=SPLIT_FRACTIONS,
                     hash_chars: int = HASH_BUCKET_CHARS) -> DataFrame:
    """Disjoint fit / calibrate / test split, stratified by label and repeatable.

    Rank within a class = rows of the class in earlier hash buckets (a table
    of at most ``2 * 16**hash_chars`` counts, broadcast) + row number inside
    the bucket ordered by the full hash.  Bounds use exact integer arithmetic.
    """
    h = F.md5(F.concat(F.lit("{}:".format(seed)), F.col("msno")))
    tagged = frame.select("msno", "label", h.alias("_h"),
                          F.conv(F.substring(h, 1, hash_chars), 16, 10).cast("int").alias("_bucket"))
    counts = tagged.groupBy("label", "_bucket").agg(F.count("*").alias("_c"))
    before = Window.partitionBy("label").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "label", "_bucket", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"),
        F.sum("_c").over(Window.partitionBy("label")).alias("_n"))
    inside = Window.partitionBy("label", "_bucket").orderBy("_h")
    ranked = tagged.join(F.broadcast(offsets), ["label", "_bucket"]).withColumn(
        "_rank", F.col("_offset") + F.row_number().over(inside))
    fit_b, cal_b = _cumulative_bounds(fractions)
    cut = lambda b: F.call_function("div", F.col("_n") * b.numerator, F.lit(b.denominator))
    split = (F.when(F.col("_rank") <= cut(fit_b), "fit").when(F.col("_rank") <= cut(cal_b), "calibrate")
             .otherwise("test"))
    return ranked.select("msno", F.col("label").cast("int"), split.alias("split"))


def split_rows(frame: DataFrame, split: DataFrame, name: str) -> DataFrame:
    """Rows of ``frame`` in one split."""
    return frame.join(split.where(F.col("split") == name).select("msno"), "msno", "left_semi")


def impute_median(fit_rows: DataFrame, columns=NUMERIC_INPUTS) -> DataFrame:
    """Exact median of each numeric input over fit rows, and whether it had NULLs there."""
    long = fit_rows.select(*columns).unpivot([], list(columns), "column_name", "value")
    missing = long.groupBy("column_name").agg(F.count_if(F.col("value").isNull()).alias("_nulls"))
    medians = exact_medians(long, "column_name", "value")
    found = missing.join(medians, "column_name", "left") \
        .select("column_name", F.col("median").cast("double"), (F.col("_nulls") > 0).alias("has_missing"))
    return for_each_name(found, list(columns), has_missing=False)


def encode_categories(fit_rows: DataFrame, min_count: int = MIN_LEVEL_COUNT,
                      columns=CATEGORICAL_INPUTS) -> DataFrame:
    """Fit-row count of every categorical level and how it is encoded (itself or ``infrequent``)."""
    long = fit_rows.select(*columns).unpivot([], list(columns), "column_name", "level")
    counts = long.groupBy("column_name", "level").agg(F.count("*").cast("long").alias("fit_rows"))
    return counts.select("column_name", "level", "fit_rows",
                         F.when(F.col("fit_rows") >= min_count, F.col("level")).otherwise(INFREQUENT)
                         .alias("encoded_as"))


def class_weights(fit_rows: DataFrame) -> DataFrame:
    """Balanced weights ``n / (2 * rows of the class)`` per label of the fit rows."""
    counts = fit_rows.groupBy("label").agg(F.count("*").cast("long").alias("rows"))
    n = F.sum("rows").over(Window.partitionBy())
    return counts.select(F.col("label").cast("int"), "rows", (n / (F.col("rows") * 2)).cast("double").alias("weight"))


@dataclass
class Preprocessor:
    """Fit-set statistics that turn a training-frame row into a feature vector."""

    medians: dict
    missing_columns: list
    vocabulary: dict
    weights: dict
    names: list = field(default_factory=list)

    @classmethod
    def fit(cls, fit_rows: DataFrame, min_count: int = MIN_LEVEL_COUNT) -> "Preprocessor":
        imp = impute_median(fit_rows).collect()
        enc = encode_categories(fit_rows, min_count).collect()
        wts = class_weights(fit_rows).collect()
        medians = {r["column_name"]: r["median"] for r in imp}
        missing = [c for c in NUMERIC_INPUTS if any(r["column_name"] == c and r["has_missing"] for r in imp)]
        vocab = {c: {"levels": sorted(r["level"] for r in enc if r["column_name"] == c and r["encoded_as"] != INFREQUENT),
                     "rare": sorted(r["level"] for r in enc if r["column_name"] == c and r["encoded_as"] == INFREQUENT)}
                 for c in CATEGORICAL_INPUTS}
        names = list(NUMERIC_INPUTS) + ["{}_missing".format(c) for c in missing]
        for c in CATEGORICAL_INPUTS:
            names += ["{}={}".format(c, lv) for lv in vocab[c]["levels"]]
            if vocab[c]["rare"]:
                names.append("{}={}".format(c, INFREQUENT))
        return cls(medians, missing, vocab, {int(r["label"]): r["weight"] for r in wts}, names)

    def encoded_columns(self) -> list:
        cols = [F.coalesce(F.col(c), F.lit(self.medians.get(c) if self.medians.get(c) is not None else 0.0))
                for c in NUMERIC_INPUTS]
        cols += [F.col(c).isNull().cast("double") for c in self.missing_columns]
        for c in CATEGORICAL_INPUTS:
            cols += [(F.col(c) == F.lit(lv)).cast("double") for lv in self.vocabulary[c]["levels"]]
            if self.vocabulary[c]["rare"]:
                cols.append(F.col(c).isin(*self.vocabulary[c]["rare"]).cast("double"))
        return [col.alias("_x{}".format(i)) for i, col in enumerate(cols)]

    def transform(self, rows: DataFrame, keep=("msno", "label")) -> DataFrame:
        """Feature vector (``features``), and a class weight column when ``label`` is present."""
        encoded = rows.select(*keep, *self.encoded_columns())
        assembler = VectorAssembler(inputCols=["_x{}".format(i) for i in range(len(self.names))],
                                    outputCol="features", handleInvalid="keep")
        out = assembler.transform(encoded).select(*keep, "features")
        if "label" in keep:
            w1, w0 = self.weights.get(1, 1.0), self.weights.get(0, 1.0)
            out = out.withColumn("weight", F.when(F.col("label") == 1, F.lit(w1)).otherwise(F.lit(w0)))
        return out


def fit_forest(encoded_fit: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
               min_leaf: int = MIN_LEAF, seed: int = SEED) -> RandomForestClassificationModel:
    """Class-weighted random forest, about sqrt(inputs) candidate inputs per split.

    Every row's node in each tree is kept between levels; otherwise each level
    would walk every row down all trees again.
    """
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="_label", weightCol="weight", numTrees=num_trees,
        maxDepth=max_depth, minInstancesPerNode=min_leaf, featureSubsetStrategy="sqrt", seed=seed,
        cacheNodeIds=True, maxMemoryInMB=NODE_STATISTICS_MB)
    return rf.fit(encoded_fit.withColumn("_label", F.col("label").cast("double")))


def forest_probability(model: RandomForestClassificationModel, encoded: DataFrame,
                       keep=("msno", "label")) -> DataFrame:
    """Uncalibrated churn probability of each encoded row (``forest_prob``)."""
    scored = model.transform(encoded)
    # A forest that only saw customers who stayed knows no second class.
    churned = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return scored.select(*keep, churned.cast("double").alias("forest_prob"))


def fit_isotonic(calibration: DataFrame) -> IsotonicRegressionModel:
    """Non-decreasing least-squares map from ``forest_prob`` to ``label``.

    Rows are first pooled by distinct probability (mean label, weight = count),
    which is what the fit would do with ties anyway and shrinks the input.
    """
    pooled = calibration.groupBy("forest_prob").agg(
        F.avg(F.col("label").cast("double")).alias("_y"), F.count("*").cast("double").alias("_w")).persist()
    iso = IsotonicRegression(featuresCol="forest_prob", labelCol="_y", weightCol="_w", isotonic=True)
    try:
        return iso.fit(pooled)
    finally:
        pooled.unpersist()


def apply_isotonic(model: IsotonicRegressionModel, rows: DataFrame) -> DataFrame:
    """Add ``calibrated_prob`` (clipped to [0, 1])."""
    out = model.transform(rows)
    return out.withColumn("calibrated_prob",
                          F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))).drop("prediction")


def score_rows(probabilities: DataFrame, prob_col: str, scored_at) -> DataFrame:
    """Score table layout: ``msno, churn_prob, risk_score, scored_at``."""
    return probabilities.select(
        "msno", F.col(prob_col).cast("double").alias("churn_prob"),
        score_from_probability(prob_col).alias("risk_score"),
        F.lit(scored_at).cast("timestamp_ntz").alias("scored_at"))


def _by_probability(scored: DataFrame, prob_col: str, label_col: str) -> DataFrame:
    return scored.groupBy(F.col(prob_col).cast("double").alias("_p")).agg(
        F.sum(F.col(label_col).cast("long")).alias("_pos"), F.count("*").alias("_cnt"))


def roc_auc(scored: DataFrame, prob_col: str = "churn_prob", label_col: str = "label") -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly, ties counting one half.

    Computed from counts per distinct probability and the running count of
    negatives below it; NULL when a class is empty.
    """
    g = _by_probability(scored, prob_col, label_col).withColumn("_neg", F.col("_cnt") - F.col("_pos"))
    run = running_totals(g, "_p", ["_neg"], unit_interval_bucket("_p"))
    agg = run.agg(F.sum(F.col("_pos").cast("double") * (F.col("_neg_before") + F.col("_neg") * 0.5)).alias("_hits"),
                  F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    return agg.select(F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                             F.col("_hits") / (F.col("_P").cast("double") * F.col("_N"))).alias("roc_auc"))


def average_precision(scored: DataFrame, prob_col: str = "churn_prob", label_col: str = "label") -> DataFrame:
    """Step-wise average precision over distinct thresholds (descending), with the base rate."""
    g = _by_probability(scored, prob_col, label_col).withColumn("_q", -F.col("_p"))
    run = running_totals(g, "_q", ["_pos", "_cnt"], unit_interval_bucket(F.lit(1.0) - F.col("_p")))
    prec = (F.col("_pos_before") + F.col("_pos")) / (F.col("_cnt_before") + F.col("_cnt"))
    agg = run.agg(F.sum(F.col("_pos") * prec).alias("_s"), F.sum("_pos").alias("_P"), F.sum("_cnt").alias("_n"))
    return agg.select(F.when(F.col("_P") > 0, F.col("_s") / F.col("_P")).cast("double").alias("average_precision"),
                      F.when(F.col("_n") > 0, F.col("_P") / F.col("_n")).cast("double").alias("base_rate"))


def confusion_matrix(scored: DataFrame, threshold: float = THRESHOLD, prob_col: str = "churn_prob",
                     label_col: str = "label") -> DataFrame:
    """TN, FP, FN, TP with positive predicted when probability >= ``threshold``."""
    pred, y = F.col(prob_col) >= threshold, F.col(label_col) == 1
    return scored.agg(
        F.count_if(~pred & ~y).cast("long").alias("tn"), F.count_if(pred & ~y).cast("long").alias("fp"),
        F.count_if(~pred & y).cast("long").alias("fn"), F.count_if(pred & y).cast("long").alias("tp"))


def _ratio0(a, b):
    return F.when(b > 0, a / b).otherwise(F.lit(0.0)).cast("double")


def classification_report(cm: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy; macro and weighted means (0/0 gives 0)."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p0, r0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp)
    p1, r1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn)
    f = lambda p, r: _ratio0(p * r * 2, p + r)
    s0, s1, n = tn + fp, fn + tp, tn + fp + fn + tp
    acc = _ratio0(tn + tp, n)
    row = lambda name, p, r, f1, s: F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"),
                                             f1.alias("f1"), s.cast("long").alias("support"))
    wmean = lambda a, b: _ratio0(a * s0 + b * s1, n)
    rows = F.array(
        row("0", p0, r0, f(p0, r0), s0), row("1", p1, r1, f(p1, r1), s1), row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f(p0, r0) + f(p1, r1)) / 2, n),
        row("weighted avg", wmean(p0, p1), wmean(r0, r1), wmean(f(p0, r0), f(p1, r1)), n))
    return cm.select(F.explode(rows).alias("r")).select("r.*")


def evaluation_table(scored: DataFrame, prob_col: str, threshold: float = THRESHOLD) -> DataFrame:
    """One row per metric: ROC-AUC, average precision, base rate, class-1 precision/recall, accuracy, counts."""
    auc = roc_auc(scored, prob_col)
    ap = average_precision(scored, prob_col)
    cm = confusion_matrix(scored, threshold, prob_col)
    rep = classification_report(cm)
    one = rep.where(F.col("label") == "1").select(F.col("precision").alias("precision"), F.col("recall").alias("recall"))
    accuracy = rep.where(F.col("label") == "accuracy").select(F.col("f1").alias("accuracy"))
    wide = side_by_side(auc, ap, one, accuracy, cm)
    names = ["roc_auc", "average_precision", "base_rate", "precision", "recall", "accuracy", "tn", "fp", "fn", "tp"]
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])).alias("m")
    ).select("m.*")


def feature_importance(spark: SparkSession, model: RandomForestClassificationModel, names: list,
                       k: int = TOP_FEATURES) -> DataFrame:
    """Top ``k`` encoded inputs by mean impurity decrease (importances sum to 1), ties by name."""
    imp = model.featureImportances.toArray()
    ranked = sorted(zip(names, (float(x) for x in imp)), key=lambda t: (-t[1], t[0]))[:k]
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


@dataclass
class ChurnModel:
    """A fitted preprocessor, forest and calibrator."""

    preprocessor: Preprocessor
    forest: RandomForestClassificationModel
    calibrator: IsotonicRegressionModel

    def forest_prob(self, frame: DataFrame, keep=("msno",)) -> DataFrame:
        return forest_probability(self.forest, self.preprocessor.transform(frame, keep), keep)

    def calibrated(self, frame: DataFrame, keep=("msno",)) -> DataFrame:
        return apply_isotonic(self.calibrator, self.forest_prob(frame, keep))


def fit_uncalibrated(frame: DataFrame, split: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                     min_leaf: int = MIN_LEAF, min_count: int = MIN_LEVEL_COUNT,
                     seed: int = SEED) -> tuple[Preprocessor, RandomForestClassificationModel]:
    """Preprocessing and forest of the fit split.

    Both read the fit rows many times, so these are worked out once.  A
    checkpoint keeps their order, on which the forest's draws depend.
    """
    checkpoint_root(frame.sparkSession)
    fit_rows = split_rows(frame, split, "fit").checkpoint()
    prep = Preprocessor.fit(fit_rows, min_count)
    return prep, fit_forest(prep.transform(fit_rows), num_trees, max_depth, min_leaf, seed)


def fit_churn_model(frame: DataFrame, split: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                    min_leaf: int = MIN_LEAF, min_count: int = MIN_LEVEL_COUNT, seed: int = SEED) -> ChurnModel:
    """Fit preprocessing and forest on the fit split, then the calibrator on the calibration split."""
    prep, forest = fit_uncalibrated(frame, split, num_trees, max_depth, min_leaf, min_count, seed)
    cal = forest_probability(forest, prep.transform(split_rows(frame, split, "calibrate")))
    return ChurnModel(prep, forest, fit_isotonic(cal))
