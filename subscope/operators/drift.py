"""How far model inputs have moved between two feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscope.operators.model import CATEGORICAL_INPUTS, NUMERIC_INPUTS

#: Parts into which the distinct values of an input are cut, so that no task orders all of them.
_PARTS = 200


def _shares(counts: DataFrame) -> DataFrame:
    """Missing shares of both sides and row totals per input."""
    missing = F.col("value").isNull()
    sums = {f"{side}_{name}": F.sum(F.when(kept, F.col(side))) for side in ("baseline", "current")
            for name, kept in (("rows", F.lit(True)), ("filled", ~missing), ("null", missing))}
    return counts.groupBy("input").agg(*[F.coalesce(c, F.lit(0)).alias(name) for name, c in sums.items()])


def _counts(rows: DataFrame, inputs: list[str]) -> DataFrame:
    """Rows of each side per input and value."""
    return rows.unpivot("is_current", inputs, "input", "value").groupBy("input", "value").agg(
        F.count_if(~F.col("is_current")).alias("baseline"), F.count_if("is_current").alias("current"))


def _largest_gaps(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Largest difference between the two cumulative distributions of each input.

    Values are ordered within parts of about equally many distinct values; what
    lies below a part comes from a table with one row per input and part.
    """
    sides = ("baseline", "current")
    filled = counts.where("value is not null")
    bounds = filled.groupBy("input").agg(F.percentile_approx("value", [i / _PARTS for i in range(1, _PARTS)]).alias("bounds"))
    parts = filled.join(F.broadcast(bounds), "input").withColumn("part", F.size(F.filter("bounds", lambda b: b < F.col("value")))).drop("bounds")
    earlier = Window.partitionBy("input").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    below = parts.groupBy("input", "part").agg(*[F.sum(s).alias(s) for s in sides]).select(
        "input", "part", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_below") for s in sides])
    within = Window.partitionBy("input", "part").orderBy("value")
    reached = parts.select("input", "part", *[F.sum(s).over(within).alias(s) for s in sides])
    # At most one row per input and part, and one per input.
    reached = reached.join(F.broadcast(below), ["input", "part"]).join(F.broadcast(totals), "input")
    share = [F.try_divide(F.col(s) + F.col(f"{s}_below"), F.col(f"{s}_filled")) for s in sides]
    return reached.groupBy("input").agg(F.max(F.abs(share[0] - share[1])).alias("drift"))


def feature_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Missing shares and drift of every model input between two feature tables.

    ``drift`` lies from 0 (equal distributions) to 1.  For numbers it is the largest
    difference between the cumulative shares of values, rounded to six decimals and
    without NULLs; for categories half the sum of differences between the shares of
    levels, NULL being one.  It is NULL where a side has nothing to compare, and so
    are the missing shares of a side without rows.
    """
    both = baseline.withColumn("is_current", F.lit(False)).unionByName(current.withColumn("is_current", F.lit(True)))
    numbers = _counts(both.select("is_current", *[F.round(F.col(c).cast("double"), 6).alias(c) for c in NUMERIC_INPUTS]), NUMERIC_INPUTS)
    levels = _counts(both.select("is_current", *[F.col(c).cast("string").alias(c) for c in CATEGORICAL_INPUTS]), CATEGORICAL_INPUTS)
    number_totals, level_totals = _shares(numbers), _shares(levels)
    gap = F.abs(F.try_divide("baseline", "baseline_rows") - F.try_divide("current", "current_rows"))
    moved = levels.join(F.broadcast(level_totals), "input").groupBy("input").agg((F.sum(gap) / 2).alias("drift"))
    found = number_totals.join(_largest_gaps(numbers, number_totals), "input", "left").unionByName(level_totals.join(moved, "input"))
    names = [(c, "numeric") for c in NUMERIC_INPUTS] + [(c, "categorical") for c in CATEGORICAL_INPUTS]
    return baseline.sparkSession.createDataFrame(names, "input string, kind string").join(found, "input", "left").select(
        "input", "kind", *[F.try_divide(f"{s}_null", f"{s}_rows").alias(f"{s}_missing") for s in ("baseline", "current")], "drift")
