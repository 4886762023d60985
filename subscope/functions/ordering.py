"""Order-dependent computations that stay distributed under key skew.

A billing table can hold one account with a large share of all rows.  Windows
partitioned by such a key put that share into a single task, so this module
expresses "latest row", "running total" and "k-th value" with partial
aggregation plus small, size-bounded side tables instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   carry: Sequence[str] = ()) -> DataFrame:
    """Row with the greatest ``order`` tuple per key, compared left to right, NULL lowest.

    ``max(struct(...))`` is merged map-side, so a hot key costs one partial
    state per task instead of one task holding all its rows.  Rows tied on
    every ``order`` and ``carry`` column are indistinguishable in the result.
    """
    fields = list(order) + [c for c in carry if c not in order]
    top = F.max(F.struct(*[F.col(c) for c in fields])).alias("_top")
    return df.groupBy(*keys).agg(top).select(*keys, *[F.col("_top." + c).alias(c) for c in fields])


def running_totals(df: DataFrame, order_col: str, measures: Sequence[str], bucket: Column,
                   suffix: str = "_before") -> DataFrame:
    """Exclusive running sums of ``measures`` in ascending ``order_col`` order.

    ``order_col`` must be unique (aggregate first).  ``bucket`` is an integer
    that never decreases as ``order_col`` grows and takes few values; totals per
    bucket are tiny, so their prefix sums are computed on one small table and
    broadcast, and the per-row sums are computed inside each bucket in parallel.
    """
    with_bucket = df.withColumn("_bucket", bucket.cast("int"))
    per_bucket = with_bucket.groupBy("_bucket").agg(*[F.sum(m).alias(m) for m in measures])
    prior = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_bucket", *[F.coalesce(F.sum(m).over(prior), F.lit(0)).alias("_off_" + m) for m in measures])
    inside = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    joined = with_bucket.join(F.broadcast(offsets), "_bucket")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col("_off_" + m) + F.coalesce(F.sum(m).over(inside), F.lit(0))).alias(m + suffix)
          for m in measures])


def unit_interval_bucket(c, buckets: int = 65536) -> Column:
    """Bucket of a value in [0, 1] for :func:`running_totals` (monotone, ``buckets`` values)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.least(F.greatest(F.floor(c * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")


def exact_medians(long_df: DataFrame, group_col: str, value_col: str,
                  accuracy: int = 10000) -> DataFrame:
    """Exact median of ``value_col`` per ``group_col`` without gathering a group in one task.

    An approximate quantile sketch brackets the middle rank.  One aggregation
    then counts the values below and above the bracket and collapses the values
    inside it to distinct values with counts, which are ranked.  The bracket holds about
    ``6 / accuracy`` of the rows plus repeats of its end values, so the ranked
    part stays small however large the group is.  The median of an even count
    is the mean of the two middle values; a group with no values gives NULL.
    """
    v = F.col(value_col).cast("double")
    vals = long_df.select(F.col(group_col), v.alias("_v")).where(F.col("_v").isNotNull())
    eps = 3.0 / accuracy
    stats = vals.groupBy(group_col).agg(
        F.count("*").alias("_m"),
        F.percentile_approx("_v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_b"))
    stats = stats.select(group_col, "_m", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    tagged = vals.join(F.broadcast(stats), group_col)
    side = F.when(F.col("_v") < F.col("_lo"), -1).when(F.col("_v") > F.col("_hi"), 1).otherwise(0)
    counted = (tagged.groupBy(group_col, "_m", side.alias("_side"),
                              F.when(side == 0, F.col("_v")).alias("_mv"))
               .agg(F.count("*").alias("_n")))
    below = F.sum(F.when(F.col("_side") == -1, F.col("_n"))).over(Window.partitionBy(group_col))
    w = Window.partitionBy(group_col).orderBy("_mv")
    ranked = (counted.withColumn("_below", F.coalesce(below, F.lit(0)))
              .where(F.col("_side") == 0)
              .withColumn("_upto", F.col("_below") + F.sum("_n").over(w)))
    ranked = ranked.withColumn("_from", F.col("_upto") - F.col("_n") + 1).withColumn("_v", F.col("_mv"))
    k1 = F.floor((F.col("_m") + 1) / 2)
    k2 = F.floor(F.col("_m") / 2) + 1
    picks = ranked.groupBy(group_col).agg(
        F.max(F.when((F.col("_from") <= k1) & (k1 <= F.col("_upto")), F.col("_v"))).alias("_a"),
        F.max(F.when((F.col("_from") <= k2) & (k2 <= F.col("_upto")), F.col("_v"))).alias("_b"))
    missed = F.raise_error(F.concat(F.lit("the middle value is outside the sketch's bracket: "), F.col(group_col).cast("string")))
    median = F.when(F.col("_a").isNull() | F.col("_b").isNull(), missed.cast("double")).otherwise((F.col("_a") + F.col("_b")) / 2)
    return picks.select(group_col, median.alias("median"))
