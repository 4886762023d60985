"""Combining one-row summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put one-row tables with distinct column names next to each other in one row.

    The tables are stacked with ``unionByName`` (missing columns become NULL)
    and folded with ``max``, which picks each column's only non-NULL value.
    A table with no row contributes NULLs.
    """
    names = [c for f in frames for c in f.columns]
    if len(set(names)) != len(names):
        raise ValueError("column names must be distinct: {}".format(names))
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def for_each_name(found: DataFrame, names: list[str], key: str = "column_name", **missing) -> DataFrame:
    """``found`` with a row for every one of ``names``, also where its input had no rows.

    ``missing`` gives the values of columns in rows that are added; others are NULL.
    """
    listed = found.sparkSession.createDataFrame([(name,) for name in names], f"{key} string")
    return listed.join(found, key, "left").select(
        key, *[F.coalesce(c, F.lit(missing[c])).alias(c) if c in missing else c for c in found.columns if c != key])
