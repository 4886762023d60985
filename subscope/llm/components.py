"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.plans.workspace import persist_table


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest id reachable from each linked id: columns id, component.

    ``links`` has columns a and b.  Each pass takes the smallest component among
    an id's neighbours and then follows that component's own component, so long
    chains shorten by half or more per pass.  Every pass is written to
    ``folder``, which keeps plans short and survives lost executors.
    """
    edges = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = persist_table(edges, f"{folder}/edges")
    found = edges.groupBy("a").agg(F.min("b").alias("low")) \
        .select(F.col("a").alias("id"), F.least("a", "low").alias("component"))
    found, turn, moved = persist_table(found, f"{folder}/0"), 0, True
    while moved:
        turn += 1
        near = edges.join(found.toDF("b", "near"), "b").groupBy("a").agg(F.min("near").alias("near"))
        next_ = found.join(near.withColumnRenamed("a", "id"), "id") \
            .select("id", F.col("component").alias("before"), F.least("component", "near").alias("via"))
        next_ = next_.join(found.toDF("via", "beyond"), "via") \
            .select("id", "before", F.least("via", "beyond").alias("component"))
        next_ = persist_table(next_, f"{folder}/{turn}")
        moved = not next_.where("before <> component").isEmpty()
        found = next_.select("id", "component")
    return found
