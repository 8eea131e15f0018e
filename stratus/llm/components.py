"""Connected components of a table of links, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked id.

    ``links`` has columns ``a`` and ``b``.  Each step takes the smallest
    component among the neighbours and then that component's own component, so
    the number of steps grows with the logarithm of the longest path.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
                         .select("id", F.least("id", "b").alias("component")))
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jumps = labels.select(F.col("id").alias("via"), F.col("component").alias("next"))
        new = cut_lineage(lower.join(jumps, "via").select("id", "old", F.least("via", "next").alias("component")))
        labels = new.select("id", "component")
        if new.filter("component <> old").isEmpty():
            return labels
