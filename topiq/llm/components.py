"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiq.llm.work import saved


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``: the smallest node it is connected with.

    Every pass hands each node the smallest label among its neighbours, then
    the label which that one has, so distances halve; it ends when no label
    changes. Nodes with very many links are aggregated before the shuffle.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("lower"))
        ahead = labels.select(F.col("node").alias("lower"), F.col("component").alias("ahead"))
        passed = saved(lower.join(ahead, "lower").select("node", "before", F.least("lower", "ahead").alias("component")), "labels")
        labels = passed.select("node", "component")
        if passed.where("component <> before").isEmpty():
            return labels
