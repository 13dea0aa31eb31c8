"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwell.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of the links ``a, b``: the smallest node it is connected with.

    Each round takes the smallest label among the neighbours and then that label's own label, so
    the number of rounds grows with the logarithm of the longest way.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = saved(both, "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    labels = saved(labels, "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        best = labels.join(near, "node").select("node", F.least("label", "near").alias("via"), F.col("label").alias("before"))
        ahead = labels.select(F.col("node").alias("via"), F.col("label").alias("ahead"))
        following = saved(best.join(ahead, "via").select("node", F.least("via", "ahead").alias("label"), "before"), "labels")
        labels = following.select("node", "label")
        if following.where("label <> before").isEmpty():
            return labels
