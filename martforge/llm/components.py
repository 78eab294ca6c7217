"""Connected components of a large graph, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.shared import written


def components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (``a``, ``b``) with the smallest node of its component.

    Each pass takes over the smallest label among a node's neighbours, then the
    label of that label, which halves the remaining distance. Both steps are
    aggregates and joins, so a node with many edges is no special case. The
    work ends when a pass changes nothing.
    """
    both = written(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"),
                                                                 F.least("a", "b").alias("label"))
    labels = written(labels, "labels")
    while True:
        around = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        closer = labels.join(around, "node").select("node", F.col("label").alias("old"),
                                                    F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = written(closer.join(jump, "label", "left")
                      .select("node", "old", F.least("label", F.coalesce("next", "label")).alias("label")), "labels")
        labels = new.select("node", "label")
        if new.filter("label <> old").isEmpty():
            return labels
