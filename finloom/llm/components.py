"""Connected components of a graph whose edges fill a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finloom.llm.frames import written


def connected_components(edges: DataFrame) -> DataFrame:
    """One row ``(node, root)`` for every node of ``edges(a, b)``.

    Each round maps every node to the smallest node among itself and its neighbours and carries the
    edges over to those nodes; a component is done when it has shrunk to one node, its smallest.
    Node numbers should be hashes, so that about half of the nodes go in each round whatever the
    shape of the graph. Repeated edges and edges from a node to itself do no harm; an empty table
    gives an empty table.
    """
    edges = written(edges.select("a", "b").distinct())
    labels = written(edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
                   .withColumn("root", F.col("node")))
    while True:
        edges = edges.filter("a <> b")
        if edges.isEmpty():
            return labels
        both = edges.select(F.col("a").alias("from"), F.col("b").alias("to")).union(edges.select("b", "a"))
        step = written(both.groupBy("from").agg(F.min("to").alias("to"))
                     .select("from", F.least("from", "to").alias("to")))
        labels = written(labels.join(step, labels.root == step["from"], "left")
                       .select("node", F.coalesce("to", "root").alias("root")))
        near = step.select(F.col("from").alias("a"), F.col("to").alias("to_a"))
        far = step.select(F.col("from").alias("b"), F.col("to").alias("to_b"))
        edges = written(edges.join(near, "a").join(far, "b")
                      .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                      .filter("a <> b").distinct())
