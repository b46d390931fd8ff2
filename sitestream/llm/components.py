"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitestream.llm.frames import BROADCAST_ROWS, join_counted, written


def components(links: DataFrame) -> DataFrame:
    """For each id in the columns ``a`` and ``b`` of ``links``: ``component``, the smallest id that links lead to.

    Each round a node takes the least label among its own and its neighbours',
    then the label of that label, which shortens long chains by half. The
    labels of few nodes are sent to all links. Among many, only those are that
    very many rows need, so that these do not gather in one task. Every round
    is written to the shared checkpoint folder.
    """
    edges = written(links.select(F.col("a").alias("id"), F.col("b").alias("to")).unionByName(links.select(F.col("b").alias("id"), F.col("a").alias("to"))).distinct())
    # Links go both ways, so the number of links from a node is also that of the links to it.
    labels = written(edges.groupBy("id").agg(F.min("to").alias("to"), F.count(F.lit(1)).alias("links")).select("id", F.least("id", "to").alias("component"), "links"))
    n_edges, n_nodes = edges.count(), labels.count()
    while True:
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        if n_nodes <= BROADCAST_ROWS:
            near, far = edges.join(F.broadcast(labels), "id"), labels.join(F.broadcast(jump), "component")
        else:
            near = join_counted(edges, labels.withColumnRenamed("links", "n"), "id", n_edges)
            held = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
            far = join_counted(labels, written(held.join(jump, "component")), "component", n_nodes)
        near = near.groupBy("to").agg(F.min("component").alias("near")).withColumnRenamed("to", "id")
        least = F.least("further", "near")
        new = written(far.join(near, "id").select("id", least.alias("component"), "links", (least != F.col("component")).alias("changed")))
        labels = new.drop("changed")
        if new.where("changed").isEmpty():
            return labels.drop("links")
