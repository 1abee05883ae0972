"""Connected components of an undirected graph, using hooking and pointer jumping (Liu and Tarjan, 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.tables import materialise


def _orient_edge(src: Column, dst: Column) -> list[Column]:
    return [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")]


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (the smallest reachable id), given edges as two id columns.

    Component roots are omitted from the result. Each iteration hooks a node's other neighbours to its smallest one and
    points the node at its grandparent, so the edge count never grows and path lengths halve on every iteration.
    """
    edges = edge_list.select(*_orient_edge(edge_list[0], edge_list[1])).filter(
        "node != parent"
    )
    edges = materialise(edges.withColumn("moved", F.lit(True)), "edges")
    while not edges.filter("moved").isEmpty():
        min_parents = materialise(
            edges.groupBy("node").agg(F.min("parent").alias("lowest")),
            "lowest-neighbours",
        )
        joined = edges.join(min_parents, "node").join(
            min_parents.toDF("parent", "grandparent"), "parent", "left"
        )
        needs_hook = F.col("parent") != F.col("lowest")
        endpoints = F.when(needs_hook, F.col("lowest")).otherwise(
            F.col("node")
        ), F.coalesce("grandparent", "parent")
        updated = joined.select(
            *_orient_edge(*endpoints),
            (needs_hook | F.col("grandparent").isNotNull()).alias("moved")
        )
        deduplicated = (
            updated.filter("node != parent")
            .groupBy("node", "parent")
            .agg(F.max("moved").alias("moved"))
        )
        edges = materialise(deduplicated, "edges")
    return edges.select("node", F.col("parent").alias("component"))
