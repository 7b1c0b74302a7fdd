"""Connected components of link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windvane.session import checkpoint_root, in_few_parts


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected links (``a``, ``b``).

    A component is named by its smallest node. Nodes are linked to ever
    smaller ones in two alternating steps (each node hands its smallest
    neighbour first to its larger, then to its smaller neighbours) until
    every node hangs on its component's smallest node. Labels travel along
    whole stars at once, so even a long chain needs few rounds, and the steps
    repeat until nothing changes. Each round is written to the checkpoint
    folder, which keeps the lineage one round long. Null nodes are ignored.
    """
    checkpoint_root(links.sparkSession)
    hung = in_few_parts(links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                        .distinct().checkpoint())
    before = None
    while True:
        both = hung.union(hung.select(F.col("to"), F.col("node"))).toDF("node", "to")
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        hung = (both.filter("to > node").join(least, "node")
                .select(F.col("to").alias("node"), F.least("least", "node").alias("to")).distinct())
        least = hung.groupBy("node").agg(F.min("to").alias("least"))
        hung = (hung.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("to")),
            F.struct(F.col("to").alias("node"), F.col("least").alias("to")))).alias("link"))
            .select("link.*").filter("node <> to").distinct().checkpoint())
        # Equal sums over two rounds mean equal links.
        now = hung.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        hung = in_few_parts(hung, now[0])
        if now == before:
            break
        before = now
    return (hung.select("node", F.col("to").alias("component"))
            .union(hung.select("to", "to").distinct()))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``left`` nodes with ``label`` = the smallest left node of their component.

    ``edges`` holds (left, right) pairs; a left node with a null right side
    is kept as its own component. Left nodes that share a right node are
    linked to the smallest of them, and the links are then contracted.
    """
    shared = edges.filter(F.col(right).isNotNull()).groupBy(right).agg(F.min(left).alias("b"))
    links = edges.join(shared, right).select(F.col(left).alias("a"), "b")
    found = connected_components(links).withColumnRenamed("node", left)
    return edges.select(left).distinct().join(found, left, "left").select(
        left, F.coalesce("component", left).alias("label"))
