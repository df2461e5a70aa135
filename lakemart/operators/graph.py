"""Graph traversal over edge DataFrames: shortest hop counts and connected components.

Both run as a short loop of joins and aggregations, one round per hop or
label update; the loop runs on the driver but every round is a distributed
job.  Each round's result is checkpointed to the shared checkpoint folder so
the plan does not grow with the number of rounds and a lost executor only
costs the current round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.session import checkpoint_root


def directed_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct ``(src, dst)`` pairs without self-loops or NULL ends."""
    return (
        df.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )


def undirected_edges(df: DataFrame, a: str, b: str) -> DataFrame:
    """Both directions of every distinct edge, without self-loops."""
    one = directed_edges(df, a, b)
    return one.unionByName(one.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def shortest_hops(edges: DataFrame, seeds: Sequence[int], max_hops: int | None = None,
                  node: str = "film_ref") -> DataFrame:
    """Nodes reachable from ``seeds`` within ``max_hops`` edges, with the least hop count.

    Breadth-first: each round joins only the newest frontier with the edges and
    removes nodes already reached, so every edge is followed once.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    seeds_df = spark.createDataFrame([(int(s),) for s in dict.fromkeys(seeds)], T.StructType([T.StructField(node, T.LongType())]))
    edges = edges.checkpoint(eager=True)
    reached = seeds_df.withColumn("hops", F.lit(0))
    frontier = seeds_df
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        step = (
            frontier.join(edges, frontier[node] == edges["src"])
            .select(F.col("dst").alias(node))
            .distinct()
            .join(reached.select(node), node, "left_anti")
            .checkpoint(eager=True)
        )
        if step.isEmpty():
            break
        reached = reached.unionByName(step.withColumn("hops", F.lit(hops)))
        frontier = step
    return reached.select(node, F.col("hops").cast(T.IntegerType()))


def connected_components(edges: DataFrame, nodes: DataFrame, node: str = "film_ref") -> DataFrame:
    """Label every node with the least node id of its connected component.

    ``edges`` holds both directions of every edge in ``src`` and ``dst``.  Each
    round a node takes the least label around it and offers that label also to
    the node its own label names; then it takes the label of its label.  So
    whole trees of labels merge at once and the number of rounds grows with the
    logarithm of the path length, in whatever order ids lie along the path.
    Neighbour minima are partially aggregated, so a hub is no hot spot.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("src", "dst").checkpoint(eager=True)
    labels = nodes.select(F.col(node).alias("id")).distinct().withColumn("label", F.col("id")).checkpoint(eager=True)
    while True:
        around = (
            edges.join(labels, edges["src"] == labels["id"])
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("label").alias("offer"))
        )
        offers = (
            around.join(labels, "id").filter("offer < label")
            .select(F.explode(F.array("id", "label")).alias("id"), "offer")
            .groupBy("id").agg(F.min("offer").alias("offer"))
            .checkpoint(eager=True)
        )
        if offers.isEmpty():
            break
        lowered = labels.join(offers, "id", "left").select(
            "id", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        target = lowered.select(F.col("id").alias("target"), F.col("label").alias("target_label"))
        labels = (
            lowered.join(target, lowered["label"] == target["target"], "left")
            .select("id", F.least("label", F.coalesce("target_label", "label")).alias("label"))
            .checkpoint(eager=True)
        )
    return labels.select(F.col("id").alias(node), F.col("label").alias("component"))
