"""Influence in a directed graph of who addresses whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.operators.lookups import small_side
from fanpulse.session import checkpoint_root

#: Share of influence that is passed on along edges.
PASSED_ON = 0.85


def influence(edges: DataFrame, tolerance: float = 1e-4, most_rounds: int = 200) -> DataFrame:
    """``node``, ``addressed_by`` (edges to it) and ``influence`` for every node of ``edges`` (a, b), each edge counting once.

    A node hands on its influence to those it addresses in equal parts; that of nodes that address nobody goes to all alike. So
    do the remaining 15 %, and all influence adds up to 1. Rounds go on until every value is within ``tolerance``, relative to it.
    Edges with a null or from a node to itself don't count. Contributions to a node are added up before they are sent to it,
    and adaptive execution splits one that addresses very many. Rounds are cut off from each other by checkpoints.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a is not null and b is not null and a <> b").select("a", "b").distinct()
    edges = edges.checkpoint()
    out = edges.groupBy("a").agg(F.count("*").alias("out")).withColumnRenamed("a", "node")
    into = edges.groupBy("b").agg(F.count("*").alias("addressed_by")).withColumnRenamed("b", "node")
    nodes = out.join(into, "node", "full").fillna(0).checkpoint()
    n = nodes.count()
    ranks = nodes.withColumn("influence", F.lit(1 / max(n, 1)))
    # What is still missing after a round is at most this many times the last change.
    remaining = PASSED_ON / (1 - PASSED_ON)
    for _ in range(most_rounds if n else 0):
        silent = ranks.where("out = 0").agg(F.coalesce(F.sum("influence"), F.lit(0.0))).first()[0]
        parts = small_side(ranks.where("out > 0").select(F.col("node").alias("a"), (F.col("influence") / F.col("out")).alias("part")))
        received = edges.join(parts, "a").groupBy("b").agg(F.sum("part").alias("received")).withColumnRenamed("b", "node")
        new = (1 - PASSED_ON) / n + PASSED_ON * (F.coalesce("received", F.lit(0.0)) + silent / n)
        ranks = ranks.withColumnRenamed("influence", "before").join(received, "node", "left").select(
            "node", "out", "addressed_by", new.alias("influence"), F.abs(new - F.col("before")).alias("change")).checkpoint()
        total, least = ranks.agg(F.sum("change"), F.min("influence")).first()
        if remaining * total <= tolerance * least:
            break
    return ranks.select("node", "addressed_by", "influence")
