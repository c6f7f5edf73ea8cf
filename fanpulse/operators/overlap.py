"""Members that groups have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_members(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """For every two groups with a common member: ``<group>_a`` before ``<group>_b``, ``members_a``, ``members_b`` and ``shared``.

    Repeated memberships count once; rows with a null in either column are left out. Members are never compared with each
    other: each one's own list of groups is made, equal lists are counted together, and only lists give pairs.
    """
    known = memberships.where(F.col(group).isNotNull() & F.col(member).isNotNull())
    lists = known.groupBy(member).agg(F.array_sort(F.collect_set(group)).alias("groups")).groupBy("groups").agg(F.count("*").alias("n"))
    sizes = lists.select(F.explode("groups").alias("g"), "n").groupBy("g").agg(F.sum("n").alias("size"))
    firsts = lists.select("groups", "n", F.posexplode("groups").alias("i", "a"))
    pairs = firsts.select("a", F.explode(F.slice("groups", F.col("i") + 2, F.size("groups"))).alias("b"), "n")
    shared = pairs.groupBy("a", "b").agg(F.sum("n").alias("shared"))
    of = lambda side: sizes.select(F.col("g").alias(side), F.col("size").alias(f"members_{side}"))
    return shared.join(of("a"), "a").join(of("b"), "b").select(
        F.col("a").alias(f"{group}_a"), F.col("b").alias(f"{group}_b"), "members_a", "members_b", "shared")
