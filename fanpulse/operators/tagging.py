"""Tagging posts with the live-capture rules.

A rule ``from`` matches when the author is the handle and ``to`` when the post replies to it,
both ignoring case. The rules are grouped per handle into arrays, so each post needs one lookup
per side; the lookups are broadcast when small, and a hot author costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.operators.lookups import small_side


def _rules_by_handle(rules: DataFrame, op: str, key: str) -> DataFrame:
    return (
        rules.where(F.col("op") == op)
        .groupBy(F.lower("handle").alias(key))
        .agg(F.collect_list(F.struct("rule_id", "tag")).alias(f"{key}_rules"))
    )


def tag_by_rules(posts: DataFrame, rules: DataFrame, author: str = "author", reply_to: str = "reply_to") -> DataFrame:
    """Add ``tags``: the tag of every matching rule, ordered by ``rule_id``; posts matching no rule
    are dropped."""
    frm = _rules_by_handle(rules, "from", "_from_key")
    to = _rules_by_handle(rules, "to", "_to_key")
    joined = (
        posts.withColumns({"_from_key": F.lower(author), "_to_key": F.lower(reply_to)})
        .join(small_side(frm), "_from_key", "left")
        .join(small_side(to), "_to_key", "left")
    )
    empty = F.array().cast("array<struct<rule_id:bigint,tag:string>>")
    matched = F.array_sort(
        F.concat(F.coalesce("_from_key_rules", empty), F.coalesce("_to_key_rules", empty))
    )
    return (
        joined.withColumn("tags", F.transform(matched, lambda r: r["tag"]))
        .where(F.size("tags") > 0)
        .drop("_from_key", "_to_key", "_from_key_rules", "_to_key_rules")
    )


def each_tag(df: DataFrame, tags: str = "tags", name: str = "tag") -> DataFrame:
    """One row per element of ``tags``."""
    return df.withColumn(name, F.explode(tags))
