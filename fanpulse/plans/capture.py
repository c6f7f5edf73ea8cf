"""Batch jobs over the landed live capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.operators.approx import approx_distinct
from fanpulse.operators.ranking import leaderboard
from fanpulse.plans.common import envelopes
from fanpulse.sources.envelopes import flatten_envelopes, rule_tags


def scan_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat typed rows, one per line with data; keep-alive lines give none."""
    flat = flatten_envelopes(envelopes(spark, tables_dir), keep=("landed_file", "line"))
    return flat.select("landed_file", "line", "id", "author_id", "created_at", "text", "username", "tags")


def tag_occurrences(env: DataFrame) -> DataFrame:
    """One row per rule tag of every line (a line matching two rules gives two rows)."""
    return env.select(F.explode(rule_tags()).alias("tag"))


def batch_tag_leaderboard(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Replay the whole capture in batch: the ``n`` rule tags with most matched lines."""
    counts = tag_occurrences(envelopes(spark, tables_dir)).groupBy("tag").agg(F.count(F.lit(1)).alias("count"))
    out = leaderboard(counts, "tag", n)
    return out.select(F.col("rank").cast("int"), "tag", "count")


def approx_distinct_fans_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct authors behind each rule tag (HyperLogLog++, 1% deviation)."""
    lines = envelopes(spark, tables_dir).where(F.col("data.author_id").isNotNull())
    pairs = lines.select(F.col("data.author_id").alias("author_id"), F.explode(rule_tags()).alias("tag"))
    return approx_distinct(pairs, ["tag"], "author_id", "authors")
