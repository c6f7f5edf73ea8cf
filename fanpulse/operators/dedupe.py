"""Collapsing repeated copies of a post."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_copies(posts: DataFrame, key: Sequence[str] = ("source", "id")) -> DataFrame:
    """One row per key with ``copies`` (rows seen) and the time and text of one copy.

    A plain grouped aggregate: copies of one post meet in one task, but a hot account or author
    does not, because the key is the post itself.
    """
    return posts.where(F.col("id").isNotNull()).groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("created_at").alias("created_at"),
        F.any_value("text").alias("text"),
    )


def merge_copies(new: DataFrame, old: DataFrame, key: Sequence[str] = ("source", "id")) -> DataFrame:
    """Upsert: rows of ``new`` replace rows of ``old`` with the same key; other old rows stay."""
    kept = old.join(new.select(*key), list(key), "left_anti")
    return new.unionByName(kept)
