"""Joins against small lookup tables (accounts, rules, aliases, terms).

A lookup is broadcast only after its row count has been checked against a bound; a larger one
falls back to a shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are shipped to every task instead of shuffling the big side.
BROADCAST_MAX_ROWS = 100_000


def small_side(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(lookup)`` if it has at most ``max_rows`` rows, else ``lookup`` unchanged."""
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def with_sport(df: DataFrame, accounts: DataFrame, on: str = "account") -> DataFrame:
    """Add ``sport`` from the accounts table by exact account match; unknown accounts get null."""
    sports = accounts.select(F.col("account").alias(on), "sport").dropDuplicates([on])
    return df.join(small_side(sports), on, "left")
