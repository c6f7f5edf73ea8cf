"""Approximate aggregates: mergeable sketches, so partial results combine before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: Sequence[str], col: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per group (relative standard deviation
    ``rsd``)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def approx_quantiles(
    df: DataFrame, by: Sequence[str], col: str, quantiles: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Exact count ``n`` and approximate quantiles (rank error at most ``n / accuracy``)."""
    probs = list(quantiles.values())
    out = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(col, probs, accuracy).alias("_q"),
    )
    return out.select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])
