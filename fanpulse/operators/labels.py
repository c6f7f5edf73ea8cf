"""Constant labels on report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_labels(df: DataFrame, **labels: object) -> DataFrame:
    """Add one constant column per keyword, e.g. ``with_labels(report, grain="day")``."""
    return df.withColumns({name: F.lit(value) for name, value in labels.items()})
