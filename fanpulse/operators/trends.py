"""Projection of monthly engagement by an ordinary least-squares line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.functions import month_index, month_of

COUNTERS = {"retweet_count": "retweet", "favorite_count": "favorite", "reply_count": "reply"}
BASE_YEAR = 2019


def monthly_means(posts: DataFrame, by: Sequence[str] = ("account",)) -> DataFrame:
    """Mean of each counter over non-null values, per ``by`` and month index (``x``)."""
    return posts.groupBy(*by, month_index("created_at", BASE_YEAR).alias("x")).agg(
        *[F.avg(c).alias(s) for c, s in COUNTERS.items()]
    )


def project(posts: DataFrame, horizon: int = 2, by: Sequence[str] = ("account",)) -> DataFrame:
    """Fit ``y = a + b x`` per ``by`` and counter through the months that have a mean, and evaluate
    it at the ``horizon`` months after the last month with any post.

    A counter with fewer than two months, or whose months all share one ``x``, projects null.
    Two small aggregates: per month, then per group; the monthly table has at most one row per
    group and month.
    """
    means = monthly_means(posts, by)
    fits = []
    for s in COUNTERS.values():
        y, x = F.col(s), F.col("x").cast("double")
        fits += [
            F.regr_slope(y, x).alias(f"{s}_b"),
            F.regr_intercept(y, x).alias(f"{s}_a"),
            F.count(y).alias(f"{s}_n"),
            F.min(F.when(y.isNotNull(), x)).alias(f"{s}_xmin"),
            F.max(F.when(y.isNotNull(), x)).alias(f"{s}_xmax"),
        ]
    per_group = means.groupBy(*by).agg(F.max("x").alias("last_x"), *fits)
    steps = per_group.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    target = F.col("last_x") + F.col("step")
    cols = []
    for s in COUNTERS.values():
        ok = (F.col(f"{s}_n") >= 2) & (F.col(f"{s}_xmax") > F.col(f"{s}_xmin"))
        cols.append(F.when(ok, F.col(f"{s}_a") + F.col(f"{s}_b") * target).alias(f"{s}_proj"))
    month = month_of(F.add_months(F.make_date(F.lit(BASE_YEAR), F.lit(1), F.lit(1)), target.cast("int")))
    return steps.select(*by, month.alias("month"), *cols)
