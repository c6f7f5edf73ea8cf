"""The aggregates on a small case that tells their populations apart (values worked by hand)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fanpulse.functions import month_of
from fanpulse.operators import ranking

ROWS = [
    (1, dt.datetime(2020, 3, 1, 0, 0, 0), 10, 100, 1, False, "a"),
    (2, dt.datetime(2020, 3, 1, 12, 0, 0), 20, 50, 0, False, "b"),
    (3, dt.datetime(2020, 3, 15, 8, 0, 0), 0, 0, 0, True, "c"),
    (4, dt.datetime(2020, 3, 31, 23, 59, 59, 999000), 20, 25, 4, False, "d"),
    (5, dt.datetime(2020, 4, 1, 0, 0, 0), 5, 7, None, False, "e"),
    (6, dt.datetime(2020, 4, 2, 9, 0, 0), 0, 0, 0, True, "f"),
]
DDL = ("id long, created_at timestamp, retweet_count long, favorite_count long, reply_count long, "
       "is_retweet boolean, text string")


@pytest.fixture()
def posts(spark):
    df = spark.createDataFrame(ROWS, DDL)
    return df.withColumns({"account": F.lit("Comets"), "period": month_of("created_at")})


def by_period(df):
    return {r["period"]: r for r in df.collect()}


def test_top_posts_per_metric_skips_nulls(posts):
    top = ranking.top_posts_with_text(posts, k=2).collect()
    replies = sorted((r["rank"], r["id"]) for r in top if r["metric"] == "reply_count")
    assert replies == [(1, 4), (2, 1)]
    assert len([r for r in top if r["metric"] == "retweet_count"]) == 2
