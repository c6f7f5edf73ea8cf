"""Approximate aggregates against exact answers computed directly."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fanpulse.plans import capture
from fanpulse.sources.envelopes import rule_tags
from fanpulse.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_distinct_fans_within_five_percent(spark, request, scale):
    d = request.getfixturevalue(scale)
    env = read_table(spark, d, "stream_envelopes").where(F.col("data.author_id").isNotNull())
    exact = {
        r["tag"]: r["n"]
        for r in env.select(F.col("data.author_id").alias("a"), F.explode(rule_tags()).alias("tag"))
        .groupBy("tag").agg(F.countDistinct("a").alias("n")).collect()
    }
    got = {r["tag"]: r["authors"] for r in capture.approx_distinct_fans_per_tag(spark, d).collect()}
    assert set(got) == set(exact)
    for tag, n in exact.items():
        assert abs(got[tag] - n) <= 0.05 * n, tag
