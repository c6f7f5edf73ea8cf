"""The command line runs a job and writes its result."""

from __future__ import annotations

import os

from fanpulse.__main__ import main


def test_job_result_is_written(spark, sf0001, scratch):
    out = os.path.join(scratch, "monthly")
    main(["unified_monthly_stats", sf0001, out, "--format", "csv"])
    back = spark.read.option("header", True).csv(out)
    assert back.count() == 69 and "fav_avg" in back.columns
