"""The stored posts table and the de-duplicated one: what is added stands beside what they hold."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fanpulse import schemas
from fanpulse.plans import unified
from fanpulse.streaming import jobs
from fanpulse.streaming.sinks import run
from tests.test_streaming import land, line


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_live_posts_are_added_to_the_stored_ones(spark, sf0001, scratch, scheme):
    table, landing, checkpoint = f"{scheme}{scratch}/posts", f"{scheme}{scratch}/landing", f"{scheme}{scratch}/checkpoint"
    stored = unified.posts_table_job(spark, sf0001, table).count()
    for i in (1, 2):
        land(spark, landing, [line(2**53 + i, "2020-11-20T00:00:00.000Z", ["T"]), (None, None, None)])
        for _ in range(2):  # a restart adds nothing twice
            run(lambda: jobs.start_live_posts(spark, landing, table, checkpoint))
    posts = unified.read_posts_table(spark, table)
    assert posts.count() == stored + 2 and posts.columns == list(unified.POST_COLUMNS)
    live = jobs.read_live_posts(spark, table).collect()
    assert sorted((r["id"], r["source"], r["author"], r["tags"]) for r in live) == [
        (2**53 + i, "stream", "user_a1", ["T"]) for i in (1, 2)]
    # Another stream adds to the table as well, instead of replacing the batches of the first.
    run(lambda: jobs.start_live_posts(spark, landing, table, checkpoint + "-2"))
    assert unified.read_posts_table(spark, table).count() == stored + 4


def test_a_failed_merge_leaves_the_table_as_it_was(spark, scratch):
    path = os.path.join(scratch, "posts")
    ddl = "source string, id long, copies long, created_at timestamp, text string"
    first = spark.createDataFrame([("archive", i, 1, None, "made up") for i in range(100)], ddl)
    unified.upsert_posts(spark, first, path)
    broken = first.withColumn("text", F.when(F.col("id") == 99, F.raise_error(F.lit("broken input"))).otherwise("new"))
    with pytest.raises(Exception, match="broken input"):
        unified.upsert_posts(spark, broken, path)
    assert {r["text"] for r in unified.read_deduped(spark, path).collect()} == {"made up"}
    assert unified.read_deduped(spark, path).count() == 100


def test_landing_and_snapshots_take_paths_with_a_scheme(spark, scratch):
    landing, out = f"file:{scratch}/landing", f"file:{scratch}/out"
    land(spark, landing, [line(i, "2020-11-20T00:00:00.000Z", ["T"]) for i in range(5)])
    run(lambda: jobs.start_capture_landing(spark, landing, f"{out}/landed", f"{out}/c1", max_lines=2))
    assert jobs.read_landed_capture(spark, f"{out}/landed").count() == 5
    run(lambda: jobs.start_tag_counts(spark, landing, f"{out}/counts", f"{out}/c2"))
    assert [tuple(r) for r in jobs.read_tag_counts(spark, f"{out}/counts").collect()] == [("T", 5)]
    assert spark.read.schema(schemas.ENVELOPE).json(landing).count() == 5
