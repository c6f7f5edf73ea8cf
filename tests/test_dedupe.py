"""De-duplication of posts: copies counted exactly, and a rerun adds no second copy."""

from __future__ import annotations

from collections import Counter

from fanpulse.plans import unified


def test_copies_match_a_direct_count_and_rerun_is_idempotent(spark, odd, scratch):
    rows = unified.all_source_posts(spark, odd).where("id is not null").select("source", "id").collect()
    want = Counter((r[0], r[1]) for r in rows)
    first = {(r["source"], r["id"]): r["copies"] for r in unified.dedupe_posts(spark, odd, scratch + "/posts").collect()}
    assert first == dict(want)
    again = unified.dedupe_posts(spark, odd, scratch + "/posts").collect()
    assert len(again) == len(want)
    assert {(r["source"], r["id"]): r["copies"] for r in again} == dict(want)


def test_an_increment_rewrites_only_the_id_ranges_it_touches(spark, scratch):
    import glob
    import os

    path = os.path.join(scratch, "posts")
    ddl = "source string, id long, copies long, created_at timestamp, text string"
    # Made-up posts in two id ranges (ids 2^52 apart).
    first = spark.createDataFrame([("archive", 1, 1, None, "a"), ("archive", 2**52 + 5, 2, None, "b")], ddl)
    unified.upsert_posts(spark, first, path)
    before = {r: sorted(glob.glob(os.path.join(path, f"id_range={r}", "*.parquet"))) for r in (0, 1)}
    again = spark.createDataFrame([("archive", 1, 3, None, "a2"), ("stream", 7, 1, None, "c")], ddl)
    unified.upsert_posts(spark, again, path)
    rows = sorted((r["source"], r["id"], r["copies"], r["text"]) for r in unified.read_deduped(spark, path).collect())
    assert rows == [("archive", 1, 3, "a2"), ("archive", 2**52 + 5, 2, "b"), ("stream", 7, 1, "c")]
    after = {r: sorted(glob.glob(os.path.join(path, f"id_range={r}", "*.parquet"))) for r in (0, 1)}
    assert after[1] == before[1] and not set(after[0]) & set(before[0])


def test_posts_table_keeps_the_canonical_column_order(spark, scratch):
    import os

    from fanpulse.operators.posts import POST_COLUMNS
    from tests.conftest import DATA

    posts = unified.posts_table_job(spark, str(DATA / "sf0.001"), os.path.join(scratch, "posts"))
    assert tuple(posts.columns) == POST_COLUMNS
    assert os.path.isdir(os.path.join(scratch, "posts", "source=stream"))
