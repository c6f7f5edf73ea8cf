"""Streaming jobs on small made-up captures written file by file: results equal the batch
answer across micro-batches and restarts, late rows follow the watermark, landed files are
bounded."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from fanpulse import schemas
from fanpulse.streaming import jobs
from fanpulse.streaming.sinks import run


def line(i, created, tags, author="a1", text="hi"):
    # A made-up capture line: post id, author, ISO time, text, matched rule tags.
    return ((str(i), author, created, text), ((( author, "Fan", f"user_{author}"),),), [(1, t) for t in tags])


def land(spark, folder, lines):
    spark.createDataFrame(lines, schemas.ENVELOPE).coalesce(1).write.mode("append").json(folder)


def dirs(scratch):
    return f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"


FIRST = [
    line(1, "2020-11-19T23:59:10.000Z", ["ToComets", "FromHerons"]),
    line(2, "2020-11-20T23:59:20.000Z", ["ToComets"]),
    line(3, "2020-11-20T00:01:00.000Z", []),
]
SECOND = [line(4, "2020-11-20T00:02:00.000Z", ["ToHerons"]), line(1, "2020-11-19T23:59:10.000Z", ["ToComets", "FromHerons"])]


def test_minute_counts_merge_days_and_use_the_first_tag_only(spark, scratch):
    landing, out, ckpt = dirs(scratch)
    land(spark, landing, FIRST)
    run(lambda: jobs.start_minute_counts(spark, landing, out, ckpt))
    land(spark, landing, SECOND)
    run(lambda: jobs.start_minute_counts(spark, landing, out, ckpt))
    got = sorted(tuple(r) for r in jobs.read_minute_counts(spark, out).collect())
    assert got == [("ToComets", "23:59", 3), ("ToHerons", "00:02", 1)]
    one = f"{scratch}/one"
    run(lambda: jobs.start_minute_counts(spark, landing, one, f"{scratch}/ckpt-one", tag="FromHerons"))
    assert jobs.read_minute_counts(spark, one, one_tag=True).collect() == []


def test_minute_windows_drop_only_rows_beyond_the_lateness(spark, scratch):
    landing, out, ckpt = dirs(scratch)
    land(spark, landing, [line(1, "2020-11-20T10:00:30.000Z", ["T"]), line(2, "2020-11-20T12:00:30.000Z", ["T"])])
    run(lambda: jobs.start_minute_windows(spark, landing, out, ckpt))
    # Watermark is now 11:00:30: 10:30 is too late, 11:30 is not.
    land(spark, landing, [line(3, "2020-11-20T10:30:00.000Z", ["T"]), line(4, "2020-11-20T11:30:00.000Z", ["T"])])
    run(lambda: jobs.start_minute_windows(spark, landing, out, ckpt))
    land(spark, landing, [line(5, "2999-01-01T00:00:00.000Z", ["T"])])
    run(lambda: jobs.start_minute_windows(spark, landing, out, ckpt))
    got = sorted((r["window_start"].strftime("%H:%M"), r["count"]) for r in jobs.read_minute_windows(spark, out).collect())
    assert got == [("10:00", 1), ("11:30", 1), ("12:00", 1)]


def test_dedupe_keeps_one_row_per_id_across_restarts(spark, scratch):
    landing, out, ckpt = dirs(scratch)
    land(spark, landing, [line(1, "2020-11-20T00:00:00.000Z", ["T"]), line(2, "2020-11-20T00:30:00.000Z", ["T"]),
                          line(1, "2020-11-20T00:00:00.000Z", ["T"])])
    run(lambda: jobs.start_unique_posts(spark, landing, out, ckpt))
    # Redelivered 1 and 2 are dropped; 3 is new; 4 is more than an hour older than 2 and may go.
    land(spark, landing, [line(2, "2020-11-20T00:30:00.000Z", ["T"]), line(3, "2020-11-20T00:10:00.000Z", []),
                          line(1, "2020-11-20T00:00:00.000Z", ["T"])])
    run(lambda: jobs.start_unique_posts(spark, landing, out, ckpt))
    ids = sorted(r["id"] for r in jobs.read_unique_posts(spark, out).collect())
    assert ids == ["1", "2", "3"]


def test_landing_files_are_bounded_and_complete(spark, scratch):
    landing, out, ckpt = dirs(scratch)
    lines = [line(i, "2020-11-20T00:00:00.000Z", ["T"], text=f"t\t{i}\nx") for i in range(7)]
    keep_alive = [(None, None, None)] * 5
    land(spark, landing, keep_alive)
    land(spark, landing, keep_alive + lines + keep_alive)
    spark.createDataFrame(keep_alive + lines, schemas.ENVELOPE).repartition(4).write.mode("append").json(landing)
    run(lambda: jobs.start_capture_landing(spark, landing, out, ckpt, max_lines=3))
    files = glob.glob(os.path.join(out, "*", "*.json"))
    sizes = [len(open(f).read().splitlines()) for f in files]
    assert sizes and min(sizes) >= 1 and max(sizes) <= 3 and sum(sizes) == 14
    back = jobs.read_landed_capture(spark, out).collect()
    assert sorted(r["text"] for r in back) == sorted(f"t\t{i}\nx" for i in range(7) for _ in range(2))
    run(lambda: jobs.start_capture_landing(spark, landing, out, ckpt, max_lines=3))
    assert jobs.read_landed_capture(spark, out).count() == 14  # a restart repeats nothing


def test_one_hashtag_lands_in_sixty_windows(spark, scratch):
    landing, out, ckpt = dirs(scratch)
    feed = spark.createDataFrame(
        # Made-up statuses: one hashtag, one status without any, then an end marker far ahead.
        [(1, "2020-11-22 14:00:00.5", "2020-11-22 14:00:01", "fan", None, "goal #GOAL!"),
         (2, "2020-11-22 14:00:02", "2020-11-22 14:00:03", "fan", "en", "no tags here"),
         (3, "2999-01-01 00:00:00", "2999-01-01 00:00:00", "end", None, "#end")],
        "status_id long, created_at string, received_at string, screen_name string, lang string, text string",
    ).withColumns({"created_at": F.to_timestamp("created_at"), "received_at": F.to_timestamp("received_at")})
    feed.coalesce(1).write.parquet(landing)
    run(lambda: jobs.start_hashtag_windows(spark, landing, out, ckpt))
    run(lambda: jobs.start_hashtag_windows(spark, landing, out, ckpt))
    got = jobs.read_hashtag_windows(spark, out).collect()
    assert len(got) == 60 and {r["hashtag"] for r in got} == {"#GOAL!"}
    assert min(r["window_start"] for r in got).strftime("%H:%M:%S") == "13:59:01"


def test_feed_filter_by_pattern_equals_filter_by_join(spark, sf0001):
    from fanpulse.sources.tables import read_table

    feed = read_table(spark, sf0001, "statuses")
    terms = read_table(spark, sf0001, "tracked_terms")
    by_pattern = jobs.naming_terms(feed, terms, jobs.bounded_terms(terms))
    by_join = jobs.naming_terms(feed, terms, None)
    def rows(df):
        return sorted(tuple(r) for r in df.select("status_id", "text").collect())

    assert rows(by_pattern) == rows(by_join) and by_pattern.count() > 0


def test_a_running_snapshot_query_keeps_only_its_newest_snapshots(spark, scratch):
    landing, out, ckpt = dirs(scratch)
    land(spark, landing, FIRST)
    q = jobs.start_tag_counts(spark, landing, out, ckpt, available_now=False, processing_time="100 milliseconds")
    try:
        q.processAllAvailable()
        for i in range(3):
            land(spark, landing, [line(10 + i, "2020-11-20T00:00:00.000Z", ["ToHerons"])])
            q.processAllAvailable()
    finally:
        q.stop()
    assert len(glob.glob(os.path.join(out, "epoch=*"))) == 2
    assert dict(jobs.read_tag_counts(spark, out).collect()) == {"ToComets": 2, "FromHerons": 1, "ToHerons": 3}


def test_a_backlog_is_split_into_bounded_batches(spark, scratch):
    landing, out, ckpt = dirs(scratch)
    for part in (FIRST, SECOND, [line(9, "2020-11-20T00:03:00.000Z", ["ToHerons"])]):
        land(spark, landing, part)
    q = run(lambda: jobs.start_tag_counts(spark, landing, out, ckpt, max_files=1))
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == 3
    assert dict(jobs.read_tag_counts(spark, out).collect()) == {"ToComets": 3, "FromHerons": 2, "ToHerons": 2}


def test_trending_windows_are_ranked_once_across_restarts(spark, scratch):
    landing, out, ckpt = dirs(scratch)
    ddl = "status_id long, created_at string, received_at string, screen_name string, lang string, text string"

    def feed(rows):
        # Made-up statuses of a match feed.
        df = spark.createDataFrame(rows, ddl)
        df = df.withColumns({"created_at": F.to_timestamp("created_at"), "received_at": F.to_timestamp("received_at")})
        df.coalesce(1).write.mode("append").parquet(landing)

    feed([(1, "2020-11-22 14:00:00", "2020-11-22 14:00:01", "a", "en", "#b #a #a"),
          (2, "2020-11-22 14:00:30", "2020-11-22 14:00:31", "b", "en", "#c")])
    run(lambda: jobs.start_trending_hashtags(spark, landing, out, ckpt, k=2))
    feed([(3, "2020-11-22 14:40:00", "2020-11-22 14:40:01", "c", "en", "#a")])
    run(lambda: jobs.start_trending_hashtags(spark, landing, out, ckpt, k=2))
    feed([(4, "2999-01-01 00:00:00", "2999-01-01 00:00:00", "end", None, "#end")])
    run(lambda: jobs.start_trending_hashtags(spark, landing, out, ckpt, k=2))
    got = jobs.read_trending_hashtags(spark, out).collect()
    keys = [(r["window_start"], r["rank"]) for r in got]
    assert len(keys) == len(set(keys))
    first = sorted((r["rank"], r["hashtag"], r["count"]) for r in got if r["window_start"].strftime("%H:%M:%S") == "14:00:00")
    assert first == [(1, "#a", 2), (2, "#b", 1)]
    assert len([r for r in got if r["hashtag"] == "#a" and r["window_start"].hour == 14 and r["window_start"].minute >= 39]) == 60
