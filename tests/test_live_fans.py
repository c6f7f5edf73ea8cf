"""Sessions, surge alarms, the roster and the reach of fans from made-up captures, across restarts; influence in small graphs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fanpulse.operators.influence import influence
from fanpulse.streaming import jobs
from fanpulse.streaming.sinks import run
from tests.test_streaming import dirs, land, line

START = dt.datetime(2020, 11, 20)


def at(minutes: float) -> str:
    return (START + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


def test_a_late_line_joins_two_sessions(spark, scratch):
    landing, out, ckpt = dirs(scratch)
    # Gaps: exactly the limit after the first line, and 40 minutes that a late line fills later on.
    land(spark, landing, [line(1, at(0), []), line(2, at(30), []), line(3, at(70), []), line(9, "no time", []), (None, None, None)])
    run(lambda: jobs.start_fan_sessions(spark, landing, out, ckpt))
    land(spark, landing, [line(4, at(50), ["T"]), line(3, at(70), []), line(5, at(0), [], author="b")])
    run(lambda: jobs.start_fan_sessions(spark, landing, out, ckpt))
    assert jobs.read_fan_sessions(spark, out).count() == 0  # a line may still come
    land(spark, landing, [line(6, "2999-01-01T00:00:00.000Z", [], author="end")])
    for _ in range(2):
        run(lambda: jobs.start_fan_sessions(spark, landing, out, ckpt))
    time = lambda minutes: START + dt.timedelta(minutes=minutes)
    got = sorted(tuple(r) for r in jobs.read_fan_sessions(spark, out).collect())
    assert got == [("a1", time(0), time(0), 1), ("a1", time(30), time(70), 3), ("b", time(0), time(0), 1)]


@pytest.mark.parametrize("max_files", [1, 100])
def test_one_alarm_per_jump_however_lines_are_batched(spark, scratch, max_files):
    landing, out, ckpt = dirs(scratch)
    minute = lambda m, n, first: [line(first + i, at(m), ["ToA"]) for i in range(n)]
    # Two a minute, then a jump that goes on, and another one 31 minutes after it. The second file has late lines of the jump.
    land(spark, landing, [x for m in range(30) for x in minute(m, 2, 10 * m)] + minute(30, 6, 1000) + minute(31, 30, 1100))
    run(lambda: jobs.start_tag_surges(spark, landing, out, ckpt, max_files=max_files))
    land(spark, landing, minute(30, 6, 2000) + minute(61, 50, 3000))
    run(lambda: jobs.start_tag_surges(spark, landing, out, ckpt, max_files=max_files))
    land(spark, landing, [line(9999, "2999-01-01T00:00:00.000Z", ["end"])])
    for _ in range(2):
        run(lambda: jobs.start_tag_surges(spark, landing, out, ckpt, max_files=max_files))
    got = sorted((r["minute"], r["count"], r["count_before"]) for r in jobs.read_tag_surges(spark, out).collect())
    assert got == [(START + dt.timedelta(minutes=30), 12, 60), (START + dt.timedelta(minutes=61), 50, 30)]


def test_a_post_without_a_time_comes_out_once(spark, scratch):
    landing, out, ckpt = dirs(scratch)
    for _ in range(3):
        land(spark, landing, [line(1, "no time", []), line(2, at(0), [])])
        run(lambda: jobs.start_unique_posts(spark, landing, out, ckpt))
    assert sorted(r["id"] for r in jobs.read_unique_posts(spark, out).collect()) == ["1", "2"]


def test_the_roster_joins_both_feeds_in_any_order(spark, scratch):
    roster, feed = f"{scratch}/roster", f"{scratch}/feed"
    status = lambda i, minutes, name: (i, START + dt.timedelta(minutes=minutes), START, name, None, "x")
    schema = "status_id long, created_at timestamp, received_at timestamp, screen_name string, lang string, text string"
    spark.createDataFrame([status(1, 5, "USER_a1"), status(1, 5, "USER_a1"), status(2, 9, "other"), status(3, 1, None)], schema).write.parquet(feed)
    run(lambda: jobs.start_fan_roster(spark, feed, roster, f"{scratch}/c1", "statuses"))
    for copies in (1, 2):  # delivered again, after a restart
        land(spark, f"{scratch}/landing", [line(1, at(-3), []), line(2, "no time", []), line(3, "no time", [], author="late")] * copies)
        run(lambda: jobs.start_fan_roster(spark, f"{scratch}/landing", roster, f"{scratch}/c2", "capture"))
    got = {r["handle"]: tuple(r)[1:] for r in jobs.read_fan_roster(spark, roster).collect()}
    time = lambda minutes: START + dt.timedelta(minutes=minutes)
    assert got == {"user_a1": (2, 1, True, time(-3), time(5)), "other": (0, 1, False, time(9), time(9)), "user_late": (1, 0, False, None, None)}


def test_reach_over_hours_counts_a_fan_once(spark, scratch):
    landing, out, ckpt = dirs(scratch)
    for hour in (0, 2):
        land(spark, landing, [line(i, at(60 * hour + i), ["T"], author=f"fan{i + 10 * hour}") for i in range(30)] + [line(99, "no time", ["T"])])
        run(lambda: jobs.start_fan_reach(spark, landing, out, ckpt))
    got = {(r["from_hour"].hour, r["to_hour"].hour): round(r["fans"]) for r in jobs.read_fan_reach(spark, out).collect()}
    assert got == {(0, 0): 30, (2, 2): 30, (0, 2): 50}


def test_influence_equals_plain_rounds(spark):
    # Made-up edges: a ring, a node that many address, nodes that address nobody, repeats, a null and a loop.
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "b"), ("a", None), ("d", "d")] + [(f"fan{i}", "star") for i in range(30)] + [("star", "a"), ("b", "end")]
    clean = {(a, b) for a, b in edges if b and a != b}
    nodes = {x for e in clean for x in e}
    out = {n: sum(a == n for a, _ in clean) for n in nodes}
    want = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        silent = sum(v for n, v in want.items() if not out[n])
        want = {n: 0.15 / len(nodes) + 0.85 * (sum(want[a] / out[a] for a, b in clean if b == n) + silent / len(nodes)) for n in nodes}
    got = {r["node"]: r for r in influence(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert {n: r["influence"] for n, r in got.items()} == pytest.approx(want, rel=1e-4)
    assert {n: r["addressed_by"] for n, r in got.items()} == {n: sum(b == n for _, b in clean) for n in nodes}
    assert influence(spark.createDataFrame([], "a string, b string")).count() == 0


def test_no_usable_term_keeps_no_status(spark):
    feed = spark.createDataFrame([(1, "hello there!"), (2, "a -- b")], "status_id long, text string")
    for terms in ([], [("",)], [(" ",), (None,)]):
        table = spark.createDataFrame(terms, "term string")
        for term_list in (jobs.bounded_terms(table), None):
            assert jobs.naming_terms(feed, table, term_list).where(F.lit(True)).count() == 0
