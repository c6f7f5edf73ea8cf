"""Reactions around posts, fans in common, endless paging, live lines per account and monthly shares, on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fanpulse.operators.nearby import counts_around
from fanpulse.operators.overlap import shared_members
from fanpulse.operators.ranking import all_pages
from fanpulse.plans.audience import team_post_reaction_job
from fanpulse.plans.outlook import addressed_lines, team_outlook
from fanpulse.plans.unified import engagement_share_job
from fanpulse.schemas import ENVELOPE

MINUTE = 60_000


def timed(spark, rows, columns):
    """Rows whose last value is a time in milliseconds."""
    return spark.createDataFrame(rows, f"{columns}, ms long").withColumn("time", F.timestamp_millis("ms")).drop("ms")


def test_the_interval_includes_its_ends_but_not_the_point(spark):
    t = 1_605_830_000_123
    points = timed(spark, [("p", "A", t), ("alone", "B", t), ("no time", "A", None)], "id string, team string")
    gaps = [-10 * MINUTE - 1, -10 * MINUTE, -10 * MINUTE, -1, 0, 0, 1, 10 * MINUTE, 10 * MINUTE + 1]
    events = timed(spark, [("A", t + gap) for gap in gaps] + [("C", t + 1), (None, t + 1), ("A", None)], "team string")
    got = {r["id"]: (r["before"], r["after"]) for r in counts_around(points, events, "team", 10).collect()}
    assert got == {"p": (3, 2), "alone": (0, 0)}
    assert counts_around(points, events.limit(0), "team").agg(F.sum("before")).first()[0] == 0


def test_counts_around_equal_a_plain_count(spark):
    draw = random.Random(1)
    points = [(str(i), draw.choice("AB"), draw.randrange(90 * MINUTE)) for i in range(60)]
    events = [(draw.choice("AB"), draw.randrange(90) * MINUTE) for _ in range(800)]
    got = {r["id"]: (r["before"], r["after"]) for r in counts_around(
        timed(spark, points, "id string, team string"), timed(spark, events, "team string"), "team", 7).collect()}
    assert got == {i: (sum(g == team and 0 < t - e <= 7 * MINUTE for g, e in events), sum(g == team and 0 < e - t <= 7 * MINUTE for g, e in events))
                   for i, team, t in points}


def test_redelivered_posts_react_once(spark, scratch):
    # Made-up capture lines: the second copy of the answer has an earlier time and another tag.
    line = lambda i, at, *tags: ("f", 1, (i, "a", at, "x"), None, [(1, t) for t in tags])
    rows = [line("team", "2020-11-19T23:00:00.000Z", "FromComets"), line("fan", "2020-11-19T23:20:00.000Z", "ToComets"),
            line("fan", "2020-11-19T23:04:00.000Z", "ToComets", "ToHerons"), line("late", "not a time", "ToComets"), ("f", 2, None, None, None)]
    schema = "landed_file string, line int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ENVELOPE.fields)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/stream_envelopes.parquet")
    assert [tuple(r)[:2] + tuple(r)[3:] for r in team_post_reaction_job(spark, scratch).collect()] == [("team", "Comets", 0, 1)]


def test_shared_members_equal_set_intersections(spark):
    draw = random.Random(2)
    rows = [(draw.choice("ABCDE"), draw.choice([None, *range(30)])) for _ in range(150)] + [(None, 1)] + [("F", 99)]
    members = {g: {m for h, m in rows if h == g and m is not None} for g in "ABCDEF"}
    want = {(a, b): (len(members[a]), len(members[b]), len(members[a] & members[b])) for a in members for b in members if a < b and members[a] & members[b]}
    got = shared_members(spark.createDataFrame(rows, "team string, fan long"), "team", "fan").collect()
    assert {(r["team_a"], r["team_b"]): tuple(r)[2:] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_pages_go_on_from_every_cursor(spark, coalesce):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesce)  # without it, the posts of one account lie in several partitions
    ids = {"big": random.Random(4).sample(range(1 << 62), 500), "small": [5, 9], "other": [7]}
    rows = [(a, i) for a, own in ids.items() for i in own for _ in range(1 + i % 2)] + [(None, 3), ("small", None)]
    posts = spark.createDataFrame(rows, "account string, id long")
    pages = {}
    for r in all_pages(posts, 20).collect():
        pages.setdefault(r["account"], []).append((r["page"], r["slot"], r["id"], r["next_max_id"]))
    for account, own in ids.items():
        own = sorted(own, reverse=True)
        assert sorted(pages[account]) == [(n // 20 + 1, n % 20 + 1, i, own[min(n // 20 * 20 + 19, len(own) - 1)] - 1) for n, i in enumerate(own)]
    third = next(p for p in pages["big"] if p[0] == 3)
    rest = [(r["page"] + 3, r["slot"], r["id"], r["next_max_id"]) for r in all_pages(posts, 20, max_id=third[3]).where("account = 'big'").collect()]
    assert sorted(rest) == sorted(p for p in pages["big"] if p[0] > 3)
    assert all_pages(posts, max_id=0).count() == 0
    spark.conf.set(setting, before)


def test_a_line_counts_once_for_an_account(spark):
    sets = spark.createDataFrame([(["FromB", "ToA", "Toa"], 5), (["ToA"], 2), (["ToB"], 1), (["other"], 9)], "tags array<string>, count long")
    rules = spark.createDataFrame([("to", "a", "ToA"), ("to", "A", "Toa"), ("from", "B", "FromB"), ("to", "b", "ToB")], "op string, handle string, tag string")
    accounts = spark.createDataFrame([("A",), ("B",), ("C",)], "account string")
    assert dict(addressed_lines(sets, rules, accounts).collect()) == {"A": 7, "B": 1}


def test_every_account_has_an_outlook(spark, sf0001):
    none_live = spark.createDataFrame([], "tags array<string>, count long")
    rows = team_outlook(spark, sf0001, none_live).collect()
    assert len(rows) == 13 and {r["live_posts"] for r in rows} == {0} and all(r["before_count"] is not None for r in rows)


def test_monthly_shares_add_up(spark, sf001):
    rows = engagement_share_job(spark, sf001).collect()
    for month in {r["month"] for r in rows}:
        total = next(r for r in rows if r["month"] == month and r["level"] == "all")
        for level in ("account", "sport"):
            own = [r for r in rows if r["month"] == month and r["level"] == level]
            assert [sum(r[c] for r in own) for c in ("posts", "retweets", "favorites")] == [total[c] for c in ("posts", "retweets", "favorites")]
            assert sum(r["share"] for r in own) == pytest.approx(1)
