"""Orderings, leaderboards, first-tag filter and labels on small made-up reports."""

from __future__ import annotations
from fanpulse.operators.ranking import chronological, leaderboard, timeline_pages


def test_leaderboard_breaks_ties_by_key_and_numbers_ranks(spark):
    counts = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "tag string, count long")
    got = [tuple(r) for r in leaderboard(counts, "tag", n=3).collect()]
    assert got == [(1, "c", 9), (2, "a", 5), (3, "b", 5)]


def test_chronological_orders_and_limits(spark):
    report = spark.createDataFrame([("2020-02",), ("2019-12",), ("2020-01",)], "date string")
    assert [r[0] for r in chronological(report, "date").collect()] == ["2019-12", "2020-01", "2020-02"]
    assert [r[0] for r in chronological(report, "date", n=1).collect()] == ["2019-12"]


def test_timeline_pages_count_copies_once(spark):
    rows = [("A", i) for i in range(1, 8)] + [("A", 7), ("B", 1)]
    pages = timeline_pages(spark.createDataFrame(rows, "account string, id long"), page_size=3, pages=2).collect()
    got = sorted((r["account"], r["page"], r["slot"], r["id"], r["next_max_id"]) for r in pages)
    assert got == [("A", 1, 1, 7, 4), ("A", 1, 2, 6, 4), ("A", 1, 3, 5, 4),
                   ("A", 2, 1, 4, 1), ("A", 2, 2, 3, 1), ("A", 2, 3, 2, 1), ("B", 1, 1, 1, 0)]


def test_a_download_continues_below_its_cursor(spark):
    rows = [("A", i, 5) for i in range(1, 8)] + [("B", i, None) for i in (1, 2)]
    posts = spark.createDataFrame(rows, "account string, id long, cursor long")
    for max_id, want in ((5, {"A": [5, 4], "B": [2, 1]}), (posts["cursor"], {"A": [5, 4], "B": [2, 1]}), (1, {"A": [1], "B": [1]})):
        got: dict[str, list[int]] = {}
        for r in timeline_pages(posts, page_size=2, pages=1, max_id=max_id).orderBy("account", "slot").collect():
            got.setdefault(r["account"], []).append(r["id"])
        assert got == want
