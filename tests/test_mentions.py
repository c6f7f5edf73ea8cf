"""Whole-word mention counting against a plain Python scan of every text (no regular
expressions), on the small tables and on the copy with odd rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fanpulse.operators.mentions import find_terms, names_any_term, team_phrase_counts
from fanpulse.plans import feed
from fanpulse.sources.tables import read_table


def is_word(ch: str) -> bool:
    return ch.isalnum() or ch == "_"


def occurrences(text: str, term: str) -> int:
    """Non-overlapping whole-word occurrences of ``term`` in ``text``, ignoring case."""
    t, w = text.lower(), term.lower()
    n, i = 0, t.find(w)
    while i >= 0:
        before = t[i - 1] if i > 0 else ""
        after = t[i + len(w)] if i + len(w) < len(t) else ""
        if not (before and is_word(before)) and not (after and is_word(after)):
            n += 1
            i = t.find(w, i + len(w))
        else:
            i = t.find(w, i + 1)
    return n


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_team_phrase_mentions_match_a_plain_scan(spark, request, scale):
    d = request.getfixturevalue(scale)
    texts = [r[0] for r in read_table(spark, d, "statuses").select("text").collect()]
    aliases = [tuple(r) for r in read_table(spark, d, "team_aliases").collect()]
    want = Counter()
    for text in texts:
        for alias, team in aliases:
            want[team] += occurrences(text, alias)
    want = {k: v for k, v in want.items() if v > 0}
    got = {r["team"]: r["count"] for r in feed.team_phrase_mentions(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_tracked_term_minutes_match_a_plain_scan(spark, request, scale):
    d = request.getfixturevalue(scale)
    rows = read_table(spark, d, "statuses").select(F.date_trunc("minute", "created_at").alias("m"), "text").collect()
    terms = [r[0] for r in read_table(spark, d, "tracked_terms").select("term").collect()]
    want = Counter()
    for m, text in rows:
        for term in terms:
            if occurrences(text, term):
                want[(term, m)] += 1
    got = {(r["term"], r["minute"]): r["count"] for r in feed.tracked_term_minute_counts(spark, d).collect()}
    assert got == dict(want)


def test_term_filter_agrees_with_the_scan(spark, sf0001):
    feed_rows = read_table(spark, sf0001, "statuses")
    terms = [r[0] for r in read_table(spark, sf0001, "tracked_terms").select("term").collect()]
    kept = feed_rows.where(names_any_term("text", terms)).count()
    texts = [r[0] for r in feed_rows.select("text").collect()]
    assert kept == sum(1 for t in texts if any(occurrences(t, term) for term in terms))


def test_made_up_texts(spark):
    # Texts and terms made up for the test: prefixes, case, phrases inside phrases, punctuation.
    texts = spark.createDataFrame(
        [("@Lynx wow",), ("@lynxfans hi",), ("GREY OWLS and grey  owls",), ("owls! grey owls",), ("aa aa aa",)],
        "text string")
    terms = spark.createDataFrame(
        [("@Lynx", "Lynx"), ("grey owls", "Owls"), ("owls", "Owls"), ("aa aa", "A")], "term string, team string")
    found = find_terms(texts, terms, keep=("text",), term_keep=("team",))
    got = sorted((r["text"], r["term"], r["occurrences"]) for r in found.collect())
    assert got == [
        ("@Lynx wow", "@Lynx", 1),
        ("GREY OWLS and grey  owls", "grey owls", 1),
        ("GREY OWLS and grey  owls", "owls", 2),
        ("aa aa aa", "aa aa", 1),
        ("owls! grey owls", "grey owls", 1),
        ("owls! grey owls", "owls", 2),
    ]
    per_team = {r["team"]: r["count"] for r in team_phrase_counts(texts, terms.withColumnRenamed("term", "alias")).collect()}
    assert per_team == {"Lynx": 1, "Owls": 6, "A": 1}


def test_join_path_for_long_term_lists_gives_the_same_pairs(spark, odd, monkeypatch):
    from fanpulse.operators import mentions

    texts = read_table(spark, odd, "statuses").select("status_id", "text")
    terms = read_table(spark, odd, "team_aliases").select(F.col("alias").alias("term"), "team")

    def pairs():
        found = mentions.find_terms(texts, terms, keep=("status_id",), term_keep=("team",))
        return sorted(tuple(r) for r in found.collect())

    inline = pairs()
    monkeypatch.setattr(mentions, "INLINE_MAX_KEYS", 0)
    assert pairs() == inline and inline


def test_term_keys_respect_the_bound(spark):
    from fanpulse.operators.mentions import prepare_terms, term_keys

    terms = spark.createDataFrame([("Grey Owls",), ("@Comets",), ("owls!",)], "term string")
    prepared = prepare_terms(terms)
    assert term_keys(prepared) == ["comets", "grey", "owls"]
    assert term_keys(prepared, max_keys=2) is None
