"""Rows that a limit, a missing date or an encoded path could drop or change."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from fanpulse.functions.time import iso_time
from fanpulse.operators.mentions import find_terms
from fanpulse.operators.tagging import tag_by_rules
from fanpulse.operators.trends import project
from fanpulse.schemas import ENVELOPE, TAG_RULES
from fanpulse.sources.timeline import read_timeline_json
from fanpulse.streaming.jobs import bounded_terms, naming_terms


def test_terms_match_alike_in_short_and_long_lists(spark):
    # Made-up statuses.
    feed = spark.createDataFrame([(1, "goal ⚽ now"), (2, "a -- b"), (3, "the GREY OWLS, yes"), (4, "greyowls")], "status_id long, text string")
    terms = spark.createDataFrame([("⚽",), ("",), ("Grey Owls",), (None,)], "term string")
    for term_list in (bounded_terms(terms), None):
        assert sorted(r["status_id"] for r in naming_terms(feed, terms, term_list).collect()) == [1, 3]
    assert find_terms(feed, terms, keep=("status_id",)).count() == 2


def test_iso_times_need_a_date(spark):
    rows = [("2020-11-19T22:05:06.000Z",), ("12:30",), ("T22:05:06Z",), ("2020-11-19",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(iso_time("t")).collect()]
    assert got == [dt.datetime(2020, 11, 19, 22, 5, 6), None, None, None, None]


def test_source_paths_are_as_written(spark, scratch):
    folder = f"{scratch}/Grey Owls 50% + more"
    spark.createDataFrame([(1, "x")], "id long, text string").coalesce(1).write.json(folder)
    path = read_timeline_json(spark, folder).select("source_file").first()[0]
    assert "/Grey Owls 50% + more/" in path


def test_projection_by_hand(spark):
    # Months 0, 1 and 3 with means 1, 2 and 4 lie on a line; the other sport has one month only.
    posts = [("a", "2019-01-05", 1), ("a", "2019-02-05", 1), ("a", "2019-02-06", 3), ("a", "2019-04-01", 4), ("b", "2019-01-01", 7)]
    df = spark.createDataFrame(posts, "sport string, day string, n long").select(
        "sport", F.to_timestamp("day").alias("created_at"), F.col("n").alias("retweet_count"), F.col("n").alias("favorite_count"),
        F.lit(None).cast("long").alias("reply_count"))
    got = {(r["sport"], r["month"]): (r["retweet_proj"], r["reply_proj"]) for r in project(df, 2, ["sport"]).collect()}
    assert set(got) == {("a", "2019-05"), ("a", "2019-06"), ("b", "2019-02"), ("b", "2019-03")}
    assert abs(got["a", "2019-05"][0] - 5) < 1e-9 and abs(got["a", "2019-06"][0] - 6) < 1e-9
    assert got["a", "2019-05"][1] is None and got["b", "2019-02"] == (None, None)


def test_rule_tags_by_hand(spark):
    # Made-up rules and posts: handles match in any case, and tags are in the order of their rules.
    rules = spark.createDataFrame([(2, "from", "Owls", "FromOwls"), (1, "to", "herons", "ToHerons")], TAG_RULES)
    posts = spark.createDataFrame([(1, "OWLS", "Herons"), (2, "fan", "HERONS"), (3, "fan", None)], "id long, author string, reply_to string")
    assert sorted((r["id"], r["tags"]) for r in tag_by_rules(posts, rules).collect()) == [(1, ["ToHerons", "FromOwls"]), (2, ["ToHerons"])]
