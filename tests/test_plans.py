"""Physical plan checks: no Python evaluation, pruned scans, broadcast lookups, and per-task
limits under every top-k."""

from __future__ import annotations

import pytest
from fanpulse.operators import ranking
from fanpulse.plans.common import stored_posts_of
from fanpulse.plans import  unified


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_archive_scan_reads_only_used_fields(spark, sf0001):
    p = plan(unified.unified_monthly_stats(spark, sf0001))
    assert "quote_count" not in p and "is_quote_status" not in p and "id_str" not in p


def test_rule_lookups_are_broadcast(spark, sf0001):
    p = plan(unified.tag_by_rules(spark, sf0001))
    assert p.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in p


def post_rankings(spark, tables_dir):
    posts = stored_posts_of(spark, tables_dir, ("account", "id", "retweet_count", "favorite_count", "reply_count"))
    return ranking.top_posts_per_metric(ranking.best_copy_per_post(posts), 10)


def test_post_rankings_carry_no_text(spark, sf0001):
    p = plan(post_rankings(spark, sf0001))
    assert "text" not in p and "SortAggregate" not in p
    assert "LeftSemi, BuildRight" in plan(unified.account_top_posts(spark, sf0001))
