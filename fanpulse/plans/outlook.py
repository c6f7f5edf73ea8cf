"""One report per team: engagement before and after the season stopped, live engagement, and the projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.operators.lookups import small_side
from fanpulse.plans.common import table
from fanpulse.plans.unified import before_after_job, projection_job

MEANS = [f"{side}_{counter}_avg" for counter in ("retweet", "favorite", "reply") for side in ("before", "after")]
PROJECTIONS = ["retweet_proj", "favorite_proj", "reply_proj"]


def addressed_lines(tag_sets: DataFrame, rules: DataFrame, accounts: DataFrame) -> DataFrame:
    """``live_posts`` per account: the lines of ``tag_sets`` (tags, count) with a tag of a rule for posts to that account.

    A line counts once for an account, however many of its tags say so. Handles match accounts ignoring case.
    """
    to_account = rules.where("op = 'to'").select("tag", F.lower("handle").alias("handle")).join(
        accounts.select("account", F.lower("account").alias("handle")), "handle").select("tag", "account").distinct()
    found = tag_sets.select("tags", "count", F.explode("tags").alias("tag")).join(small_side(to_account), "tag")
    return found.select("account", "tags", "count").distinct().groupBy("account").agg(F.sum("count").alias("live_posts"))


def team_outlook(spark: SparkSession, tables_dir: str, tag_sets: DataFrame) -> DataFrame:
    """A row for every account, also without any posts. ``tag_sets`` counts the live lines by their set of
    tags, as the streaming job of that name keeps them."""
    accounts = table(spark, tables_dir, "accounts").select("account", "team", "sport")
    compared = before_after_job(spark, tables_dir).select("account", "before_count", "after_count", *MEANS)
    last = projection_job(spark, tables_dir).groupBy("account").agg(
        F.max_by(F.struct(F.col("month").alias("proj_month"), *PROJECTIONS), "month").alias("last")).select("account", "last.*")
    live = addressed_lines(tag_sets, table(spark, tables_dir, "tag_rules"), accounts)
    report = accounts.join(compared, "account", "left").join(last, "account", "left").join(live, "account", "left")
    counts = ["before_count", "after_count", "live_posts"]
    return report.fillna(0, counts).select(
        "account", "team", "sport", "before_count", "after_count", *MEANS, "live_posts", "proj_month", *PROJECTIONS)
