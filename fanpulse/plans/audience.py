"""Jobs about how fans take part in a game night, from the landed live capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.functions import iso_time
from fanpulse.operators.influence import influence
from fanpulse.operators.nearby import counts_around
from fanpulse.operators.overlap import shared_members
from fanpulse.plans.common import envelopes, stored_posts_of
from fanpulse.sources.envelopes import flatten_envelopes, rule_tags

#: What the tags of the two kinds of capture rules start with; a team's handle follows.
BY_TEAM, TO_TEAM = "From", "To"


def team_of(tag: Column | str, kind: str) -> Column:
    """The team that a rule tag of this kind names, else null."""
    tag = F.col(tag) if isinstance(tag, str) else tag
    return F.when(tag.startswith(kind), F.substring(tag, len(kind) + 1, 1 << 30))


def team_post_reaction_job(spark: SparkSession, tables_dir: str, minutes: int = 10) -> DataFrame:
    """For every post that a team sent, the posts addressed to it in the ``minutes`` before and after.

    Redelivered lines are one post, at the earliest of their times and with all of their tags.
    """
    lines = envelopes(spark, tables_dir).where(F.col("data.id").isNotNull()).select(
        F.col("data.id").alias("id"), iso_time("data.created_at").alias("time"), rule_tags().alias("tags"))
    posts = lines.groupBy("id").agg(F.min("time").alias("time"), F.array_distinct(F.flatten(F.collect_set("tags"))).alias("tags"))
    tagged = posts.where("time is not null").select("id", "time", F.explode("tags").alias("tag"))
    sent = tagged.select("id", "time", team_of("tag", BY_TEAM).alias("team"))
    addressed = tagged.select("time", team_of("tag", TO_TEAM).alias("team"))
    return counts_around(sent, addressed, "team", minutes).select(
        "id", "team", F.col("time").alias("posted_at"), F.col("before").alias("addressed_before"), F.col("after").alias("addressed_after"))


def shared_fans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two teams the number of fans who addressed both, beside each team's own number of fans."""
    lines = envelopes(spark, tables_dir).select(F.col("data.author_id").alias("fan"), F.explode(rule_tags()).alias("tag"))
    found = shared_members(lines.select("fan", team_of("tag", TO_TEAM).alias("team")), "team", "fan")
    return found.withColumnsRenamed({"members_a": "fans_a", "members_b": "fans_b", "shared": "shared_fans"})


def fan_influence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How influential every team account and fan is in the graph of who addresses whom, over live and stored posts."""
    live = flatten_envelopes(envelopes(spark, tables_dir)).select("username", F.explode("tags").alias("tag"))
    live = live.select(F.lower("username").alias("a"), F.lower(team_of("tag", TO_TEAM)).alias("b"))
    stored = stored_posts_of(spark, tables_dir, ("author", "reply_to")).select(F.lower("author").alias("a"), F.lower("reply_to").alias("b"))
    return influence(live.unionByName(stored)).withColumnRenamed("node", "handle")
