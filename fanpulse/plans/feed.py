"""Jobs over the keyword-filtered status feed: team mentions and tracked terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.operators.mentions import find_terms, team_phrase_counts, team_token_counts
from fanpulse.plans.common import statuses, table


def team_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every status equal to a team alias, per team, plus the no-mention bucket."""
    return team_token_counts(statuses(spark, tables_dir).select("text"), table(spark, tables_dir, "team_aliases"))


def team_phrase_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-word occurrences of every team alias, phrases included, per team."""
    return team_phrase_counts(statuses(spark, tables_dir).select("text"), table(spark, tables_dir, "team_aliases"))


def tracked_term_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses naming each tracked term, per minute of event time (UTC)."""
    feed = statuses(spark, tables_dir).select(F.date_trunc("minute", "created_at").alias("minute"), "text")
    found = find_terms(feed, table(spark, tables_dir, "tracked_terms"), keep=("minute",))
    return found.groupBy("term", "minute").agg(F.count(F.lit(1)).alias("count"))
