"""Jobs over the canonical posts of every source: the posts table, de-duplication, unified
statistics, before/after comparisons, projections, top posts and rule tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanpulse.functions import day_of, month_of
from fanpulse.operators import engagement, ranking, trends
from fanpulse.operators.dedupe import collapse_copies, merge_copies
from fanpulse.operators.lookups import with_sport
from fanpulse.operators.posts import (
    POST_COLUMNS,
    archive_to_posts,
    envelopes_to_posts,
    timeline_to_posts,
)
from fanpulse.operators.tagging import each_tag, tag_by_rules as tag_posts
from fanpulse.plans.common import (
    archive_pages,
    envelopes,
    originals_of,
    stored_posts_of,
    table,
    timeline,
)
from fanpulse.schemas import POSTS_TABLE
from fanpulse.session import checkpoint_root, work_dir
from fanpulse.sinks import write_table
from fanpulse.storage import exists

STATS_INPUT = ("account", "created_at", "favorite_count", "retweet_count")
ENGAGEMENT_INPUT = ("account", "created_at", "retweet_count", "favorite_count", "reply_count")


def posts_table_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode archive pages (period folders), timeline rows and live lines into one canonical
    posts table, write it as Parquet partitioned by source (so readers of one source prune the
    others) and batch (live posts are appended as further batches) and return it read back."""
    path = out_dir or work_dir(spark, "posts")
    posts = (
        archive_to_posts(archive_pages(spark, tables_dir))
        .unionByName(timeline_to_posts(timeline(spark, tables_dir)))
        .unionByName(envelopes_to_posts(envelopes(spark, tables_dir)))
        .select(*POST_COLUMNS, F.lit("stored").alias("batch"))
    )
    write_table(posts, path, partition_by=("source", "batch"))
    return read_posts_table(spark, path)


def read_posts_table(spark: SparkSession, path: str) -> DataFrame:
    """The posts table written by ``posts_table_job``, with the live posts appended since."""
    return spark.read.schema(POSTS_TABLE).parquet(path).select(*POST_COLUMNS)


def all_source_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source, id, created_at, text`` of every source, archive pages read from every folder."""
    cols = ("id", "source", "created_at", "text")
    archive = archive_to_posts(archive_pages(spark, tables_dir), include_copies=True, columns=cols)
    tl = timeline_to_posts(timeline(spark, tables_dir)).select(*cols)
    live = envelopes_to_posts(envelopes(spark, tables_dir)).select(*cols)
    return archive.unionByName(tl).unionByName(live)


DEDUPED = "source string, id bigint, copies bigint, created_at timestamp, text string, id_range bigint"

# Ids are grouped into ranges of 2^52, at most 2^12 of them; post ids that grow with time put new posts into few recent ranges.
ID_RANGE_SHIFT = 52


def dedupe_posts(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Collapse repeated copies of each post within its source, counting them, and merge the
    result into the de-duplicated posts table at ``table_dir`` (a rerun with overlapping input
    adds no second copy). Returns the table."""
    path = table_dir or work_dir(spark, "dedupe-posts")
    upsert_posts(spark, collapse_copies(all_source_posts(spark, tables_dir)), path)
    return read_deduped(spark, path)


def read_deduped(spark: SparkSession, path: str) -> DataFrame:
    """The table kept by ``upsert_posts``."""
    return spark.read.schema(DEDUPED).parquet(path).drop("id_range")


def upsert_posts(spark: SparkSession, fresh: DataFrame, path: str, key: tuple[str, ...] = ("source", "id")) -> None:
    """Merge ``fresh`` into the Parquet table at ``path``: its rows replace those with the same key, others stay.

    The table is partitioned by id range. Only the ranges present in ``fresh`` are read, merged and replaced; what is to replace
    them is stored first, because it is read from the same files. So a failure before that leaves the table as it was. Ranges are
    then replaced one by one: readers should wait for the end of the job.
    """
    rows = fresh.withColumn("id_range", F.shiftright("id", ID_RANGE_SHIFT))
    if exists(spark, path):
        checkpoint_root(spark)
        rows = rows.checkpoint()
        touched = [r[0] for r in rows.select("id_range").distinct().collect()]
        old = spark.read.schema(DEDUPED).parquet(path).where(F.col("id_range").isin(touched))
        rows = merge_copies(rows, old.select(*rows.columns), key).checkpoint()
    # Few files per range; adaptive execution splits a large range over several tasks.
    rows.hint("rebalance", "id_range").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("id_range").parquet(path)


def _stats_by(posts: DataFrame, key, key_name: str, by: list[str]) -> DataFrame:
    return engagement.timeline_stats(posts, key, key_name, by)


def unified_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily original-post statistics per account across archive and timeline posts."""
    return _stats_by(originals_of(spark, tables_dir, STATS_INPUT), day_of("created_at"), "date", ["account"])


def unified_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly (by post time) original-post statistics per account, in one pass over both sources."""
    return _stats_by(originals_of(spark, tables_dir, STATS_INPUT), month_of("created_at"), "month", ["account"])


def sport_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly original-post statistics per sport; unknown accounts form sport null."""
    posts = with_sport(originals_of(spark, tables_dir, STATS_INPUT), table(spark, tables_dir, "accounts"))
    return _stats_by(posts, month_of("created_at"), "month", ["sport"])


def before_after_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's original-post engagement before and after April 2020, with relative change."""
    stats = engagement.before_after(originals_of(spark, tables_dir, ENGAGEMENT_INPUT), by=["account"])
    out = with_sport(stats, table(spark, tables_dir, "accounts"))
    cols = [c for c in stats.columns if c != "account"]
    return out.select("account", "sport", *cols)


def sport_before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled original-post engagement of each sport before and after April 2020."""
    posts = with_sport(originals_of(spark, tables_dir, ENGAGEMENT_INPUT), table(spark, tables_dir, "accounts"))
    return engagement.before_after(posts, by=["sport"])


def engagement_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's engagement with original posts divides among accounts and sports, with a subtotal per sport and a total.

    The posts are added up per account once; all levels come from these few rows.
    """
    posts = originals_of(spark, tables_dir, STATS_INPUT).groupBy("account", month_of("created_at").alias("month")).agg(
        F.count("*").alias("posts"), *[F.sum(F.coalesce(f"{c}_count", F.lit(0))).alias(f"{c}s") for c in ("retweet", "favorite")])
    posts = with_sport(posts, table(spark, tables_dir, "accounts"))
    levels = posts.groupingSets([["month", "sport", "account"], ["month", "sport"], ["month"]], "month", "sport", "account").agg(
        F.when(F.grouping("sport") == 1, "all").when(F.grouping("account") == 1, "sport").otherwise("account").alias("level"),
        *[F.sum(c).alias(c) for c in ("posts", "retweets", "favorites")])
    engagement_sum = F.col("retweets") + F.col("favorites")
    total = F.max(F.when(F.col("level") == "all", engagement_sum)).over(Window.partitionBy("month"))
    return levels.select("month", "level", "sport", "account", "posts", "retweets", "favorites", F.try_divide(engagement_sum, total).alias("share"))


def projection_job(spark: SparkSession, tables_dir: str, horizon: int = 2) -> DataFrame:
    """Least-squares projection of each account's monthly means ``horizon`` months ahead."""
    return trends.project(originals_of(spark, tables_dir, ENGAGEMENT_INPUT), horizon, ["account"])


def sport_projection_job(spark: SparkSession, tables_dir: str, horizon: int = 2) -> DataFrame:
    """Least-squares projection of each sport's monthly means ``horizon`` months ahead; the posts of
    unknown accounts form sport null."""
    posts = with_sport(originals_of(spark, tables_dir, ENGAGEMENT_INPUT), table(spark, tables_dir, "accounts"))
    return trends.project(posts, horizon, ["sport"])


def account_top_posts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each account's ``k`` most retweeted, favorited and replied posts of all time."""
    cols = ("account", "id", "text", "retweet_count", "favorite_count", "reply_count")
    posts = stored_posts_of(spark, tables_dir, cols).where(F.col("id").isNotNull())
    return ranking.top_posts_with_text(posts, k)


def tag_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts tagged with the live-capture rules; posts matching no rule are dropped."""
    posts = stored_posts_of(spark, tables_dir, ("source", "id", "author", "reply_to"))
    tagged = tag_posts(posts, table(spark, tables_dir, "tag_rules"))
    return tagged.select("source", "id", "author", "reply_to", "tags")


def rule_tag_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts per rule tag and month of post time, after tagging with the capture rules."""
    posts = stored_posts_of(spark, tables_dir, ("author", "reply_to", "created_at"))
    tagged = tag_posts(posts.where(F.col("created_at").isNotNull()), table(spark, tables_dir, "tag_rules"))
    return (
        each_tag(tagged)
        .groupBy("tag", month_of("created_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
