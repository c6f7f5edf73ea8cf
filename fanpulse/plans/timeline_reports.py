"""Reports, paging and export over the stored timeline pages (baseball accounts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.functions import day_of
from fanpulse.operators.engagement import add_up_stats, timeline_sums
from fanpulse.operators.filters import originals
from fanpulse.operators.labels import with_labels
from fanpulse.operators.posts import timeline_to_posts
from fanpulse.operators.ranking import all_pages, timeline_pages
from fanpulse.plans.common import timeline
from fanpulse.session import checkpoint_root, work_dir
from fanpulse.sinks import export_json_lines, write_report_csv
from fanpulse.sources.timeline import read_timeline_json

REPORT_SCHEMA = (
    "account string, date string, tweet_count bigint, fav_sum bigint, fav_avg double, "
    "retweet_sum bigint, retweet_avg double"
)


def timeline_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily and the monthly report, each one headered CSV file sorted by account and
    date (an existing report is never replaced), and return both read back with a ``grain``.

    The posts are read once: both reports add up the sums of the days.
    """
    root = out_dir or work_dir(spark, "timeline-report")
    checkpoint_root(spark)
    posts = originals(timeline_to_posts(timeline(spark, tables_dir)))
    days = timeline_sums(posts, day_of("created_at"), "day").checkpoint()
    out = None
    for grain, pattern in (("day", "yyyy-MM-dd"), ("month", "yyyy-MM")):
        path = f"{root}/{grain}"
        write_report_csv(add_up_stats(days, F.date_format("day", pattern), "date"), path, ["account", "date"])
        back = spark.read.schema(REPORT_SCHEMA).option("header", True).csv(path)
        back = with_labels(back, grain=grain).select("account", "grain", *back.columns[1:])
        out = back if out is None else out.unionByName(back)
    return out


def timeline_download_job(spark: SparkSession, tables_dir: str, page_size: int = 200, pages: int = 17) -> DataFrame:
    """Each account's stored timeline paged newest first, with the next request's cursor."""
    rows = timeline(spark, tables_dir).select(F.col("user.screen_name").alias("account"), "id")
    return timeline_pages(rows, page_size, pages)


#: The highest id that a post of March 2020 can have.
END_OF_MARCH_2020 = 1356417780940799999


def timeline_backfill_job(spark: SparkSession, tables_dir: str, max_id: int = END_OF_MARCH_2020, page_size: int = 200) -> DataFrame:
    """Each account's stored timeline from the cursor ``max_id`` down to its oldest post, in pages with the cursor for the next
    request. Going on from an account's ``next_max_id`` gives the pages that follow, and no post twice."""
    rows = timeline(spark, tables_dir).select(F.col("user.screen_name").alias("account"), "id")
    return all_pages(rows, page_size, max_id=max_id)


def export_posts_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bulk-export timeline rows as JSON lines with epoch-millisecond times and explicit nulls;
    return the export read back."""
    path = out_dir or work_dir(spark, "posts-export")
    rows = timeline(spark, tables_dir).select(
        "id",
        F.col("created_at").alias("created_ms"),
        "text",
        "retweet_count",
        "favorite_count",
        F.col("retweeted_status.id").alias("retweeted_id"),
        F.col("user.screen_name").alias("screen_name"),
    )
    export_json_lines(rows, path)
    return spark.read.schema(
        "id bigint, created_ms bigint, text string, retweet_count bigint, favorite_count bigint, "
        "retweeted_id bigint, screen_name string"
    ).json(path)


def scan_timeline_files(spark: SparkSession, root: str) -> DataFrame:
    """Read downloaded timeline page files (``timelines/<Account>/<batch>/page-<n>.json`` under
    ``root``, each a JSON array of posts) into flat rows, with the page's path relative to
    ``root``."""
    prefix = root.rstrip("/") + "/"
    rows = read_timeline_json(spark, f"{prefix}timelines/*/*/*.json")
    rel = F.regexp_extract("source_file", r"(timelines/[^/]+/[^/]+/[^/]+)$", 1)
    return rows.select(
        rel.alias("source_file"),
        "id",
        F.col("created_at").alias("created_ms"),
        "text",
        F.col("user.screen_name").alias("screen_name"),
        "in_reply_to_screen_name",
        "retweet_count",
        "favorite_count",
        F.col("retweeted_status.id").alias("retweeted_id"),
    )
