"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanpulse.operators.posts import POST_COLUMNS, archive_to_posts, original_posts, stored_posts
from fanpulse.session import use_utc
from fanpulse.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "archive_pages")


def timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "timeline_posts")


def envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "stream_envelopes")


def statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "statuses")


def archive_posts_of(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = (),
                     columns: tuple[str, ...] = POST_COLUMNS) -> DataFrame:
    """Canonical ``columns`` of the period-folder archive posts, plus ``extra`` layout columns."""
    return archive_to_posts(archive_pages(spark, tables_dir), extra, columns=columns)


def stored_posts_of(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = POST_COLUMNS) -> DataFrame:
    """Archive (period folders) and timeline posts, every row kept."""
    return stored_posts(archive_pages(spark, tables_dir), timeline(spark, tables_dir), columns)


def originals_of(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = POST_COLUMNS) -> DataFrame:
    """Stored original posts whose time decodes."""
    return original_posts(archive_pages(spark, tables_dir), timeline(spark, tables_dir), columns)
