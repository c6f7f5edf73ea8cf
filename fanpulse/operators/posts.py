"""Decoding of the three record layouts into the canonical posts table.

``posts(id, source, account, author, reply_to, created_at, text, retweet_count, favorite_count,
reply_count, is_retweet, tags)``: a field that a layout lacks is null. Each decoder is a projection
of one scan, so the union of all sources is a single pass without shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.functions import archive_time, epoch_ms_to_ts, iso_time
from fanpulse.sources.archive import archive_posts
from fanpulse.sources.envelopes import author_username, rule_tags

POST_COLUMNS = (
    "id",
    "source",
    "account",
    "author",
    "reply_to",
    "created_at",
    "text",
    "retweet_count",
    "favorite_count",
    "reply_count",
    "is_retweet",
    "tags",
)


def _no_tags() -> F.Column:
    return F.lit(None).cast("array<string>")


# Fields of an archive post that each canonical column needs.
_ARCHIVE_FIELDS = {
    "id": ["id"],
    "author": ["user.screen_name"],
    "reply_to": ["in_reply_to_screen_name"],
    "created_at": ["created_at"],
    "text": ["text"],
    "retweet_count": ["retweet_count"],
    "favorite_count": ["favorite_count"],
    "reply_count": ["reply_count"],
    "is_retweet": ["retweeted_status"],
}


def _archive_column(name: str) -> F.Column:
    exprs = {
        "id": F.col("id"),
        "source": F.lit("archive"),
        "account": F.col("account"),
        "author": F.col("user_screen_name"),
        "reply_to": F.col("in_reply_to_screen_name"),
        "created_at": archive_time("created_at"),
        "text": F.col("text"),
        "retweet_count": F.col("retweet_count"),
        "favorite_count": F.col("favorite_count"),
        "reply_count": F.col("reply_count"),
        "is_retweet": F.col("retweeted_status").isNotNull(),
        "tags": _no_tags(),
    }
    return exprs[name].alias(name)


def archive_to_posts(
    pages: DataFrame,
    extra: tuple[str, ...] = (),
    include_copies: bool = False,
    columns: tuple[str, ...] = POST_COLUMNS,
) -> DataFrame:
    """Posts of the period-folder archive pages (every folder with ``include_copies``).

    Only the canonical ``columns`` asked for are built, and only the post fields they need are
    read; ``extra`` may add page-level columns such as ``period`` or ``year``.
    """
    fields: list[str] = []
    for c in columns:
        for f in _ARCHIVE_FIELDS.get(c, []):
            if f not in fields:
                fields.append(f)
    rows = archive_posts(pages, fields or ["id"], include_copies)
    return rows.select(*[_archive_column(c) for c in columns], *extra)


def timeline_to_posts(timeline: DataFrame) -> DataFrame:
    """Timeline rows: the account is the poster; there is no reply counter."""
    return timeline.select(
        F.col("id"),
        F.lit("timeline").alias("source"),
        F.col("user.screen_name").alias("account"),
        F.col("user.screen_name").alias("author"),
        F.col("in_reply_to_screen_name").alias("reply_to"),
        epoch_ms_to_ts("created_at").alias("created_at"),
        F.col("text"),
        F.col("retweet_count"),
        F.col("favorite_count"),
        F.lit(None).cast("bigint").alias("reply_count"),
        F.col("retweeted_status").isNotNull().alias("is_retweet"),
        _no_tags().alias("tags"),
    )


def envelopes_to_posts(envelopes: DataFrame) -> DataFrame:
    """Live lines with data: id as a 64-bit number, author from ``includes``, rule tags in order."""
    return envelopes.where(F.col("data").isNotNull()).select(
        F.col("data.id").try_cast("bigint").alias("id"),
        F.lit("stream").alias("source"),
        F.lit(None).cast("string").alias("account"),
        author_username().alias("author"),
        F.lit(None).cast("string").alias("reply_to"),
        iso_time("data.created_at").alias("created_at"),
        F.col("data.text").alias("text"),
        F.lit(None).cast("bigint").alias("retweet_count"),
        F.lit(None).cast("bigint").alias("favorite_count"),
        F.lit(None).cast("bigint").alias("reply_count"),
        F.lit(None).cast("boolean").alias("is_retweet"),
        rule_tags().alias("tags"),
    )


def stored_posts(pages: DataFrame, timeline: DataFrame, columns: tuple[str, ...] = POST_COLUMNS) -> DataFrame:
    """Archive (period folders) and timeline posts, every row kept; only ``columns`` are built."""
    archive = archive_to_posts(pages, columns=columns)
    return archive.unionByName(timeline_to_posts(timeline).select(*columns))


def original_posts(pages: DataFrame, timeline: DataFrame, columns: tuple[str, ...] = POST_COLUMNS) -> DataFrame:
    """Stored posts that are not retweets and whose time decodes."""
    needed = tuple(dict.fromkeys((*columns, "is_retweet", "created_at")))
    posts = stored_posts(pages, timeline, needed)
    return posts.where(~F.col("is_retweet") & F.col("created_at").isNotNull()).select(*columns)
