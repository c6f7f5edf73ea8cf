"""Live capture envelopes: one JSON object per line with ``data``, ``includes`` and
``matching_rules``. Post and user ids are strings; keep-alive lines have null ``data``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse import schemas
from fanpulse.functions import iso_time


def read_envelopes(spark: SparkSession, paths: str | list[str], infer: bool = False) -> DataFrame:
    """Batch-read landed capture files (JSON lines). ``infer`` trades a pass over the data for the
    schema the files happen to have; by default the declared schema is used."""
    reader = spark.read if infer else spark.read.schema(schemas.ENVELOPE)
    return reader.json(paths)


def author_username() -> F.Column:
    """Username of the first ``includes.users`` element whose id equals ``data.author_id``."""
    matches = F.filter("includes.users", lambda u: u["id"] == F.col("data.author_id"))
    return F.get(matches, 0)["username"]


def rule_tags() -> F.Column:
    """Tags of every ``matching_rules`` element in order; an empty or null array gives ``[]``."""
    return F.coalesce(
        F.transform("matching_rules", lambda r: r["tag"]), F.array().cast("array<string>")
    )


def flatten_envelopes(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat typed rows, one per line whose ``data`` is not null.

    Columns: ``keep`` columns, then ``id``, ``author_id``, ``created_at`` (parsed, UTC),
    ``created_text`` (as sent), ``text``, ``username`` and ``tags``.
    """
    return df.where(F.col("data").isNotNull()).select(
        *keep,
        F.col("data.id").alias("id"),
        F.col("data.author_id").alias("author_id"),
        iso_time("data.created_at").alias("created_at"),
        F.col("data.created_at").alias("created_text"),
        F.col("data.text").alias("text"),
        author_username().alias("username"),
        rule_tags().alias("tags"),
    )
