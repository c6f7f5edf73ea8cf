"""Top-k rankings and cursor paging.

Every per-group ranking is ``row_number() <= k`` right above its window, which Spark plans as a
``WindowGroupLimit``: each task keeps only its local top k per group before the shuffle, so a hot
group sends at most k rows per task instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanpulse.operators.lookups import small_side
from fanpulse.session import checkpoint_root

_METRICS = ("retweet_count", "favorite_count", "reply_count")


GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def allow_group_limit(df: DataFrame, k: int) -> None:
    """Let the optimizer put a per-task limit under a ``rank <= k`` window even for a large ``k``
    (by default it only does so up to 1000). This raises the setting for the whole session."""
    spark = df.sparkSession
    current = int(spark.conf.get(GROUP_LIMIT_THRESHOLD, "1000"))
    if current < k:
        spark.conf.set(GROUP_LIMIT_THRESHOLD, str(k))


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each ``by`` group by ``order`` (ties must be broken by ``order``)."""
    allow_group_limit(df, k)
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def leaderboard(counts: DataFrame, key: str, n: int = 20, count_col: str = "count") -> DataFrame:
    """The first ``n`` keys by count descending, ties by key ascending, with ranks 1..n.

    A global top-n: the limit runs first (each task keeps n rows), so the final numbering only
    sees n rows.
    """
    top = counts.orderBy(F.desc(count_col), F.asc(key)).limit(n)
    w = Window.orderBy(F.desc(count_col), F.asc(key))
    return top.select(F.row_number().over(w).alias("rank"), key, count_col)


def chronological(report: DataFrame, *keys: str | Column, n: int | None = None) -> DataFrame:
    """Ascending by ``keys``; optionally only the first ``n`` rows."""
    out = report.orderBy(*keys)
    return out.limit(n) if n is not None else out


def best_copy_per_post(posts: DataFrame, by: Sequence[str] = ("account", "id")) -> DataFrame:
    """One row per post: the largest value of each counter over its copies (a hash aggregate;
    texts are not carried)."""
    return posts.groupBy(*by).agg(*[F.max(m).alias(m) for m in _METRICS])


def top_posts_per_metric(posts: DataFrame, k: int = 10) -> DataFrame:
    """For each account and counter, the ``k`` posts with the largest non-null value (ties: lower
    id first). ``posts`` has one row per post. Columns: ``account, metric, rank, id, value``."""
    stacked = posts.select(
        "account",
        "id",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in _METRICS])
        ).alias("m"),
    ).select("account", "id", "m.metric", "m.value")
    ranked = top_k(stacked.where(F.col("value").isNotNull()), ["account", "metric"],
                   [F.desc("value"), F.asc("id")], k)
    return ranked.select("account", "metric", F.col("rank").cast("int"), "id", "value")


def top_posts_with_text(posts: DataFrame, k: int = 10) -> DataFrame:
    """``top_posts_per_metric`` over posts that may repeat (largest counts of the copies), with the
    text of any copy. The rankings are computed without texts and materialised; texts are then
    fetched for the winners alone through a semi-join, so no text is shuffled with every post."""
    checkpoint_root(posts.sparkSession)
    ranked = top_posts_per_metric(best_copy_per_post(posts), k).checkpoint(eager=True)
    winners = ranked.select("account", "id").distinct()
    texts = (
        posts.select("account", "id", "text")
        .join(small_side(winners), ["account", "id"], "left_semi")
        .groupBy("account", "id")
        .agg(F.max("text").alias("text"))
    )
    return ranked.join(texts, ["account", "id"], "left").select("account", "metric", "rank", "id", "value", "text")


#: Parts of an account's posts that are ranked side by side before the account as a whole.
ACCOUNT_PARTS = 64


def timeline_pages(
    posts: DataFrame, page_size: int = 200, pages: int = 17, by: str = "account", max_id: Column | int | None = None
) -> DataFrame:
    """Number each account's distinct posts newest first into pages, as a cursor-driven download
    would, keeping ``pages`` pages; ``next_max_id`` is the smallest id on the page minus 1.

    With ``max_id``, a number or a column of ``posts``, only posts up to it count: passing on the last
    ``next_max_id`` continues a download. Where the column is null, an account starts with its newest post.
    ``dense_rank`` over ids counts each post once even when it was stored twice. The newest posts are
    found in parts of an account first, so that a large account isn't ranked by one task alone.
    """
    keep = page_size * pages
    allow_group_limit(posts, keep)
    rows = posts.where(F.col("id").isNotNull())
    if max_id is not None:
        rows = rows.where(F.coalesce(F.col("id") <= max_id, F.lit(True)))
    newest = F.dense_rank().over(Window.partitionBy(by, "part").orderBy(F.desc("id")))
    parts = rows.select(by, "id", F.pmod(F.xxhash64("id"), F.lit(ACCOUNT_PARTS)).alias("part")).withColumn("n", newest)
    ranked = (
        parts.where(F.col("n") <= keep)
        .select(by, "id")
        .withColumn("n", F.dense_rank().over(Window.partitionBy(by).orderBy(F.desc("id"))))
        .where(F.col("n") <= keep)
        .dropDuplicates([by, "id"])
    )
    paged = ranked.withColumn("page", F.ceil(F.col("n") / F.lit(page_size)).cast("int"))
    paged = paged.withColumn("slot", (F.col("n") - F.lit(page_size) * (F.col("page") - 1)).cast("int"))
    wp = Window.partitionBy(by, "page")
    return paged.select(by, "page", "slot", "id", (F.min("id").over(wp) - 1).alias("next_max_id"))


def all_pages(posts: DataFrame, page_size: int = 200, by: str = "account", max_id: int | None = None) -> DataFrame:
    """``timeline_pages`` without a limit: each account's posts up to ``max_id``, down to its oldest one.

    The posts are sorted over all tasks, so that an account with very many is spread over several. Each task's rows are numbered
    where they lie, and the posts of the account in the tasks before are added. Accounts that are null are left out.
    """
    checkpoint_root(posts.sparkSession)
    rows = posts.where(F.col(by).isNotNull() & F.col("id").isNotNull())
    if max_id is not None:
        rows = rows.where(F.col("id") <= max_id)
    rows = rows.select(by, "id").distinct().repartitionByRange(by, F.desc("id")).sortWithinPartitions(by, F.desc("id"))
    # The sorted rows are stored: their places must stay as they are counted.
    placed = rows.select(by, "id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")).checkpoint()
    before = Window.partitionBy(by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy(by, "part").agg(F.min("place").alias("first"), F.count("*").alias("size")).select(
        by, "part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    number = F.col("place") + F.col("shift")
    paged = placed.join(small_side(firsts), [by, "part"]).select(
        by, (F.floor(number / page_size) + 1).cast("int").alias("page"), (number % page_size + 1).cast("int").alias("slot"), "id")
    return paged.withColumn("next_max_id", F.min("id").over(Window.partitionBy(by, "page")) - 1)
