"""Streaming jobs: each ``start_*`` function starts one query over a landing folder, writing to
``out_dir`` with its checkpoint in ``checkpoint_dir``; each ``read_*`` function returns the
job's current result as a batch DataFrame.

By default a query processes what has landed and stops (``availableNow``); running it again with
the same checkpoint resumes where it stopped, as a scheduled job would. Pass ``processing_time``
to keep it running instead. ``max_files`` bounds how many landed files one micro-batch takes, so a
backlog after downtime is worked off in several batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fanpulse import schemas
from fanpulse.functions import iso_time
from fanpulse.operators.mentions import find_terms, names_any_term
from fanpulse.operators.posts import envelopes_to_posts
from fanpulse.session import use_utc
from fanpulse.sources.envelopes import flatten_envelopes, rule_tags
from fanpulse.streaming import operators as ops
from fanpulse.streaming import sinks
from fanpulse.streaming.sources import envelope_stream, status_stream

#: Where the state of a stream is kept; state of one's own needs the second kind of store.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Landed files that one micro-batch takes unless told otherwise.
MAX_FILES = 1_000

TAG_COUNTS = "tag string, count bigint"
TAG_SET_COUNTS = "tags array<string>, count bigint"
MINUTE_COUNTS = "tag string, minute string, count bigint"
ONE_TAG_MINUTE_COUNTS = "minute string, count bigint"


def start_tag_counts(spark: SparkSession, capture_dir: str, out_dir: str, checkpoint_dir: str,
                     max_files: int = MAX_FILES, **trigger) -> StreamingQuery:
    """Running count of lines per rule tag; the complete table is written on every trigger."""
    use_utc(spark)
    return sinks.start_complete_snapshots(ops.tag_counts(envelope_stream(spark, capture_dir, max_files)), out_dir,
                                          checkpoint_dir, **trigger)


def read_tag_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest running counts per rule tag."""
    return sinks.read_latest_snapshot(spark, out_dir, TAG_COUNTS)


def start_tag_set_counts(spark: SparkSession, capture_dir: str, out_dir: str, checkpoint_dir: str,
                         max_files: int = MAX_FILES, **trigger) -> StreamingQuery:
    """Running count of lines per set of rule tags; the complete table is written on every trigger."""
    use_utc(spark)
    return sinks.start_complete_snapshots(ops.tag_set_counts(envelope_stream(spark, capture_dir, max_files)), out_dir,
                                          checkpoint_dir, **trigger)


def read_tag_set_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest running counts per set of rule tags."""
    return sinks.read_latest_snapshot(spark, out_dir, TAG_SET_COUNTS)


def start_minute_counts(spark: SparkSession, capture_dir: str, out_dir: str, checkpoint_dir: str,
                        tag: str | None = None, max_files: int = MAX_FILES, **trigger) -> StreamingQuery:
    """Running count per first rule tag and clock minute (or per minute for one ``tag``)."""
    use_utc(spark)
    counts = ops.minute_counts(envelope_stream(spark, capture_dir, max_files), tag)
    return sinks.start_complete_snapshots(counts, out_dir, checkpoint_dir, **trigger)


def read_minute_counts(spark: SparkSession, out_dir: str, one_tag: bool = False) -> DataFrame:
    """The latest running counts per tag and minute (per minute with ``one_tag``)."""
    return sinks.read_latest_snapshot(spark, out_dir, ONE_TAG_MINUTE_COUNTS if one_tag else MINUTE_COUNTS)


def start_minute_windows(spark: SparkSession, capture_dir: str, out_dir: str, checkpoint_dir: str,
                         lateness: str = "60 minutes", max_files: int = MAX_FILES, **trigger) -> StreamingQuery:
    """One-minute event-time windows per first rule tag, each written once, when it closes."""
    use_utc(spark)
    counts = ops.minute_windows(envelope_stream(spark, capture_dir, max_files), lateness)
    return sinks.start_files(counts, out_dir, checkpoint_dir, **trigger)


def read_minute_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every closed one-minute window written so far."""
    return spark.read.schema("window_start timestamp, tag string, count bigint").parquet(out_dir)


def start_hashtag_windows(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str,
                          lateness: str = "30 minutes", feed_format: str = "parquet",
                          max_files: int = MAX_FILES, time_col: str = "created_at", **trigger) -> StreamingQuery:
    """Counts of every hashtag in 60-second windows sliding by one second, written as windows close.
    With ``time_col`` ``received_at``, a status counts when it arrives, not when it was written."""
    use_utc(spark)
    counts = ops.hashtag_windows(status_stream(spark, feed_dir, feed_format, max_files), lateness=lateness, time_col=time_col)
    return sinks.start_files(counts, out_dir, checkpoint_dir, **trigger)


def read_hashtag_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every closed sliding hashtag window written so far."""
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, hashtag string, count bigint"
    ).parquet(out_dir)


def start_trending_hashtags(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint_dir: str,
                            k: int = 10, lateness: str = "30 minutes", feed_format: str = "parquet",
                            max_files: int = MAX_FILES, **trigger) -> StreamingQuery:
    """The ``k`` most frequent hashtags of every closed sliding window (ties by hashtag)."""
    use_utc(spark)
    counts = ops.hashtag_windows(status_stream(spark, feed_dir, feed_format, max_files), lateness=lateness)
    return sinks.start_ranked_windows(counts, out_dir, checkpoint_dir, ["window_start"],
                                      [F.desc("count"), F.asc("hashtag")], k, **trigger)


def read_trending_hashtags(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ranked top hashtags of every closed window written so far."""
    df = spark.read.schema(
        "window_start timestamp, window_end timestamp, hashtag string, count bigint, rank int, batch string"
    ).parquet(out_dir)
    return df.select("window_start", "window_end", F.col("rank").cast("int"), "hashtag", "count")


def start_unique_posts(spark: SparkSession, capture_dir: str, out_dir: str, checkpoint_dir: str,
                       lateness: str = "60 minutes", max_files: int = MAX_FILES, **trigger) -> StreamingQuery:
    """Live posts with redelivered copies dropped, one row per id, appended to Parquet."""
    use_utc(spark)
    return sinks.start_files(ops.unique_posts(envelope_stream(spark, capture_dir, max_files), lateness), out_dir,
                             checkpoint_dir, **trigger)


def read_unique_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The de-duplicated live posts written so far."""
    return spark.read.schema(
        "id string, author_id string, created_at string, text string, tags array<string>"
    ).parquet(out_dir)


def start_fan_sessions(spark: SparkSession, capture_dir: str, out_dir: str, checkpoint_dir: str,
                       gap_minutes: int = 30, max_files: int = MAX_FILES, **trigger) -> StreamingQuery:
    """Sessions of activity of every author, each written once, when no line can change it any more."""
    use_utc(spark)
    return sinks.start_files(ops.fan_sessions(envelope_stream(spark, capture_dir, max_files), gap_minutes), out_dir, checkpoint_dir, **trigger)


def read_fan_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions that have ended so far."""
    return spark.read.schema("author_id string, session_start timestamp, last_post timestamp, posts bigint").parquet(out_dir)


def start_tag_surges(spark: SparkSession, capture_dir: str, out_dir: str, checkpoint_dir: str,
                     max_files: int = MAX_FILES, **trigger) -> StreamingQuery:
    """One alarm for every jump of a rule tag's rate, written once the minute is complete. Its state is kept in RocksDB."""
    use_utc(spark)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings that it started with
    try:
        return sinks.start_files(ops.tag_surges(envelope_stream(spark, capture_dir, max_files)), out_dir, checkpoint_dir, **trigger)
    finally:
        spark.conf.set(STATE_STORE, before)


def read_tag_surges(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alarms raised so far."""
    return spark.read.schema(ops.SURGES).parquet(out_dir)


FAN_POSTS = "feed string, handle string, id string, time timestamp, last_time timestamp, batch string"


def start_fan_roster(spark: SparkSession, landing_dir: str, roster_dir: str, checkpoint_dir: str, feed: str,
                     feed_format: str = "parquet", max_files: int = MAX_FILES, **trigger) -> StreamingQuery:
    """Note which fan posted what in one of the live feeds: ``capture`` or ``statuses``.

    Both feeds add to the roster at ``roster_dir``, in any order, each with a checkpoint of its own. A batch adds a row
    for each post, however often it was delivered; nothing waits in memory for the other feed.
    """
    use_utc(spark)
    if feed == "capture":
        rows = flatten_envelopes(envelope_stream(spark, landing_dir, max_files)).select(
            F.lower("username").alias("handle"), "id", F.col("created_at").alias("time"))
    else:
        rows = status_stream(spark, landing_dir, feed_format, max_files).select(
            F.lower("screen_name").alias("handle"), F.col("status_id").cast("string").alias("id"), F.col("created_at").alias("time"))
    each = lambda batch: batch.where("handle is not null").groupBy("handle", "id").agg(F.min("time").alias("time"), F.max("time").alias("last_time"))
    return sinks.start_table_appends(rows, f"{roster_dir}/feed={feed}", checkpoint_dir, transform=each, **trigger)


def read_fan_roster(spark: SparkSession, roster_dir: str) -> DataFrame:
    """Every fan seen so far, with the number of posts in each feed and the first and last time."""
    posts = spark.read.schema(FAN_POSTS).parquet(roster_dir).groupBy("handle", "feed", "id").agg(
        F.min("time").alias("time"), F.max("last_time").alias("last_time"))
    own = lambda feed: F.count(F.when(F.col("feed") == feed, F.col("id")))
    seen = lambda feed: F.count_if(F.col("feed") == feed) > 0
    return posts.groupBy("handle").agg(
        own("capture").alias("capture_posts"), own("statuses").alias("feed_posts"), (seen("capture") & seen("statuses")).alias("in_both"),
        F.min("time").alias("first_seen"), F.max("last_time").alias("last_seen"))


#: 2 to this power registers: estimates are within 2 % nearly always.
SKETCH_BITS = 15


def start_fan_reach(spark: SparkSession, capture_dir: str, summary_dir: str, checkpoint_dir: str,
                    max_files: int = MAX_FILES, **trigger) -> StreamingQuery:
    """Store a small summary of the authors of every rule tag and hour. New files only add summaries; none is read again."""
    use_utc(spark)
    lines = envelope_stream(spark, capture_dir, max_files).select(
        F.explode(rule_tags()).alias("tag"), F.date_trunc("hour", iso_time("data.created_at")).alias("hour"), F.col("data.author_id").alias("author_id"))
    sketch = lambda batch: batch.where("tag is not null and hour is not null and author_id is not null").groupBy("tag", "hour").agg(
        F.hll_sketch_agg("author_id", SKETCH_BITS).alias("authors"))
    return sinks.start_table_appends(lines, summary_dir, checkpoint_dir, transform=sketch, **trigger)


def read_fan_reach(spark: SparkSession, summary_dir: str) -> DataFrame:
    """Estimated distinct authors of every rule tag over every run of its hours, from the stored summaries alone."""
    hours = spark.read.schema("tag string, hour timestamp, authors binary, batch string").parquet(summary_dir).groupBy("tag", "hour").agg(
        F.hll_union_agg("authors").alias("authors"))
    starts = hours.select("tag", F.col("hour").alias("from_hour"))
    onwards = Window.partitionBy("tag", "from_hour").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    runs = hours.join(starts, "tag").where("from_hour <= hour")
    return runs.select("tag", "from_hour", F.col("hour").alias("to_hour"),
                       F.hll_sketch_estimate(F.hll_union_agg("authors").over(onwards)).cast("double").alias("fans"))


def start_live_posts(spark: SparkSession, capture_dir: str, posts_dir: str, checkpoint_dir: str,
                     max_files: int = MAX_FILES, **trigger) -> StreamingQuery:
    """Decode live lines into canonical posts and append them to the posts table at ``posts_dir``, beside the
    posts stored there."""
    use_utc(spark)
    posts = envelopes_to_posts(envelope_stream(spark, capture_dir, max_files)).drop("source")
    return sinks.start_table_appends(posts, f"{posts_dir}/source=stream", checkpoint_dir, **trigger)


def read_live_posts(spark: SparkSession, posts_dir: str) -> DataFrame:
    """The live posts appended to the posts table so far."""
    posts = spark.read.schema(schemas.POSTS_TABLE).parquet(posts_dir)
    live = posts.where((F.col("source") == "stream") & F.col("batch").startswith("live-"))
    return live.select("id", "source", "author", "created_at", "text", "tags")


def start_capture_landing(spark: SparkSession, capture_dir: str, landing_dir: str, checkpoint_dir: str,
                          max_lines: int = 50, max_files: int = MAX_FILES, **trigger) -> StreamingQuery:
    """Land every line with a post, unchanged, as JSON-lines files of at most ``max_lines`` lines."""
    use_utc(spark)
    return sinks.start_bounded_files(ops.landed_lines(envelope_stream(spark, capture_dir, max_files)), landing_dir,
                                     checkpoint_dir, max_lines, **trigger)


def read_landed_capture(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landed capture files read back as flat rows."""
    env = spark.read.schema(schemas.ENVELOPE).json(landing_dir)
    return env.select(
        F.col("data.id").alias("id"),
        F.col("data.author_id").alias("author_id"),
        F.col("data.created_at").alias("created_at"),
        F.col("data.text").alias("text"),
        ops.rule_tags().alias("tags"),
    )


# Up to this many tracked terms are matched with one pattern in a single pass; a longer list is
# matched by joining word runs to the terms.
PATTERN_MAX_TERMS = 1_000


def bounded_terms(terms: DataFrame, max_terms: int = PATTERN_MAX_TERMS) -> list[str] | None:
    """The tracked terms as a list if there are at most ``max_terms`` of them, else None."""
    if terms.limit(max_terms + 1).count() > max_terms:
        return None
    return [r["term"] for r in terms.select("term").where("term is not null").collect()]


def naming_terms(feed: DataFrame, terms: DataFrame, term_list: list[str] | None) -> DataFrame:
    """Statuses whose text names a tracked term as a whole word, ignoring case; every such row
    is kept once, repeated rows included."""
    if term_list is not None:
        return feed.where(names_any_term("text", term_list))
    found = find_terms(feed.select("status_id", "text"), terms, keep=("status_id", "text"))
    named = found.select("status_id", "text").distinct()
    return feed.join(named, ["status_id", "text"], "left_semi")


def start_feed_landing(spark: SparkSession, feed_dir: str, terms: DataFrame, landing_dir: str,
                       checkpoint_dir: str, max_rows: int = 100, feed_format: str = "parquet",
                       max_files: int = MAX_FILES, **trigger) -> StreamingQuery:
    """Keep statuses naming a tracked term and land them as JSON-lines files of at most
    ``max_rows`` rows, with times as epoch milliseconds and explicit nulls."""
    use_utc(spark)
    term_list = bounded_terms(terms)

    def keep(batch: DataFrame) -> DataFrame:
        return naming_terms(batch, terms, term_list).select(
            "status_id", F.unix_millis("created_at").alias("created_ms"), "screen_name", "lang", "text"
        )

    return sinks.start_bounded_files(status_stream(spark, feed_dir, feed_format, max_files), landing_dir, checkpoint_dir,
                                     max_rows, transform=keep, options={"ignoreNullFields": False}, **trigger)


def read_landed_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landed feed files read back."""
    cols = ("status_id", "created_ms", "screen_name", "lang", "text")
    return spark.read.schema(
        "status_id bigint, created_ms bigint, screen_name string, lang string, text string"
    ).json(landing_dir).select(*cols)
