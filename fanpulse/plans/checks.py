"""Jobs that question the reports: how good projections were, which days are missing, and what goes with engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanpulse.functions import day_of, hashtags, month_of
from fanpulse.operators.lookups import small_side
from fanpulse.operators.trends import COUNTERS, monthly_means
from fanpulse.plans.common import originals_of, stored_posts_of, table

FIRST_DAY, LAST_DAY = "2019-01-01", "2020-11-30"


def projection_backtest_job(spark: SparkSession, tables_dir: str, horizon: int = 2) -> DataFrame:
    """How far the least-squares projection would have been off in every past month, beside repeating the last mean.

    Only monthly means go into it, so every month is judged by what was known then.
    """
    means = monthly_means(originals_of(spark, tables_dir, ("account", "created_at", *COUNTERS)))
    each = means.select("account", "x", F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(s).alias("y")) for c, s in COUNTERS.items()])).alias("m")).select("account", "x", "m.*").where("y is not null")
    months = Window.partitionBy("account", "metric").orderBy("x")
    known = months.rowsBetween(Window.unboundedPreceding, 0)
    tests = None
    for h in range(1, horizon + 1):
        later = each.select("account", "metric", F.lit(h).alias("horizon"), "x", "y", F.count("y").over(known).alias("n"),
                            F.regr_slope("y", "x").over(known).alias("b"), F.regr_intercept("y", "x").over(known).alias("a"),
                            F.max("y").over(months.rangeBetween(h, h)).alias("actual"))
        tests = later if tests is None else tests.unionByName(later)
    return tests.where("n >= 2 and actual is not null").groupBy("account", "metric", "horizon").agg(
        F.count("*").alias("tests"), F.avg(F.abs(F.col("a") + F.col("b") * (F.col("x") + F.col("horizon")) - F.col("actual"))).alias("line_error"),
        F.avg(F.abs(F.col("y") - F.col("actual"))).alias("naive_error"))


def collection_gaps_job(spark: SparkSession, tables_dir: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """The runs of days that each account's stored posts cover, and those that they miss."""
    posts = stored_posts_of(spark, tables_dir, ("account", "id", "created_at")).select("account", "id", day_of("created_at").alias("day"))
    posts = posts.where(F.col("id").isNotNull() & F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).distinct()
    days = table(spark, tables_dir, "accounts").select("account", F.explode(F.sequence(
        F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day"))
    days = days.join(posts.select("account", "day", F.lit(True).alias("has_posts")).distinct(), ["account", "day"], "left").fillna(False, ["has_posts"])
    # Within a run, the day's number and its number among days of its kind grow alike.
    number = lambda *kind: F.row_number().over(Window.partitionBy("account", *kind).orderBy("day"))
    runs = days.select("*", (number() - number("has_posts")).alias("run"))
    counted = posts.join(small_side(runs.where("has_posts")), ["account", "day"]).groupBy("account", "run").agg(F.countDistinct("id").alias("posts"))
    found = runs.groupBy("account", "has_posts", "run").agg(F.min("day").alias("from_day"), F.max("day").alias("to_day"), F.count("*").cast("int").alias("days"))
    counted = counted.withColumn("has_posts", F.lit(True))
    return found.join(counted, ["account", "has_posts", "run"], "left").select(
        "account", "from_day", "to_day", "days", "has_posts", F.coalesce("posts", F.lit(0)).alias("posts"))


def hashtag_lift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more engagement the posts with a hashtag had than is usual for the account in the same month."""
    value = F.coalesce("retweet_count", F.lit(0)) + F.coalesce("favorite_count", F.lit(0))
    posts = originals_of(spark, tables_dir, ("account", "created_at", "text", "retweet_count", "favorite_count")).select(
        "account", month_of("created_at").alias("month"), value.alias("engagement"), "text")
    name = lambda token: F.lower(F.regexp_extract(token, r"^#([\p{L}\p{Nd}_]*)", 1))
    tags = F.filter(F.array_distinct(F.transform(hashtags("text"), name)), lambda t: t != "")
    tagged = posts.select("account", "month", "engagement", F.explode(tags).alias("hashtag"))
    # Posts are added up per month before they meet the month's mean.
    sums = tagged.groupBy("account", "month", "hashtag").agg(F.count("*").alias("posts"), F.sum("engagement").alias("engagement"))
    usual = posts.groupBy("account", "month").agg(F.avg("engagement").alias("usual")).withColumnsRenamed({"account": "_account", "month": "_month"})
    found = sums.join(small_side(usual), F.col("account").eqNullSafe(F.col("_account")) & (F.col("month") == F.col("_month")))
    return found.groupBy("account", "hashtag").agg(
        F.sum("posts").alias("posts"), F.try_divide(F.sum("engagement"), F.sum(F.col("usual") * F.col("posts"))).alias("lift"))
