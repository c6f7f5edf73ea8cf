"""Counts of what happens shortly before and after given points in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counts_around(points: DataFrame, events: DataFrame, by: str, minutes: int = 10, key: Sequence[str] = ("id",), time: str = "time") -> DataFrame:
    """For every point (``key``, ``by``, ``time``) the events (``by``, ``time``) of its group in the ``minutes`` before
    and after it, as ``before`` and ``after``.

    The start and the end of the whole interval belong to it; events at exactly the point's time count on neither side.
    Points and events without a time or group take no part.

    No point is paired with its events. Time is cut into slots as long as the interval, so each side of it is the end of one
    slot and the start of another. A running count over a slot answers that for every point in it. Events of equal
    time are added up first, so a slot of a busy group is of bounded size, and the group is divided among tasks by time.
    """
    span = minutes * 60_000_000
    micros = F.unix_micros(time)
    counted = events.where(F.col(by).isNotNull() & F.col(time).isNotNull()).groupBy(by, micros.alias("at")).agg(F.count("*").alias("n"))
    # At equal times, a question with order 0 comes before the events and one with order 2 after them.
    question = lambda side, at, order, from_end: F.struct(
        F.lit(side).alias("side"), at.alias("at"), F.lit(order).alias("order"), F.lit(from_end).alias("from_end"))
    asked = points.where(F.col(by).isNotNull() & F.col(time).isNotNull()).select(*key, by, time, F.explode(F.array(
        question("before", micros - span, 0, True), question("before", micros, 0, False),
        question("after", micros, 2, True), question("after", micros + span, 2, False))).alias("q"))
    rows = asked.select(*key, by, time, "q.*", F.lit(0).cast("long").alias("n")).unionByName(
        counted.withColumn("order", F.lit(1)), allowMissingColumns=True)
    slot = Window.partitionBy(by, F.floor(F.col("at") / span))
    up_to = F.sum("n").over(slot.orderBy("at", "order").rowsBetween(Window.unboundedPreceding, 0))
    answers = rows.select("*", F.when(F.col("from_end"), F.sum("n").over(slot) - up_to).otherwise(up_to).alias("found")).where("side is not null")
    side = lambda name: F.sum(F.when(F.col("side") == name, F.col("found")).otherwise(0)).alias(name)
    return answers.groupBy(*key, by, time).agg(side("before"), side("after"))
