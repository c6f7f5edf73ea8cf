"""Interleaving of sources in proportion to target weights, by Pfair scheduling of blocks.

Each source is cut into blocks of equally many documents. In every cycle a source is due as many blocks
as its share, or what it has left. If c of the cycle's C blocks are its own, its k-th (from 0) is released
at place floor(k * C / c) and due by place ceil((k + 1) * C / c). Filling each place with the released
block that is due first keeps every source less than one block from its proportion at every place.
Cycles with the same needs have the same layout, and there are at most two new ones for each source that
runs out, so only those are laid out, whatever the number of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sources that can be mixed; their layouts go to every task.
MOST_SOURCES = 1_000
#: Parts in which a source is numbered, so that a large source isn't numbered by one task.
BUCKETS = 1_024


def _layouts(totals: DataFrame) -> DataFrame:
    """Per source: its share, and the phases of the mix as (from_cycle, first_place, length, places)."""
    everything = totals.agg(F.sort_array(F.collect_list(F.struct("_source", "_share", "_blocks"))).alias("s"))
    everything = everything.where(F.assert_true(
        F.size("s") <= MOST_SOURCES, F.lit(f"more than {MOST_SOURCES} sources to mix")).isNull())
    changes = everything.select("s", F.explode(F.expr("""
        array_distinct(flatten(transform(s, x -> array(0L, x._blocks div x._share,
                                                       (x._blocks + x._share - 1) div x._share))))
    """)).alias("from_cycle"))
    in_order = Window.orderBy("from_cycle")
    phases = changes.withColumn("to_cycle", F.lead("from_cycle").over(in_order)).where("to_cycle is not null")
    phases = phases.withColumn("need", F.expr(
        "transform(s, x -> greatest(0L, least(x._share, x._blocks - x._share * from_cycle)))"))
    phases = phases.withColumn("length", F.expr("aggregate(need, 0L, (a, c) -> a + c)"))
    phases = phases.withColumn("first_place", F.coalesce(F.sum(F.expr("(to_cycle - from_cycle) * length")).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    phases = phases.withColumn("dealt", F.expr("""
        aggregate(sequence(0L, length - 1),
            struct(transform(need, c -> 0L) as done, cast(array() as array<int>) as places),
            (a, place) -> transform(
                array(array_min(filter(
                    transform(need, (c, i) -> if(a.done[i] < c and a.done[i] * length div c <= place,
                                                 struct(((a.done[i] + 1) * length + c - 1) div c as due, i as i), null)),
                    x -> x is not null)).i),
                chosen -> struct(transform(a.done, (d, i) -> if(i = chosen, d + 1, d)) as done,
                                 concat(a.places, array(chosen)) as places))[0],
            a -> a.places)
    """))
    by_source = phases.select("from_cycle", "first_place", "length", "dealt", F.posexplode("s").alias("i", "x")).select(
        "x._source", "x._share", F.struct("from_cycle", "first_place", "length", F.expr(
            "filter(transform(dealt, (d, place) -> if(d = i, place, null)), p -> p is not null)").alias("places")).alias("phase"))
    return by_source.groupBy("_source", "_share").agg(F.sort_array(F.collect_list("phase")).alias("_phases"))


def interleave(docs: DataFrame, shares: dict[str, int], other_share: int = 1, key: str = "doc_id",
               source: str = "source", block_docs: int = 100) -> DataFrame:
    """``docs`` with ``mix_position``: their order in the mix, increasing, with gaps after short last blocks.

    ``shares`` are positive whole numbers; sources without one get ``other_share``. Every row is kept: when
    a source runs out, the others go on in their own proportions. A null source counts as one source with
    the empty name. Within a source the order is a hash order of ``key``; rows with equal keys stand
    together. A column that is already named ``mix_position`` is replaced.
    """
    if min([other_share, *shares.values()]) < 1:
        raise ValueError("shares must be positive")
    given = F.create_map(*[F.lit(x) for pair in (shares or {"": other_share}).items() for x in pair])
    hashed = F.xxhash64(F.col(key))
    # The document travels as one column, so that its names can't clash with those used here.
    kept = [c for c in docs.columns if c != "mix_position"]
    docs = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_document"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_source"),
        F.col(key).alias("_key"), hashed.alias("_hash"), F.pmod(hashed, F.lit(BUCKETS)).alias("_bucket"))
    counts = docs.groupBy("_source", "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("_source", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    totals = counts.groupBy("_source").agg(F.expr(f"(sum(_n) + {block_docs - 1}) div {block_docs}").alias("_blocks"))
    totals = totals.withColumn("_share", F.coalesce(given[F.col("_source")], F.lit(other_share)).cast("long"))
    numbered = docs.join(firsts, ["_source", "_bucket"]).withColumn("_number", F.col("_first") - 1 + F.row_number().over(
        Window.partitionBy("_source", "_bucket").orderBy("_hash", "_key")))
    placed = numbered.join(F.broadcast(_layouts(totals)), "_source")
    placed = placed.withColumn("_block", F.expr(f"_number div {block_docs}"))
    placed = placed.withColumn("_phase", F.expr("element_at(filter(_phases, p -> p.from_cycle <= _block div _share), -1)"))
    position = F.expr(f"""
        (_phase.first_place + (_block div _share - _phase.from_cycle) * _phase.length
         + _phase.places[cast(_block % _share as int)]) * {block_docs} + _number % {block_docs}
    """)
    return placed.select(*[F.col("_document")[c].alias(c) for c in kept], position.alias("mix_position"))
