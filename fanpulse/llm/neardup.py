"""Near-duplicate documents by a chosen-path similarity join over word-shingle sets.

In each of several independent trees a document follows minwise tokens of its set: the root sends it to the
node of one token. Nodes that stay small are compared exhaustively on the full sets. Larger ones branch
again, now along two tokens for each document, so that similar documents don't get separated more often the
deeper they go. Documents with equal sets are one from the start, and a node yields links that connect
what is similar in it, not all of its pairs.

A node too large for one task is first dealt into pieces, which connects large groups of copies cheaply. What
that may have missed is then found by an exact join of the documents of all such nodes: with the shingles of each
set in one common order, similar sets share one of their first, so documents that do and aren't connected yet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanpulse.llm.components import connected_components
from fanpulse.llm.hashing import slices
from fanpulse.llm.shingles import shingle_sets
from fanpulse.session import work_dir

TREES = 6
#: Tokens that a document follows at each level of a tree.
BRANCHES = (1, 2)
#: Documents of a node that needs no further branching.
SMALL_NODE = 256
#: Documents that are compared in one task; a node of the last level that has more is split, and
#: a few of its documents take part in every piece.
MOST_COMPARED, SHARED = 4_000, 16
#: Counters by which shingles are ordered from rare to frequent; those that share one count as equally frequent.
COUNTERS = 1 << 20
PER_TREE = sum(BRANCHES)
FACTORS = np.random.default_rng(5).integers(0, 1 << 63, TREES * PER_TREE, np.uint64) * np.uint64(2) + np.uint64(1)


def summarise(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (id, text): the size of its set, a hash of the set, and its minwise tokens."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, sums, tokens = [], [], []
            for shingles in shingle_sets(batch.column(1).cast(pa.binary()).to_pylist()):
                sizes.append(len(shingles))
                sums.append(np.add.reduce(shingles, dtype=np.uint64).astype(np.int64))
                tokens.append((FACTORS[:, None] * shingles).min(axis=1).view(np.int64) if len(shingles) else np.zeros(len(FACTORS), np.int64))
            flat = np.concatenate(tokens) if tokens else np.zeros(0, np.int64)
            offsets = pa.array(np.arange(len(tokens) + 1, dtype=np.int32) * len(FACTORS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(flat))],
                ["id", "n_shingles", "set_hash", "tokens"])

    return docs.mapInArrow(each, "id long, n_shingles long, set_hash long, tokens array<long>")


def nodes(sets: DataFrame, percent: int) -> DataFrame:
    """Where the trees bring documents (id, n_shingles, tokens) together: id, the node and piece of a comparison, and whether the node is split.

    Documents of a small node stay out of it if no other one there is near enough in size to be similar.
    """
    rows = sets.select("id", "n_shingles", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.slice("tokens", t * PER_TREE + 1, PER_TREE))).alias("tree", "tokens"))
    rows = rows.withColumn("node", F.col("tree").cast("long"))
    by_size = Window.partitionBy("node").orderBy("n_shingles", "id")
    ready, used = [], 0
    for level, branches in enumerate(BRANCHES):
        paths = F.array_distinct(F.array(*[F.xxhash64("node", F.lit(k), F.get("tokens", F.lit(k))) for k in range(used, used + branches)]))
        rows = rows.select("id", "n_shingles", "tree", "tokens", F.explode(paths).alias("node"))
        counts = rows.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        rows = rows.join(counts, "node")
        used += branches
        if level < len(BRANCHES) - 1:
            ready.append(rows.where(F.col("size") <= SMALL_NODE).select("*", (
                (100 * F.lag("n_shingles").over(by_size) >= percent * F.col("n_shingles"))
                | (percent * F.lead("n_shingles").over(by_size) <= 100 * F.col("n_shingles"))).alias("comparable")))
            rows = rows.where(F.col("size") > SMALL_NODE).drop("size")
    for others in ready:
        rows = rows.unionByName(others.where("comparable").drop("comparable"))
    pieces = F.ceil(F.col("size") / MOST_COMPARED)
    own = F.array(F.pmod(F.xxhash64("id", "tree"), pieces))
    shared = F.pmod(F.xxhash64("id"), F.col("size")) < SHARED
    return rows.select("id", "node", F.explode(F.when(shared, F.sequence(F.lit(0).cast("long"), pieces - 1)).otherwise(own)).alias("piece"),
                       (pieces > 1).alias("split"))


def frequencies(docs: DataFrame) -> np.ndarray:
    """About how many of ``docs`` (id, text) have the shingles of each counter; those rare in every task count as 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches):
            shingles = np.concatenate([*shingle_sets(batch.column(1).cast(pa.binary()).to_pylist())])
            counts += np.bincount((shingles % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        several = np.flatnonzero(counts > 1)
        yield pa.RecordBatch.from_arrays([pa.array(several), pa.array(counts[several])], ["counter", "n"])

    found = docs.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(COUNTERS, np.int64)
    out[found["counter"].to_numpy()] = found["n"].to_numpy()
    return out


def exact_places(docs: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Nodes and pieces (id, node, piece) in which all similar ``docs`` (id, text) of different ``components`` meet.

    Two similar sets have at least percent / (100 + percent) of their joint size in common. So one of the first shingles
    of the smaller set is among the first of the larger, where the smaller one needs fewer of them.
    """
    frequency = frequencies(docs)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, found, as_smaller = [], [], []
            for i, shingles in enumerate(shingle_sets(batch.column(1).cast(pa.binary()).to_pylist())):
                n = len(shingles)
                order = np.lexsort((shingles, frequency[(shingles % np.uint64(COUNTERS)).astype(np.int64)]))
                first = shingles[order[: n + 1 + -percent * n // 100]]
                rows.append(np.full(len(first), i))
                found.append(first.view(np.int64))
                as_smaller.append(np.arange(len(first)) < n + 1 + -2 * percent * n // (100 + percent))
            rows = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(2).take(rows), pa.array(np.concatenate(found)), pa.array(np.concatenate(as_smaller))],
                ["id", "component", "node", "smaller"])

    path = work_dir(docs.sparkSession, "first-shingles")
    docs.join(components.withColumnRenamed("node", "id"), "id", "left").select("id", "text", F.coalesce("component", "id")).mapInArrow(
        first_shingles, "id long, component long, node long, smaller boolean").write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    # Documents of one component need no comparison with each other. So the largest one of each group only meets the others.
    sizes = rows.groupBy("node", "component").agg(F.count("*").alias("n"), F.count_if("smaller").alias("n_smaller"))
    groups = sizes.groupBy("node").agg(F.sum("n").alias("size"), F.sum("n_smaller").alias("n_smaller"), F.max(F.struct("n", "component")).alias("largest"))
    groups = groups.where("size > largest.n and n_smaller > 0").select(
        "node", F.col("largest.component").alias("family"), F.col("largest.n").alias("n_family"), (F.col("size") - F.col("largest.n")).alias("n_others"))
    rows = rows.join(groups, "node")
    one_task = F.col("n_family") + F.col("n_others") <= MOST_COMPARED
    blocks = lambda n: F.ceil(n / (MOST_COMPARED // 2))
    rows = rows.withColumns({"others": F.when(one_task, 1).otherwise(blocks(F.col("n_others"))), "families": blocks(F.col("n_family")),
                             "in_family": F.col("component") == F.col("family"), "dealt": F.xxhash64("id")})
    own = F.when(one_task, 0).when(F.col("in_family"), F.col("others") + F.pmod("dealt", "families")).otherwise(F.pmod("dealt", "others"))
    last = F.when(one_task, 0).when(F.col("in_family"), F.col("others") - 1).otherwise(F.col("others") + F.col("families") - 1)
    rows = rows.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))))
    return rows.select("id", "node", (F.least("block", "other") * (F.col("others") + F.col("families")) + F.greatest("block", "other")).alias("piece"))


def similar_in_node(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all documents of a node that are similar, directly or through others.

    A document that is already connected is compared only with those that aren't yet.
    """
    sizes = np.array([len(s) for s in sets])
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    members = np.split(flat, np.cumsum(sizes)[:-1])
    present = np.zeros(len(distinct), bool)
    left = np.arange(len(ids))
    reached: list[int] = []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        i = reached.pop()
        near = left[(100 * sizes[left] >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes[left])]
        if not len(near):
            continue
        present[members[i]] = True
        starts = np.cumsum(sizes[near]) - sizes[near]
        common = np.add.reduceat(present[np.concatenate([members[j] for j in near])], starts, dtype=np.int64)
        present[members[i]] = False
        found = near[100 * common >= percent * (sizes[near] + sizes[i] - common)]
        yield from ((ids[i], ids[j]) for j in found)
        reached += found.tolist()
        left = np.setdiff1d(left, found, assume_unique=True)


def packed(shingles: np.ndarray) -> bytes:
    """The upper five bytes of each hash; two shingles of a pair of documents agree in them by chance once in 10**12."""
    return np.ascontiguousarray(shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:]).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def find_links(docs: DataFrame, where: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the ids that meet in a node, confirmed on the full sets of ``docs`` (id, text)."""
    places = where.groupBy("id").agg(F.collect_set(F.xxhash64("node", "piece")).alias("places"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array([packed(s) for s in shingle_sets(batch.column(1).cast(pa.binary()).to_pylist())], pa.binary())
            repeats = pc.list_parent_indices(batch.column(2))
            for first in range(0, len(repeats), 2_000):  # large sets go to many places: in small batches
                part = repeats[first : first + 2_000]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).flatten()[first : first + 2_000], batch.column(0).take(part), found.take(part)], ["place", "id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingles in by_place(batches):
            links = list(similar_in_node(np.array(ids), [unpacked(s) for s in shingles], percent))
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    placed = docs.join(places.hint("shuffle_hash"), "id").select("id", "text", "places").mapInArrow(
        sets, "place long, id long, shingles binary")
    return placed.repartition("place").sortWithinPartitions("place").mapInArrow(compare, "a long, b long")


def by_place(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """The other two columns of each run of rows with one place; a run may go over several batches."""
    place, ids, shingles = None, [], []
    for batch in batches:
        places = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(places[1:] != places[:-1]) + 1).tolist(), len(places)]
        for first, end in zip(cuts[:-1], cuts[1:]):
            if end > first:
                if places[first] != place:
                    if len(ids) > 1:
                        yield ids, shingles
                    place, ids, shingles = places[first], [], []
                ids += batch.column(1)[first:end].to_pylist()
                shingles += batch.column(2)[first:end].to_pylist()
    if len(ids) > 1:
        yield ids, shingles


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """``key``, n_shingles, component_id and kept for every row of ``docs``.

    Documents are linked if their sets of five-word shingles have at least ``percent`` % in common.
    ``component_id`` is the smallest key reachable over links, and ``kept`` marks the row that has it. A text
    without words, or null, is linked with nothing. Keys are whole numbers; rows that repeat a key are taken as
    copies of one document if their texts are equal. A row without a key is linked with nothing: it is kept, and its
    ``component_id`` is null. A pair at the threshold is found with a chance of over 99.9 %.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    summary = summarise(rows)
    path = work_dir(docs.sparkSession, "shingle-summaries")
    summary.write.parquet(path)
    summary = docs.sparkSession.read.parquet(path)
    classes = summary.where("n_shingles > 0 and id is not null").groupBy("n_shingles", "set_hash").agg(F.min(F.struct("id", "tokens")).alias("least"))
    path = work_dir(docs.sparkSession, "nodes")
    nodes(classes.select("n_shingles", "least.*"), percent).write.parquet(path)
    where = docs.sparkSession.read.parquet(path)
    components = connected_components(find_links(rows, where, percent))
    split = where.where("split").select("id").distinct()
    if not split.isEmpty():
        places = exact_places(rows.join(split.hint("shuffle_hash"), "id"), components, percent)
        known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = connected_components(known.unionByName(find_links(rows, places, percent)))
    members = classes.select("n_shingles", "set_hash", F.col("least.id").alias("node")).join(components, "node", "left").select(
        "n_shingles", "set_hash", F.coalesce("component", "node").alias("component"))
    joined = summary.select("id", "n_shingles", "set_hash").join(members, ["n_shingles", "set_hash"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return joined.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
