"""The tree of shared beginnings of conversations: what a cache of prefixes would save, and where chats branch.

Equal conversations are collapsed into one sequence first, with its weight and a digest of who ends there. A sequence that
is the beginning of no other one is a leaf. Every sequence then counts towards all of its prefixes, which are known by
chained digests of their turns, so that no text is sent on.

A prefix belongs to the conversation with the smallest key that starts with it. Along a conversation these own prefixes are
the last ones, so each prefix is counted once for the prefixes above it by counting it with its owner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.llm.hashing import slices
from fanpulse.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Digest of the empty sequence, where the tree starts.
ROOT = bytes(16)
#: Width of the ranges of keys whose members are listed together.
RANGE_BITS = 12
#: Branches from which on a prefix is sent to all tasks, and such prefixes at most; beyond that, they need more branches.
MANY_BRANCHES, MOST_SENT = 1_000, 100_000


def paths(conversations: DataFrame, key: str, turns: str) -> DataFrame:
    """Per conversation the digests of its prefixes, from the empty one on, and the words from each one's last turn on."""
    part = lambda t, name: F.coalesce(t[name], F.lit(""))
    digest = lambda t: F.md5(F.concat(F.length(part(t, "role")).cast("string"), F.lit(":"), part(t, "role"), part(t, "text")))
    rows = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.coalesce(F.transform(turns, digest), F.array()).alias("digests"),
        F.coalesce(F.transform(turns, lambda t: F.regexp_count(part(t, "text"), F.lit(WORD))), F.array()).alias("words"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prefixes, words = [], []
            for digests, counts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                path = [ROOT]
                for d in digests:
                    path.append(hashlib.md5(path[-1] + d.encode()).digest())
                prefixes.append(path)
                words.append(np.cumsum([0, *counts][::-1])[::-1].tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prefixes, pa.list_(pa.binary())), pa.array(words, pa.list_(pa.int64()))], ["id", "path", "words_from"])

    return rows.mapInArrow(chain, "id long, path array<binary>, words_from array<long>")


def sequences(conversations: DataFrame) -> DataFrame:
    """The distinct sequences among ``paths``: ``last`` digest, smallest ``id``, ``weight``, and digest of all ids in order.

    The ids of a common sequence are joined range by range, and only these pieces pass through its one digest.
    """
    pieces = conversations.groupBy(F.element_at("path", -1).alias("last"), F.shiftright("id", RANGE_BITS).alias("range")).agg(
        F.min("id").alias("id"), F.count("*").alias("n"), F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first_id, weight, digest = None, 0, 0, None
        for batch in slices(batches):
            done = []
            for key, id_, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last:
                    if digest:
                        done.append((last, first_id, weight, digest.hexdigest()))
                    last, first_id, weight, digest = key, id_, 0, hashlib.sha256()
                weight += n
                digest.update((("," if weight > n else "") + ids).encode())
            yield finished(done)
        if digest:
            yield finished([(last, first_id, weight, digest.hexdigest())])

    return pieces.repartition("last").sortWithinPartitions("last", "range").select("last", "id", "n", "ids").mapInArrow(
        finish, "last binary, id long, weight long, ends_sha256 string")


def finished(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.binary(), pa.int64(), pa.int64(), pa.string())
    columns = zip(*rows) if rows else ((), (), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["last", "id", "weight", "ends_sha256"])


def prefix_tree(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for every distinct beginning of the ``conversations``, the empty one included.

    ``turns`` is an array of structs with ``role`` and ``text``; nulls in it count as empty, and so does a null array.
    Each row has its ``depth`` in turns and the smallest ``key`` of the conversations that begin so, as ``conv_id``; the two
    together are unique. ``parent_conv_id`` is that of the beginning one turn shorter. ``n_convs`` counts the conversations,
    ``n_children`` the next longer beginnings, and ``n_leaves`` those below that nothing continues. ``saved_tokens`` are the words
    that needn't be read again if each beginning below, this one included, is read once. ``ends_sha256`` is the digest
    of the keys, in order and joined by commas, of the conversations that end here.

    Conversations without a key take no part; rows that repeat a key count each. An empty table has no beginnings.
    """
    spark = conversations.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    chats = stored(paths(conversations, key, turns), "chat-paths")
    collapsed = stored(sequences(chats), "chat-sequences")
    whole = collapsed.join(chats.dropDuplicates(["id"]), "id").select("id", "last", "weight", "path", "words_from")

    # Whose each prefix is, and whether anything goes on from it.
    met = whole.select("id", F.size("path").alias("n"), F.posexplode("path").alias("depth", "node"))
    owners = stored(met.groupBy("node").agg(F.min("id").alias("id"), F.max(F.col("depth") < F.col("n") - 1).alias("goes_on")), "prefix-owners")
    leaves = whole.join(owners.where("goes_on").select(F.col("node").alias("last")), "last", "left_anti").select("id", F.lit(1).alias("leaf"))
    marked = whole.join(owners.groupBy("id").agg(F.count("*").alias("own")), "id", "left").join(leaves, "id", "left")

    marked = marked.select("*", (F.size("path") - F.coalesce("own", F.lit(0))).alias("first_own"))
    each = marked.select("id", "weight", "leaf", "path", "words_from", "first_own", F.posexplode("path").alias("depth", "node"))
    own_words = F.coalesce(F.get("words_from", F.greatest("depth", F.col("first_own").cast("int"))), F.lit(0))
    child = (F.col("depth") + 1 >= F.col("first_own")) & (F.col("depth") + 1 < F.size("path"))
    tree = stored(each.groupBy("node", F.get("path", F.col("depth") - 1).alias("parent"), F.col("depth").cast("long").alias("depth")).agg(
        F.min("id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count_if(child).alias("n_children"),
        F.count("leaf").alias("n_leaves"), F.sum(F.col("weight") * F.get("words_from", "depth") - own_words).alias("saved_tokens")), "prefix-tree")

    # Prefixes with very many branches are few, so all tasks can have them; the others are joined by a shuffle.
    many = max(MANY_BRANCHES, tree.count() // MOST_SENT)
    parents = tree.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded = F.broadcast(parents.where(F.col("n_children") > many).drop("n_children"))
    others = parents.where(F.col("n_children").between(1, many)).drop("n_children")
    rows = tree.join(crowded, "parent").unionByName(tree.join(crowded, "parent", "left_anti").join(others, "parent", "left"))
    ends = collapsed.select(F.col("last").alias("node"), "ends_sha256")
    return rows.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
