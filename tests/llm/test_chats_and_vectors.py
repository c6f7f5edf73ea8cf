from __future__ import annotations

import hashlib
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fanpulse.llm.chat import chat_digests, format_chats, read_learned, read_turns
from fanpulse.llm.components import connected_components
from fanpulse.llm.neighbours import Hashing, nearest, probing

# Made-up chat turns with control strings, backslashes, nulls and a role twice in a row.
TURNS = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "a<\\s>b<s><|im_end|>\\"), (1, 2, "assistant", "<"),
         (1, 3, "user", None), (2, 5, None, "x"), (2, None, "assistant", "first"), (2, 5, None, "x")]


def test_chats_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in format_chats(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_learned().alias("learned")).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [(r, t or "") for _, _, r, t in TURNS[:4]]
    assert got[1]["learned"] == [TURNS[1][3], TURNS[2][3]]
    assert got[1]["formatted"].count("<|im_start|>") == 3
    assert [tuple(t) for t in got[2]["turns"]] == [("assistant", "first"), ("", "x"), ("", "x")]
    assert format_chats(turns.limit(0)).count() == 0


def test_digests_are_those_of_the_turns(spark):
    # Made-up chat: many turns, with a role twice in a row and characters of several bytes.
    rows = [(1, i, "assistant" if i % 3 else "user", f"é {i} </s>") for i in range(3000)]
    got = chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    learned = "".join(t for *_, r, t in rows if r == "assistant")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got)[:5] == (1, 3000, digest("".join(f"{r}\n{t}\n" for *_, r, t in rows)), len(learned), digest(learned))


@pytest.mark.parametrize("n", [1000, 9000])
def test_neighbours_are_found(spark, n):
    random = np.random.default_rng(3)
    x = random.normal(size=(n, 16)) * random.uniform(0.5, 1.5, (n, 1))
    x[100:160] = x[100]  # equal vectors: ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(vectors, F.col("vec_id") % 100 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, n, 100))
    hits = 0
    for q, near in found.items():
        scores = (x * x[q]).sum(axis=1)
        assert all(np.isclose(s, scores[i], rtol=1e-12) for i, s in near) and q not in dict(near) and len(near) == 10
        assert near == sorted(near, key=lambda n: (-n[1], n[0]))
        scores[q] = -np.inf
        hits += len(set(dict(near)) & set(np.argsort(-scores, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    everything = nearest(vectors.where("vec_id < 200"), F.col("vec_id") == 7, k=199)
    assert {r["vec_id"] for r in everything.collect()} == {*range(200)} - {7}  # no cells nearby hold so many
    few = nearest(vectors.where("vec_id < 5"), F.lit(True)).groupBy("query_id").count().collect()
    assert [r["count"] for r in few] == [4] * 5
    assert nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(90, 80), (90, 90)], "a long, b long"))
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 90: 80}


def test_looking_for_the_cells_of_many_queries_takes_little_memory():
    hashing = Hashing(dimensions=8, projections=8, largest=1.0, radius=1.0, regions=10)
    vectors = np.random.default_rng(3).normal(size=(2_000, 8))
    batch = pa.RecordBatch.from_arrays([pa.array(range(2_000)), pa.array(vectors.tolist())], ["id", "vector"])
    tracemalloc.start()
    regions = [(r, i) for out in probing(iter([batch]), hashing) for r, i in zip(out["region"].to_pylist(), out["id"].to_pylist())]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {i for _, i in regions} == set(range(2_000)) and len(regions) <= 2_000 * hashing.regions * hashing.tables
    assert peak < 200e6  # chances of all cells for all queries at once take over 500 MB
