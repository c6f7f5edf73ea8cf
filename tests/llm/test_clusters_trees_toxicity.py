"""Clusters, the tree of conversation prefixes, and toxicity against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fanpulse.llm import prefixes, toxicity
from fanpulse.llm.centroids import cluster
from fanpulse.llm.prefixes import prefix_tree
from fanpulse.llm.toxicity import Automaton, Term, ToxicityModel


def plain_clusters(rows, clusters, rounds):
    """Lloyd's rounds in whole numbers, every vector with every centroid."""
    ids, x = [i for i, _ in rows], np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    hashes = [hashlib.sha256(f"2:{i}".encode()).hexdigest() for i in ids]
    c = x[sorted((k for k in range(len(ids)) if ids[k] is not None), key=lambda k: (hashes[k], x[k].tolist()))[:clusters]].copy()
    distances = lambda: np.stack([((x - centroid) ** 2).sum(axis=1) for centroid in c], axis=1)
    for _ in range(rounds):
        nearest = distances().argmin(axis=1)
        for k in set(nearest.tolist()):
            c[k] = x[nearest == k].sum(axis=0) // (nearest == k).sum()
    return ids, distances().argmin(axis=1), distances().min(axis=1), c


def test_clusters_equal_brute_force(spark):
    draw = np.random.default_rng(11)
    x = draw.normal(size=(600, 24)) * np.linspace(3, 0.1, 24) + 4 * draw.integers(0, 5, 600)[:, None]
    x[50:90] = x[50]  # one vector many times: ties
    rows = [(None if i == 7 else i, v.tolist()) for i, v in enumerate(x)] + [(3, x[3].tolist())]
    odd = [(900, None), (901, [0.0]), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1e30] * 24)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, cluster int")
    ids, nearest, distance, c = plain_clusters(rows, 12, 4)
    got = cluster(vectors, clusters=12, rounds=4, dimensions=24).collect()
    digests = [hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for v in c]
    want = [(str(i), k, d, distance[nearest == k].sum(), distance.sum(), digests[k]) for i, k, d in zip(ids, nearest, distance)]
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(want)
    assert len(cluster(vectors.where("vec_id < 3"), 12, 2, 24).collect()) == 3
    assert cluster(vectors.limit(0), 12, 2, 24).count() == cluster(vectors.where("vec_id is null"), 12, 2, 24).count() == 0


def plain_tree(chats):
    members, children = defaultdict(list), defaultdict(set)
    for key, turns in chats:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((key, len(turns) == d))
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    least = {n: min(k for k, _ in m) for n, m in members.items()}
    leaves, saved = {}, {}
    for n in sorted(members, key=len, reverse=True):
        leaves[n] = sum(leaves[c] for c in children[n]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        saved[n] = sum(saved[c] for c in children[n]) + (len(members[n]) - 1) * words
    return sorted((least[n], len(n), least[n[:-1]] if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(str(k) for k in sorted(k for k, ends in m if ends)).encode()).hexdigest())
                  for n, m in members.items())


@pytest.mark.parametrize("many_branches", [1_000, 1])
def test_prefix_tree_equals_brute_force(spark, monkeypatch, many_branches):
    # Made-up chats over few different turns, so that many share beginnings; a third are one and the same.
    monkeypatch.setattr(prefixes, "MANY_BRANCHES", many_branches)
    monkeypatch.setattr(prefixes, "RANGE_BITS", 4)
    draw = random.Random(5)
    turn = lambda: (draw.choice(["user", "", "1:user"]), draw.choice(["", "hello there", "a\tb  c", "user", "é"]))
    chats = [(i * 7 - 300, [("user", "hi"), ("bot", "hi you")] if i % 3 == 0 else [turn() for _ in range(draw.randrange(5))]) for i in range(150)]
    rows = [(k, [(r or None, t or None) for r, t in turns] or None, "x") for k, turns in chats] + [(None, [("user", "lost")], "x")]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, depth string")
    got = sorted(tuple(-1 if v is None else v for v in r) for r in prefix_tree(table).collect())
    assert got == plain_tree(chats)
    assert prefix_tree(table.limit(0)).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_automaton_finds_all_words_within_the_edits():
    # Made-up terms: whole words with 0, 1 and 2 edits, and one beginning.
    terms = [Term("abba", True, 1), Term("bacab", True, 1), Term("abcabcabca", True, 1), Term("ccb", False, 1)]
    automaton = Automaton(terms)
    draw = random.Random(3)
    words = ["".join(draw.choice("abcx") for _ in range(draw.randrange(1, 8))) for _ in range(3000)]
    for _ in range(1000):  # terms with a few changes
        word = list(draw.choice(terms).text)
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(word))
            word[at] = draw.choice(["", "x", "a", word[at] + "b"])
        words.append("".join(word) or "a")
    ends = np.cumsum([len(w) for w in words])
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    found, _ = automaton.match(codes, ends - [len(w) for w in words], ends)
    want = [i for i, w in enumerate(words) if w.startswith("ccb") or any(t.whole and edits(w, t.text) <= t.edits for t in terms)]
    assert found.tolist() == want


def test_quotations_and_proper_words_are_no_abuse():
    model = ToxicityModel([Term("grumbler", True, 1.0)], frozenset(["grumbles"]))
    kinds = lambda text: [kind for _, _, kind, _ in model.matches([text])]
    assert kinds("You Grumbler, you grumbIer!") == [0, 1]
    assert kinds('He was called "grumbler" by them. She said “what a grumbler” he is') == [2, 2]
    assert kinds("the dog grumbles and tumbler") == [] and kinds("") == [] == [k for *_, k, _ in model.matches([None])]


def test_toxic_texts_are_found_though_misspelled(spark, odd_docs):
    # Made-up texts: every fifth one has one of two made-up insults, in some of them misspelled.
    draw = random.Random(9)
    rows = []
    for i in range(600):
        words = ["".join(draw.choice("etaoinshr") for _ in range(draw.randrange(2, 9))) for _ in range(60)]
        if i % 5 == 0:
            for at in draw.sample(range(60), 3):
                words[at] = draw.choice(["gruzzlewump", "Blimpfog", "blimpfog!"]) if i < 500 else "gruzzlewunp"
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 400"))
    assert {"gruzzlewump", "blimpfog"} <= {t.text for t in model.terms}
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs.select("doc_id", "text"), model).collect()}
    assert all((scores[i] >= 0.7) == bool(y) for i, _, y in rows if i < 500)
    least_misspelled = min(scores[i] for i, _, y in rows if i >= 500 and y)
    assert least_misspelled >= max(scores[i] for i, _, y in rows if not y)
    odd = {r["doc_id"]: r["score"] for r in toxicity.score(odd_docs, model).collect()}
    assert odd[0] == odd[1] == odd[2] and all(0 <= s <= 1 for s in odd.values()) and len(odd) == odd_docs.count()


def test_toxicity_without_labels(spark, odd_docs):
    labels = odd_docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    for docs in (odd_docs, odd_docs.limit(0)):
        scored = toxicity.score(docs, toxicity.train(docs, labels))
        assert {r["score"] for r in scored.collect()} <= {0.5} and scored.count() == docs.count()
    assert toxicity.train(odd_docs, odd_docs.select("doc_id", F.lit(0).alias("toxic"))).terms == []
