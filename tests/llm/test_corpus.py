"""The stages of the corpus pipeline, one after another."""

from __future__ import annotations

import pytest

import corpus_pipeline


def documents(spark, rows):
    """Made-up documents (doc_id, text)."""
    return spark.createDataFrame([(i, t, "en", "src0", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_repeated_rows_leave_one_document(spark):
    long, other, short = (" ".join(f"{name}{k}" for k in range(n)) for name, n in (("long", 100), ("other", 100), ("short", 8)))
    docs = documents(spark, [(1, long), (1, long), (None, long), (2, short), (2, short), (None, other), (None, other)])
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    left = corpus_pipeline.drop_repeated_passages(spark, unique, "")
    assert {(r["doc_id"], r["text"]) for r in left.collect()} == {(1, long), (2, short), (None, other)} and left.count() == 3


@pytest.fixture()
def many_files(spark):
    """Small partitions stay apart, so that a stage is written as several files."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def test_sequences_follow_the_mix(spark, scratch, many_files):
    # Each document fills more than half a sequence, and none more than one.
    docs = documents(spark, [(i, "a b " * (1_100 + 20 * i)) for i in range(40)])
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    assert len(mixed.inputFiles()) > 1
    sequences = corpus_pipeline.pack_sequences(spark, mixed, "").orderBy("sequence_id").collect()
    assert [r["doc_id"] for r in sequences] == [r["doc_id"] for r in mixed.orderBy("mix_position").collect()]


def test_short_passages_of_over_50_words_go(spark):
    # Of the passages that two documents share, one has 51 short words, parted differently, and one has 30 longer ones.
    many, few = ["a", "b", "c"] * 17, " ".join(f"word{k}" for k in range(30))
    docs = documents(spark, [(i, f"start{i} {' \t'[i].join(many)} middle{i} {few} end{i}") for i in range(2)])
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert left == {i: f"start{i}  middle{i} {few} end{i}" for i in range(2)}


def test_cut_words_do_not_count(spark):
    # 49 whole words that two documents share, between two words of which they share a part.
    shared = " ".join(f"word{k}" for k in range(49))
    docs = documents(spark, [(i, f"{i}begin {shared} end{i}") for i in range(2)] + [(2, None), (3, " ")])
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert left == {0: f"0begin {shared} end0", 1: f"1begin {shared} end1", 2: "", 3: " "}


def test_every_stage_takes_an_empty_table(spark):
    docs = documents(spark, [(1, "text")]).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0, name
