"""The training-data jobs over the stored tables, with their production settings."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.llm import language, quality, toxicity
from fanpulse.llm.centroids import cluster
from fanpulse.llm.language import is_held_out
from fanpulse.llm.mixing import interleave
from fanpulse.llm.neardup import near_duplicates
from fanpulse.llm.neighbours import nearest
from fanpulse.llm.packing import pack
from fanpulse.llm.repeats import remove_repeats
from fanpulse.llm.rules import apply_rules
from fanpulse.llm.tokencount import count_tokens
from fanpulse.sources.tables import table_path

#: Longest text, in tokens, that a training sequence takes.
CONTEXT_TOKENS = 4096
#: Score from which a document counts as good, or as toxic.
GOOD_SCORE = TOXIC_SCORE = 0.7
#: Blocks per cycle of the mix: the crawl's largest source counts four times, its second largest twice.
SOURCE_SHARES = {"src0": 4, "src1": 2}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table. Python workers of a local session then find this package where it was imported from."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(table_path(tables_dir, name))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is a good one, by a model that never saw the held-out quarter."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    weights = quality.train(docs, read(spark, tables_dir, "labels").where(~is_held_out()))
    scored = quality.score(docs.withColumn("held_out", is_held_out()), weights)
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model that never saw the held-out third."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = is_held_out(parts=3, part=1)
    model = toxicity.train(docs, read(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score(docs.withColumn("held_out", held_out), model)
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model that never saw the held-out quarter."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~is_held_out()))
    return language.identify(docs.select("doc_id", is_held_out().alias("held_out"), "text"), model).drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one."""
    return nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector with 64 components, among 40."""
    return cluster(read(spark, tables_dir, "embeddings"), clusters=40, rounds=5, dimensions=64)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the proven quality rules keep, with the measures they are judged by."""
    return apply_rules(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources by target weight."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source")
    return interleave(docs, SOURCE_SHARES)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and number of tokens of every document, and whether it exceeds a training sequence."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    packed = pack(read(spark, tables_dir, "documents"), size=CONTEXT_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to, and the one that each group keeps."""
    return near_duplicates(read(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, a checksum of what is left of it, and that text.

    A passage may end inside a character; what is left of one shows as a replacement character.
    """
    cleaned = remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept_text").cast("string")).alias("text"))
