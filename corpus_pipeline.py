"""From crawled documents to packed training sequences, in stages that are written and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.llm import language
from fanpulse.llm.mixing import interleave
from fanpulse.llm.neardup import near_duplicates
from fanpulse.llm.packing import pack
from fanpulse.llm.queries import CONTEXT_TOKENS, SOURCE_SHARES, read
from fanpulse.llm.repeats import remove_repeats
from fanpulse.operators.lookups import small_side
from fanpulse.session import work_dir

#: Dropped documents whose keys (8 bytes each) are sent to all tasks; more of them are joined by a shuffle.
MOST_BROADCAST = 1_000_000
#: Words from which on a repeated passage goes.
PASSAGE_WORDS = 51


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language: those without a letter, or of which no language has half the likelihood, go."""
    model = language.train(docs.where(~language.is_held_out()))
    found = language.identify(docs, model, ambiguous_below=0.5)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & ~F.col("ambiguous")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingle sets are at least 80 % alike, and one row of each document.

    Rows without a doc_id are known by a hash of their text, above the usual ids, so that copies with an id are preferred.
    """
    of_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), of_text))
    path = work_dir(spark, "copies")
    near_duplicates(keyed, "_key", percent=80).groupBy("_key").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n")).where(
        "not kept or n > 1").write.parquet(path)
    copies = spark.read.parquet(path)
    single = keyed.join(small_side(copies.select("_key"), MOST_BROADCAST), "_key", "left_anti")
    repeated = keyed.join(small_side(copies.where("kept").select("_key"), MOST_BROADCAST), "_key", "left_semi")
    return single.unionByName(repeated.dropDuplicates(["_key", "text"])).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words that repeat elsewhere, whatever white space parts the words.

    Documents of which only white space is left go; those that nothing was taken from stay, whatever they are. A null text counts as empty.
    """
    cleaned = remove_repeats(docs, length=PASSAGE_WORDS, words=True).withColumn("text", F.col("kept_text").cast("string"))
    cleaned = cleaned.where((F.size("removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their ``mix_position``, the order in which training is to see the sources."""
    return interleave(docs, SOURCE_SHARES).orderBy("mix_position")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: where each piece of each document lies, with its token ids.

    Files are read in any order, so the mix is put in order again; sequences are numbered along it.
    """
    return pack(docs.orderBy("mix_position"), size=CONTEXT_TOKENS)


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table. Every stage's result is kept in the shared work folder."""
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = work_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
