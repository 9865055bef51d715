"""From raw documents to packed training sequences, in four stages.

Every stage works on what the one before kept. ``run`` writes each stage's result
as Parquet in the cluster's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassenwerk.llm import language, line_dedup, near_dedup, packing
from kassenwerk.llm.queries import tokenizer_file
from kassenwerk.llm.storage import stored
from kassenwerk.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language known from the labelled ones; those without text or letters go."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    judged = language.identify(rows, language.learn(docs), key="row")
    return judged.where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; a document of such passages alone goes."""
    cut = line_dedup.remove_repeated_passages(docs)
    kept = cut.where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    changed = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", changed).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = near_dedup.similar_documents(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in pieces that fill sequences of 1024."""
    return packing.pack(docs, tokenizer_file(), end_id=0)


STAGES = [
    ("language", keep_known_languages),
    ("repeated passages", cut_repeated_passages),
    ("near duplicates", keep_one_of_similar),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
