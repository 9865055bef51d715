"""The language-model operators applied to the tables of a folder.

Each function takes the session and a folder with the tables ``documents`` and
``pages`` and returns one row per document, page or piece. Digests stand in for
texts and ids, so that results can be compared and stay small. The tokenizer file
is found in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassenwerk.llm import (
    bpe,
    collocations,
    exact_dedup,
    fingerprints,
    language,
    line_dedup,
    main_text,
    near_dedup,
    packing,
    token_counts,
    token_files,
    web_archive,
)
from kassenwerk.llm.storage import new_folder
from kassenwerk.sources.tables import read_table

# Capture time written to the records of archived pages, which carry none themselves.
ARCHIVE_DATE = "2025-01-01T00:00:00Z"

# Documents with more tokens than this do not fit the context of the models trained on them.
TOKEN_LIMIT = 4096


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    coded = bpe.encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from the four fifths that are not held out."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    known = language.learn(documents.where(~held_out))
    return language.identify(documents, known).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without passages that an earlier document has, and how many lines went."""
    cleaned = line_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and its likeness to an edited version and to the next document."""
    compared = fingerprints.compare_with_edited(read_table(spark, folder, "documents"))
    return compared.select(
        "doc_id",
        "n_chars",
        sha256(F.col("edited")).alias("edited_sha256"),
        fingerprints.as_text(F.col("winnowed")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_winnowed")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and the one that stays."""
    return near_dedup.similar_documents(read_table(spark, folder, "documents"))


def extract_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each page."""
    texts = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def store_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of each document's ids, read back from packed token files."""
    files = token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_file(), end_id=2)
    return token_files.read_token_files(files).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def mark_equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays of all with an equal text."""
    return exact_dedup.mark_copies(read_table(spark, folder, "documents")).withColumnRenamed(
        "text_digest", "text_sha256"
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The record of each page, read back from zipped web archives."""
    packages = web_archive.write_packages(read_table(spark, folder, "pages"), ARCHIVE_DATE)
    return web_archive.read_packages(packages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents that fill training sequences of 1024 tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_file(), end_id=0)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_length",
    )


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size and number of tokens of each document, and whether it is too long, with a cache of this call's own."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), model, new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most closely."""
    return collocations.collocations(read_table(spark, folder, "documents"))
