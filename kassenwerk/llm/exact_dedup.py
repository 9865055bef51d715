"""Exact deduplication that no single popular text can slow down.

Equal texts are combined in three steps, each comparing whole texts: within the
partition that holds them, within a salted group of their digest, and across the
salts of a digest. However often a text occurs, a task therefore sees at most one
row of it per partition or salt.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kassenwerk.llm.storage import stored

SALTS = 64


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def mark_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", digest: Callable[[Column], Column] = sha256_hex
) -> DataFrame:
    """For every row, the row that stays of all those with an equal text.

    Texts are equal when they are the same after lower-casing A to Z; a null text
    is equal to an empty one. Of equal texts the row with the largest ``key``
    stays, and a null key is smaller than any other. Returns one row for each row
    of ``docs``: ``key``, ``keep_id``, ``group_size`` (rows with an equal text),
    ``kept`` and ``text_digest``. Rows that repeat a key with an equal text are
    all marked alike. Other columns are neither read nor returned.

    ``digest`` only brings equal texts together. Different texts with one digest
    are told apart, at the price of another look at those texts.
    """
    rows = docs.select(docs[key].alias("key"), ascii_lower(F.coalesce(docs[text], F.lit(""))).alias("body"))
    rows = rows.withColumn("text_digest", digest(F.col("body")))

    # Spark combines the rows of a partition before it shuffles them.
    salted = rows.groupBy("text_digest", "body", F.pmod(F.hash("key"), F.lit(SALTS)).alias("salt")).agg(
        F.max("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    groups = (
        salted.repartition("text_digest")
        .groupBy("text_digest", "body")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("text_digest")))
        .withColumn("body", F.when(F.col("texts") > 1, F.col("body")))
    )
    groups = stored(groups, "exact-dedup-groups")

    alone = groups.where("texts = 1").drop("body", "texts")
    marked = rows.drop("body").join(alone, "text_digest")
    shared = groups.where("texts > 1").drop("texts")
    if not shared.isEmpty():
        marked = marked.unionByName(rows.join(shared, ["text_digest", "body"]).drop("body"))
    return marked.select(
        F.col("key").alias(key),
        "keep_id",
        "group_size",
        F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_digest",
    )
