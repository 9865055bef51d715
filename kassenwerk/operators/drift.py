"""Deliveries compared with the history landed so far."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassenwerk.functions.text import clean_text
from kassenwerk.schemas import FEED_COLUMNS


def _percent(part: str, whole: str) -> Column:
    """Percentage with two decimals, rounded half away from zero; NULL of nothing."""
    hundredths = F.expr(f"IF({whole} > 0, ({part} * 20000 + {whole}) DIV ({whole} * 2), NULL)")
    return (hundredths * F.lit(Decimal("0.01"))).cast("decimal(5,2)")


def _cells(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per record and delivered column, with the cleaned value."""
    cleaned = rows.select(*keep, *[clean_text(c).alias(c) for c in FEED_COLUMNS])
    return cleaned.unpivot(list(keep), list(FEED_COLUMNS), "column_name", "value")


def delivery_drift(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Per delivered file and column: how full it is against history, and how much of it history never held.

    Only counts leave this job, never a delivered value. Values are counted per file before
    they meet the distinct values of the history, so a value on a third of all records is
    one row per file there.
    """
    delivered = _cells(records, "source_file").groupBy("source_file", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    known = _cells(landed).where("value IS NOT NULL").distinct().withColumn("known", F.lit(True))
    filled, unseen = F.col("value").isNotNull(), F.col("value").isNotNull() & F.col("known").isNull()
    files = (
        delivered.join(known, ["column_name", "value"], "left")
        .groupBy("source_file", "column_name")
        .agg(
            F.sum("n").alias("records"),
            F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("filled"),
            F.count_if(unseen).alias("unseen_values"),
            F.sum(F.when(unseen, F.col("n")).otherwise(0)).alias("unseen_records"),
        )
    )
    history = landed.agg(
        F.count(F.lit(1)).alias("history_records"), *[F.count(clean_text(c)).alias(c) for c in FEED_COLUMNS]
    ).unpivot("history_records", list(FEED_COLUMNS), "column_name", "history_filled")
    # One row per delivered column.
    return files.join(F.broadcast(history), "column_name").select(
        F.col("source_file").alias("file_name"),
        "column_name",
        "records",
        "filled",
        _percent("filled", "records").alias("filled_pct"),
        _percent("history_filled", "history_records").alias("history_filled_pct"),
        "unseen_values",
        "unseen_records",
        ((F.col("history_filled") > 0) & (F.col("filled") == 0)).alias("is_lost"),
    )
