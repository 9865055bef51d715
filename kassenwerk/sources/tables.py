"""Reading the warehouse's input tables from a folder of Parquet files."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassenwerk.functions.text import blank_to_null
from kassenwerk.schemas import FEED_COLUMNS

# Tables a load run works from: new export records, their manifest, and the
# warehouse state left by earlier loads.
INPUT_TABLES = (
    "sales_feed",
    "feed_files",
    "sales_landed",
    "load_batches",
    "fact_keys",
    "customer_dim",
    "store_dim",
    "product_dim",
    "supplier_dim",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def reader_view(records: DataFrame) -> DataFrame:
    """Export records as a CSV reader sees them: an empty field is NULL."""
    return records.select(
        *[blank_to_null(c).alias(c) for c in FEED_COLUMNS],
        *[c for c in records.columns if c not in FEED_COLUMNS],
    )


def input_version(spark: SparkSession, folder: str) -> tuple[tuple[str, int, int], ...]:
    """Path, time and size of every file behind the input tables, to notice when they change."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, f"{{{','.join(INPUT_TABLES)}}}.parquet"))
    system = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    files = [f for table in system.globStatus(pattern) or [] for f in system.listStatus(table.getPath())]
    return tuple(sorted((f.getPath().toString(), f.getModificationTime(), f.getLen()) for f in files))


@dataclass(frozen=True)
class WarehouseInputs:
    """The input tables of one load run. Without new files, ``sales_feed`` and ``feed_files`` are None."""

    sales_feed: DataFrame | None
    feed_files: DataFrame | None
    sales_landed: DataFrame
    load_batches: DataFrame
    fact_keys: DataFrame
    customer_dim: DataFrame
    store_dim: DataFrame
    product_dim: DataFrame
    supplier_dim: DataFrame

    @classmethod
    def of_history(cls, sales_landed: DataFrame) -> WarehouseInputs:
        """Raw history alone, which is all that staging needs."""
        return cls(**{**dict.fromkeys(INPUT_TABLES), "sales_landed": sales_landed})

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> WarehouseInputs:
        tables = {name: read_table(spark, folder, name) for name in INPUT_TABLES}
        tables["sales_feed"] = reader_view(tables["sales_feed"])
        return cls(**tables)


def landed_raw(sales_landed: DataFrame) -> DataFrame:
    """Raw history rows in the layout of newly landed rows, values as stored.

    Older tables lack the time at which a row's file was delivered.
    """
    delivered = F.col("_delivered_at") if "_delivered_at" in sales_landed.columns else F.lit(None)
    return sales_landed.select(
        delivered.cast("timestamp").alias("_delivered_at"),
        "_row_hash",
        "_source_file",
        F.col("_source_line_no").cast("bigint").alias("_source_line_no"),
        "_ingested_at",
        *FEED_COLUMNS,
    )
