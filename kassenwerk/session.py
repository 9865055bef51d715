"""Spark session settings the jobs are written for."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the warehouse relies on: UTC timestamps, adaptive execution with
# skew-join splitting (hot stores and the walk-in customer), and no web UI.
RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # The cleansing projections are wide; inferring constraints across them
    # makes the optimizer's work grow explosively at joins.
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "kassenwerk",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONFIG, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    ``fallback`` is used only when the session names none, as in local tests.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if fallback is None:
        raise RuntimeError("spark.checkpoint.dir is not set; pass a shared folder")
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` or ``setCheckpointDir`` named, the same in every session.

    Spark itself works in a new folder below it in each session.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or os.path.dirname(checkpoint_dir(spark))


def new_folder(spark: SparkSession, name: str) -> str:
    """Address of a fresh folder below the shared folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later uses read the files instead of computing ``df`` again.
    """
    spark = df.sparkSession
    folder = new_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


# Settings a job may change on a running session.
RUNTIME_CONFIG = {
    "spark.sql.constraintPropagation.enabled": "false",
    # The JVM never compiles methods of more than 8000 bytes and would interpret the
    # cleansing projections, so Spark has to generate them as many small ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parquet files of sales are several times smaller than their rows in memory. Taken for the
    # size of the rows, they let Spark broadcast tables that fill the driver's memory.
    "spark.sql.sources.fileCompressionFactor": "4.0",
}


def apply_runtime_config(spark: SparkSession) -> None:
    """Apply the settings the warehouse plans need to an existing session."""
    for key, value in RUNTIME_CONFIG.items():
        spark.conf.set(key, value)
