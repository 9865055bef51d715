"""Layers that many jobs reread are stored once, and later jobs read only the columns they need."""

from __future__ import annotations

from pyspark.sql import functions as F

from kassenwerk.operators import staging
from kassenwerk.plans.warehouse import Warehouse
from kassenwerk.schemas import FEED_COLUMNS
from kassenwerk.session import apply_runtime_config
from kassenwerk.sources.tables import WarehouseInputs


def test_shared_layer_is_stored_as_columns(spark, tmp_path):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path))
    rows = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "id int, name string")
    layer = Warehouse(spark, WarehouseInputs.of_history(rows)).shared(rows, "layer")
    assert sorted(layer.collect(), key=str) == sorted(rows.collect(), key=str)
    assert layer.inputFiles()
    plan = layer.select("id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:int>" in plan


def test_size_of_stored_rows_is_not_taken_for_that_of_their_files(spark, tmp_path):
    apply_runtime_config(spark)
    spark.range(10000).write.parquet(str(tmp_path / "rows"))
    files = sum(f.stat().st_size for f in (tmp_path / "rows").glob("*.parquet"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    assumed = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert assumed >= 3 * files


def _sales(spark):
    """Conformed rows made up for the test: ids with one and with two versions, one without an id."""
    values = [("a", "a1", 1, 7), ("a", "a2", 2, 8), ("b", "b1", 1, 7), (None, "n1", 1, 7), ("c", "c1", 3, None)]
    rows = spark.createDataFrame(values, "transaction_id string, _row_hash string, line int, product_id long")
    return rows.withColumn("_history_rank", F.struct("line")).drop("line")


def test_only_repeated_transactions_are_compared(spark):
    rows = _sales(spark)
    repeated = staging.repeated_transactions(rows)
    assert [r[0] for r in repeated.collect()] == [spark.range(1).select(F.xxhash64(F.lit("a"))).first()[0]]
    got = staging.upsert_winners(rows, repeated)
    assert sorted((r._row_hash, r.versions) for r in got.collect()) == [("a2", 2), ("b1", 1), ("c1", 1)]
    # A hash that two ids share lists both; ids with one version keep it.
    every = rows.select(F.xxhash64("transaction_id").alias("_id_hash")).distinct()
    assert sorted(map(str, staging.upsert_winners(rows, every).collect())) == sorted(map(str, got.collect()))


def test_payloads_are_looked_up_for_rejected_rows_only(spark):
    rejected = spark.createDataFrame(
        [("h1", None, "MISSING_MANDATORY_KEY", "transaction_id missing")],
        "_row_hash string, transaction_id string, reason_code string, reason_detail string",
    )
    raw = spark.createDataFrame([("h1", "x"), ("h2", "y")], "_row_hash string, v string")
    raw = raw.select("_row_hash", *[F.col("v").alias(c) for c in FEED_COLUMNS])
    rejects = staging.quarantine_rejects(rejected, raw)
    assert [(r._row_hash, r.reject_id) for r in rejects.collect()] == [("h1", 1)]
    assert "LeftSemi" in rejects._jdf.queryExecution().optimizedPlan().toString()
