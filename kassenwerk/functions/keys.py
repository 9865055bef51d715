"""Surrogate keys and skew-safe lookups.

Two patterns recur in a star schema at scale:

* issuing new surrogate keys above the current maximum without a global,
  single-partition window; and
* left lookups where many rows carry a NULL id (walk-in customers), which a
  sort-merge join would otherwise hash into one shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets used to number new keys; each bucket is numbered by one task.
KEY_BUCKETS = 4096
# Distinct shuffle keys given to rows whose lookup id is NULL.
NULL_SPREAD = 1024


def issue_keys(
    df: DataFrame,
    order_col: str,
    base: Column,
    out: str,
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Give each row of ``df`` a distinct key ``base + 1, base + 2, ...``.

    ``order_col`` must be unique in ``df``. Rows are hashed into ``buckets``
    buckets; a small table of per-bucket counts yields each bucket's offset,
    and rows are numbered inside their bucket. The numbering is deterministic,
    so a recomputed partition issues the same keys, and no step gathers all
    rows into one task: only the per-bucket count table (at most ``buckets``
    rows) is ordered globally and broadcast.
    """
    tagged = df.withColumn("_key_bucket", F.pmod(F.xxhash64(F.col(order_col)), F.lit(buckets)))
    counts = tagged.groupBy("_key_bucket").agg(F.count(F.lit(1)).alias("_key_n"))
    offsets = counts.select(
        "_key_bucket",
        (F.sum("_key_n").over(Window.orderBy("_key_bucket")) - F.col("_key_n")).alias("_key_offset"),
    )
    within = F.row_number().over(Window.partitionBy("_key_bucket").orderBy(F.col(order_col)))
    return (
        tagged.join(F.broadcast(offsets), "_key_bucket")
        .withColumn(out, (base + F.col("_key_offset") + within).cast("bigint"))
        .drop("_key_bucket", "_key_offset")
    )


def max_key(df: DataFrame, key_col: str) -> Column:
    """The largest key of ``df`` (0 when empty or only negative), as a scalar subquery."""
    return df.select(F.greatest(F.coalesce(F.max(key_col), F.lit(0)), F.lit(0))).scalar()


def left_lookup(
    df: DataFrame,
    id_col: str,
    right: DataFrame,
    right_id: str,
    spread_cols: Sequence[str],
) -> DataFrame:
    """``df LEFT JOIN right ON df.id_col = right.right_id``, safe for many NULL ids.

    Rows whose id is NULL cannot match. They are given a join key built from
    a hash of ``spread_cols`` plus a marker no right row carries, so they
    spread over ``NULL_SPREAD`` shuffle keys instead of one. ``right`` must be
    unique on ``right_id``; its columns other than the id are appended.
    """
    left_null = F.col(id_col).isNull()
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.lit(NULL_SPREAD))
    keyed = df.withColumn("_lk_null", left_null).withColumn(
        "_lk_id", F.when(left_null, spread).otherwise(F.col(id_col).cast("bigint"))
    )
    rhs = right.withColumn("_lk_null", F.lit(False)).withColumn(
        "_lk_id", F.col(right_id).cast("bigint")
    ).drop(right_id)
    return keyed.join(rhs, ["_lk_id", "_lk_null"], "left").drop("_lk_id", "_lk_null")


def one_row(spark, **scalars: Column) -> DataFrame:
    """A one-row DataFrame of scalar subqueries, e.g. totals from several tables."""
    return spark.range(1).select(*[value.alias(name) for name, value in scalars.items()])
