"""Data-quality checks over staging and the mart.

Plain Parquet files enforce no constraints, so the rules a database would
check — not-null, unique keys, ranges, foreign keys — run here as aggregates
and anti joins. ``quality_findings`` gives every finding as the check history
keeps it, with batch, severity and time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassenwerk.functions.keys import one_row
from kassenwerk.functions.parsing import is_uuid
from kassenwerk.rules import NET_REVENUE_MASK

STAGING_NOT_NULL = ("transaction_id", "transaction_date", "transaction_status", "store_id", "product_id", "dq_flags")


def _dup(df: DataFrame, col: str) -> Column:
    return df.select((F.count(F.lit(1)) - F.countDistinct(col)).cast("bigint")).scalar()


def check_constraints(spark, staging: DataFrame, mart: dict[str, DataFrame]) -> DataFrame:
    checks: dict[str, Column] = {}
    for c in STAGING_NOT_NULL:
        checks[f"not_null:staging.{c}"] = staging.select(F.count_if(F.col(c).isNull()).cast("bigint")).scalar()
    checks["unique:staging.transaction_id"] = _dup(staging, "transaction_id")
    for table, col in (
        ("dim_store", "store_id"),
        ("dim_product", "product_id"),
        ("dim_supplier", "supplier_id"),
        ("dim_customer", "customer_id"),
        ("fact_sales", "transaction_id"),
        ("fact_sales", "sale_key"),
    ):
        checks[f"unique:{table}.{col}"] = _dup(mart[table], col)
    checks["range:dim_product.base_price"] = mart["dim_product"].select(
        F.count_if(F.col("base_price") < 0).cast("bigint")
    ).scalar()
    checks["range:dim_store.store_size_sqm"] = mart["dim_store"].select(
        F.count_if(F.col("store_size_sqm") <= 0).cast("bigint")
    ).scalar()
    keys = [f"c{i}" for i in range(len(checks))]
    wide = one_row(spark, **dict(zip(keys, checks.values())))
    label = F.create_map(*[x for k, name in zip(keys, checks) for x in (F.lit(k), F.lit(name))])
    return wide.unpivot([], keys, "_k", "observed").select(
        label[F.col("_k")].alias("check_name"), "observed", (F.col("observed") == 0).alias("passed")
    )


def check_orphans(spark, mart: dict[str, DataFrame]) -> DataFrame:
    fact = mart["fact_sales"]
    refs = (
        ("fact_sales.date_key", fact, "date_key", mart["dim_date"], "date_key"),
        ("fact_sales.store_key", fact, "store_key", mart["dim_store"], "store_key"),
        ("fact_sales.product_key", fact, "product_key", mart["dim_product"], "product_key"),
        ("fact_sales.customer_key", fact, "customer_key", mart["dim_customer"], "customer_key"),
        ("dim_product.supplier_key", mart["dim_product"], "supplier_key", mart["dim_supplier"], "supplier_key"),
    )
    parts = []
    for name, child, key, parent, pkey in refs:
        orphans = child.select(F.col(key).alias("_k")).join(
            parent.select(F.col(pkey).alias("_k")), "_k", "left_anti"
        )
        parts.append(
            orphans.agg(F.count(F.lit(1)).cast("bigint").alias("orphans")).select(
                F.lit(name).alias("foreign_key"), "orphans", (F.col("orphans") == 0).alias("passed")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_revenue_identity(fact: DataFrame) -> DataFrame:
    """Fact lines whose total differs from quantity × unit price rounded half up to cents."""
    testable = F.col("total_amount").isNotNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    expected = F.round(F.col("quantity") * F.col("unit_price"), 2)
    return fact.agg(
        F.count_if(testable).alias("checked"),
        F.count_if(testable & (F.col("total_amount") != expected)).alias("violations"),
    ).select("checked", "violations", (F.col("violations") == 0).alias("passed"))


def check_reconciliation(
    spark, staging: DataFrame, mart: dict[str, DataFrame], net: DataFrame, mask: int = NET_REVENUE_MASK
) -> DataFrame:
    fact = mart["fact_sales"]

    def n(df: DataFrame, cond: Column | None = None) -> Column:
        return df.select((F.count(F.lit(1)) if cond is None else F.count_if(cond)).cast("bigint")).scalar()

    pairs = {
        "fact_row_parity": (n(fact), n(staging)),
        "non_uuid_kept": (
            n(fact, F.col("dq_flags").bitwiseAND(512) != 0),
            n(staging, ~is_uuid(F.col("transaction_id"))),
        ),
        "walk_in_unknown": (n(fact, F.col("customer_key") == -1), n(staging, F.col("customer_id").isNull())),
        "calendar_rows": (n(mart["dim_date"]), F.lit(1097).cast("bigint")),
        "net_rows": (
            n(net),
            n(staging, (F.col("transaction_status") == "Completed") & (F.col("dq_flags").bitwiseAND(mask) == 0)),
        ),
    }
    parts = []
    for name, (observed, expected) in pairs.items():
        parts.append(
            one_row(spark, observed=observed, expected=expected).select(
                F.lit(name).alias("check_name"),
                "observed",
                "expected",
                (F.col("observed") == F.col("expected")).alias("passed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_findings(
    spark,
    staging: DataFrame,
    mart: dict[str, DataFrame],
    net: DataFrame,
    batch_id: int | None = None,
    checked_at: Column | None = None,
) -> list[DataFrame]:
    """Every check as rows of the check history, in groups that can be run one after the other."""
    ts = checked_at if checked_at is not None else F.current_timestamp()
    constraints = check_constraints(spark, staging, mart).select(
        "check_name", F.lit("error").alias("severity"), "observed", F.lit(0).alias("expected"), "passed",
        F.lit("violating rows").alias("detail"),
    )
    orphans = check_orphans(spark, mart).select(
        F.concat(F.lit("orphans:"), "foreign_key").alias("check_name"), F.lit("error").alias("severity"),
        F.col("orphans").alias("observed"), F.lit(0).alias("expected"), "passed",
        F.lit("rows whose key has no dimension row").alias("detail"),
    )
    identity = check_revenue_identity(mart["fact_sales"]).select(
        F.lit("revenue_identity").alias("check_name"), F.lit("warning").alias("severity"),
        F.col("violations").alias("observed"), F.lit(0).alias("expected"), "passed",
        F.concat(F.lit("checked rows: "), F.col("checked").cast("string")).alias("detail"),
    )
    recon = check_reconciliation(spark, staging, mart, net).select(
        F.concat(F.lit("reconcile:"), "check_name").alias("check_name"), F.lit("error").alias("severity"),
        "observed", "expected", "passed", F.lit("fact against staging").alias("detail"),
    )
    columns = [
        F.xxhash64("check_name", F.lit(batch_id).cast("bigint")).alias("dq_result_id"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "check_name",
        "severity",
        F.col("observed").cast("decimal(38,6)").alias("observed"),
        F.col("expected").cast("decimal(38,6)").alias("expected"),
        "passed",
        "detail",
        ts.alias("checked_at"),
    ]
    return [group.select(*columns) for group in (constraints, orphans, identity, recon)]
