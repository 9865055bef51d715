"""Serving: the enriched sales view, revenue views and the reports on them.

Reports aggregate once and reshape with ``unpivot`` instead of scanning the
fact once per flag or key. Percentages that the business reads are rounded
half away from zero on exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassenwerk.functions.keys import one_row
from kassenwerk.rules import MART_FLAG_NAMES, NET_REVENUE_MASK, UNKNOWN_KEY

ENRICHED_COLUMNS = (
    "sale_key",
    "transaction_id",
    "invoice_number",
    "full_date",
    "year",
    "quarter",
    "month",
    "month_name",
    "iso_week",
    "day_name",
    "is_weekend",
    "is_bavarian_holiday",
    "transaction_time",
    "hour_of_day",
    "transaction_status",
    "is_revenue_recognized",
    "store_name",
    "store_type",
    "store_location",
    "district_name",
    "postal_code",
    "store_size_sqm",
    "store_is_placeholder",
    "product_name",
    "category",
    "subcategory",
    "brand",
    "department",
    "product_base_price",
    "supplier_name",
    "customer_name",
    "email_domain",
    "loyalty_status",
    "is_walk_in",
    "payment_method",
    "sales_staff_name",
    "promotion_name",
    "quantity",
    "unit_price",
    "discount_rate",
    "tax_amount",
    "total_amount",
    "total_amount_raw",
    "dq_flags",
    "is_clean",
)


def sales_enriched(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_store: DataFrame,
    dim_product: DataFrame,
    dim_supplier: DataFrame,
    dim_customer: DataFrame,
) -> DataFrame:
    """Every fact line joined to its date, store, product, supplier and customer.

    The calendar has a fixed size and is broadcast; the other dimensions are
    left to Spark's size-checked join choice, which broadcasts them while they
    stay small and falls back to a shuffle join (with skew splitting for hot
    keys such as the walk-in customer) when they grow.
    """
    d = F.broadcast(
        dim_date.select(
            "date_key", "full_date", "year", "quarter", "month", "month_name",
            "iso_week", "day_name", "is_weekend", "is_bavarian_holiday",
        )
    )
    s = dim_store.select(
        "store_key", "store_name", "store_type", "store_location", "district_name",
        "postal_code", "store_size_sqm", F.col("is_placeholder").alias("store_is_placeholder"),
    )
    p = dim_product.select(
        "product_key", "product_name", "category", "subcategory", "brand", "department",
        F.col("base_price").alias("product_base_price"), "supplier_key",
    )
    sup = dim_supplier.select("supplier_key", "supplier_name")
    c = dim_customer.select("customer_key", "customer_name", "email_domain", "loyalty_status")
    joined = (
        fact.join(d, "date_key")
        .join(s, "store_key")
        .join(p, "product_key")
        .join(sup, "supplier_key")
        .join(c, "customer_key")
    )
    derived = {
        "hour_of_day": F.substring("transaction_time", 1, 2).try_cast("smallint"),
        "is_revenue_recognized": F.col("transaction_status") == "Completed",
        "is_walk_in": F.col("customer_key") == UNKNOWN_KEY,
        "is_clean": F.col("dq_flags") == 0,
    }
    return joined.select(*[(derived[n] if n in derived else F.col(n)).alias(n) for n in ENRICHED_COLUMNS])


def net_revenue(enriched: DataFrame, mask: int = NET_REVENUE_MASK) -> DataFrame:
    """Recognised lines with none of the ``mask`` quality bits set."""
    return enriched.filter(
        F.col("is_revenue_recognized") & (F.col("dq_flags").bitwiseAND(mask) == 0)
    )


def returns_and_cancellations(enriched: DataFrame) -> DataFrame:
    """Every line that is not a completed sale."""
    return enriched.filter(~F.col("is_revenue_recognized"))


def _pct(part: Column, whole: Column) -> Column:
    """100 × part ÷ whole on exact decimals, rounded half away from zero to cents."""
    exact = part.cast("decimal(20,0)") * F.lit(100) / whole.cast("decimal(20,0)")
    return F.when(whole > 0, F.round(exact, 2)).cast("decimal(10,2)")


def dq_summary(fact: DataFrame) -> DataFrame:
    """All eleven quality flags with their fact row counts and share, most frequent first."""
    counts = fact.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.col("dq_flags").bitwiseAND(bit) != 0).alias(name) for name, bit in MART_FLAG_NAMES],
    )
    return (
        counts.unpivot("_all", [name for name, _ in MART_FLAG_NAMES], "flag_name", "rows_flagged")
        .select(
            "flag_name",
            F.col("rows_flagged").cast("bigint").alias("rows_flagged"),
            _pct(F.col("rows_flagged"), F.col("_all")).alias("pct_of_fact"),
        )
        .orderBy(F.col("rows_flagged").desc(), F.col("flag_name"))
    )


def revenue_by_store(net: DataFrame) -> DataFrame:
    """Net revenue and distinct transactions per district, store and store type."""
    return (
        net.groupBy("district_name", "store_name", "store_type")
        .agg(
            F.countDistinct("transaction_id").alias("transactions"),
            F.sum("total_amount").cast("decimal(38,2)").alias("net_revenue"),
        )
        .orderBy(F.col("net_revenue").desc_nulls_last(), "district_name", "store_name", "store_type")
    )


def revenue_by_segment(net: DataFrame) -> DataFrame:
    """Net revenue per loyalty tier against walk-in customers."""
    segment = F.when(F.col("is_walk_in"), F.lit("Walk-in / Guest")).otherwise(F.col("loyalty_status"))
    return (
        net.groupBy(segment.alias("customer_segment"))
        .agg(
            F.count(F.lit(1)).alias("line_items"),
            F.sum("total_amount").cast("decimal(38,2)").alias("total_revenue"),
            # One division of the exact sum, rounded once.
            F.round(F.sum("total_amount").cast("decimal(28,2)") / F.count("total_amount"), 2)
            .cast("decimal(38,2)")
            .alias("avg_line_item_spend"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), "customer_segment")
    )


def return_rate_by_category(enriched: DataFrame) -> DataFrame:
    """Completed and returned lines per category; returns as a share of all lines."""
    return (
        enriched.groupBy("category")
        .agg(
            F.count_if(F.col("transaction_status") == "Completed").alias("completed_lines"),
            F.count_if(F.col("transaction_status") == "Returned").alias("returned_lines"),
            F.count(F.lit(1)).alias("_all"),
        )
        .select(
            "category",
            "completed_lines",
            "returned_lines",
            _pct(F.col("returned_lines"), F.col("_all")).alias("return_rate_pct"),
        )
        .orderBy(F.col("return_rate_pct").desc_nulls_last(), "category")
    )


def mart_row_counts(spark, tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the mart tables, Unknown members included."""
    counts = one_row(spark, **{name: df.select(F.count(F.lit(1))).scalar() for name, df in tables.items()})
    return counts.unpivot([], list(tables), "table_name", "row_count").select(
        "table_name", F.col("row_count").cast("bigint")
    )


def unknown_member_usage(fact: DataFrame) -> DataFrame:
    """Fact rows that fell back to an Unknown member, per foreign key."""
    keys = ("customer_key", "store_key", "product_key", "date_key")
    counts = fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(k) == UNKNOWN_KEY).alias(k) for k in keys],
    )
    return (
        counts.unpivot("total_rows", list(keys), "dimension", "unknown_rows")
        .select(
            "dimension",
            F.col("unknown_rows").cast("bigint"),
            F.col("total_rows").cast("bigint"),
            F.when(F.col("total_rows") > 0, F.col("unknown_rows") / F.col("total_rows")).alias("share"),
        )
        .orderBy(F.col("unknown_rows").desc(), "dimension")
    )


def exclusion_cost(enriched: DataFrame, mask: int = NET_REVENUE_MASK) -> DataFrame:
    """Recognised lines and revenue against net revenue, and what the exclusions cost."""
    recognized = F.col("is_revenue_recognized")
    net = recognized & (F.col("dq_flags").bitwiseAND(mask) == 0)
    amount = F.col("total_amount")
    zero = F.lit(0).cast("decimal(38,2)")
    totals = enriched.agg(
        F.count_if(recognized).alias("recognized_lines"),
        F.coalesce(F.sum(F.when(recognized, amount)), zero).cast("decimal(38,2)").alias("recognized_revenue"),
        F.count_if(net).alias("net_lines"),
        F.coalesce(F.sum(F.when(net, amount)), zero).cast("decimal(38,2)").alias("net_revenue"),
    )
    return totals.select(
        "recognized_lines",
        "recognized_revenue",
        "net_lines",
        "net_revenue",
        (F.col("recognized_lines") - F.col("net_lines")).alias("excluded_lines"),
        (F.col("recognized_revenue") - F.col("net_revenue")).cast("decimal(38,2)").alias("excluded_revenue"),
    )


def layer_inventory(spark, layers: dict[str, dict[str, DataFrame | None]]) -> DataFrame:
    """Every table and view per layer; tables carry their row count, views none.

    ``layers`` maps a layer to ``{name: DataFrame}`` for tables and
    ``{name: None}`` for views.
    """
    rows = []
    scalars = {}
    for layer, objects in layers.items():
        for name, df in objects.items():
            kind = "table" if df is not None else "view"
            rows.append((layer, name, kind))
            if df is not None:
                scalars[f"{layer}__{name}"] = df.select(F.count(F.lit(1))).scalar()
    listing = spark.createDataFrame(rows, "layer string, object_name string, object_type string")
    counts = one_row(spark, **{k: v for k, v in scalars.items()}) if scalars else None
    if counts is None:
        return listing.withColumn("row_count", F.lit(None).cast("bigint"))
    long = counts.unpivot([], list(scalars), "qualified", "row_count")
    return (
        listing.join(
            F.broadcast(long),
            F.concat_ws("__", listing.layer, listing.object_name) == long.qualified,
            "left",
        )
        .select("layer", "object_name", "object_type", F.col("row_count").cast("bigint"))
        .orderBy("layer", "object_name")
    )
