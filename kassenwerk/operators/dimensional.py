"""Dimensional loads: calendar, Unknown members, Type 1 upserts, keys and the fact.

Dimension loads are Type 1 upserts on the natural id: matched ids take the
staged attributes and keep their surrogate key, ids only in the prior table
stay unchanged, and new ids get fresh keys above the current maximum. The
Unknown member (key -1) is seeded where missing and never changed, so fact
foreign keys are never NULL.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassenwerk.functions.keys import issue_keys, left_lookup, max_key
from kassenwerk.rules import (
    CALENDAR_END,
    CALENDAR_START,
    EASTER_HOLIDAYS,
    FIXED_HOLIDAYS,
    UNKNOWN_DATE,
    UNKNOWN_KEY,
    VALID_FROM,
    VALID_TO,
)
from kassenwerk.schemas import (
    CUSTOMER_DIM_COLUMNS,
    DATE_DIM_COLUMNS,
    FACT_COLUMNS,
    PRODUCT_DIM_COLUMNS,
    STORE_DIM_COLUMNS,
    SUPPLIER_DIM_COLUMNS,
)


def _typed(df: DataFrame, columns) -> DataFrame:
    return df.select(*[F.col(n).cast(kind).alias(n) for n, kind in columns])


# ---------------------------------------------------------------- calendar


def easter_sunday(year: Column) -> Column:
    """Western Easter Sunday of ``year`` (anonymous Gregorian computus)."""
    y = year
    a = y % 19
    b = F.floor(y / 100)
    c = y % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    ell = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * ell) / 451)
    month = F.floor((h + ell - 7 * m + 114) / 31)
    day = (h + ell - 7 * m + 114) % 31 + 1
    return F.make_date(y.cast("int"), month.cast("int"), day.cast("int"))


def holiday_calendar(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Bavarian public holidays of every year in the calendar span, with names."""
    years = spark.range(start.year, end.year + 1).select(F.col("id").cast("int").alias("year"))
    fixed = F.array(
        *[
            F.struct(F.make_date("year", F.lit(m), F.lit(d)).alias("holiday_date"), F.lit(name).alias("holiday_name"))
            for m, d, name in FIXED_HOLIDAYS
        ]
    )
    easter = easter_sunday(F.col("year"))
    moving = F.array(
        *[
            F.struct(F.date_add(easter, offset).alias("holiday_date"), F.lit(name).alias("holiday_name"))
            for offset, name in EASTER_HOLIDAYS
        ]
    )
    return (
        years.select(F.explode(F.concat(fixed, moving)).alias("h"))
        .select("h.holiday_date", "h.holiday_name")
        .filter(F.col("holiday_date").between(F.lit(start), F.lit(end)))
    )


def date_key(d: Column) -> Column:
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Gap-free calendar with ISO weekday and week, holidays and the Unknown day."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    holidays = holiday_calendar(spark, start, end)
    d = F.col("full_date")
    calendar = days.join(F.broadcast(holidays), d == holidays.holiday_date, "left").select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).alias("iso_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.col("holiday_name").isNotNull().alias("is_bavarian_holiday"),
        "holiday_name",
    )
    unknown = spark.range(1).select(
        F.lit(UNKNOWN_KEY).alias("date_key"),
        F.lit(UNKNOWN_DATE).alias("full_date"),
        F.lit(UNKNOWN_DATE.year).alias("year"),
        F.lit(1).alias("quarter"),
        F.lit(1).alias("month"),
        F.lit("Unknown").alias("month_name"),
        F.lit(1).alias("day_of_month"),
        F.lit(1).alias("day_of_week"),
        F.lit("Unknown").alias("day_name"),
        F.lit(1).alias("iso_week"),
        F.lit(False).alias("is_weekend"),
        F.lit(False).alias("is_bavarian_holiday"),
        F.lit(None).cast("string").alias("holiday_name"),
    )
    return _typed(calendar.unionByName(unknown), DATE_DIM_COLUMNS)


def fact_date_key(d: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """Calendar key of a date, computed rather than joined; -1 outside the span."""
    return F.when(d.between(F.lit(start), F.lit(end)), date_key(d)).otherwise(F.lit(UNKNOWN_KEY))


# ---------------------------------------------------------- Unknown members


UNKNOWN_SUPPLIER = {"supplier_key": -1, "supplier_id": -1, "supplier_name": "Unknown"}
UNKNOWN_PRODUCT = {
    "product_key": -1,
    "product_id": -1,
    "product_name": "Unknown",
    "category": None,
    "subcategory": None,
    "brand": None,
    "department": "Unassigned",
    "base_price": None,
    "supplier_key": -1,
}
UNKNOWN_STORE = {
    "store_key": -1,
    "store_id": -1,
    "store_name": "Unknown",
    "store_type": None,
    "store_location": None,
    "district_name": None,
    "postal_code": None,
    "store_size_sqm": None,
    "is_placeholder": True,
}
UNKNOWN_CUSTOMER = {
    "customer_key": -1,
    "customer_id": -1,
    "customer_name": "Walk-in",
    "email_domain": None,
    "loyalty_status": "Unknown",
    "valid_from": VALID_FROM,
    "valid_to": VALID_TO,
    "is_current": True,
}


def _literal_row(spark: SparkSession, values: dict, columns) -> DataFrame:
    return spark.range(1).select(*[F.lit(values[n]).cast(kind).alias(n) for n, kind in columns])


def seed_unknown(spark: SparkSession, prior: DataFrame, values: dict, columns) -> DataFrame:
    """The prior dimension with its Unknown member added when missing."""
    key = columns[0][0]
    typed = _typed(prior, columns)
    seed = _literal_row(spark, values, columns).join(typed.select(key), key, "left_anti")
    return typed.unionByName(seed)


def unknown_members(
    spark: SparkSession,
    supplier_dim: DataFrame,
    product_dim: DataFrame,
    store_dim: DataFrame,
    customer_dim: DataFrame,
) -> DataFrame:
    """The Unknown member of each dimension; existing -1 rows are reported as they are."""
    parts = []
    for dimension, prior, values, columns, id_col, name_col in (
        ("supplier", supplier_dim, UNKNOWN_SUPPLIER, SUPPLIER_DIM_COLUMNS, "supplier_id", "supplier_name"),
        ("product", product_dim, UNKNOWN_PRODUCT, PRODUCT_DIM_COLUMNS, "product_id", "product_name"),
        ("store", store_dim, UNKNOWN_STORE, STORE_DIM_COLUMNS, "store_id", "store_name"),
        ("customer", customer_dim, UNKNOWN_CUSTOMER, CUSTOMER_DIM_COLUMNS, "customer_id", "customer_name"),
    ):
        key = columns[0][0]
        seeded = seed_unknown(spark, prior, values, columns).filter(F.col(key) == UNKNOWN_KEY)
        parts.append(
            seeded.select(
                F.lit(dimension).alias("dimension"),
                F.col(key).cast("bigint").alias("key"),
                F.col(id_col).cast("bigint").alias("natural_id"),
                F.col(name_col).alias("name"),
            )
        )
    parts.append(
        spark.range(1).select(
            F.lit("date").alias("dimension"),
            F.lit(UNKNOWN_KEY).cast("bigint").alias("key"),
            F.lit(None).cast("bigint").alias("natural_id"),
            F.lit("Unknown").alias("name"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ Type 1 upsert


def upsert_type1(
    prior: DataFrame,
    candidates: DataFrame,
    columns,
) -> DataFrame:
    """Merge staged candidates into a seeded prior dimension on its natural id.

    ``columns`` lists ``(name, type)`` with the surrogate key first and the
    natural id second. A matched id takes every candidate attribute (a NULL
    overwrites) and keeps its key; new ids get keys above the maximum. The
    row with key -1 is carried over untouched. Adds ``_change``:
    ``inserted``, ``updated`` or ``unchanged``.
    """
    key, id_col = columns[0][0], columns[1][0]
    attrs = [n for n, _ in columns[2:]]
    unknown = prior.filter(F.col(key) == UNKNOWN_KEY)
    known = prior.filter(F.col(key) != UNKNOWN_KEY)
    cand = candidates.filter(F.col(id_col).isNotNull() & (F.col(id_col) != UNKNOWN_KEY))
    p = known.select(key, id_col, *[F.col(a).alias(f"_p_{a}") for a in attrs], F.lit(True).alias("_in_prior"))
    c = cand.select(id_col, *[F.col(a).alias(f"_c_{a}") for a in attrs], F.lit(True).alias("_in_cand"))
    merged = p.join(c, id_col, "full_outer")
    in_cand = F.coalesce(F.col("_in_cand"), F.lit(False))
    in_prior = F.coalesce(F.col("_in_prior"), F.lit(False))
    differs = reduce(
        lambda x, y: x | y, [~F.col(f"_c_{a}").eqNullSafe(F.col(f"_p_{a}")) for a in attrs]
    )
    chosen = merged.select(
        key,
        id_col,
        *[F.when(in_cand, F.col(f"_c_{a}")).otherwise(F.col(f"_p_{a}")).alias(a) for a in attrs],
        F.when(~in_prior, F.lit("inserted"))
        .when(in_cand & differs, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
        .alias("_change"),
    )
    base = max_key(prior, key)
    fresh = issue_keys(chosen.filter(F.col(key).isNull()).drop(key), id_col, base, key)
    kept = chosen.filter(F.col(key).isNotNull())
    out = kept.unionByName(fresh.select(*kept.columns))
    return _with_change(out, unknown, columns)


def _with_change(out: DataFrame, unknown: DataFrame, columns) -> DataFrame:
    typed_cols = [F.col(n).cast(kind).alias(n) for n, kind in columns]
    return out.select(*typed_cols, "_change").unionByName(
        unknown.select(*typed_cols, F.lit("unchanged").alias("_change"))
    )


def dimension_changes(dims: dict[str, DataFrame]) -> DataFrame:
    """Inserted and updated counts per dimension of one load."""
    parts = [
        df.agg(
            F.lit(name).alias("dimension"),
            F.count_if(F.col("_change") == "inserted").alias("inserted"),
            F.count_if(F.col("_change") == "updated").alias("updated"),
            F.count(F.lit(1)).alias("rows"),
        )
        for name, df in dims.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _first_by(staging: DataFrame, id_col: str, order: list[Column], values: list[str]) -> DataFrame:
    """Per non-NULL id, the values of the row that sorts first by ``order``.

    ``min`` over a struct is a combining aggregate, so a store holding a third
    of all rows reduces map-side like any other.
    """
    winner = F.min(_ranked_struct(order, values))
    return (
        staging.filter(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(winner.alias("_w"))
        .select(id_col, *[F.col(f"_w.{v}").alias(v) for v in values])
    )


def _ranked_struct(order: list[Column], values: list[str]) -> Column:
    ranked = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    return F.struct(*ranked, F.col("transaction_id").alias("_tid"), *[F.col(v).alias(v) for v in values])


def _name_first(name: str) -> list[Column]:
    return [F.col(name).isNull(), F.col(name)]


def supplier_candidates(staging: DataFrame) -> DataFrame:
    first = _first_by(staging, "supplier_id", _name_first("supplier_name"), ["supplier_name"])
    return first.select("supplier_id", F.coalesce("supplier_name", F.lit("Unknown")).alias("supplier_name"))


def dim_supplier(spark: SparkSession, staging: DataFrame, prior: DataFrame) -> DataFrame:
    seeded = seed_unknown(spark, prior, UNKNOWN_SUPPLIER, SUPPLIER_DIM_COLUMNS)
    return upsert_type1(seeded, supplier_candidates(staging), SUPPLIER_DIM_COLUMNS)


def product_candidates(staging: DataFrame, suppliers: DataFrame) -> DataFrame:
    values = ["product_name", "category", "subcategory", "brand", "department", "base_price", "supplier_id"]
    first = _first_by(staging, "product_id", _name_first("product_name"), values)
    keys = suppliers.filter(F.col("supplier_key") != UNKNOWN_KEY).select("supplier_id", "supplier_key")
    linked = left_lookup(first, "supplier_id", keys, "supplier_id", ["product_id"])
    return linked.select(
        "product_id",
        F.coalesce("product_name", F.lit("Unknown")).alias("product_name"),
        "category",
        "subcategory",
        "brand",
        F.coalesce("department", F.lit("Unassigned")).alias("department"),
        "base_price",
        F.coalesce("supplier_key", F.lit(UNKNOWN_KEY)).alias("supplier_key"),
    )


def dim_product(spark: SparkSession, staging: DataFrame, prior: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products linked to the supplier keys of the already loaded ``suppliers``."""
    seeded = seed_unknown(spark, prior, UNKNOWN_PRODUCT, PRODUCT_DIM_COLUMNS)
    return upsert_type1(seeded, product_candidates(staging, suppliers), PRODUCT_DIM_COLUMNS)


def store_candidates(staging: DataFrame) -> DataFrame:
    values = ["store_name", "store_type", "store_location", "district_name", "postal_code", "store_size_sqm"]
    winner = F.min(_ranked_struct(_name_first("store_name"), values))
    placeholder = F.bool_or(F.col("dq_flags").bitwiseAND(16) != 0)
    return (
        staging.filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(winner.alias("_w"), placeholder.alias("is_placeholder"))
        .select(
            "store_id",
            F.coalesce("_w.store_name", F.lit("Unknown")).alias("store_name"),
            "_w.store_type",
            "_w.store_location",
            "_w.district_name",
            "_w.postal_code",
            F.when(F.col("_w.store_size_sqm") > 0, F.col("_w.store_size_sqm")).alias("store_size_sqm"),
            "is_placeholder",
        )
    )


def dim_store(spark: SparkSession, staging: DataFrame, prior: DataFrame) -> DataFrame:
    seeded = seed_unknown(spark, prior, UNKNOWN_STORE, STORE_DIM_COLUMNS)
    return upsert_type1(seeded, store_candidates(staging), STORE_DIM_COLUMNS)


def customer_candidates(staging: DataFrame) -> DataFrame:
    """First row per customer by tier, then e-mail domain, NULLs last."""
    order = [*_name_first("loyalty_status"), *_name_first("email_domain")]
    first = _first_by(staging, "customer_id", order, ["customer_name", "email_domain", "loyalty_status"])
    return first.select(
        "customer_id",
        F.coalesce("customer_name", F.lit("Unnamed")).alias("customer_name"),
        "email_domain",
        F.coalesce("loyalty_status", F.lit("Unknown")).alias("loyalty_status"),
        F.lit(VALID_FROM).alias("valid_from"),
        F.lit(VALID_TO).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def dim_customer(spark: SparkSession, staging: DataFrame, prior: DataFrame) -> DataFrame:
    seeded = seed_unknown(spark, prior, UNKNOWN_CUSTOMER, CUSTOMER_DIM_COLUMNS)
    return upsert_type1(seeded, customer_candidates(staging), CUSTOMER_DIM_COLUMNS)


def without_change(dim: DataFrame) -> DataFrame:
    return dim.drop("_change")


# ------------------------------------------------------------------ the fact


def assign_sale_keys(staging: DataFrame, fact_keys: DataFrame) -> DataFrame:
    """Issued sale keys are reused; new transactions are numbered above the maximum."""
    issued = fact_keys.select("transaction_id", "sale_key")
    joined = staging.select("transaction_id").join(issued, "transaction_id", "left")
    old = joined.filter(F.col("sale_key").isNotNull()).withColumn("is_new", F.lit(False))
    new = issue_keys(
        joined.filter(F.col("sale_key").isNull()).drop("sale_key"),
        "transaction_id",
        max_key(fact_keys, "sale_key"),
        "sale_key",
    ).withColumn("is_new", F.lit(True))
    return old.unionByName(new.select(*old.columns)).select(
        "transaction_id", F.col("sale_key").cast("bigint"), "is_new"
    )


def resolve_fact_keys(
    staging: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Dimension keys of each staged sale; a NULL or unknown id maps to -1."""
    out = staging.select(
        "transaction_id",
        fact_date_key(F.col("transaction_date")).alias("date_key"),
        "store_id",
        "product_id",
        "customer_id",
    )
    for id_col, dim, key in (
        ("store_id", stores, "store_key"),
        ("product_id", products, "product_key"),
        ("customer_id", customers, "customer_key"),
    ):
        keys = dim.filter(F.col(key) != UNKNOWN_KEY).select(id_col, key)
        out = left_lookup(out, id_col, keys, id_col, ["transaction_id"]).withColumn(
            key, F.coalesce(F.col(key), F.lit(UNKNOWN_KEY)).cast("bigint")
        )
    return out.select("transaction_id", "date_key", "store_key", "product_key", "customer_key")


def load_fact_sales(
    staging: DataFrame,
    sale_keys: DataFrame,
    fact_keys_resolved: DataFrame,
    batch_id: int | None = None,
    loaded_at: Column | None = None,
) -> DataFrame:
    """One fact row per staged sale line with stable sale key and dimension keys."""
    joined = staging.join(sale_keys.select("transaction_id", "sale_key"), "transaction_id").join(
        fact_keys_resolved, "transaction_id"
    )
    values = {
        "transaction_status": F.coalesce(F.col("transaction_status"), F.lit("Unknown")),
        "batch_id": F.lit(batch_id),
        "loaded_at": loaded_at if loaded_at is not None else F.current_timestamp(),
    }
    return joined.select(
        *[(values[n] if n in values else F.col(n)).cast(kind).alias(n) for n, kind in FACT_COLUMNS]
    )


__all__ = [
    "assign_sale_keys",
    "dim_customer",
    "dim_date",
    "dim_product",
    "dim_store",
    "dim_supplier",
    "dimension_changes",
    "holiday_calendar",
    "load_fact_sales",
    "resolve_fact_keys",
    "unknown_members",
    "upsert_type1",
    "without_change",
]
