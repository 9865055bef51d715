"""Cleansing jobs: normalise, type and standardise delivered sales records.

Each job takes a table holding the 38 export columns (plus any lineage
columns, which pass through) and returns typed columns. ``conform_sales``
applies all of them in a few projections: first every text value is cleaned
once, then each cleaned value is typed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassenwerk.functions.hashing import hmac_sha256_hex
from kassenwerk.functions.parsing import (
    parse_boolean,
    parse_date,
    parse_decimal,
    parse_integer,
    parse_time,
    standardize,
)
from kassenwerk.functions.text import clean_text, collapse_whitespace, drop_null_token, strip_copy_prefix, zero_pad
from kassenwerk.rules import (
    LOYALTY_VOCABULARY,
    PAYMENT_VOCABULARY,
    STATUS_VOCABULARY,
    STORE_TYPE_VOCABULARY,
)
from kassenwerk.schemas import FEED_COLUMNS, RECORD_LINEAGE

DECIMAL_COLUMNS = ("quantity", "unit_price", "base_price", "discount_rate", "total_amount", "tax_rate", "tax_amount")
INTEGER_COLUMNS = (
    "store_id",
    "district_id",
    "customer_id",
    "product_id",
    "supplier_id",
    "store_size_sqm",
    "sales_staff_id",
    "promotion_id",
    "quantity",
)
CATEGORY_COLUMNS = {
    "transaction_status": ("transaction_status", STATUS_VOCABULARY),
    "store_type": ("store_type", STORE_TYPE_VOCABULARY),
    "payment_method": ("payment_method", PAYMENT_VOCABULARY),
    "loyalty_status": ("customer_loyalty_status", LOYALTY_VOCABULARY),
}


def _keep(df: DataFrame, keep: Sequence[str] | None) -> list[str]:
    if keep is None:
        keep = [c for c in RECORD_LINEAGE if c in df.columns]
    return list(keep)


def normalize_text(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Every export value with white space collapsed and null tokens as NULL."""
    return df.select(*_keep(df, keep), *[clean_text(c).alias(c) for c in FEED_COLUMNS])


def type_dates(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    return df.select(*_keep(df, keep), parse_date(clean_text("transaction_date")).alias("transaction_date"))


def type_times(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    return df.select(*_keep(df, keep), parse_time(clean_text("transaction_time")).alias("transaction_time"))


def type_decimals(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    return df.select(*_keep(df, keep), *[parse_decimal(clean_text(c)).alias(c) for c in DECIMAL_COLUMNS])


def type_integers(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    return df.select(*_keep(df, keep), *[parse_integer(clean_text(c)).alias(c) for c in INTEGER_COLUMNS])


def type_booleans(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    return df.select(*_keep(df, keep), parse_boolean(clean_text("discount_applied")).alias("discount_applied"))


def standardize_categories(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    return df.select(
        *_keep(df, keep),
        *[standardize(clean_text(src), vocab).alias(out) for out, (src, vocab) in CATEGORY_COLUMNS.items()],
    )


def strip_copy_prefixes(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    return df.select(*_keep(df, keep), strip_copy_prefix(clean_text("product_name")).alias("product_name"))


def pad_and_default(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    return df.select(
        *_keep(df, keep),
        zero_pad(clean_text("postal_code"), 5).alias("postal_code"),
        F.coalesce(clean_text("product_department"), F.lit("Unassigned")).alias("department"),
    )


def email_domain_columns(cleaned_email) -> tuple[F.Column, F.Column]:
    """``(email_domain, email_parseable)`` of a cleaned address.

    A NULL address is parseable with no domain; exactly one ``@`` gives the
    trimmed, lower-cased text after it (empty becomes NULL); anything else is
    unparseable. The local part is never returned.
    """
    v = F.col(cleaned_email) if isinstance(cleaned_email, str) else cleaned_email
    one_at = F.regexp_count(v, F.lit("@")) == 1
    domain = F.nullif(F.trim(F.lower(F.substring_index(v, "@", -1))), F.lit(""))
    return (
        F.when(v.isNotNull() & one_at, domain),
        F.when(v.isNull(), F.lit(True)).otherwise(one_at),
    )


def email_domains(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    domain, ok = email_domain_columns(clean_text("customer_email"))
    return df.select(*_keep(df, keep), domain.alias("email_domain"), ok.alias("email_parseable"))


def customer_reference(cleaned_name, salt: str) -> F.Column:
    """``CUST-`` and the first 16 hex digits of HMAC-SHA256(salt, lower-cased name)."""
    v = F.col(cleaned_name) if isinstance(cleaned_name, str) else cleaned_name
    digest = hmac_sha256_hex(F.lower(v), salt)
    return F.when(v.isNotNull(), F.concat(F.lit("CUST-"), F.substring(digest, 1, 16)))


def pseudonymize_customers(df: DataFrame, salt: str, keep: Sequence[str] | None = None) -> DataFrame:
    return df.select(*_keep(df, keep), customer_reference(clean_text("customer_name"), salt).alias("customer_ref"))


CONFORMED_COLUMNS = (
    "transaction_id",
    "invoice_number",
    "transaction_date",
    "transaction_time",
    "transaction_status",
    "store_id",
    "store_name",
    "store_type",
    "store_location",
    "district_id",
    "district_name",
    "postal_code",
    "store_size_sqm",
    "customer_id",
    "customer_name",
    "customer_email",
    "loyalty_status",
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "brand",
    "department",
    "base_price",
    "supplier_id",
    "supplier_name",
    "quantity",
    "unit_price",
    "discount_rate",
    "discount_applied",
    "total_amount_raw",
    "payment_method",
    "sales_staff_name",
    "promotion_name",
)


def conform_sales(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Type, standardise and rename every record in one pass.

    ``tax_rate``, ``tax_amount``, ``sales_staff_id`` and ``promotion_id`` are
    dropped: the warehouse recomputes tax and keeps staff and promotion by
    name. Quantity stays fractional here; it is made whole after pricing.
    """
    keep = _keep(df, keep)
    used = [c for c in FEED_COLUMNS if c not in ("tax_rate", "tax_amount", "sales_staff_id", "promotion_id")]
    # Two steps, so that white space is looked for once in each value.
    collapsed = df.select(*keep, *[collapse_whitespace(c).alias(c) for c in used])
    cleaned = collapsed.select(*keep, *[drop_null_token(c).alias(c) for c in used])
    c = F.col
    typed = {
        "transaction_id": c("transaction_id"),
        "invoice_number": c("invoice_number"),
        "transaction_date": parse_date(c("transaction_date")),
        "transaction_time": parse_time(c("transaction_time")),
        "transaction_status": standardize(c("transaction_status"), STATUS_VOCABULARY),
        "store_id": parse_integer(c("store_id")),
        "store_name": c("store_name"),
        "store_type": standardize(c("store_type"), STORE_TYPE_VOCABULARY),
        "store_location": c("store_location"),
        "district_id": parse_integer(c("district_id")),
        "district_name": c("district_name"),
        "postal_code": zero_pad(c("postal_code"), 5),
        "store_size_sqm": parse_integer(c("store_size_sqm")),
        "customer_id": parse_integer(c("customer_id")),
        "customer_name": c("customer_name"),
        "customer_email": c("customer_email"),
        "loyalty_status": standardize(c("customer_loyalty_status"), LOYALTY_VOCABULARY),
        "product_id": parse_integer(c("product_id")),
        "product_name": strip_copy_prefix(c("product_name")),
        "category": c("product_category"),
        "subcategory": c("product_subcategory"),
        "brand": c("product_brand"),
        "department": F.coalesce(c("product_department"), F.lit("Unassigned")),
        "base_price": parse_decimal(c("base_price")),
        "supplier_id": parse_integer(c("supplier_id")),
        "supplier_name": c("supplier_name"),
        "quantity": parse_decimal(c("quantity")),
        "unit_price": parse_decimal(c("unit_price")),
        "discount_rate": parse_decimal(c("discount_rate")),
        "discount_applied": parse_boolean(c("discount_applied")),
        "total_amount_raw": parse_decimal(c("total_amount")),
        "payment_method": standardize(c("payment_method"), PAYMENT_VOCABULARY),
        "sales_staff_name": c("sales_staff_name"),
        "promotion_name": c("promotion_name"),
    }
    return cleaned.select(*keep, *[typed[name].alias(name) for name in CONFORMED_COLUMNS])
