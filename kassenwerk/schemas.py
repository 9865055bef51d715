"""Column contracts of every layer.

The export contract fixes 38 text columns in this order; the order matters
because the record fingerprint hashes the values in it.
"""

from __future__ import annotations

# The 38 columns of a sales export, in contract order.
FEED_COLUMNS = (
    "transaction_id",
    "invoice_number",
    "transaction_date",
    "transaction_time",
    "transaction_status",
    "store_id",
    "store_name",
    "store_location",
    "store_type",
    "store_size_sqm",
    "district_id",
    "district_name",
    "postal_code",
    "customer_id",
    "customer_name",
    "customer_email",
    "customer_loyalty_status",
    "product_id",
    "product_name",
    "product_category",
    "product_subcategory",
    "product_brand",
    "product_department",
    "supplier_id",
    "supplier_name",
    "quantity",
    "unit_price",
    "base_price",
    "discount_rate",
    "discount_applied",
    "total_amount",
    "tax_rate",
    "tax_amount",
    "payment_method",
    "sales_staff_id",
    "sales_staff_name",
    "promotion_id",
    "promotion_name",
)

# Columns holding personal data; profiles never output their values.
PERSONAL_COLUMNS = ("customer_name", "customer_email")

# Lineage of a delivered record (reader view) and of a landed raw row.
RECORD_LINEAGE = ("source_file", "source_line")
RAW_LINEAGE = ("_row_hash", "_source_file", "_source_line_no", "_ingested_at")

# Staging row, in table order.
STAGING_COLUMNS = (
    ("transaction_id", "string"),
    ("batch_id", "bigint"),
    ("invoice_number", "string"),
    ("transaction_date", "date"),
    ("transaction_time", "string"),
    ("transaction_status", "string"),
    ("store_id", "bigint"),
    ("store_name", "string"),
    ("store_type", "string"),
    ("store_location", "string"),
    ("district_name", "string"),
    ("postal_code", "string"),
    ("store_size_sqm", "bigint"),
    ("customer_id", "bigint"),
    ("customer_name", "string"),
    ("email_domain", "string"),
    ("loyalty_status", "string"),
    ("product_id", "bigint"),
    ("product_name", "string"),
    ("category", "string"),
    ("subcategory", "string"),
    ("brand", "string"),
    ("department", "string"),
    ("base_price", "decimal(12,2)"),
    ("supplier_id", "bigint"),
    ("supplier_name", "string"),
    ("quantity", "int"),
    ("unit_price", "decimal(12,2)"),
    ("discount_rate", "decimal(6,4)"),
    ("tax_rate", "decimal(5,4)"),
    ("tax_amount", "decimal(14,2)"),
    ("total_amount", "decimal(14,2)"),
    ("total_amount_raw", "decimal(14,2)"),
    ("payment_method", "string"),
    ("sales_staff_name", "string"),
    ("promotion_name", "string"),
    ("dq_flags", "int"),
)

FACT_COLUMNS = (
    ("sale_key", "bigint"),
    ("transaction_id", "string"),
    ("invoice_number", "string"),
    ("date_key", "int"),
    ("store_key", "bigint"),
    ("product_key", "bigint"),
    ("customer_key", "bigint"),
    ("transaction_time", "string"),
    ("transaction_status", "string"),
    ("payment_method", "string"),
    ("sales_staff_name", "string"),
    ("promotion_name", "string"),
    ("quantity", "int"),
    ("unit_price", "decimal(12,2)"),
    ("base_price", "decimal(12,2)"),
    ("discount_rate", "decimal(6,4)"),
    ("tax_rate", "decimal(5,4)"),
    ("tax_amount", "decimal(14,2)"),
    ("total_amount", "decimal(14,2)"),
    ("total_amount_raw", "decimal(14,2)"),
    ("dq_flags", "int"),
    ("batch_id", "bigint"),
    ("loaded_at", "timestamp"),
)

SUPPLIER_DIM_COLUMNS = (
    ("supplier_key", "bigint"),
    ("supplier_id", "bigint"),
    ("supplier_name", "string"),
)
PRODUCT_DIM_COLUMNS = (
    ("product_key", "bigint"),
    ("product_id", "bigint"),
    ("product_name", "string"),
    ("category", "string"),
    ("subcategory", "string"),
    ("brand", "string"),
    ("department", "string"),
    ("base_price", "decimal(12,2)"),
    ("supplier_key", "bigint"),
)
STORE_DIM_COLUMNS = (
    ("store_key", "bigint"),
    ("store_id", "bigint"),
    ("store_name", "string"),
    ("store_type", "string"),
    ("store_location", "string"),
    ("district_name", "string"),
    ("postal_code", "string"),
    ("store_size_sqm", "bigint"),
    ("is_placeholder", "boolean"),
)
CUSTOMER_DIM_COLUMNS = (
    ("customer_key", "bigint"),
    ("customer_id", "bigint"),
    ("customer_name", "string"),
    ("email_domain", "string"),
    ("loyalty_status", "string"),
    ("valid_from", "date"),
    ("valid_to", "date"),
    ("is_current", "boolean"),
)
DATE_DIM_COLUMNS = (
    ("date_key", "int"),
    ("full_date", "date"),
    ("year", "int"),
    ("quarter", "int"),
    ("month", "int"),
    ("month_name", "string"),
    ("day_of_month", "int"),
    ("day_of_week", "int"),
    ("day_name", "string"),
    ("iso_week", "int"),
    ("is_weekend", "boolean"),
    ("is_bavarian_holiday", "boolean"),
    ("holiday_name", "string"),
)

LEDGER_COLUMNS = (
    ("batch_id", "bigint"),
    ("source_file", "string"),
    ("started_at", "timestamp"),
    ("finished_at", "timestamp"),
    ("rows_extracted", "bigint"),
    ("rows_staged", "bigint"),
    ("rows_rejected", "bigint"),
    ("status", "string"),
)

REJECT_COLUMNS = (
    ("_row_hash", "string"),
    ("transaction_id", "string"),
    ("reason_code", "string"),
    ("reason_detail", "string"),
    ("payload", "string"),
    ("reject_id", "bigint"),
    ("batch_id", "bigint"),
    ("rejected_at", "timestamp"),
)

DQ_RESULT_COLUMNS = (
    ("dq_result_id", "bigint"),
    ("batch_id", "bigint"),
    ("check_name", "string"),
    ("severity", "string"),
    ("observed", "decimal(38,6)"),
    ("expected", "decimal(38,6)"),
    ("passed", "boolean"),
    ("detail", "string"),
    ("checked_at", "timestamp"),
)


def ddl(columns) -> str:
    """A DDL schema string such as ``a bigint, b string`` for ``(name, type)`` pairs."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


def names(columns) -> list[str]:
    return [name for name, _ in columns]
