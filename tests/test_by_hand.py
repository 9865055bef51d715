"""Reports, dimensions, profiles and checks over a few rows made up for the test, with results worked out by hand."""

from decimal import Decimal as D

import pytest

from kassenwerk.operators import checks, dimensional, profiling, serving, staging
from kassenwerk.schemas import (
    CUSTOMER_DIM_COLUMNS,
    FEED_COLUMNS,
    PRODUCT_DIM_COLUMNS,
    STAGING_COLUMNS,
    STORE_DIM_COLUMNS,
    SUPPLIER_DIM_COLUMNS,
    ddl,
    names,
)


def table(spark, columns, rows):
    """Rows given as dicts; columns they lack are NULL."""
    return spark.createDataFrame([tuple(r.get(n) for n in names(columns)) for r in rows], ddl(columns))


def feed(spark, *rows):
    return table(spark, [(c, "string") for c in FEED_COLUMNS], rows)


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


# ----------------------------------------------------------------- reports


@pytest.fixture(scope="module")
def enriched(spark):
    rows = [
        ("Tee", "Completed", True, 0, D("10.00")),
        ("Tee", "Completed", True, 1 + 32, D("5.00")),
        ("Tee", "Returned", False, 0, D("-3.00")),
        ("Brot", "Completed", True, 64, None),
        ("Brot", "Canceled", False, 16, D("2.00")),
        (None, "Completed", True, 16, D("7.00")),
    ]
    kinds = "category string, transaction_status string, is_revenue_recognized boolean, dq_flags int, total_amount decimal(14,2)"
    return spark.createDataFrame(rows, kinds)


def test_returns_rates_and_exclusions(enriched):
    left = serving.returns_and_cancellations(enriched)
    assert found(left, "category", "transaction_status") == [("Brot", "Canceled"), ("Tee", "Returned")]
    assert [tuple(r) for r in serving.return_rate_by_category(enriched).collect()] == [
        ("Tee", 2, 1, D("33.33")), (None, 1, 0, D("0.00")), ("Brot", 1, 0, D("0.00")),
    ]
    cost = serving.exclusion_cost(enriched).select("recognized_lines", "recognized_revenue", "net_lines", "net_revenue")
    assert found(cost) == [(4, D("22.00"), 2, D("10.00"))]


def test_flag_summaries(enriched):
    mart = {r.flag_name: (r.rows_flagged, r.pct_of_fact) for r in serving.dq_summary(enriched).collect()}
    assert len(mart) == 11 and mart["placeholder_store"] == (2, D("33.33")) and mart["unparsed_date"] == (0, D("0.00"))
    assert mart["total_mismatch"] == mart["repaired_from_na"] == mart["missing_customer"] == (1, D("16.67"))
    staged = [tuple(r)[:3] for r in staging.staging_flag_summary(enriched).collect()]
    assert staged == [("placeholder_store", 16, 2), ("total_mismatch", 1, 1), ("repaired_from_na", 32, 1), ("missing_customer", 64, 1)]


def test_unknown_members_in_use_and_row_counts(spark):
    fact = spark.createDataFrame([(-1, 1, 5, 20250101), (-1, 2, -1, 20250101)], "customer_key int, store_key int, product_key int, date_key int")
    assert [tuple(r) for r in serving.unknown_member_usage(fact).collect()] == [
        ("customer_key", 2, 2, 1.0), ("product_key", 1, 2, 0.5), ("date_key", 0, 2, 0.0), ("store_key", 0, 2, 0.0),
    ]
    assert found(serving.mart_row_counts(spark, {"fact_sales": fact, "dim_store": fact.limit(0)})) == [("dim_store", 0), ("fact_sales", 2)]


def test_revenue_identity_rounds_half_up(spark):
    rows = [(2, D("1.50"), D("3.00")), (3, D("1.00"), D("3.01")), (None, D("1.00"), D("1.00")), (1, D("1.00"), None)]
    fact = spark.createDataFrame(rows, "quantity int, unit_price decimal(12,2), total_amount decimal(14,2)")
    assert found(checks.check_revenue_identity(fact)) == [(2, 1, False)]


# -------------------------------------------------------------- dimensions


def test_dimensions_keep_keys_and_take_new_values(spark):
    staged = table(spark, STAGING_COLUMNS, [
        {"transaction_id": "a", "supplier_id": 7, "supplier_name": "Neu", "product_id": 1, "product_name": "Tee",
         "store_id": 1, "store_name": "Markt", "store_size_sqm": -5, "dq_flags": 0,
         "customer_id": 4, "customer_name": "Z", "loyalty_status": "Silber"},
        {"transaction_id": "b", "supplier_id": 8, "product_id": 2, "department": "Food", "base_price": D("2.00"),
         "store_id": 1, "store_name": "Markt", "store_size_sqm": 90, "dq_flags": 16,
         "customer_id": 4, "customer_name": "A", "loyalty_status": "Gold", "email_domain": "example.org"},
        {"transaction_id": "c", "customer_id": 5, "dq_flags": 0},
    ])
    prior = table(spark, SUPPLIER_DIM_COLUMNS, [
        {"supplier_key": 3, "supplier_id": 7, "supplier_name": "Alt"}, {"supplier_key": 9, "supplier_id": 6, "supplier_name": "Weg"},
    ])
    suppliers = dimensional.dim_supplier(spark, staged, prior)
    assert found(suppliers.where("supplier_key > 0")) == [
        (10, 8, "Unknown", "inserted"), (3, 7, "Neu", "updated"), (9, 6, "Weg", "unchanged"),
    ]
    assert suppliers.where("supplier_key = -1").count() == 1

    products = dimensional.dim_product(spark, staged, table(spark, PRODUCT_DIM_COLUMNS, []), suppliers).where("product_key > 0")
    assert found(products, "product_id", "product_name", "department", "base_price", "supplier_key") == [
        (1, "Tee", "Unassigned", None, 3), (2, "Unknown", "Food", D("2.00"), 10),
    ]
    assert {r.product_key for r in products.collect()} == {1, 2}

    # The first sale decides the size, which is impossible; one flagged sale marks the store.
    stores = dimensional.dim_store(spark, staged, table(spark, STORE_DIM_COLUMNS, [])).where("store_key > 0")
    assert found(stores, "store_key", "store_id", "store_name", "store_size_sqm", "is_placeholder") == [(1, 1, "Markt", None, True)]

    customers = dimensional.dim_customer(spark, staged, table(spark, CUSTOMER_DIM_COLUMNS, [])).where("customer_key > 0")
    assert found(customers, "customer_id", "customer_name", "email_domain", "loyalty_status", "is_current") == [
        (4, "A", "example.org", "Gold", True), (5, "Unnamed", None, "Unknown", True),
    ]


# ---------------------------------------------------------------- profiles


def test_candidate_keys(spark):
    one = {"transaction_id": "a", "invoice_number": "1"}
    rows = feed(spark, one, one, {"transaction_id": "b", "invoice_number": "1"}, {}, {"invoice_number": "2"})
    # Two missing ids are one repetition.
    assert found(profiling.profile_candidate_keys(rows)) == [(5, 1, 2, 2, 2)]


def test_alias_variants_leave_out_casing(spark):
    given = [("1", "Nord"), ("1", "Nordmarkt"), ("2", "Ost"), ("2", "OST"), ("3", "West")]
    rows = feed(spark, *[{"store_id": i, "store_name": n} for i, n in given])
    got = profiling.profile_alias_variants(rows).where("attribute = 'store_name'")
    assert found(got, "key_column", "key_value", "variants") == [("store_id", "1", ["Nord", "Nordmarkt"])]


def test_outliers_and_identities(spark):
    rows = feed(
        spark,
        {"quantity": "-1", "unit_price": "9", "total_amount": "-9.00", "tax_amount": "-1.71", "transaction_status": "returned"},
        {"quantity": "21", "unit_price": "0", "total_amount": "5", "discount_rate": "1.5", "transaction_status": "COMPLETED"},
        {"quantity": "20", "unit_price": "N/A", "base_price": "-2", "discount_rate": "1"},
    )
    assert dict(found(profiling.profile_outliers(rows))) == {
        "quantity_negative": 1,
        "quantity_above_20": 1,
        "discount_rate_outside_0_1": 1,
        "unit_price_not_positive": 1,
        "base_price_not_positive": 1,
        "quantity_negative_status:Returned": 1,
    }
    assert found(profiling.profile_identities(rows)) == [
        ("tax_amount", 1, 1, 1.0), ("total_amount", 1, 2, 0.5), ("unit_price", 0, 0, None),
    ]
    assert found(profiling.profile_mismatch_by_status(rows)) == [("Completed", 1)]


def test_customers_without_names(spark):
    rows = feed(
        spark,
        {"customer_id": "3", "customer_name": "A", "customer_email": "a@example.org", "customer_loyalty_status": "Gold"},
        {"customer_id": "3", "customer_name": "B", "customer_email": "a@example.org", "customer_loyalty_status": "gold"},
        {"customer_id": "12", "customer_name": "A"},
        {"customer_name": "C"},
    )
    got = profiling.profile_customers(rows).first().asDict()
    assert got == {
        "id_rows": 3, "id_share": 0.75, "id_min": 3.0, "id_max": 12.0, "id_distinct": 2, "name_distinct": 3, "email_distinct": 1,
        "max_name": 2, "multi_name": 1, "max_email": 1, "multi_email": 0, "max_tier": 2, "multi_tier": 1,
    }
