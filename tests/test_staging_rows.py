"""Hand-derived staging results for single edge rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kassenwerk.operators.cleansing import conform_sales
from kassenwerk.operators.staging import price_lines
from kassenwerk.schemas import FEED_COLUMNS

# Made-up sale line for the test; each case changes a few of its values.
BASE = {
    "transaction_id": "2d249c17-29e1-4a96-ae4e-2b95fbd2e05d",
    "transaction_date": "2025-04-09",
    "transaction_status": "Completed",
    "store_id": "1",
    "district_id": "1",
    "customer_id": "7",
    "customer_email": "kunde@example.org",
    "product_id": "3",
    "quantity": "2",
    "base_price": "100.00",
    "discount_rate": "0.10",
    "discount_applied": "true",
    "unit_price": "90.00",
    "total_amount": "180.00",
}

# (change from the base row, quantity, unit price, total, tax, flags)
CASES = [
    ({}, 2, "90.00", "180.00", "34.20", 0),
    ({"unit_price": "N/A"}, 2, "90.00", "180.00", "34.20", 32),
    ({"total_amount": "180.01"}, 2, "90.00", "180.00", "34.20", 0),
    ({"total_amount": "180.02"}, 2, "90.00", "180.00", "34.20", 1),
    ({"quantity": "21", "total_amount": "1890.00"}, 21, "90.00", "1890.00", "359.10", 2),
    ({"quantity": "-1", "total_amount": "-90.00"}, -1, "90.00", "-90.00", "-17.10", 8),
    ({"discount_rate": "2.0", "unit_price": "-100.00", "total_amount": "-200.00"}, 2, "100.00", "200.00", "38.00", 133),
    ({"discount_rate": "2.0", "unit_price": "-100.00", "total_amount": "N/A"}, 2, "100.00", "200.00", "38.00", 165),
    ({"quantity": "N/A", "total_amount": "225.00"}, 2, "90.00", "180.00", "34.20", 33),
    ({"quantity": "2.5", "total_amount": "225.00"}, 2, "90.00", "225.00", "42.75", 0),
    ({"quantity": "1", "base_price": "1.50", "unit_price": "1.50", "total_amount": "1.50",
      "discount_rate": "0", "discount_applied": "false"}, 1, "1.50", "1.50", "0.28", 0),
    ({"quantity": "N/A", "discount_rate": "1", "unit_price": "0.00", "total_amount": "0.00"}, None, "0.00", None, None, 0),
    ({"quantity": "N/A", "total_amount": "N/A"}, None, "90.00", None, None, 0),
    ({"store_id": "6"}, 2, "90.00", "180.00", "34.20", 16),
    ({"district_id": "99"}, 2, "90.00", "180.00", "34.20", 16),
    ({"customer_id": None}, 2, "90.00", "180.00", "34.20", 64),
    ({"discount_applied": "false"}, 2, "90.00", "180.00", "34.20", 128),
    ({"transaction_id": "AB12CD34EF"}, 2, "90.00", "180.00", "34.20", 512),
    ({"customer_email": "a#x.org"}, 2, "90.00", "180.00", "34.20", 1024),
]


@pytest.fixture(scope="module")
def priced(spark):
    rows = []
    for i, (change, *_rest) in enumerate(CASES):
        values = {**BASE, **change}
        values["transaction_id"] = values["transaction_id"] if "transaction_id" in change else f"{i:08x}-29e1-4a96-ae4e-2b95fbd2e05d"
        rows.append(tuple([values.get(c) for c in FEED_COLUMNS] + [i]))
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", case_no int"
    df = spark.createDataFrame(rows, schema)
    conformed = conform_sales(df, keep=["case_no"]).withColumn("_row_hash", F.col("case_no").cast("string"))
    out = price_lines(conformed).orderBy("case_no").collect()
    return out


@pytest.mark.parametrize("i", range(len(CASES)))
def test_edge_row(priced, i):
    _, qty, unit, total, tax, flags = CASES[i]
    row = priced[i]
    q = row["quantity"]
    assert (None if q is None else int(q)) == qty
    assert row["unit_price"] == Decimal(unit)
    assert row["total_amount"] == (None if total is None else Decimal(total))
    assert row["tax_amount"] == (None if tax is None else Decimal(tax))
    assert row["dq_flags"] == flags
