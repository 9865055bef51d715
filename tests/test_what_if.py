"""Drift of deliveries, revenue under other assumptions, and medians by ranges; all rows are made up for the test."""

import datetime as dt
import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from kassenwerk.operators import profiling
from kassenwerk.operators.assumptions import other_dates, revenue_sensitivity
from kassenwerk.operators.drift import delivery_drift
from kassenwerk.schemas import FEED_COLUMNS


def records(spark, rows):
    """Delivered records that hold only an invoice number and a brand."""
    given = spark.createDataFrame(rows, "source_file string, invoice_number string, product_brand string")
    return given.select("*", *[F.lit(None).cast("string").alias(c) for c in FEED_COLUMNS if c not in given.columns])


def test_drift_by_hand(spark):
    landed = records(spark, [("old", "1", "A"), ("old", "2", "b"), ("old", " n/a ", "A")])
    sent = [("x", "1", "A"), ("x", "3", "B"), ("x", "3", None), ("x", " 2 ", "-"), ("y", "2", "N/A")]
    drift = delivery_drift(records(spark, sent), landed)
    assert drift.count() == 2 * len(FEED_COLUMNS)
    d = Decimal
    got = drift.where("column_name IN ('invoice_number', 'product_brand')").orderBy("file_name", "column_name")
    assert [tuple(r) for r in got.collect()] == [
        ("x", "invoice_number", 4, 4, d("100.00"), d("66.67"), 1, 2, False),
        ("x", "product_brand", 4, 2, d("50.00"), d("100.00"), 1, 1, False),
        ("y", "invoice_number", 1, 1, d("100.00"), d("66.67"), 0, 0, False),
        ("y", "product_brand", 1, 0, d("0.00"), d("100.00"), 0, 0, True),
    ]
    first = delivery_drift(records(spark, sent), landed.limit(0)).where("column_name = 'product_brand' AND file_name = 'x'")
    assert [tuple(r)[3:] for r in first.collect()] == [(2, d("50.00"), None, 2, 2, False)]
    assert delivery_drift(records(spark, sent).limit(0), landed).count() == 0


def test_revenue_under_other_assumptions_by_hand(spark):
    day, d = dt.date, Decimal
    sales = [
        # id, delivered date, date as staged, status, total, delivered total, flags
        ("plain", "2025-01-05", day(2025, 1, 5), "Completed", "10.00", "10.00", 0),
        ("slash", " 3/1/2025", day(2025, 1, 3), "Completed", "5.00", "5.00", 32),
        ("dash", "1-13-2025", day(2025, 1, 13), "Completed", "1.00", "1.00", 0),
        ("mismatch", "2025-01-05", day(2025, 1, 5), "Completed", "7.00", "9.00", 1),
        ("placeholder", "4-5-2025", day(2025, 4, 5), "Completed", None, "2.00", 16),
        ("outlier", "2025-01-05", day(2025, 1, 5), "Completed", "99.00", "99.00", 2),
        ("returned", "2025-06-05", day(2025, 6, 5), "Returned", "99.00", "99.00", 0),
    ]
    money = "total_amount decimal(14,2), total_amount_raw decimal(14,2)"
    staged = spark.createDataFrame(
        [(i, date, status, total and d(total), d(raw), flags) for i, _, date, status, total, raw, flags in sales],
        f"transaction_id string, transaction_date date, transaction_status string, {money}, dq_flags int",
    )
    history = spark.createDataFrame([(s[0] + "#", s[1]) for s in sales], "_row_hash string, transaction_date string")
    winners = staged.select("transaction_id", F.concat("transaction_id", F.lit("#")).alias("_row_hash"))
    got = revenue_sensitivity(staged, other_dates(winners, history))
    assert {(r.scenario, r.month): tuple(r)[2:] for r in got.collect()} == {
        ("documented", "2025-01"): (3, d("16.00"), d("0.00")),
        ("documented", "2025-03"): (0, d("0.00"), d("0.00")),
        ("documented", "2025-04"): (0, d("0.00"), d("0.00")),
        ("other_date_order", "2025-01"): (2, d("11.00"), d("-5.00")),
        ("other_date_order", "2025-03"): (1, d("5.00"), d("5.00")),
        ("other_date_order", "2025-04"): (0, d("0.00"), d("0.00")),
        ("delivered_total", "2025-01"): (4, d("25.00"), d("9.00")),
        ("delivered_total", "2025-03"): (0, d("0.00"), d("0.00")),
        ("delivered_total", "2025-04"): (0, d("0.00"), d("0.00")),
        ("real_store", "2025-01"): (3, d("16.00"), d("0.00")),
        ("real_store", "2025-03"): (0, d("0.00"), d("0.00")),
        ("real_store", "2025-04"): (1, d("0.00"), d("0.00")),
    }


def test_medians_by_ranges_are_exact(spark):
    draw = random.Random(4)
    measures = {
        "one": [3.5],
        "two": [1.0, 2.0],
        "even split": [1.0] * 50 + [9.0] * 50,
        "hot value": [7.0] * 500 + [draw.uniform(-50, 50) for _ in range(301)],
        "many": [round(draw.gauss(0, 1000), 2) for _ in range(4000)],
        "none": [None],
    }
    rows = [(name, x) for name, values in measures.items() for x in values + [None]]
    got = profiling.exact_medians(spark.createDataFrame(rows, "column_name string, x double"))
    del measures["none"]
    assert {r.column_name: r.median_value for r in got.collect()} == {k: statistics.median(v) for k, v in measures.items()}
