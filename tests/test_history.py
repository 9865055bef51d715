"""Tier periods, monthly trend, restated revenue and traced deliveries; the sales are made up for the test."""

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from kassenwerk import jobs
from kassenwerk.operators.history import customer_tier_history, monthly_revenue, revenue_restatement

OPEN, END = dt.date(1900, 1, 1), dt.date(9999, 12, 31)
SALES = "customer_id long, transaction_date date, transaction_time string, transaction_id string, loyalty_status string"
LINES = "store_name string, full_date date, transaction_id string, total_amount decimal(14,2)"


def day(n, month=1):
    return dt.date(2025, month, n)


def test_tier_periods_by_hand(spark):
    rows = [
        # Bronze, then Gold from the 5th (the later sale of that day decides), back to Bronze on the 9th.
        (1, day(2), None, "a", None),
        (1, day(3), "10:00:00", "b", "Bronze"),
        (1, day(5), None, "z", "Silber"),
        (1, day(5), "09:00:00", "c", "Gold"),
        (1, day(5), "11:00:00", "d", None),
        (1, day(7), None, "e", "Gold"),
        (1, day(9), None, "f", "Bronze"),
        # Never a tier; walk-ins and the Unknown member have no history.
        (2, day(1), None, "g", None),
        (None, day(1), None, "h", "Gold"),
        (-1, day(1), None, "i", "Gold"),
    ]
    got = customer_tier_history(spark.createDataFrame(rows, SALES)).orderBy("customer_id", "valid_from")
    assert [tuple(r) for r in got.collect()] == [
        (1, "Bronze", OPEN, day(4), False, 2),
        (1, "Gold", day(5), day(8), False, 4),
        (1, "Bronze", day(9), END, True, 1),
        (2, "Unknown", OPEN, END, True, 1),
    ]


def test_tier_periods_leave_no_gap_and_count_every_sale(spark):
    draw = random.Random(9)
    rows = [
        (draw.randrange(20), day(draw.randrange(1, 29)), draw.choice([None, "08:00:00"]), str(i), draw.choice([None, "Gold", "Silber"]))
        for i in range(600)
    ]
    periods = {}
    for r in customer_tier_history(spark.createDataFrame(rows, SALES)).collect():
        periods.setdefault(r.customer_id, []).append(r)
    for customer, own in periods.items():
        own.sort(key=lambda r: r.valid_from)
        assert own[0].valid_from == OPEN and own[-1].valid_to == END
        assert [r.is_current for r in own] == [False] * (len(own) - 1) + [True]
        for a, b in zip(own, own[1:]):
            assert b.valid_from == a.valid_to + dt.timedelta(1) and a.loyalty_status != b.loyalty_status
        assert sum(r.sale_lines for r in own) == sum(r[0] == customer for r in rows)


def test_monthly_revenue_fills_gaps_and_marks_partial_months(spark):
    rows = [
        ("A", day(1), "a", Decimal("10.00")),
        ("A", day(31), "b", None),
        ("A", day(10, 2), "c", Decimal("10.01")),
        ("A", day(9, 4), "d", Decimal("5.00")),
        ("B", day(5, 2), "e", Decimal("-2.00")),
        ("B", day(5, 3), "f", Decimal("8.00")),
        ("A", OPEN, "g", Decimal("99.00")),
    ]
    got = monthly_revenue(spark.createDataFrame(rows, LINES)).orderBy("store_name", "month").collect()
    d = Decimal
    assert [tuple(r) for r in got] == [
        ("A", "2025-01", 2, d("10.00"), None, False),
        ("A", "2025-02", 1, d("10.01"), d("0.10"), False),
        ("A", "2025-03", 0, d("0.00"), d("-100.00"), False),
        ("A", "2025-04", 1, d("5.00"), None, True),
        ("B", "2025-01", 0, d("0.00"), None, False),
        ("B", "2025-02", 1, d("-2.00"), None, False),
        ("B", "2025-03", 1, d("8.00"), None, False),
        ("B", "2025-04", 0, d("0.00"), None, True),
    ]


def test_percentages_are_rounded_half_away_from_zero(spark):
    rows = [("A", day(1), "a", Decimal("800.00")), ("A", day(1, 2), "b", Decimal("799.00")), ("A", day(31, 3), "c", Decimal("799.04"))]
    got = monthly_revenue(spark.createDataFrame(rows, LINES)).orderBy("month").collect()
    # -0.125 and 0.005006... percent
    assert [r.change_pct for r in got] == [None, Decimal("-0.13"), Decimal("0.01")]


def test_restatement_follows_late_corrected_returned_and_moved_lines(spark):
    before = [("A", day(3), t, Decimal(n)) for t, n in (("same", 5), ("corrected", 7), ("returned", 9), ("moved", 1))]
    after = [before[0], ("A", day(3), "corrected", None), ("A", day(2, 2), "moved", Decimal(1)), ("A", day(4), "late", Decimal(3))]
    quiet = [("A", OPEN, "undated", None)]
    frames = [spark.createDataFrame(rows + quiet, LINES) for rows in (before, after)]
    d = Decimal
    assert [tuple(r) for r in revenue_restatement(*frames).orderBy("month").collect()] == [
        ("1900-01", d("0.00"), d("0.00"), d("0.00"), 0, 0, 0),
        ("2025-01", d("22.00"), d("8.00"), d("-14.00"), 1, 2, 1),
        ("2025-02", d("0.00"), d("1.00"), d("1.00"), 1, 0, 0),
    ]


def test_every_delivered_record_has_one_fate(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    files = jobs.trace_deliveries(spark, folder).collect()
    assert len(files) == spark.read.parquet(f"{folder}/feed_files.parquet").count()
    for f in files:
        fates = f.rows_refused + f.rows_repeated + f.rows_quarantined + f.rows_superseded + f.rows_staged
        assert fates == f.rows_read
    assert any(f.rows_refused for f in files) and any(f.rows_repeated for f in files)
    landed = jobs.land_sales_files(spark, folder).count()
    assert sum(f.rows_quarantined + f.rows_superseded + f.rows_staged for f in files) == landed
    total = jobs.net_revenue(spark, folder).agg(F.sum("total_amount")).first()[0]
    restated = jobs.revenue_restatement(spark, folder).agg(F.sum("revenue_after")).first()[0]
    trend = jobs.monthly_revenue(spark, folder).agg(F.sum("net_revenue")).first()[0]
    undated = jobs.net_revenue(spark, folder).where("full_date = DATE'1900-01-01'").agg(F.sum("total_amount")).first()[0]
    assert total == restated == trend + (undated or 0)
