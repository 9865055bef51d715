"""Only copies among delivered records are moved and compared when files are landed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kassenwerk.operators import landing
from kassenwerk.schemas import FEED_COLUMNS


def _delivery(spark):
    """Two files made up for the test, with copies within and across them, and a refused third one."""
    header = ",".join(FEED_COLUMNS)
    files = [("b.csv", header, dt.datetime(2025, 1, 1)), ("a.csv", header, dt.datetime(2025, 1, 2)),
             ("c.csv", "other", dt.datetime(2025, 1, 3))]
    manifest = spark.createDataFrame(files, "file_name string, header_line string, delivered_at timestamp")
    rows = [("a.csv", 1, "both"), ("b.csv", 9, "both"), ("b.csv", 4, "twice"), ("b.csv", 3, "twice"),
            ("a.csv", 2, "single"), ("a.csv", 3, "landed"), ("a.csv", 4, None), ("c.csv", 1, "refused")]
    records = spark.createDataFrame(rows, "source_file string, source_line long, v string")
    records = records.select("source_file", "source_line", *[F.col("v").alias(c) for c in FEED_COLUMNS])
    landed = landing.with_fingerprint(records.filter("source_line = 3 AND source_file = 'a.csv'")).select("_row_hash")
    return records, manifest, landed


def test_only_copies_are_compared(spark):
    records, manifest, landed = _delivery(spark)
    repeated = landing.repeated_fingerprints(records, landed)
    assert repeated.count() == 3
    columns = ["_source_file", "_source_line_no", "transaction_id", "_delivered_at", "file_seq"]
    now = F.lit(dt.datetime(2025, 2, 1))
    got = landing.land_sales_files(records, manifest, landed, now, repeated).select(columns).collect()
    assert sorted((r[0], r[1], r[2]) for r in got) == [
        ("a.csv", 2, "single"), ("a.csv", 4, None), ("b.csv", 3, "twice"), ("b.csv", 9, "both"),
    ]
    # The rows are those found when every record is compared, also where all hashes are listed.
    assert sorted(map(str, got)) == sorted(
        map(str, landing.land_sales_files(records, manifest, landed, now).select(columns).collect())
    )
    every = landing.with_fingerprint(records).select(F.xxhash64("_row_hash").alias("_short_hash")).distinct()
    assert sorted(map(str, got)) == sorted(
        map(str, landing.land_sales_files(records, manifest, landed, now, every).select(columns).collect())
    )
