"""Reading of export files against Python's own CSV reader; files not taken from a table are made up for the test."""

import csv
import io
import os
import random

import pytest

from kassenwerk.schemas import FEED_COLUMNS
from kassenwerk.sources import scan_csv_as_text
from kassenwerk.sources.csv_files import literal_path


def expected(name, content):
    """Record number and values of each record that has one."""
    header, *records = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    names = [h.strip() for h in header]
    for number, values in enumerate(records, 2):
        if any(v.strip() for v in values):
            found = dict(zip(names, values))
            yield (*(found.get(c) or None for c in FEED_COLUMNS), name, number)


def by_place(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: r[-2:])


def write(folder, name, content):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(content or "")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_delivered_files_lose_no_record_field_or_line_break(spark, data_dir, tmp_path, scale):
    files = spark.read.parquet(f"{data_dir}/{scale}/export_files.parquet").collect()
    for f in files:
        write(tmp_path, f.file_name, f.content)
    manifest, records = scan_csv_as_text(spark, [str(tmp_path)])
    want = [r for f in files if f.content for r in expected(f.file_name, f.content)]
    assert by_place(records.collect()) == by_place(want)
    assert sorted(r.file_name for r in manifest.collect()) == sorted(f.file_name for f in files)


def test_records_are_whole_wherever_a_file_is_split(spark, tmp_path):
    draw = random.Random(6)
    values = ["x", "", " ", "a,b", 'say ""hi""', "one\ntwo", "one\r\n\r\ntwo", "\n", "ü€", "N/A", '""']
    for name, end in (("a b.csv", "\n"), ("e+f[1].csv", "\r\n")):
        lines = ['\ufeff"' + '"," '.join([*FEED_COLUMNS, "note"]) + '"']
        for _ in range(200):
            fields = [f'"{v}"' if set(v) & set(',"\n') or draw.random() < 0.3 else v for v in draw.choices(values, k=draw.choice([39, 39, 41, 5]))]
            lines.append(draw.choice([",".join(fields)] * 9 + ["", ",,,"]))
        write(tmp_path, name, end.join(lines))
    want = []
    for name in os.listdir(tmp_path):
        with open(tmp_path / name, encoding="utf-8", newline="") as file:
            want += expected(name, file.read().replace('," ', ',"', 38))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        _, records = scan_csv_as_text(spark, [str(tmp_path)])
        assert by_place(records.collect()) == by_place(want)
        _, single = scan_csv_as_text(spark, [literal_path(str(tmp_path / "e+f[1].csv"))])
        assert by_place(single.collect()) == by_place(r for r in want if r[-2] == "e+f[1].csv")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_unusual_names_and_wide_headers(spark, tmp_path):
    extra = [f"note_{i}" for i in range(40)]
    header = ",".join([*extra, *FEED_COLUMNS])
    names = ["März export.csv", "a b.csv", "c%20d.csv", "e+f[1].csv"]
    for name in names:
        record = ["x"] * 40 + [f"{name} {c}" for c in FEED_COLUMNS]
        (tmp_path / name).write_text(f"{header}\n{','.join(record)}\n", encoding="utf-8")
    manifest, records = scan_csv_as_text(spark, [str(tmp_path)])
    assert {r.file_name for r in manifest.where("header_line IS NOT NULL").collect()} == set(names)
    rows = {r.source_file: r for r in records.collect()}
    assert set(rows) == set(names)
    assert all(r.source_line == 2 and r.promotion_name == f"{n} promotion_name" for n, r in rows.items())


def test_average_spend_is_rounded_once(spark):
    from kassenwerk.operators.serving import revenue_by_segment

    # 0.00 399 times and 2.00 once: a mean of 0.005; one row more brings it just below.
    rows = spark.range(401).selectExpr(
        "true AS is_walk_in", "'x' AS loyalty_status", "CAST(IF(id = 0, 2, 0) AS decimal(18,2)) AS total_amount"
    )
    assert str(revenue_by_segment(rows).first().avg_line_item_spend) == "0.00"


def test_distinct_counts_are_exact_when_small_and_close_when_large(spark):
    from kassenwerk.operators.profiling import approx_profile_cardinality

    rows = spark.range(50_000).selectExpr(*[f"CAST(id % {1000 if i else 50000} AS string) AS {c}" for i, c in enumerate(FEED_COLUMNS)])
    got = {r.column_name: r.estimated_distinct for r in approx_profile_cardinality(rows).collect()}
    assert len(got) == 38 and all(got[c] == 1000 for c in FEED_COLUMNS[1:])
    assert abs(got[FEED_COLUMNS[0]] - 50_000) < 2_500
