"""Edge values of the column expressions."""

import datetime as dt
import hashlib
import hmac
from decimal import Decimal

from pyspark.sql import functions as F

from kassenwerk.functions import (
    clean_text,
    hmac_sha256_hex,
    parse_boolean,
    parse_date,
    parse_decimal,
    parse_integer,
    parse_time,
    standardize,
    strip_copy_prefix,
    zero_pad,
)
from kassenwerk.operators.cleansing import email_domain_columns
from kassenwerk.rules import PAYMENT_VOCABULARY, STATUS_VOCABULARY


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(clean_text("v"))).collect()]


def test_clean_text(spark):
    values = ["  a  b ", "N/A", " n/a ", "-", "?", "None", "x \ty", "\x1fz\x1c", None, ""]
    out = _apply(spark, values, lambda c: c)
    assert out == ["a b", None, None, None, None, None, "x y", "z", None, None]


def test_only_short_values_are_compared_with_null_tokens(spark):
    values = ["NULL", "nAn", "Nones", "na na", "ñ/a", "ÄÖ", "n/a"]
    assert _apply(spark, values, lambda c: c) == [None, None, "Nones", "na na", "ñ/a", "ÄÖ", None]
    plan = spark.createDataFrame([("a",)], "v string").select(clean_text("v"))._jdf.queryExecution().toString()
    assert "octet_length" in plan


def test_dates(spark):
    values = ["2025-04-09", "2025-4-9", "09/04/2025", "04-09-2025", "09.04.2025",
              "31/02/2025", "04-09-25", "2025-13-01", "bald", "0000-01-01", None]
    out = _apply(spark, values, parse_date)
    d = dt.date(2025, 4, 9)
    assert out == [d, d, d, d, d, None, None, None, None, None, None]


def test_times(spark):
    values = ["9:5", "14:03", "10:11:12", "24:00", "25:00", "10:11:60", "noon", None]
    assert _apply(spark, values, parse_time) == ["09:05:00", "14:03:00", "10:11:12", None, None, None, None, None]


def test_decimals(spark):
    values = ["1.234,56", "1,234.56", "€ 1234.56", "12,50 EUR", "1,234", "1,234,567", "Infinity", "1_000", "1e3", "0.0000005"]
    out = _apply(spark, values, parse_decimal)
    expected = ["1234.56", "1234.56", "1234.56", "12.5", "1.234", None, None, None, "1000", "0"]
    assert out == [None if e is None else Decimal(e) for e in expected]


def test_integers(spark):
    values = ["7", " 7 ", "7.0", "7.9", "7,9", "-2.7", "1.234,5", "?", "N/A", ""]
    assert _apply(spark, values, parse_integer) == [7, 7, 7, 7, 7, -2, 1234, None, None, None]


def test_booleans(spark):
    values = ["JA", " Nein ", "t", "0", "maybe", None]
    assert _apply(spark, values, parse_boolean) == [True, False, True, False, None, None]


def test_categories(spark):
    assert _apply(spark, ["CANCELLED", " completed "], lambda c: standardize(c, STATUS_VOCABULARY)) == [
        "Canceled", "Completed"]
    out = _apply(spark, ["ec karte", "apple-pay", "Kredit karte", "3d"], lambda c: standardize(c, PAYMENT_VOCABULARY))
    assert out == ["EC-Karte", "Apple-Pay", "Kredit Karte", "3D"]


def test_copy_prefix_and_padding(spark):
    values = ["Copy of copy of Lamp X", "COPY OF Lamp", "Copy of", "Lamp Copy of X"]
    assert _apply(spark, values, strip_copy_prefix) == ["Lamp X", "Lamp", "Copy of", "Lamp Copy of X"]
    assert _apply(spark, ["4718", "1234567", "-12", None], lambda c: zero_pad(c, 5)) == [
        "04718", "1234567", "-0012", None]


def test_email_domains(spark):
    df = spark.createDataFrame([("a@Example.ORG",), ("a#x.org",), ("a@b@c",), ("a@",), (None,)], "v string")
    domain, ok = email_domain_columns(clean_text("v"))
    assert [tuple(r) for r in df.select(domain, ok).collect()] == [
        ("example.org", True), (None, False), (None, False), (None, True), (None, True)]


def test_hmac_matches_python(spark):
    # Made-up names and salt for the test.
    names = ["anna müller", "Zoë", ""]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    got = [r[0] for r in df.select(hmac_sha256_hex(F.col("v"), "test-salt")).collect()]
    want = [hmac.new(b"test-salt", n.encode(), hashlib.sha256).hexdigest() for n in names]
    assert got == want
