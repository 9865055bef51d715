"""Typing of delivered text: dates, times, decimals, integers, booleans, categories.

Each parser takes a *cleaned* value (see ``text.clean_text``) and returns NULL
for anything it cannot read; dirty input never raises, which matters because
Spark runs with ANSI mode on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassenwerk.functions.text import col_of, strip_edges, title_case
from kassenwerk.rules import FALSE_TOKENS, TRUE_TOKENS

_ISO_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
_SLASH_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_DASH_DATE = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z"
_DOT_DATE = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z"

_HMS = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
_HM = r"^([0-9]{1,2}):([0-9]{1,2})\z"

# An optional sign, digits with at most one decimal point, an optional exponent.
_DECIMAL_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

UUID_SHAPE = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
INVOICE_SHAPE = r"^INV-[0-9]+\z"

WORKING_DECIMAL = "decimal(18,6)"


def _date_of(v: Column, pattern: str, year: int, month: int, day: int) -> Column:
    y = F.regexp_extract(v, pattern, year)
    m = F.regexp_extract(v, pattern, month)
    d = F.regexp_extract(v, pattern, day)
    text = F.concat_ws("-", y, m, d)
    return F.when(
        v.rlike(pattern) & (y.cast("int") >= 1), F.try_to_date(text, "yyyy-M-d")
    )


def parse_date(cleaned, dotted: bool = True) -> Column:
    """First reading that fits the whole value: ``y-M-d``, ``d/M/y``, ``M-d-y``, ``d.M.y``.

    The year has four digits, month and day one or two, and the date must
    exist; year 0 is rejected. ``dotted=False`` leaves out the dotted form.
    """
    v = col_of(cleaned)
    readings = [
        _date_of(v, _ISO_DATE, 1, 2, 3),
        _date_of(v, _SLASH_DATE, 3, 2, 1),
        _date_of(v, _DASH_DATE, 3, 1, 2),
    ]
    if dotted:
        readings.append(_date_of(v, _DOT_DATE, 3, 2, 1))
    return F.coalesce(*readings)


def parse_date_other_order(cleaned) -> Column:
    """A slash date read month first or a dash date read day first, against ``parse_date``; else NULL."""
    v = col_of(cleaned)
    return F.coalesce(_date_of(v, _SLASH_DATE, 3, 1, 2), _date_of(v, _DASH_DATE, 3, 2, 1))


def parse_time(cleaned) -> Column:
    """``H:m:s`` or ``H:m`` with one- or two-digit parts, as ``HH:mm:ss`` text."""
    v = col_of(cleaned)

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(v, pattern, i).cast("int")

    def render(h: Column, m: Column, s: Column) -> Column:
        ok = (h <= 23) & (m <= 59) & (s <= 59)
        return F.when(ok, F.format_string("%02d:%02d:%02d", h, m, s))

    return (
        F.when(v.rlike(_HMS), render(part(_HMS, 1), part(_HMS, 2), part(_HMS, 3)))
        .when(v.rlike(_HM), render(part(_HM, 1), part(_HM, 2), F.lit(0)))
    )


def decimal_text(cleaned) -> Column:
    """Normalise an amount to plain ``[sign]digits[.digits][exponent]`` text, or NULL.

    Currency marks go; with both separators the rightmost is the decimal point;
    a lone comma is a decimal point, so ``1,234`` reads as 1.234.
    """
    v = F.trim(F.regexp_replace(col_of(cleaned), "€|EUR", ""))
    has_comma = F.instr(v, ",") > 0
    has_dot = F.instr(v, ".") > 0
    comma_last = v.rlike(r",[^.]*$")
    normalised = (
        F.when(
            has_comma & has_dot & comma_last,
            F.translate(F.regexp_replace(v, r"\.", ""), ",", "."),
        )
        .when(has_comma & has_dot, F.regexp_replace(v, ",", ""))
        .when(has_comma, F.translate(v, ",", "."))
        .otherwise(v)
    )
    return F.when(normalised.rlike(_DECIMAL_SHAPE), normalised)


def parse_decimal(cleaned) -> Column:
    """Exact ``decimal(18,6)``; more decimals round half to even, overflow is NULL."""
    wide = decimal_text(cleaned).try_cast("decimal(38,26)")
    return F.bround(wide, 6).try_cast(WORKING_DECIMAL)


def parse_integer(cleaned) -> Column:
    """The decimal reading truncated toward zero, as ``bigint``."""
    return parse_decimal(cleaned).try_cast("bigint")


def parse_boolean(cleaned) -> Column:
    """English and German yes/no spellings; anything else is NULL."""
    v = F.lower(col_of(cleaned))
    return F.when(v.isin(*TRUE_TOKENS), F.lit(True)).when(v.isin(*FALSE_TOKENS), F.lit(False))


def standardize(cleaned, vocabulary: Mapping[str, str]) -> Column:
    """Canonical spelling from ``vocabulary`` by lower-cased value, else title case."""
    v = col_of(cleaned)
    key = F.lower(v)
    expr = None
    for spelling, canonical in vocabulary.items():
        expr = (F.when if expr is None else expr.when)(key == spelling, F.lit(canonical))
    return expr.otherwise(title_case(v)) if expr is not None else title_case(v)


def is_uuid(c) -> Column:
    return col_of(c).rlike(UUID_SHAPE)


# Profiling reads numbers leniently: white space around aside, a sign, digits
# with an optional fraction and an optional exponent.
_LOOSE_NUMBER = r"(?U)^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def loose_number(c) -> Column:
    """A raw value read as double when it is a plain number, else NULL."""
    v = col_of(c)
    return F.when(v.rlike(_LOOSE_NUMBER), strip_edges(v).try_cast("double"))
