"""Column expressions shared by the table jobs."""

from kassenwerk.functions.hashing import hmac_sha256_hex, row_hash
from kassenwerk.functions.keys import issue_keys, left_lookup, max_key, one_row
from kassenwerk.functions.parsing import (
    decimal_text,
    is_uuid,
    loose_number,
    parse_boolean,
    parse_date,
    parse_decimal,
    parse_integer,
    parse_time,
    standardize,
)
from kassenwerk.functions.text import (
    blank_to_null,
    clean_text,
    collapse_whitespace,
    fold,
    strip_copy_prefix,
    strip_edges,
    title_case,
    zero_pad,
)

__all__ = [
    "blank_to_null",
    "clean_text",
    "collapse_whitespace",
    "decimal_text",
    "fold",
    "hmac_sha256_hex",
    "is_uuid",
    "issue_keys",
    "left_lookup",
    "loose_number",
    "max_key",
    "one_row",
    "parse_boolean",
    "parse_date",
    "parse_decimal",
    "parse_integer",
    "parse_time",
    "row_hash",
    "standardize",
    "strip_copy_prefix",
    "strip_edges",
    "title_case",
    "zero_pad",
]
