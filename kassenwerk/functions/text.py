"""Text column expressions: cleaning, folding, title case, prefixes and padding.

All helpers return Spark ``Column`` expressions built from built-in functions,
so they run inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassenwerk.rules import NULL_TOKENS

# Any Unicode white space plus the ASCII separators U+001C to U+001F, which
# text exports use as white space too.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
_EDGE_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c) -> Column:
    """Every run of white space becomes one space; leading and trailing spaces go."""
    return F.trim(F.regexp_replace(col_of(c), WHITESPACE_RUN, " "))


def clean_text(c) -> Column:
    """Collapse white space and turn null tokens (``N/A``, ``-``, ``?`` ...) into NULL.

    The result never starts or ends with a space and never holds two spaces in
    a row; applying it twice changes nothing.
    """
    return drop_null_token(collapse_whitespace(c))


def drop_null_token(collapsed) -> Column:
    """NULL for a null token, else the value, whose white space is collapsed already."""
    v = col_of(collapsed)
    # Most values are longer than any token, and their size in bytes is known without reading them.
    is_token = (F.octet_length(v) <= max(map(len, NULL_TOKENS))) & F.lower(v).isin(*NULL_TOKENS)
    return F.when(is_token, F.lit(None).cast("string")).otherwise(v)


def strip_edges(c) -> Column:
    """Remove surrounding white space of any kind, keeping inner spacing."""
    return F.regexp_replace(col_of(c), _EDGE_WHITESPACE, "")


def fold(c) -> Column:
    """Lower case and surrounding white space removed, for casing comparisons."""
    return F.lower(strip_edges(c))


def blank_to_null(c) -> Column:
    """An empty string is an empty field, read as NULL."""
    return F.nullif(col_of(c), F.lit(""))


def title_case(c) -> Column:
    """Title case as word processors do it: a letter at the start or after a
    non-letter is upper case, every other letter lower case.

    ``apple-pay`` gives ``Apple-Pay`` and ``3d`` gives ``3D``; Spark's
    ``initcap`` only capitalises after spaces, so the text is split where a
    letter follows a non-letter and each piece is capitalised.
    """
    pieces = F.split(F.lower(col_of(c)), r"(?<=\P{L})(?=\p{L})")
    capitalised = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), p.substr(F.lit(2), F.length(p))),
    )
    return F.array_join(capitalised, "")


def strip_copy_prefix(cleaned) -> Column:
    """Remove one or more leading ``Copy of `` artefacts, ignoring case.

    Expects a cleaned value. A bare ``Copy of`` stays as it is; an empty
    result becomes NULL.
    """
    stripped = F.trim(F.regexp_replace(col_of(cleaned), r"(?i)^(?:copy of\s+)+", ""))
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)


def zero_pad(cleaned, width: int) -> Column:
    """Left-pad with zeros to ``width`` characters, never truncating.

    A leading sign stays in front of the zeros, as with ``str.zfill``.
    """
    v = col_of(cleaned)
    signed = v.rlike(r"^[+-]")
    rest = v.substr(F.lit(2), F.length(v))
    padded = F.when(
        signed, F.concat(F.substring(v, 1, 1), F.lpad(rest, width - 1, "0"))
    ).otherwise(F.lpad(v, width, "0"))
    return F.when(F.length(v) < width, padded).otherwise(v)
