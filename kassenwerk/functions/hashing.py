"""Content fingerprints and keyed hashes as Spark expressions."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of a record are joined by the unit separator before hashing.
FIELD_SEPARATOR = "\u001f"


def row_hash(columns: Sequence[str]) -> Column:
    """Lower-case hex SHA-256 of the values joined by U+001F, NULL hashed as empty.

    Values are hashed exactly as stored, so ``' x'`` and ``'x'`` differ while a
    NULL and an empty string hash alike.
    """
    parts = [F.coalesce(F.col(c), F.lit("")) for c in columns]
    return F.sha2(F.concat_ws(FIELD_SEPARATOR, *parts), 256)


def hmac_sha256_hex(message: Column, key: str) -> Column:
    """HMAC-SHA256 (RFC 2104) of the UTF-8 message under ``key``, as lower hex.

    The key is padded and masked once here; the two SHA-256 passes run as
    built-in ``sha2`` calls over binary concatenations on the executors.
    """
    if not key:
        raise ValueError("a non-empty key is required")
    block = key.encode("utf-8")
    if len(block) > 64:
        block = hashlib.sha256(block).digest()
    block = block.ljust(64, b"\0")
    inner_pad = bytearray(b ^ 0x36 for b in block)
    outer_pad = bytearray(b ^ 0x5C for b in block)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer_pad), inner), 256)
