"""Deterministic keyed pseudonymization. Guesses cannot be checked against a pseudonym without the key."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# SHA-256's block size in bytes, and the inner and outer padding bytes of RFC 2104.
_BLOCK, _INNER_PAD, _OUTER_PAD = 64, 0x36, 0x5C


def hmac_sha256(text: Column, key: str | bytes) -> Column:
    """Compute HMAC-SHA-256 as lowercase hex using Spark's built-in `sha2`. Strings are encoded as UTF-8.

    The padded key appears in query plans, so treat event logs as being as sensitive as the key itself.
    """
    key_bytes = key.encode() if isinstance(key, str) else key
    padded_key = (
        hashlib.sha256(key_bytes).digest() if len(key_bytes) > _BLOCK else key_bytes
    ).ljust(_BLOCK, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key))
        for pad in (_INNER_PAD, _OUTER_PAD)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, text.cast("binary")), 256))
        ),
        256,
    )


def pseudonymize(text: Column, key: str | bytes) -> Column:
    """Replace a string with its HMAC. Nulls and empty strings are not identifying and are left unchanged."""
    return F.when(text != "", hmac_sha256(text, key)).otherwise(text)
