"""Deterministic keys and hashes used across the warehouse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL part when building a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text, NULL-safe, joined with '-'."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(SURROGATE_NULL))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))


def sha256_hex(c: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a text column."""
    return F.sha2(c, 256)


def hash_token(prefix: str, c: Column) -> Column:
    """``prefix`` + first 16 hex digits of SHA-256 of the text."""
    return F.concat(F.lit(prefix), F.substring(sha256_hex(c), 1, 16))


def stable_bucket(c: Column, modulus: int) -> Column:
    """First 12 hex digits of SHA-256 read as an integer, modulo ``modulus``.

    12 hex digits are 48 bits, so the value fits a BIGINT exactly.
    """
    head = F.substring(sha256_hex(c), 1, 12)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(modulus).cast("bigint"))
