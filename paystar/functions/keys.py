"""Surrogate keys based on content hashes, so tasks can generate them without coordination."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    md5,
    octet_length,
    substr,
    unhex,
    when,
)

_HASH_BYTES = 16
_UNPACKED_KEY_PREFIX = bytes(_HASH_BYTES + 1)


def concat_as_string(*cols: Column | str) -> Column:
    """Concatenate columns with no separator and nulls as ``''``. Decimals keep their scale."""
    return concat_ws("", *cols)


def row_hash(*cols: Column | str) -> Column:
    """Return the lowercase hexadecimal MD5 of :func:`concat_as_string`."""
    return md5(concat_as_string(*cols))


def packed_key(key: Column) -> Column:
    """Pack a :func:`row_hash` into binary, since hex strings compress poorly in shuffles.

    Any other string is stored in full, with a prefix that makes it longer than a packed hash.
    """
    digest = unhex(key)
    is_hash = (octet_length(key) == 2 * _HASH_BYTES) & (lower(F.hex(digest)) == key)
    return when(is_hash, digest).otherwise(
        concat(lit(_UNPACKED_KEY_PREFIX), key.cast("binary"))
    )


def unpacked_key(packed: Column) -> Column:
    """Decode a :func:`packed_key` back to the original string."""
    non_hash_key = substr(packed, lit(len(_UNPACKED_KEY_PREFIX) + 1)).cast("string")
    return when(length(packed) == _HASH_BYTES, lower(F.hex(packed))).otherwise(
        non_hash_key
    )


def time_key(date_id: Column) -> Column:
    """Return the time dimension key: the CRC-32 of the ``yyyyMMdd`` date as a decimal string."""
    return crc32(date_id.cast("binary")).cast("string")


def key_checksum(key: str) -> Column:
    """Compute a table checksum by summing the first four hexadecimal digits of each key."""
    return expr(f"coalesce(sum(CAST(conv(left({key}, 4), 16, 10) AS bigint)), 0)")
