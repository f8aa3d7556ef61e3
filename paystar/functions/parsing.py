"""Strict parsers for string fields in source extracts. Malformed values become null.

Spark's casts accept whitespace, exponents and partial dates, so each cast is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_ISO_DATE_PREFIX_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:T|\z)"
_DECIMAL_PATTERN = r"\A-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def iso_date(text: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` date before any ``T``, ignoring the time and UTC offset."""
    return when(
        text.rlike(_ISO_DATE_PREFIX_PATTERN), text.substr(1, 10).try_cast("date")
    )


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a number like ``-12.5`` or ``.15``, rounding half away from zero; null on overflow."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(decimal_type))


def parse_integer(
    text: Column, integer_type: str, max_digits: int, signed: bool = True
) -> Column:
    """Parse one to ``max_digits`` ASCII digits, allowing a leading minus if ``signed``."""
    sign_pattern = "-?" if signed else ""
    return when(
        text.rlike(rf"\A{sign_pattern}[0-9]{{1,{max_digits}}}\z"),
        text.try_cast(integer_type),
    )


def parse_decimal_or_zero(text: Column, decimal_type: str) -> Column:
    """Parse like :func:`parse_decimal`, but treat an empty string as 0. Null stays null."""
    zero = lit(0).cast(decimal_type)
    return when(text == "", zero).otherwise(parse_decimal(text, decimal_type))
