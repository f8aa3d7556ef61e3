"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_format,
    explode,
    expr,
    lit,
    sequence,
    when,
)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a UTC time. ``F.lit`` would apply the local offset."""
    if value.tzinfo is not None or value.microsecond:
        raise ValueError(
            f"expected UTC in whole seconds and without a zone, got {value!r}"
        )
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def has_completed_years(start_date: Column, years: int, as_of: Column) -> Column:
    """Check whether at least ``years`` full years have elapsed from ``start_date`` to ``as_of``.

    In non-leap years, the anniversary of 29 February is 1 March.
    """
    return start_date <= add_months(as_of, -12 * years)


def date_id(date_col: Column | str) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return date_format(date_col, "yyyyMMdd")


def year_end_id(year: Column) -> Column:
    """Return the :func:`date_id` of 31 December of a four-digit year, without date formatting."""
    return concat(year.cast("string"), lit("1231"))


def explode_range(first: Column, last: Column) -> Column:
    """Generate one row per integer from ``first`` to ``last`` inclusive; none for an empty range."""
    return explode(when(first <= last, sequence(first, last)))
