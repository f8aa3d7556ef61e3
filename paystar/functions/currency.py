"""Currency lookup and conversion. An amount's currency is implied by the workplace region."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit, try_element_at


class Currency(NamedTuple):
    """A currency code and its exchange rate in EUR per unit."""

    code: str
    eur_rate: Decimal


Currencies = Mapping[str, Currency]

# Each region's currency and its fixed rate to EUR.
REGION_CURRENCIES: Currencies = {
    "Americas": Currency("USD", Decimal("0.86")),
    "Europe": Currency("EUR", Decimal("1")),
    "Asia": Currency("CNY", Decimal("0.12")),
    "Oceania": Currency("AUD", Decimal("0.56")),
    "Africa": Currency("ZAR", Decimal("0.048")),
}


def eur_rate(currencies: Currencies = REGION_CURRENCIES) -> Column:
    """Look up the EUR exchange rate by exact ``region_name``; null if there is no match."""
    return _lookup_by_region(
        {region: currency.eur_rate for region, currency in currencies.items()}
    )


def currency_code(currencies: Currencies = REGION_CURRENCIES) -> Column:
    """Look up the currency code by exact ``region_name``; null if there is no match."""
    return _lookup_by_region(
        {region: currency.code for region, currency in currencies.items()}
    )


def convert_to_eur(
    amount_col: str, currencies: Currencies = REGION_CURRENCIES
) -> Column:
    """Multiply the amount by :func:`eur_rate`, without rounding."""
    return col(amount_col) * eur_rate(currencies)


def with_currency(
    report_df: DataFrame,
    amount_cols: Sequence[str],
    eur: bool,
    currencies: Currencies = REGION_CURRENCIES,
) -> DataFrame:
    """Add a ``currency`` column, converting ``amount_cols`` to EUR if ``eur`` is true.

    Row order is preserved.

    Raises:
        ValueError: The report is missing ``region_name`` or one of the amount columns.
    """
    missing_cols = [
        name for name in ("region_name", *amount_cols) if name not in report_df.columns
    ]
    if missing_cols:
        raise ValueError(f"cannot state currencies without the columns {missing_cols}")
    if not eur:
        return report_df.withColumn("currency", currency_code(currencies))
    rate = eur_rate(currencies)
    converted_cols = {name: col(name) * rate for name in amount_cols}
    return report_df.withColumns({**converted_cols, "currency": lit("EUR")})


def _lookup_by_region(values_by_region: Mapping[str, Decimal | str]) -> Column:
    entries = [lit(item) for entry in values_by_region.items() for item in entry]
    return try_element_at(create_map(*entries), col("region_name"))
