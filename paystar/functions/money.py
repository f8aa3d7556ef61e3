"""Pay arithmetic. Amounts are decimals throughout, so sums do not depend on partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit

YEARLY_AMOUNT_TYPE = "decimal(9,2)"
LOCAL_TOTAL_TYPE = "decimal(19,2)"
EUR_TOTAL_TYPE = "decimal(24,5)"

_OVERFLOW_THRESHOLD = Decimal("9999999.995")


def yearly_pay(monthly_salary: Column, commission_pct: Column) -> dict[str, Column]:
    """Return the yearly salary, bonus and total compensation, keyed by fact column name.

    An amount that overflows its column type is null. The bonus is rounded half away from zero to
    cents. A null commission makes both the bonus and the total null.
    """
    salary = (monthly_salary * 12).try_cast(YEARLY_AMOUNT_TYPE)
    bonus = (salary * commission_pct).cast(YEARLY_AMOUNT_TYPE)
    total = (salary + bonus).try_cast(YEARLY_AMOUNT_TYPE)
    return {"salary": salary, "bonus": bonus, "total_compensation": total}


def pay_overflows(monthly_salary: Column, commission_pct: Column) -> Column:
    """Check whether any :func:`yearly_pay` amount overflows its column type."""
    largest_amount = F.abs(monthly_salary) * 12 * (greatest(commission_pct, lit(0)) + 1)
    return largest_amount >= lit(_OVERFLOW_THRESHOLD)


def sum_or_zero(amount: Column | str, total_type: str = LOCAL_TOTAL_TYPE) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(total_type)
