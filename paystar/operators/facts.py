"""The yearly salary fact: one row per employee for each calendar year since hire.

Every year carries the employee's full current pay, so an employee's facts differ only by year.
All joins therefore run on *spans*, one row per employee, which are expanded into years last.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from paystar.functions.dates import timestamp_ntz_literal, year_end_id
from paystar.functions.keys import concat_as_string, row_hash, time_key
from paystar.functions.money import pay_overflows, yearly_pay
from paystar.operators.calendar import Calendar
from paystar.operators.relational import fits_broadcast, skew_safe_join, bucketed_lookup
from paystar.operators.screening import any_null, first_failure_reason
from paystar.operators.versions import get_current_versions
from paystar.schema import (
    DEPARTMENT,
    DIMENSIONS,
    EMPLOYEE,
    FACT_KEY,
    JOB,
    LOCATION,
    TIME_KEY,
    Dimension,
)

Dimensions = Mapping[Dimension, DataFrame]


def join_employee_dimensions(
    dimensions: Dimensions, how: str = "inner", in_place: bool = False
) -> DataFrame:
    """Join current employees to the key and attributes of their department, job and location.

    The location comes from the department. If departments can be broadcast, employees need no
    shuffle. Otherwise departments are joined to locations first, so employees are shuffled only
    once. With ``in_place``, bucketed employees stay in their buckets and the lookup rows are
    shuffled to them instead.
    """

    def select_current_attributes(
        dimension: Dimension, *extra_columns: str
    ) -> DataFrame:
        current = get_current_versions(dimensions[dimension])
        return current.selectExpr(
            dimension.surrogate_key, *dimension.attributes, *extra_columns
        )

    def join_lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        if in_place:
            return bucketed_lookup(
                df, lookup_df, join_key, EMPLOYEE.natural_key, how, employees
            )
        return skew_safe_join(df, lookup_df, join_key, how=how)

    departments = select_current_attributes(DEPARTMENT, "location_id")
    locations = select_current_attributes(LOCATION)
    employees = get_current_versions(dimensions[EMPLOYEE])
    with_job = join_lookup(employees, select_current_attributes(JOB), "job_id")
    if fits_broadcast(departments) and (not in_place or fits_broadcast(locations)):
        with_department = skew_safe_join(
            with_job, departments, "department_id", how=how
        )
        return skew_safe_join(with_department, locations, "location_id", how=how)
    department_locations = skew_safe_join(
        departments, locations, "location_id", how=how
    )
    return join_lookup(with_job, department_locations, "department_id")


def build_fact_spans(
    dimensions: Dimensions,
    calendar: Calendar,
    effective_at: datetime,
    in_place: bool = False,
) -> DataFrame:
    """Build one row per employee with facts, spanning ``first_year`` to the end of the calendar.

    A fact's id is hashed from the keys and monthly salary it was created with, and is stable across
    restatements. ``id_head`` and ``id_tail`` hold the hash input before and after the time key.
    """
    employees = join_employee_dimensions(dimensions, in_place=in_place)
    eligible = employees.filter(
        ~_hired_after_calendar_end(calendar) & ~_pay_overflows()
    )
    derived_columns = {
        "first_year": expr(f"greatest(year(hire_date), {calendar.first_year})"),
        "id_head": concat_as_string(
            EMPLOYEE.surrogate_key, DEPARTMENT.surrogate_key, JOB.surrogate_key
        ),
        "id_tail": concat_as_string(
            LOCATION.surrogate_key, "salary", timestamp_ntz_literal(effective_at)
        ),
        "effective_date": timestamp_ntz_literal(effective_at),
        **yearly_pay(col("salary"), col("commission_pct")),
    }
    return eligible.withColumns(derived_columns).selectExpr(
        "employee_id",
        *(dimension.surrogate_key for dimension in DIMENSIONS),
        *(attribute for dimension in DIMENSIONS for attribute in dimension.attributes),
        *derived_columns,
    )


def expand_years(
    spans: DataFrame, calendar: Calendar, year: int | None = None
) -> DataFrame:
    """Expand spans into facts for all years or one ``year``, in order and without a shuffle."""
    if year is None:
        years = expr(f"explode(sequence(first_year, {calendar.last_year}))")
        facts = spans.withColumn("year", years)
    else:
        facts = spans.withColumn("year", lit(year))
        facts = facts.filter(f"year BETWEEN first_year AND {calendar.last_year}")
    with_time_key = facts.withColumn(TIME_KEY, time_key(year_end_id(col("year"))))
    return with_time_key.withColumn(FACT_KEY, row_hash("id_head", TIME_KEY, "id_tail"))


def restated_columns(employee_versions: DataFrame) -> DataFrame:
    """Return the fact columns derived from the current version of each ``employee_id``."""
    pay_columns = yearly_pay(col("salary"), col("commission_pct"))
    with_pay = get_current_versions(employee_versions).withColumns(pay_columns)
    return with_pay.selectExpr(
        EMPLOYEE.natural_key, EMPLOYEE.surrogate_key, *pay_columns
    )


def employees_with_pay_overflow(employee_dim: DataFrame) -> DataFrame:
    """Return the current employees who get no facts because a yearly amount would overflow."""
    overflowing = get_current_versions(employee_dim).filter(_pay_overflows())
    return overflowing.selectExpr(
        *EMPLOYEE.business_columns, "'pay_overflow' AS reason"
    )


def employees_without_facts(dimensions: Dimensions, calendar: Calendar) -> DataFrame:
    """Return current employees excluded by :func:`build_fact_spans`, with the first ``reason``."""
    reason = first_failure_reason(
        {
            "no_department": any_null(["department_id"]),
            "unknown_department": any_null([DEPARTMENT.surrogate_key]),
            "unknown_job": any_null([JOB.surrogate_key]),
            "unknown_location": any_null([LOCATION.surrogate_key]),
            "hired_after_calendar": _hired_after_calendar_end(calendar),
            "pay_overflow": _pay_overflows(),
        }
    )
    with_reason = join_employee_dimensions(dimensions, how="left").withColumn(
        "reason", reason
    )
    return with_reason.filter("reason IS NOT NULL").select(
        "employee_id", "full_name", "department_id", "job_id", "hire_date", "reason"
    )


def _hired_after_calendar_end(calendar: Calendar) -> Column:
    return F.year("hire_date") > calendar.last_year


def _pay_overflows() -> Column:
    return pay_overflows(col("salary"), col("commission_pct"))
