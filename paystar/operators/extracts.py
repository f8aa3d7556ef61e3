"""Cleaning and validation rules for each raw extract. Whitespace and letter case are preserved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from paystar.functions.contacts import email_address, full_name, normalize_phone
from paystar.functions.parsing import (
    parse_decimal_or_zero,
    iso_date,
    parse_decimal,
    parse_integer,
)
from paystar.operators.relational import skew_safe_join
from paystar.operators.screening import (
    Rules,
    ValidatedRows,
    any_null,
    any_too_long,
    screen,
)
from paystar.schema import (
    DEPARTMENT,
    EMPLOYEE,
    JOB,
    LOCATION,
    SALARY_BOUND_DIGITS,
    Dimension,
)
from paystar.settings import Settings

_REQUIRED_EMPLOYEE_FIELDS = (
    "employee_id",
    "first_name",
    "last_name",
    "email",
    "phone_number",
    "hire_date",
    "job_id",
    "salary",
)


def validate_employees(
    raw_df: DataFrame, settings: Settings, priority_rules: Rules | None = None
) -> ValidatedRows:
    """Parse and validate the employee extract, standardizing names and contact details.

    References to jobs, managers and departments are not checked: such an employee is still loaded,
    and merely gets no facts. ``priority_rules`` are evaluated before the extract's own rules.
    """
    column_types = EMPLOYEE.business_columns
    cleaned = _business_columns_struct(
        EMPLOYEE,
        full_name=full_name("first_name", "last_name"),
        hire_date=iso_date(col("hire_date")),
        salary=parse_decimal(col("salary"), column_types["salary"]),
        commission_pct=parse_decimal_or_zero(
            col("commission_pct"), column_types["commission_pct"]
        ),
        email=email_address("email", settings.mail_domain),
        phone_number=normalize_phone(col("phone_number"), settings.phone_prefix),
    )
    rules = {
        **(priority_rules or {}),
        "missing": any_null(_REQUIRED_EMPLOYEE_FIELDS),
        "bad_date": any_null(["cleaned.hire_date"]),
        "bad_number": expr(
            "cleaned.salary IS NULL"
            " OR (commission_pct IS NOT NULL AND cleaned.commission_pct IS NULL)"
        ),
        "too_long": any_too_long(column_types, within="cleaned"),
    }
    return screen(raw_df, EMPLOYEE.natural_key, cleaned, rules)


def validate_departments(raw_df: DataFrame) -> ValidatedRows:
    """Validate departments, which need no casting. Manager and location references are unchecked."""
    return _validate_typed_extract(raw_df, DEPARTMENT)


def validate_jobs(raw_df: DataFrame) -> ValidatedRows:
    """Validate the job extract and parse its salary bounds. Reversed bounds are left unchanged."""
    salary_bounds = {
        name: parse_integer(col(name), JOB.business_columns[name], SALARY_BOUND_DIGITS)
        for name in ("min_salary", "max_salary")
    }
    rules = {
        "missing": any_null(JOB.required),
        "bad_number": any_null(f"cleaned.{name}" for name in salary_bounds),
        "too_long": any_too_long(JOB.business_columns),
    }
    return screen(
        raw_df, JOB.natural_key, _business_columns_struct(JOB, **salary_bounds), rules
    )


def flatten_geography(
    locations: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Join each location to its country and region names.

    A location with no matching country or region is kept, with ``is_placed`` null, so that it can
    be rejected instead of silently dropped. An ambiguous country or region yields one row per
    distinct match; exact duplicates in the lookup tables do not cause fan-out.
    """
    geography = skew_safe_join(countries.distinct(), regions.distinct(), "region_id")
    return skew_safe_join(
        locations,
        geography.withColumn("is_placed", lit(True)),
        "country_id",
        how="left",
    )


def validate_locations(
    locations: DataFrame, countries: DataFrame, regions: DataFrame
) -> ValidatedRows:
    """Flatten and validate the three geography extracts. Two valid matches count as a conflict."""
    flattened = flatten_geography(locations, countries, regions)
    validated = _validate_typed_extract(
        flattened, LOCATION, {"unknown_country": any_null(["is_placed"])}
    )
    return ValidatedRows(
        flattened,
        validated.key,
        lambda df: validated.assess(df).drop("is_placed"),
        extract=locations,
    )


def _validate_typed_extract(
    raw_df: DataFrame, dimension: Dimension, priority_rules: Rules | None = None
) -> ValidatedRows:
    rules = {
        **(priority_rules or {}),
        "missing": any_null(dimension.required),
        "too_long": any_too_long(dimension.business_columns),
    }
    return screen(
        raw_df, dimension.natural_key, _business_columns_struct(dimension), rules
    )


def _business_columns_struct(dimension: Dimension, **overrides: Column) -> Column:
    """Build a struct of the non-key business columns, replacing those given in ``overrides``."""
    _, *names = dimension.business_columns
    return struct(
        *(overrides[name].alias(name) if name in overrides else name for name in names)
    )
