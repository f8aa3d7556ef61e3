"""Standard compensation reports.

If ``eur`` is true, amounts are converted to EUR; otherwise they are labelled with their local
currency. Sorting and ranking always use local amounts, so converted amounts may not be in
descending order. An unknown id or year returns no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, lit

from paystar.functions.currency import (
    REGION_CURRENCIES,
    Currencies,
    eur_rate,
    with_currency,
)
from paystar.functions.money import sum_or_zero
from paystar.operators.star import Star
from paystar.schema import DEPARTMENT, EMPLOYEE, LOCATION, Dimension

_POSITION_COLUMNS = (
    "full_name",
    "job_title",
    "job_category",
    "department_id",
    "department_name",
    "region_name",
)
_LOCATION_COLUMNS = ("city", "country_name", "region_name")


def total_compensation_by_region(
    star: Star, eur: bool = False, currencies: Currencies = REGION_CURRENCIES
) -> DataFrame:
    """Return all-time compensation per region, highest first. Regions with no employees show 0."""
    compensation_df = star.totals(
        ["region_name"], total_compensation=col("total_compensation")
    )
    totals_df = (
        compensation_df.unionByName(
            star[LOCATION].select("region_name"), allowMissingColumns=True
        )
        .groupBy("region_name")
        .agg(sum_or_zero("total_compensation").alias("total_compensation"))
        .orderBy(desc("total_compensation"), "region_name")
    )
    return with_currency(totals_df, ["total_compensation"], eur, currencies)


def total_compensation_per_employee_latest(
    star: Star, eur: bool = False, currencies: Currencies = REGION_CURRENCIES
) -> DataFrame:
    """Return compensation per employee in the calendar's latest year, highest first, nulls last."""
    facts_df = star.facts_with(*_POSITION_COLUMNS, year=star.latest_year)
    report_df = facts_df.selectExpr(
        "year", "employee_id", *_POSITION_COLUMNS, "total_compensation"
    ).orderBy(desc_nulls_last("total_compensation"), "employee_id")
    return with_currency(report_df, ["total_compensation"], eur, currencies)


def average_salary_all_years(star: Star) -> DataFrame:
    """Return the average yearly salary per job category across all facts, highest first.

    Employees with longer tenure carry more weight, and currencies are mixed. The average is a
    decimal sum divided by a count, because Spark's ``avg`` uses floating point for low-precision
    decimals.
    """
    totals_df = star.totals(["job_category"], salaries=col("salary"), facts=lit(1))
    return totals_df.selectExpr(
        "job_category",
        "CAST(salaries / facts AS decimal(13,6)) AS average_yearly_salary",
    ).orderBy(desc("average_yearly_salary"), "job_category")


def average_salary_per_job_category(
    star: Star, year: int | None = None, currencies: Currencies = REGION_CURRENCIES
) -> DataFrame:
    """Return the average salary in EUR per job category for a year (default: latest).

    Regions without an exchange rate are excluded. The average is rounded half to even.
    """
    totals_df = star.totals(
        ["job_category", "region_name"],
        year=_resolve_year(star, year),
        salaries=col("salary"),
        facts=lit(1),
    )
    avg_expr = "sum(CAST(salaries AS decimal(19,2)) * rate) / sum(if(rate IS NULL, NULL, facts))"
    return (
        totals_df.withColumn("rate", eur_rate(currencies))
        .groupBy("job_category")
        .agg(expr(f"CAST(bround({avg_expr}, 2) AS decimal(11,2)) AS salary"))
        .orderBy("job_category")
    )


def employees_hired_in_range(
    star: Star, from_year: int = 2005, to_year: int = 2018
) -> DataFrame:
    """Return employees with facts hired in the inclusive year range, given in either order."""
    hired_in_range = F.year("hire_date").between(
        min(from_year, to_year), max(from_year, to_year)
    )
    employees_df = star.assignments("full_name", "hire_date").filter(hired_in_range)
    return employees_df.select("employee_id", "full_name").distinct()


def top_paid_per_department(
    star: Star,
    top: int = 5,
    eur: bool = False,
    currencies: Currencies = REGION_CURRENCIES,
) -> DataFrame:
    """Return the ``top`` salaries per department in the latest year, keeping ties at equal rank.

    Spark applies the rank limit within each task before the shuffle, so only a few candidate rows
    per department are shuffled, regardless of its size.
    """
    top_paid_df = star.best_paid("department_id", top, star.latest_year)
    report_df = star.describe(top_paid_df, *_POSITION_COLUMNS).selectExpr(
        "employee_id", *_POSITION_COLUMNS, "salary", "salary_rank"
    )
    return with_currency(report_df, ["salary"], eur, currencies)


def department_rosters(
    star: Star,
    department_id: int | None = None,
    year: int | None = None,
    eur: bool = True,
    currencies: Currencies = REGION_CURRENCIES,
) -> DataFrame:
    """Return the employees of one or all departments for a year (default: latest)."""
    attributes = ("department_id", "department_name", "full_name", "job_title")
    facts_df = _get_entity_facts(
        star,
        DEPARTMENT,
        department_id,
        _resolve_year(star, year),
        *attributes,
        *_LOCATION_COLUMNS,
    )
    report_df = facts_df.selectExpr(
        "year", *attributes, "salary AS yearly_salary", *_LOCATION_COLUMNS
    )
    return with_currency(report_df, ["yearly_salary"], eur, currencies)


def year_roster(
    star: Star, year: int, eur: bool = False, currencies: Currencies = REGION_CURRENCIES
) -> DataFrame:
    """Return all employees for a year, with their job, department and location."""
    facts_df = star.facts_with(
        "full_name", "job_title", "department_name", *_LOCATION_COLUMNS, year=year
    )
    report_df = facts_df.selectExpr(
        "year",
        "full_name",
        "job_title",
        "salary AS yearly_salary",
        "department_name",
        *_LOCATION_COLUMNS,
    )
    return with_currency(report_df, ["yearly_salary"], eur, currencies)


def employee_statements(
    star: Star,
    employee_id: int | None = None,
    year: int | None = None,
    eur: bool = False,
    currencies: Currencies = REGION_CURRENCIES,
) -> DataFrame:
    """Return salary, bonus and total compensation, optionally filtered by employee and year."""
    attributes = (
        "full_name",
        "job_title",
        "job_category",
        "country_name",
        "region_name",
        "department_name",
    )
    report_df = _get_entity_facts(
        star, EMPLOYEE, employee_id, year, *attributes
    ).selectExpr(
        "year",
        "employee_id",
        *attributes,
        "salary AS yearly_salary",
        "bonus",
        "total_compensation",
    )
    return with_currency(
        report_df, ["yearly_salary", "bonus", "total_compensation"], eur, currencies
    )


def employee_info(
    star: Star,
    employee_id: int,
    year: int | None = None,
    eur: bool = False,
    currencies: Currencies = REGION_CURRENCIES,
) -> DataFrame:
    """Return one employee's compensation statement for a year (default: latest)."""
    return employee_statements(
        star, employee_id, _resolve_year(star, year), eur, currencies
    )


def get_entity_details(
    star: Star,
    dimension: Dimension,
    natural_key: int | str,
    year: int | None = None,
    eur: bool = False,
    currencies: Currencies = REGION_CURRENCIES,
) -> DataFrame:
    """Return the facts of one employee, department, job or location in a year (default: latest)."""
    attributes = (
        "full_name",
        "job_title",
        "job_category",
        "department_id",
        "department_name",
        *_LOCATION_COLUMNS,
    )
    facts_df = _get_entity_facts(
        star, dimension, natural_key, _resolve_year(star, year), *attributes
    )
    report_df = facts_df.selectExpr(
        "year",
        "employee_id",
        *attributes,
        "salary AS yearly_salary",
        "bonus",
        "total_compensation",
    )
    return with_currency(
        report_df, ["yearly_salary", "bonus", "total_compensation"], eur, currencies
    )


def _get_entity_facts(
    star: Star,
    dimension: Dimension,
    natural_key: int | str | None,
    year: int | None,
    *attributes: str,
) -> DataFrame:
    """Return facts with the given dimension ``attributes``, filtered by ``natural_key`` if set."""
    if natural_key is None:
        return star.facts_with(*attributes, year=year)
    filtered_star = star.narrowed(dimension, natural_key, year)
    facts_df = filtered_star.facts_with(dimension.natural_key, *attributes, year=year)
    return facts_df.filter(col(dimension.natural_key) == natural_key)


def _resolve_year(star: Star, year: int | None) -> int:
    return star.latest_year if year is None else year
