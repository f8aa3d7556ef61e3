"""Reports on changes made by merges. Facts hold current state; SCD2 dimensions hold history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    lag,
    lit,
    struct,
    zeroifnull,
)

from paystar.functions.dates import timestamp_ntz_literal
from paystar.functions.money import LOCAL_TOTAL_TYPE, sum_or_zero
from paystar.operators.relational import skew_safe_join, bucketed_lookup
from paystar.operators.star import Star
from paystar.operators.versions import get_current_versions
from paystar.schema import DEPARTMENT, EMPLOYEE, FACT_AMOUNTS


def employee_change_log(employee_dim: DataFrame) -> DataFrame:
    """Return one row per attribute change between consecutive versions, with values as strings."""
    _, *attributes = EMPLOYEE.business_columns
    version_window = Window.partitionBy("employee_id").orderBy("changed_at")
    versions_df = employee_dim.selectExpr(
        "employee_id",
        "effective_start_date AS changed_at",
        f"struct({', '.join(attributes)}) AS new",
    )
    pairs_df = versions_df.withColumn("old", lag("new").over(version_window)).filter(
        "old IS NOT NULL"
    )
    stack_args = ", ".join(
        f"'{name}', CAST(old.{name} AS string), CAST(new.{name} AS string)"
        for name in attributes
    )
    return pairs_df.selectExpr(
        "employee_id",
        "changed_at",
        f"stack({len(attributes)}, {stack_args}) AS (attribute, old_value, new_value)",
    ).filter("NOT old_value <=> new_value")


def employee_pay_periods(employee_dim: DataFrame) -> DataFrame:
    """Collapse consecutive employee versions with the same monthly salary and commission."""
    version_window = Window.partitionBy("employee_id").orderBy("effective_start_date")
    pay = struct("salary", "commission_pct")
    numbered_df = employee_dim.withColumn(
        "is_change", ~pay.eqNullSafe(lag(pay).over(version_window))
    ).withColumn("period", count_if("is_change").over(version_window))
    periods_df = numbered_df.groupBy(
        "employee_id", "period", "salary", "commission_pct"
    ).agg(
        expr("min(effective_start_date) AS valid_from"),
        expr("max_by(effective_end_date, effective_start_date) AS valid_to"),
        expr("count(*) AS versions"),
    )
    return periods_df.selectExpr(
        "employee_id", "valid_from", "valid_to", "salary", "commission_pct", "versions"
    )


def point_in_time_payroll(
    employee_dim: DataFrame,
    department_dim: DataFrame,
    location_dim: DataFrame,
    year: int,
) -> DataFrame:
    """Return headcount and monthly salary per department as of the first of each month.

    Each version is exploded into the months in which it was valid, which turns the point-in-time
    joins into equi-joins. Employees are aggregated before the join to departments.
    """
    month_starts = explode(
        array(
            *(timestamp_ntz_literal(datetime(year, month, 1)) for month in range(1, 13))
        )
    )

    def explode_by_month(dim_df: DataFrame) -> DataFrame:
        return dim_df.withColumn("as_of", month_starts).filter(
            "effective_start_date <= as_of"
            " AND (effective_end_date IS NULL OR as_of < effective_end_date)"
        )

    payroll_df = (
        explode_by_month(employee_dim)
        .filter("hire_date <= CAST(as_of AS date)")
        .groupBy("as_of", "department_id")
        .agg(
            expr("count(*) AS headcount"), sum_or_zero("salary").alias("monthly_salary")
        )
    )
    departments_df = explode_by_month(department_dim).selectExpr(
        "as_of", "department_id", "department_name", "location_id"
    )
    locations_df = explode_by_month(location_dim).selectExpr(
        "as_of", "location_id", "region_name"
    )
    department_locations_df = skew_safe_join(
        departments_df, locations_df, "as_of", "location_id", how="left"
    )
    return payroll_df.join(
        department_locations_df, ["as_of", "department_id"]
    ).selectExpr(
        "as_of",
        "department_id",
        "department_name",
        "region_name",
        "headcount",
        "monthly_salary",
    )


def stale_fact_assignments(star: Star) -> DataFrame:
    """Return employees whose facts do not match their current department, job or location."""
    id_columns = ("department_id", "job_id", "location_id")
    fact_assignments_df = star.assignments(*id_columns).selectExpr(
        "employee_id", "fact_rows", *(f"{name} AS fact_{name}" for name in id_columns)
    )
    departments_df = get_current_versions(star[DEPARTMENT]).select(
        "department_id", "location_id"
    )
    employees_df = get_current_versions(star[EMPLOYEE])
    current_df = bucketed_lookup(
        employees_df, departments_df, "department_id", "employee_id", "left"
    ).selectExpr("employee_id", *(f"{name} AS current_{name}" for name in id_columns))
    match_condition = " AND ".join(
        f"fact_{name} <=> current_{name}" for name in id_columns
    )
    compared_columns = [
        f"{prefix}_{name}" for name in id_columns for prefix in ("fact", "current")
    ]
    stale_df = fact_assignments_df.join(current_df, "employee_id").filter(
        f"NOT ({match_condition})"
    )
    return stale_df.selectExpr("employee_id", *compared_columns, "fact_rows")


def restatement_impact(star: Star, new_versions: DataFrame) -> DataFrame:
    """Return how merging ``new_versions`` of employees restates pay, per department and year.

    Each fact carries its original amounts through the merge, which avoids a fact table self-join.
    """
    amounts_expr = f"struct({', '.join(FACT_AMOUNTS)})"
    pre_merge_star = star.with_rows(star.rows.withColumn("before", expr(amounts_expr)))
    totals_df = pre_merge_star.merged({EMPLOYEE: new_versions}).totals(
        ["department_id", "year"],
        fact_rows=lit(1),
        restated_rows=expr(f"if(before <=> {amounts_expr}, 0, 1)"),
        total_before=col("before.total_compensation"),
        total_after=col("total_compensation"),
    )
    total_columns = {
        name: zeroifnull(name).cast(LOCAL_TOTAL_TYPE)
        for name in ("total_before", "total_after")
    }
    return totals_df.withColumns(total_columns).selectExpr(
        "department_id",
        "year",
        "fact_rows",
        "restated_rows",
        *total_columns,
        "total_after - total_before AS difference",
    )
