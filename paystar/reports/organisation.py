"""Reports on the management hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from paystar.functions.currency import REGION_CURRENCIES, Currencies, convert_to_eur
from paystar.functions.money import EUR_TOTAL_TYPE
from paystar.operators.hierarchy import OrgChart
from paystar.operators.relational import skew_safe_join
from paystar.operators.star import Star
from paystar.operators.versions import get_current_versions
from paystar.schema import EMPLOYEE


def span_of_control(employees: DataFrame) -> DataFrame:
    """Count each manager's direct reports, their departments and those who out-earn the manager."""
    direct_reports_df = employees.filter("manager_id <> employee_id")
    managers_df = employees.selectExpr(
        "employee_id AS manager_id",
        "full_name AS manager_name",
        "salary AS manager_salary",
    )
    return (
        skew_safe_join(direct_reports_df, managers_df, "manager_id")
        .groupBy("manager_id", "manager_name")
        .agg(
            expr("count(*) AS direct_reports"),
            expr("count(DISTINCT department_id) AS departments"),
            expr("count_if(salary > manager_salary) AS paid_more"),
        )
    )


def org_subtree_payroll(
    star: Star, currencies: Currencies = REGION_CURRENCIES
) -> DataFrame:
    """Return headcount, depth and latest-year compensation in EUR for each manager's subtree.

    Employees with no facts, total or exchange rate are included in the headcount but add no amount.
    """
    compensation_df = star.facts_with("region_name", year=star.latest_year).select(
        "employee_id", convert_to_eur("total_compensation", currencies).alias("paid")
    )
    edges_df = get_current_versions(star[EMPLOYEE]).select("employee_id", "manager_id")
    totals_df = OrgChart(
        edges_df.join(compensation_df, "employee_id", "left")
    ).subtree_totals("paid")
    return totals_df.selectExpr(
        "manager_id", "staff", "levels", f"CAST(total AS {EUR_TOTAL_TYPE}) AS total_eur"
    )
