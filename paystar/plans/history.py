"""Historical reports based on dimension versions and the job history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystar.operators.spells import get_distinct_valid_spells, get_valid_spells
from paystar.plans.merging import merged_warehouse
from paystar.reports import careers, changes
from paystar.schema import DEPARTMENT, EMPLOYEE, LOCATION
from paystar.sources.inputs import Inputs
from paystar.warehouse import derive, published_star


def employee_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each attribute change in the merged employee history, with its old and new values."""
    return changes.employee_change_log(
        derive(spark, data_dir).merged_staged_keys(EMPLOYEE)
    )


def employee_pay_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List periods of constant salary and commission, which restated facts do not preserve."""
    return changes.employee_pay_periods(derive(spark, data_dir).merged(EMPLOYEE))


def point_in_time_payroll(
    spark: SparkSession, data_dir: str, year: int = 2026
) -> DataFrame:
    """Compute point-in-time monthly headcount and payroll per department."""
    source = derive(spark, data_dir)
    histories = source.for_each(source.merged, (EMPLOYEE, DEPARTMENT, LOCATION))
    return changes.point_in_time_payroll(*histories.values(), year)


def stale_fact_assignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List employees whose facts reference a stale department, job or location after the merges."""
    merged_snapshot = merged_warehouse(spark, data_dir, output_dir).snapshot()
    return changes.stale_fact_assignments(published_star(merged_snapshot))


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much the employee merge restates compensation, per department and year."""
    source = derive(spark, data_dir)
    return changes.restatement_impact(source.star(), source.opened(EMPLOYEE))


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify department transfers from the job history and current assignments."""
    source = derive(spark, data_dir)
    spells_df = get_valid_spells(source.inputs["job_history"])
    return careers.department_transfers(source.accepted(EMPLOYEE), spells_df)


def department_headcount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-end headcount per department using point-in-time assignments."""
    source = derive(spark, data_dir)
    spells_df = get_valid_spells(source.inputs["job_history"])
    return careers.department_headcount_history(
        source.accepted(EMPLOYEE), spells_df, source.calendar
    )


def job_history_gaps_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps and overlaps in each employee's job history."""
    return careers.job_history_gaps_overlaps(
        get_valid_spells(Inputs(spark, data_dir)["job_history"])
    )


def approx_distinct_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the all-time distinct employee count per location, per region and overall."""
    source = derive(spark, data_dir)
    return careers.approx_distinct_staff(
        source.accepted(EMPLOYEE),
        get_distinct_valid_spells(source.inputs["job_history"]),
        source.accepted(DEPARTMENT),
        source.accepted(LOCATION),
    )
