"""Standard reports computed directly from the extracts, before any merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystar.reports import pay
from paystar.sources.folders import new_scratch_path
from paystar.sources.json_records import export_json, read_records, report_address
from paystar.warehouse import derive


def total_compensation_by_region(
    spark: SparkSession, data_dir: str, eur: bool = False
) -> DataFrame:
    """Sum compensation across all years per region, including regions with no employees."""
    return pay.total_compensation_by_region(derive(spark, data_dir).star(), eur)


def total_compensation_per_employee_latest(
    spark: SparkSession, data_dir: str, eur: bool = False
) -> DataFrame:
    """Return each employee's total compensation for the latest year in the calendar."""
    return pay.total_compensation_per_employee_latest(
        derive(spark, data_dir).star(), eur
    )


def average_salary_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average annual salary per job category over all facts, without currency conversion."""
    return pay.average_salary_all_years(derive(spark, data_dir).star())


def average_salary_per_job_category(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Compute one year's mean salary per job category, converting to EUR before averaging."""
    return pay.average_salary_per_job_category(derive(spark, data_dir).star(), year)


def employees_hired_in_range(
    spark: SparkSession, data_dir: str, from_year: int = 2005, to_year: int = 2018
) -> DataFrame:
    """List employees who have facts and were hired within the given year range."""
    return pay.employees_hired_in_range(
        derive(spark, data_dir).star(), from_year, to_year
    )


def top_paid_per_department(
    spark: SparkSession, data_dir: str, top: int = 5, eur: bool = False
) -> DataFrame:
    """List the highest-paid employees per department in the latest year, including ties."""
    return pay.top_paid_per_department(derive(spark, data_dir).star(), top, eur)


def department_rosters(
    spark: SparkSession,
    data_dir: str,
    department_id: int | None = None,
    year: int | None = None,
    eur: bool = True,
) -> DataFrame:
    """List the employees of one or all departments, by default for the latest year and in EUR."""
    return pay.department_rosters(
        derive(spark, data_dir).star(), department_id, year, eur
    )


def year_roster(
    spark: SparkSession, data_dir: str, year: int = 2023, eur: bool = False
) -> DataFrame:
    """Return the company-wide roster for the given year."""
    return pay.year_roster(derive(spark, data_dir).star(), year, eur)


def employee_statements(
    spark: SparkSession,
    data_dir: str,
    employee_id: int | None = None,
    year: int | None = None,
    eur: bool = True,
) -> DataFrame:
    """Return salary, bonus and total, by default for all employees and years and in EUR."""
    return pay.employee_statements(
        derive(spark, data_dir).star(), employee_id, year, eur
    )


def export_report_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the latest compensation per employee as JSON Lines and read the records back."""
    report_df = total_compensation_per_employee_latest(spark, data_dir)
    report_dir = output_dir or new_scratch_path(spark, "reports")
    report_path = report_address(report_dir, "total_compensation_per_employee_latest")
    export_json(report_df, report_path)
    return read_records(spark, report_path).selectExpr(
        "CAST(get_json_object(record, '$.employee_id') AS bigint) AS employee_id",
        "record",
    )
