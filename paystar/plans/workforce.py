"""Workforce and pay analyses of the loaded extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystar.reports import benchmarks, workforce
from paystar.schema import DEPARTMENT, EMPLOYEE, JOB
from paystar.warehouse import derive


def payroll_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly headcount, hires and compensation per region, with year-over-year change."""
    return workforce.payroll_trend_by_region(derive(spark, data_dir).star())


def geography_compensation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly headcount and compensation in EUR by city, country, region and company."""
    return workforce.geography_compensation_rollup(derive(spark, data_dir).star())


def tenure_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each department's headcount by tenure band."""
    source = derive(spark, data_dir)
    return workforce.tenure_band_mix(
        source.loaded(EMPLOYEE), source.accepted(DEPARTMENT)
    )


def hires_by_fiscal_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hires per fiscal quarter and job category, with empty quarters and a running total."""
    source = derive(spark, data_dir)
    return workforce.hires_by_fiscal_quarter(
        source.accepted(EMPLOYEE), source.loaded(JOB), source.calendar.time_dim(spark)
    )


def hiring_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hires for every date in the time dimension."""
    source = derive(spark, data_dir)
    return workforce.hiring_calendar(
        source.accepted(EMPLOYEE), source.calendar.time_dim(spark)
    )


def salary_band_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List employees paid outside their job's salary band."""
    source = derive(spark, data_dir)
    return benchmarks.salary_band_breaches(
        source.accepted(EMPLOYEE), source.accepted(JOB)
    )


def pay_percentiles_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quartiles per job and region for the latest year."""
    return benchmarks.pay_percentiles_by_job(derive(spark, data_dir).star())


def company_pay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by latest compensation in EUR, company-wide and within their job category."""
    return benchmarks.company_pay_rank(derive(spark, data_dir).star())


def approx_compensation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of compensation in EUR per year and job category."""
    return benchmarks.approx_compensation_quantiles(derive(spark, data_dir).star())
