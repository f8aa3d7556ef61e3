"""Reporting hierarchy queries over the loaded employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystar.operators.hierarchy import OrgChart
from paystar.reports import organisation
from paystar.schema import EMPLOYEE
from paystar.sources.store import Store
from paystar.warehouse import derive


def span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each manager's direct reports: team size, spread and who out-earns the manager."""
    return organisation.span_of_control(derive(spark, data_dir).accepted(EMPLOYEE))


def org_chart_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's hierarchy root and level, flagging broken links and cycles."""
    return _build_org_chart(spark, data_dir).levels()


def reporting_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reporting cycles to fix, with the number of employees under each."""
    return _build_org_chart(spark, data_dir).cycles()


def management_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a bridge table of all direct and indirect managers for hierarchy rollups."""
    tables = {"management_bridge": _build_org_chart(spark, data_dir).bridge()}
    return Store(spark, output_dir).publish("bridge", tables)["management_bridge"]


def org_subtree_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount and compensation in EUR for each manager's entire subtree."""
    return organisation.org_subtree_payroll(derive(spark, data_dir).star())


def _build_org_chart(spark: SparkSession, data_dir: str) -> OrgChart:
    return OrgChart(
        derive(spark, data_dir).accepted(EMPLOYEE).select("employee_id", "manager_id")
    )
