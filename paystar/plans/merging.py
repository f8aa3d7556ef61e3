"""Load the extracts and merge staged changes into the dimensions as SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from paystar import warehouse
from paystar.functions.money import LOCAL_TOTAL_TYPE
from paystar.operators.audit import with_fact_rows, with_totals
from paystar.schema import (
    DEPARTMENT,
    DIMENSIONS,
    EMPLOYEE,
    FACT_TABLE,
    JOB,
    LOCATION,
    VALIDITY_COLUMNS,
    Dimension,
)
from paystar.settings import DEFAULT_SETTINGS, Settings
from paystar.sources.store import Store
from paystar.warehouse import derive, published_star
from paystar.warehouse.full_run import phase_totals


def merged_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> Store:
    """Build a store with two versions: the initial load with pending batches, and their merge."""
    store = Store(spark, output_dir)
    warehouse.seed(store, derive(spark, data_dir), staging=dimensions)
    warehouse.merge(store, dimensions)
    return store


def merge_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the employee batches and restate the facts; list all versions and fact counts."""
    return _merge_single_dimension(spark, data_dir, output_dir, EMPLOYEE)


def merge_departments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the department batches and repoint the facts; list all versions and fact counts."""
    return _merge_single_dimension(spark, data_dir, output_dir, DEPARTMENT)


def merge_jobs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the job batches and repoint the facts; list all versions and fact counts."""
    return _merge_single_dimension(spark, data_dir, output_dir, JOB)


def merge_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the location batches and repoint the facts; list all versions and fact counts."""
    return _merge_single_dimension(spark, data_dir, output_dir, LOCATION)


def restate_employee_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the facts, then run the employee merge to restate their keys and pay for all years."""
    return merged_warehouse(spark, data_dir, output_dir, [EMPLOYEE])[FACT_TABLE]


def merge_all_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the batches of all four dimensions in a single commit and return the fact table."""
    return merged_warehouse(spark, data_dir, output_dir)[FACT_TABLE]


def run_warehouse_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reset, load, report, merge and audit; return post-load and post-merge control totals.

    If ``output_dir`` holds an interrupted run, resume after its last completed stage.
    """
    store = Store(spark, output_dir)
    warehouse.run_all(store, derive(spark, data_dir, settings))
    return phase_totals(store)


def refresh_warehouse_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_at: datetime = datetime(2026, 2, 1),
) -> DataFrame:
    """Merge the delivered employee files twice, one day apart; the second run is a no-op.

    Return all employee versions with their fact count and total compensation.
    """
    source = derive(spark, data_dir)
    store = Store(spark, output_dir)
    warehouse.seed(store, source)
    for run_at in (batch_at, batch_at + timedelta(days=1)):
        warehouse.refresh_from_files(store, source.inputs["employee_lines"], run_at)
    star = published_star(store.snapshot())
    surrogate_key = EMPLOYEE.surrogate_key
    totals_df = with_totals(
        star, EMPLOYEE, facts=lit(1), paid=col("total_compensation")
    )
    return totals_df.selectExpr(
        "employee_id",
        surrogate_key,
        "tenure_band",
        *VALIDITY_COLUMNS,
        "coalesce(facts, 0) AS fact_rows",
        f"CAST(coalesce(paid, 0) AS {LOCAL_TOTAL_TYPE}) AS total_compensation",
    )


def _merge_single_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None, dimension: Dimension
) -> DataFrame:
    store = merged_warehouse(spark, data_dir, output_dir, [dimension])
    return with_fact_rows(published_star(store.snapshot()), dimension)
