"""Stage change batches and validate batches staged by upstream producers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paystar.functions.dates import timestamp_ntz_literal
from paystar.operators.file_lines import parse_lines, validate_lines
from paystar.operators.profiling import find_invalid_keys
from paystar.operators.relational import union_all
from paystar.operators.versions import (
    detect_changed_rows,
    get_current_versions,
    build_edit_batch,
)
from paystar.reports.benchmarks import salary_band_breaches
from paystar.schema import DIMENSIONS, EMPLOYEE, JOB
from paystar.sources.store import Store
from paystar.warehouse import derive
from paystar.warehouse.staging import add_batches

NEXT_BATCH_AT = datetime(2026, 10, 1)


def validate_staged_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the full staged rows that violate a constraint, and list their keys and reasons."""
    source = derive(spark, data_dir)
    tables = {
        dimension: f"invalid_{dimension.staging_table}" for dimension in DIMENSIONS
    }
    published = Store(spark, output_dir).publish(
        "validate",
        {tables[d]: source.staging_rules(d).bad_rows(source.staged(d)) for d in tables},
    )
    return union_all(
        published[table].selectExpr(
            f"'{dimension.name}' AS dimension",
            "batch_at",
            f"CAST({dimension.natural_key} AS string) AS natural_key",
            "reason",
        )
        for dimension, table in tables.items()
    )


def validate_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each staged batch can be merged; one invalid row rejects the whole batch."""
    source = derive(spark, data_dir)
    return union_all(source.for_each(source.verdicts).values())


def check_staging_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the natural keys that are null or duplicated within a batch."""
    source = derive(spark, data_dir)
    return union_all(
        find_invalid_keys(
            source.staged(d).drop("arrived_at"), d.natural_key, "batch_at"
        ).selectExpr(f"'{d.name}' AS dimension", "*")
        for d in DIMENSIONS
    )


def stage_employee_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_at: datetime = NEXT_BATCH_AT,
) -> DataFrame:
    """Stage a post-merge bulk update that raises underpaid employees to their job's minimum."""
    source = derive(spark, data_dir)
    employees_df, jobs_df = source.for_each(source.merged, (EMPLOYEE, JOB)).values()
    breaches_df = salary_band_breaches(
        get_current_versions(employees_df), get_current_versions(jobs_df)
    )
    underpaid_df = breaches_df.filter("side = 'below'").select(
        "employee_id", "min_salary"
    )
    batch_df = build_edit_batch(
        employees_df, EMPLOYEE, underpaid_df, {"salary": col("min_salary")}
    )
    return _stage_with_copy(
        Store(spark, output_dir), "minimum_pay_batch", batch_df, batch_at
    )


def stage_changes_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_at: datetime = NEXT_BATCH_AT,
) -> DataFrame:
    """Stage delivered employee rows that are new or changed relative to the loaded dimension."""
    source = derive(spark, data_dir)
    validated = validate_lines(
        parse_lines(source.inputs["employee_lines"]), source.settings
    )
    batch_df = detect_changed_rows(
        validated.accepted(), source.loaded(EMPLOYEE), EMPLOYEE
    )
    return _stage_with_copy(
        Store(spark, output_dir), "delivered_changes", batch_df, batch_at
    )


def _stage_with_copy(
    store: Store, copy_table: str, batch_df: DataFrame, batch_at: datetime
) -> DataFrame:
    """Stage employee rows as one batch, and return a copy that outlives the staging table."""
    with store.publishing("stage") as transaction:
        copy_df = transaction.replace(copy_table, batch_df)
        add_batches(
            transaction,
            EMPLOYEE,
            copy_df.withColumn("batch_at", timestamp_ntz_literal(batch_at)),
        )
    return copy_df
