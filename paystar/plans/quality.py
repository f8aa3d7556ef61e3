"""Data quality checks for the extracts and the warehouse built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from paystar.operators import facts
from paystar.operators.constraints import all_checks, summarize_checks
from paystar.operators.profiling import (
    EXTRACT_REFERENCES,
    find_dangling_references,
    find_invalid_keys,
    find_unloaded_keys,
)
from paystar.operators.relational import union_all
from paystar.operators.spells import get_rejected_spells
from paystar.plans.merging import merged_warehouse
from paystar.schema import DIMENSIONS, FACT_TABLE, STAR_TABLES
from paystar.sources.inputs import EXTRACT_COLUMNS, STAR_EXTRACTS, Inputs
from paystar.warehouse import derive, settings_of


def check_extract_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing and duplicate natural keys in the six extracts that feed the star schema."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        find_invalid_keys(inputs[name], next(iter(EXTRACT_COLUMNS[name]))).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in STAR_EXTRACTS
    )


def check_extract_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dangling foreign keys in the raw extracts."""
    inputs = Inputs(spark, data_dir)
    return find_dangling_references(
        {name: inputs[name] for name in EXTRACT_COLUMNS}, EXTRACT_REFERENCES
    )


def refusals_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and count rejected rows by extract and reason."""
    source = derive(spark, data_dir)
    rejected_dfs = {
        dimension.extract: source.screened(dimension).refused()
        for dimension in DIMENSIONS
    }
    rejected_dfs["job_history"] = get_rejected_spells(source.inputs["job_history"])
    reasons_df = union_all(
        df.selectExpr(f"'{name}' AS table_name", "reason")
        for name, df in rejected_dfs.items()
    )
    return reasons_df.groupBy("table_name", "reason").agg(expr("count(*) AS row_count"))


def unloaded_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the departments, jobs and locations that failed to load, and their employee impact."""
    source = derive(spark, data_dir)
    extracts = {dimension: source.inputs[dimension.extract] for dimension in DIMENSIONS}
    return find_unloaded_keys(extracts, source.for_each(source.accepted))


def employees_without_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loaded employees who have no facts and so appear in no report, with the reason."""
    source = derive(spark, data_dir)
    return facts.employees_without_facts(source.dimensions(), source.calendar)


def check_warehouse_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check all constraints against the ``merged`` warehouse and an inconsistent ``torn`` state.

    The torn state pairs the merged facts with the initially loaded dimensions. It simulates what
    readers could see if publishing were not atomic, and shows that the checks would detect it.
    """
    store = merged_warehouse(spark, data_dir, output_dir)
    post_merge = store.snapshot()
    post_load = store.snapshot(post_merge.steps["load"])
    tables_by_state = {
        "merged": {name: post_merge[name] for name in STAR_TABLES},
        "torn": {
            name: (post_merge if name == FACT_TABLE else post_load)[name]
            for name in STAR_TABLES
        },
    }
    return union_all(
        summarize_checks(all_checks(tables, settings_of(post_merge))).selectExpr(
            f"'{state}' AS state", "*"
        )
        for state, tables in tables_by_state.items()
    )
