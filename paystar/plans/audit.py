"""Audit queries for verifying the results of the dimension merges."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from paystar.concurrency import run_concurrently
from paystar.operators import versions
from paystar.operators.audit import (
    LISTED_COLUMNS,
    list_versions,
    reconcile_pay,
    staged_employee_facts,
    staged_key_facts,
)
from paystar.operators.relational import union_all
from paystar.operators.star import Star
from paystar.plans.merging import merged_warehouse
from paystar.schema import DEPARTMENT, DIMENSIONS, EMPLOYEE, JOB, LOCATION, Dimension
from paystar.sources.store import Store
from paystar.warehouse import derive, published_star


def audit_merged_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every version of the staged keys of all dimensions, before and after the merges."""
    store = merged_warehouse(spark, data_dir, output_dir)

    def select_versions(
        star: Star, staged_df: DataFrame, dimension: Dimension
    ) -> DataFrame:
        return list_versions(
            versions.filter_by_natural_keys(star[dimension], staged_df, dimension),
            dimension,
        )

    comparison_df = _compare_before_and_after(store, DIMENSIONS, select_versions)
    return comparison_df.selectExpr("dimension", "* EXCEPT (dimension)")


def audit_merged_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the facts for all versions of the staged employees, before and after the merge."""
    store = merged_warehouse(spark, data_dir, output_dir, [EMPLOYEE])
    return _compare_before_and_after(
        store,
        [EMPLOYEE],
        lambda star, staged_df, _: staged_employee_facts(star, staged_df),
    )


def list_repointed_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the facts of the staged departments, jobs and locations, before and after the merges."""
    dimensions = (DEPARTMENT, JOB, LOCATION)
    store = merged_warehouse(spark, data_dir, output_dir, dimensions)

    def select_facts(
        star: Star, staged_df: DataFrame, dimension: Dimension
    ) -> DataFrame:
        return staged_key_facts(star, staged_df, dimension).selectExpr(
            f"'{dimension.name}' AS dimension",
            "employee_id",
            "year",
            f"{dimension.surrogate_key} AS surrogate_key",
            f"CAST({dimension.natural_key} AS string) AS natural_key",
            "is_current",
            *LISTED_COLUMNS[dimension],
        )

    comparison_df = _compare_before_and_after(store, dimensions, select_facts)
    return comparison_df.selectExpr("dimension", "* EXCEPT (dimension)")


def audit_repointed_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the facts referencing each version of the staged departments, jobs and locations.

    After a correct merge, the before and after counts match and every listed version is current.
    """
    facts_df = list_repointed_facts(spark, data_dir, output_dir)
    by_version = facts_df.groupBy(
        "phase", "dimension", "natural_key", "surrogate_key", "is_current"
    )
    return by_version.count().withColumnRenamed("count", "fact_rows")


def reconcile_fact_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """List employees whose loaded facts are stale relative to the merged employee dimension.

    The merge must restate these facts, otherwise readers would see the mismatches.
    """
    source = derive(spark, data_dir)
    return reconcile_pay(source.star(), source.merged(EMPLOYEE))


def surrogate_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every expired surrogate key to the current key of the same entity, in all dimensions."""
    source = derive(spark, data_dir)
    return union_all(
        versions.build_surrogate_key_map(history_df, d).selectExpr(
            f"'{d.name}' AS dimension",
            f"CAST({d.natural_key} AS string) AS natural_key",
            "expired_at",
            "old_key",
            "new_key",
        )
        for d, history_df in source.for_each(source.merged_staged_keys).items()
    )


def _compare_before_and_after(
    store: Store,
    dimensions: Sequence[Dimension],
    listing: Callable[[Star, DataFrame, Dimension], DataFrame],
) -> DataFrame:
    """Union the ``listing`` results for archived batch keys from the load and merge snapshots."""
    merged_snapshot = store.snapshot()
    snapshots = {
        "before": store.snapshot(merged_snapshot.steps["load"]),
        "after": merged_snapshot,
    }

    def query_phase(phase: str, dimension: Dimension) -> DataFrame:
        keys_df = merged_snapshot[dimension.archive_table].select(dimension.natural_key)
        staged_df = merged_snapshot.alongside(dimension.table, keys_df)
        result_df = listing(published_star(snapshots[phase]), staged_df, dimension)
        return result_df.selectExpr(f"'{phase}' AS phase", "*")

    dfs = run_concurrently(
        store.spark, [partial(query_phase, p, d) for p in snapshots for d in dimensions]
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
