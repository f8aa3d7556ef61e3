"""Data quality checks on raw, uncleaned inputs, to show data owners what needs fixing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from paystar.operators.relational import union_all
from paystar.schema import DEPARTMENT, EMPLOYEE, JOB, LOCATION, Dimension

# Foreign keys of each extract. Each references the first column of its target extract.
EXTRACT_REFERENCES = {
    "employees": {
        "manager_id": "employees",
        "department_id": "departments",
        "job_id": "jobs",
    },
    "departments": {"manager_id": "employees", "location_id": "locations"},
    "job_history": {
        "employee_id": "employees",
        "department_id": "departments",
        "job_id": "jobs",
    },
    "locations": {"country_id": "countries"},
    "countries": {"region_id": "regions"},
}


def find_invalid_keys(df: DataFrame, key: str, *group_columns: str) -> DataFrame:
    """Return the keys that are null or duplicated within each group of ``group_columns``.

    ``row_count`` counts a key's rows and ``distinct_rows`` the unique ones (1 for exact duplicates).
    """
    unique_rows = df.groupBy(*df.columns).agg(expr("count(*) AS copies"))
    key_counts = unique_rows.groupBy(*group_columns, key).agg(
        expr("sum(copies) AS row_count"), expr("count(*) AS distinct_rows")
    )
    return key_counts.filter(f"{key} IS NULL OR row_count > 1").selectExpr(
        *group_columns,
        f"CAST({key} AS string) AS natural_key",
        "row_count",
        "distinct_rows",
    )


def find_dangling_references(
    tables: Mapping[str, DataFrame], references: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return each ``missing_value`` that a ``source_column`` references, with its ``row_count``.

    Values are aggregated before the join, so a hot key is looked up only once.
    """

    def find_missing_values(source: str, column: str, target: str) -> DataFrame:
        source_keys = (
            tables[source].selectExpr(f"{column} AS value").filter("value IS NOT NULL")
        )
        target_keys = (
            tables[target]
            .selectExpr(f"{tables[target].columns[0]} AS value")
            .distinct()
        )
        return (
            source_keys.groupBy("value")
            .count()
            .join(target_keys, "value", "left_anti")
            .selectExpr(
                f"'{source}.{column}' AS source_column",
                "CAST(value AS string) AS missing_value",
                "count AS row_count",
            )
        )

    return union_all(
        find_missing_values(source, column, target)
        for source, columns in references.items()
        for column, target in columns.items()
    )


def find_unloaded_keys(
    extracts: Mapping[Dimension, DataFrame], loaded: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return the department, job and location keys that are in the extracts but were not loaded.

    ``employees_affected`` counts the loaded employees who reference the key, either directly or,
    for a location, through their department.
    """

    def count_employees_by(key: str) -> DataFrame:
        return loaded[EMPLOYEE].groupBy(key).agg(expr("count(*) AS staff"))

    department_headcounts = count_employees_by("department_id")
    with_location = department_headcounts.join(loaded[DEPARTMENT], "department_id")
    headcounts = {
        DEPARTMENT: department_headcounts,
        JOB: count_employees_by("job_id"),
        LOCATION: with_location.groupBy("location_id").agg(expr("sum(staff) AS staff")),
    }

    def find_unloaded(dimension: Dimension) -> DataFrame:
        key = dimension.natural_key
        raw_key_counts = (
            extracts[dimension].filter(f"{key} IS NOT NULL").groupBy(key).count()
        )
        unloaded = raw_key_counts.join(loaded[dimension], key, "left_anti")
        return unloaded.join(headcounts[dimension], key, "left").selectExpr(
            f"'{dimension.name}' AS dimension",
            f"CAST({key} AS string) AS natural_key",
            "count AS raw_rows",
            "coalesce(staff, 0) AS employees_affected",
        )

    return union_all(map(find_unloaded, headcounts))
