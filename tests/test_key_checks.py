"""Tests for primary and foreign key checks when dimensions are too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, lit

from paystar import DEPARTMENT, EMPLOYEE, JOB, warehouse
from paystar.operators import constraints
from paystar.operators.constraints import ConstraintViolation, enforce_keys
from paystar.schema import FACT_KEY, FACT_TABLE
from tests.support import session_conf
from tests.test_scale import NO_BROADCAST_CONF, get_shuffled_columns


def test_valid_star_schema_is_checked_with_one_key_per_shuffle(
    spark, loaded_store, executed
):
    tables = warehouse.published_star(loaded_store.snapshot()).tables()
    with session_conf(spark, NO_BROADCAST_CONF):
        enforce_keys(tables, list(tables))
        shuffles = [columns for df in executed for columns in get_shuffled_columns(df)]
    assert max(columns.count("surrogate_") for columns in shuffles) == 1
    assert not [columns for columns in shuffles if FACT_KEY in columns]


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF])
def test_violation_counts_match_with_and_without_broadcast(spark, loaded_store, conf):
    tables = warehouse.published_star(loaded_store.snapshot()).tables()
    employee_key = EMPLOYEE.surrogate_key
    department_key = DEPARTMENT.surrogate_key
    # Inject synthetic violations. A null or mismatched employee_id does not orphan a fact.
    tables[FACT_TABLE] = tables[FACT_TABLE].withColumns(
        {
            "employee_id": expr(
                "CASE year WHEN 2024 THEN NULL WHEN 2023 THEN 7 ELSE 3 END"
            ),
            employee_key: expr(
                f"if(employee_id = 3 AND year > 2022, 'lost', {employee_key})"
            ),
            department_key: expr(f"if(employee_id = 3, 'gone', {department_key})"),
        }
    )
    null_key_df = tables[JOB.table].limit(1).withColumn(JOB.surrogate_key, lit(None))
    tables[JOB.table] = tables[JOB.table].union(null_key_df)
    with session_conf(spark, conf), pytest.raises(ConstraintViolation) as exc_info:
        enforce_keys(tables, list(tables))
    assert exc_info.value.violations == [
        (FACT_TABLE, "foreign_key", 7, ["gone", "lost"]),
        (JOB.table, "primary_key", 1, [None]),
    ]


@pytest.mark.parametrize(("copies", "packed"), [(2, True), (1_000, False)])
def test_hashes_are_shuffled_as_arrays_unless_keys_are_skewed(
    spark, loaded_store, executed, monkeypatch, copies, packed
):
    monkeypatch.setattr(constraints, "_HASHES_PER_SLOT", 100)
    tables = warehouse.published_star(loaded_store.snapshot()).tables()
    # Add synthetic keys, including one null and one duplicated key.
    key_expr = f"CAST(nullif(greatest(id, {copies - 1}), 1999) AS string) AS {JOB.surrogate_key}"
    extra_keys_df = spark.range(2_000).selectExpr(key_expr)
    tables[JOB.table] = tables[JOB.table].unionByName(
        extra_keys_df, allowMissingColumns=True
    )
    with session_conf(spark, NO_BROADCAST_CONF), pytest.raises(
        ConstraintViolation
    ) as exc_info:
        enforce_keys(tables, [JOB.table])
    invalid_keys = [None, str(copies - 1)]
    assert exc_info.value.violations == [
        (JOB.table, "primary_key", copies + 1, invalid_keys)
    ]
    plans = [df._jdf.queryExecution().analyzed().toString() for df in executed]
    assert any("collect_list" in plan for plan in plans) == packed


def test_primary_key_summary_does_not_shuffle_valid_keys(spark, loaded_store):
    # Inject synthetic violations into employee 3's facts: one null ID and six sharing an ID.
    corrupted_key = expr(
        f"if(employee_id = 3, if(year = 2024, NULL, 'same'), {FACT_KEY})"
    )
    facts_df = loaded_store[FACT_TABLE].withColumn(FACT_KEY, corrupted_key)
    jobs_df = loaded_store[JOB.table]
    with session_conf(spark, NO_BROADCAST_CONF):
        checks = constraints.primary_key_checks(
            {FACT_TABLE: facts_df, JOB.table: jobs_df}
        )
        summary_df = constraints.summarize_checks(checks)
        assert not [
            columns
            for columns in get_shuffled_columns(summary_df)
            if "surrogate_" in columns
        ]
        assert sorted(summary_df.collect()) == [
            (FACT_TABLE, "primary_key", facts_df.count(), 7),
            (JOB.table, "primary_key", 5, 0),
        ]


def test_department_foreign_key_check_coalesces_to_default_parallelism(
    spark, loaded_store, executed
):
    tables = warehouse.published_star(loaded_store.snapshot()).tables()
    constraints.check_foreign_keys(tables, [DEPARTMENT.table])
    plan = executed[0]._jdf.queryExecution().sparkPlan().toString()
    assert f"Coalesce {spark.sparkContext.defaultParallelism}" in plan
