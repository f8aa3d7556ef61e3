"""Tests for reports on a bucketed warehouse whose dimensions are too large to broadcast."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from paystar import DEPARTMENT, EMPLOYEE, JOB, LOCATION, warehouse
from paystar.operators import relational
from paystar.plans import audit
from paystar.reports import changes, pay
from tests.support import row_multiset, get_final_plan, rows, session_conf
from tests.test_scale import NO_BROADCAST_CONF, get_shuffled_columns


@pytest.fixture(scope="module")
def star(merged_store):
    return warehouse.published_star(merged_store.snapshot())


def get_report_shuffles(star, report_fn) -> str:
    """Return a report's shuffled columns with broadcasts disabled, asserting identical results."""
    expected = row_multiset(report_fn(star))
    with session_conf(star.rows.sparkSession, NO_BROADCAST_CONF):
        no_broadcast_df = report_fn(star)
        shuffles = get_shuffled_columns(no_broadcast_df)
        assert expected and row_multiset(no_broadcast_df) == expected
    return "\n".join(shuffles)


def test_fact_to_employee_join_avoids_shuffle(star):
    assert not get_report_shuffles(star, pay.employees_hired_in_range)


@pytest.mark.parametrize("wrong_id", ["7", "NULL"])
def test_fact_with_wrong_employee_id_joins_on_surrogate_key(star, wrong_id):
    # Inject a synthetic employee_id mismatch.
    corrupted_id = expr(f"if(employee_id = 3, {wrong_id}, employee_id)")
    corrupted_star = star.with_rows(star.rows.withColumn("employee_id", corrupted_id))
    assert EMPLOYEE.surrogate_key in get_report_shuffles(
        corrupted_star, pay.employees_hired_in_range
    )


def test_employee_compensation_report_shuffles_names_only_for_sorting(star):
    shuffles = get_report_shuffles(star, pay.total_compensation_per_employee_latest)
    assert shuffles.count("full_name") == 1
    assert EMPLOYEE.surrogate_key not in shuffles


def test_salary_ranking_handles_duplicates_and_nulls_without_shuffling_facts(star):
    # Inject a synthetic null salary and duplicate rows.
    facts = star.rows.withColumn("salary", expr("if(employee_id = 2, NULL, salary)"))
    corrupted_star = star.with_rows(
        facts.withColumn("copy", expr("explode(array(1, 2))")).drop("copy")
    )
    shuffles = get_report_shuffles(corrupted_star, pay.top_paid_per_department)
    assert EMPLOYEE.surrogate_key not in shuffles
    assert not [
        columns
        for columns in shuffles.split("\n")
        if "salary" in columns and JOB.surrogate_key in columns
    ]


def test_large_department_lookup_does_not_shuffle_all_employees(star, monkeypatch):
    monkeypatch.setattr(relational, "MAX_PUSHED_KEYS", 1)
    shuffles = get_report_shuffles(
        star, lambda star: pay.get_entity_details(star, DEPARTMENT, 10)
    )
    assert EMPLOYEE.surrogate_key not in shuffles


def test_preaggregates_by_job_category_when_only_jobs_fit_broadcast(star, monkeypatch):
    expected = row_multiset(pay.average_salary_per_job_category(star))
    monkeypatch.setattr(
        "paystar.operators.star.fits_broadcast",
        lambda df: JOB.surrogate_key in df.columns,
    )
    shuffles = get_report_shuffles(star, pay.average_salary_per_job_category)
    assert LOCATION.surrogate_key in shuffles and JOB.surrogate_key not in shuffles
    assert row_multiset(pay.average_salary_per_job_category(star)) == expected


def test_merged_versions_audit_does_not_shuffle_employee_versions(
    spark, star, merged_store, monkeypatch
):
    monkeypatch.setattr(audit, "merged_warehouse", lambda *_: merged_store)
    shuffles = get_report_shuffles(
        star, lambda _: audit.audit_merged_versions(spark, "")
    )
    assert EMPLOYEE.surrogate_key not in shuffles


def test_stale_assignments_are_compared_within_buckets(star):
    shuffles = get_report_shuffles(star, changes.stale_fact_assignments)
    assert "fact_rows" not in shuffles and "current_job_id" not in shuffles


def test_merged_facts_audit_does_not_shuffle_facts(
    spark, star, merged_store, monkeypatch
):
    monkeypatch.setattr(audit, "merged_warehouse", lambda *_: merged_store)
    shuffles = get_report_shuffles(star, lambda _: audit.audit_merged_facts(spark, ""))
    assert EMPLOYEE.surrogate_key not in shuffles


def test_location_aggregation_coalesces_buckets_to_default_parallelism(spark, star):
    plan = get_final_plan(pay.total_compensation_by_region(star))
    assert f"Coalesce {spark.sparkContext.defaultParallelism}" in plan
