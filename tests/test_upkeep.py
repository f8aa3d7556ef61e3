"""Tests for appending years, rebuilding facts, remapping keys and checking constraints."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from paystar import EMPLOYEE, JOB, warehouse
from paystar.operators.constraints import all_checks, summarize_checks
from paystar.schema import FACT_TABLE
from paystar.settings import DEFAULT_SETTINGS
from tests.support import rows

KEY_MAP_COLUMNS = {"old_key": "string", "new_key": "string"}


def test_constraint_checks_report_exactly_the_injected_violations(loaded_store):
    tables = warehouse.published_star(loaded_store.snapshot()).tables()
    # Inject synthetic constraint violations.
    tables[EMPLOYEE.table] = tables[EMPLOYEE.table].withColumns(
        {
            "email": expr(
                "CASE employee_id WHEN 20 THEN 'a@b' WHEN 21 THEN NULL ELSE email END"
            ),
            "tenure_band": expr("CASE employee_id WHEN 22 THEN 'ages' END"),
            "is_current": expr("employee_id <> 23"),
        }
    )
    tables[JOB.table] = tables[JOB.table].union(
        tables[JOB.table].filter("job_id = 'DEV'")
    )
    tables[FACT_TABLE] = tables[FACT_TABLE].withColumns(
        {
            "surrogate_fact_id": expr("if(employee_id = 12, NULL, surrogate_fact_id)"),
            "surrogate_time_id": expr("if(year = 1995, 'never', surrogate_time_id)"),
            "surrogate_location_id": expr("CASE employee_id WHEN 3 THEN 'gone' END"),
        }
    )
    failed_checks = summarize_checks(all_checks(tables, DEFAULT_SETTINGS)).filter(
        "violations > 0"
    )
    assert sorted(rows(failed_checks)) == [
        (EMPLOYEE.table, "domain", 22, 1),
        (EMPLOYEE.table, "one_current", 22, 1),
        (EMPLOYEE.table, "pattern", 22, 1),
        (FACT_TABLE, "foreign_key", 94, 8),
        (FACT_TABLE, "primary_key", 94, 1),
        (JOB.table, "one_current", 6, 2),
        (JOB.table, "primary_key", 6, 2),
    ]
