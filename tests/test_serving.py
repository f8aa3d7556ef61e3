"""Tests for serving lookups and published reports: results, pushdown and partition pruning."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pytest

from paystar import DEPARTMENT, DIMENSIONS, EMPLOYEE, JOB, warehouse
from paystar.operators import relational
from paystar.reports import pay
from tests.support import row_multiset, rows, session_conf


def get_table_scans(df) -> dict[str, str]:
    """Return the query plan's scan section for each stored table, keyed by table name."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    sections = explain(df._jdf.queryExecution(), "formatted").split("\n\n")
    return {
        match[1]: text
        for text in sections
        if (match := re.search(r"/tables/(\w+)/", text))
    }


@pytest.fixture
def star(merged_store):
    return warehouse.published_star(merged_store.snapshot())


@pytest.mark.parametrize(("dimension", "wanted"), [(EMPLOYEE, 2), (DEPARTMENT, 10)])
def test_lookup_pushes_filters_to_all_scans_and_prunes_partitions(
    spark, star, dimension, wanted
):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        scans = get_table_scans(pay.get_entity_details(star, dimension, wanted))
    fact_scan = scans["employee_yearly_salary_fact"]
    assert re.search(r"PartitionFilters: .*2024", fact_scan)
    assert re.search(
        rf"PushedFilters: .*(EqualTo|In)\(\w*{dimension.natural_key},", fact_scan
    )
    assert f"EqualTo({dimension.natural_key},{wanted})" in scans[dimension.table]
    for other in set(DIMENSIONS) - {dimension}:
        pushdown_pattern = rf"PushedFilters: .*(EqualTo|In)\({other.surrogate_key},"
        assert re.search(pushdown_pattern, scans[other.table])


def test_lookup_uses_fact_keys_and_returns_no_rows_for_unmatched_id_or_year(star):
    columns = ("year", "department_name", "yearly_salary", "bonus", "currency")
    assert rows(pay.get_entity_details(star, EMPLOYEE, 2, 2015), *columns) == [
        (2015, "Tools and Dies", 114_000, None, "USD")
    ]
    assert rows(pay.get_entity_details(star, DEPARTMENT, 30, eur=True), *columns) == [
        (2024, "Mines", Decimal("4799.9952"), 0, "EUR")
    ]
    for lookup_args in [
        (EMPLOYEE, 404),
        (DEPARTMENT, 404),
        (DEPARTMENT, 95),
        (EMPLOYEE, 2, 2004),
    ]:
        assert pay.get_entity_details(star, *lookup_args).isEmpty()


def test_join_fallback_above_pushdown_limit_returns_same_rows(star, monkeypatch):
    expected = row_multiset(pay.get_entity_details(star, JOB, "DEV"))
    monkeypatch.setattr(relational, "MAX_PUSHED_KEYS", 1)
    assert (
        expected and row_multiset(pay.get_entity_details(star, JOB, "DEV")) == expected
    )
