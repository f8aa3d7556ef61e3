"""Tests for bucketing, which co-locates employees and their facts to avoid fact shuffles."""

from __future__ import annotations

import re

from pyspark.sql.functions import expr

from paystar import DEPARTMENT, Store, warehouse
from paystar.sources.buckets import BucketSpec
from tests.support import row_multiset, session_conf
from tests.test_scale import NO_BROADCAST_CONF, get_shuffled_columns


def fact_shuffles(dfs) -> list[str]:
    shuffles = [columns for df in dfs for columns in get_shuffled_columns(df)]
    return [
        columns
        for columns in shuffles
        if re.search(r"\byear#|surrogate_fact_id", columns)
    ]


def test_merge_updates_department_key_of_facts_with_null_employee_id(
    spark, awkward, loaded_store
):
    star = warehouse.published_star(loaded_store.snapshot())
    key = DEPARTMENT.surrogate_key
    # Inject a synthetic null employee ID.
    facts_df = star.rows.withColumn("employee_id", expr("nullif(employee_id, 2)"))
    new_versions = {DEPARTMENT: awkward.opened(DEPARTMENT)}
    expected = row_multiset(star.merged(new_versions).facts(), key)
    with session_conf(spark, NO_BROADCAST_CONF):
        assert (
            row_multiset(star.with_rows(facts_df).merged(new_versions).facts(), key)
            == expected
        )


def test_bucketed_tables_union_correctly_and_leave_no_permanent_catalog_entries(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "it's a 100% store"))
    with store.publishing("fill") as transaction:
        transaction.create("t", {"id": "bigint"}, BucketSpec("id", 4))
        for _ in range(2):
            transaction.append("t", spark.range(50))
    assert row_multiset(store["t"].union(store["t"]).groupBy("id").count()) == {
        (n, 4): 1 for n in range(50)
    }
    assert all(table.isTemporary for table in spark.catalog.listTables())
