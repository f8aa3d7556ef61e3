"""Tests for incremental patches to large tables."""

from __future__ import annotations

from paystar import EMPLOYEE, warehouse
from paystar.schema import FACT_TABLE
from paystar.warehouse import state
from tests.support import row_multiset, session_conf
from tests.test_scale import NO_BROADCAST_CONF, get_shuffled_columns


def test_patched_tables_are_read_without_a_shuffle(spark, store, awkward, monkeypatch):
    monkeypatch.setattr(state, "EMPLOYEES_PER_BUCKET", 16)
    warehouse.seed(store, awkward, staging=[EMPLOYEE])
    warehouse.merge_batch_by_batch(store)
    expected = awkward.star(EMPLOYEE).tables()
    with session_conf(spark, NO_BROADCAST_CONF):
        for name in (EMPLOYEE.table, FACT_TABLE):
            assert store.snapshot().buckets(name).count > 1
            assert not get_shuffled_columns(store[name])
            assert row_multiset(store[name]) == row_multiset(expected[name])
