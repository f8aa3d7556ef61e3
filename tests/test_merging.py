"""Tests for staging, SCD Type 2 merges, merge invariants and failure recovery."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, upper

from paystar import DEPARTMENT, DIMENSIONS, EMPLOYEE, JOB, Store, cli, warehouse
from paystar.functions.dates import timestamp_ntz_literal
from paystar.operators.batches import StagingRules
from paystar.operators.versions import (
    detect_changed_rows,
    build_edit_batch,
    build_surrogate_key_map,
)
from paystar.schema import FACT_TABLE, STAR_TABLES
from paystar.settings import DEFAULT_SETTINGS
from paystar.warehouse.merging import BATCH_LOG_TABLE
from tests.support import (
    APR,
    FEB,
    JUL,
    JUN,
    LOADED_AT,
    MAR,
    MAY,
    row_multiset,
    make_staged_change,
    make_employee,
    make_df,
    rows,
)


def contents(store: Store, version: int | None = None) -> dict[str, Counter]:
    snapshot = store.snapshot(version)
    return {name: row_multiset(snapshot[name]) for name in STAR_TABLES}


def test_accepted_rows_create_versions_with_contiguous_effective_dates(merged_store):
    versions = merged_store[EMPLOYEE.table].filter("employee_id IN (3, 24, 50)")
    columns = (
        "employee_id",
        "effective_start_date",
        "effective_end_date",
        "is_current",
        "salary",
    )
    assert sorted(rows(versions, *columns)) == [
        (3, LOADED_AT, FEB, False, 6000),
        (3, FEB, MAR, False, 3500),
        (3, MAR, JUN, False, 6000),
        (3, JUN, None, True, 3500),
        (24, LOADED_AT, FEB, False, 5000),
        (24, FEB, None, True, 5000),
        (50, FEB, None, True, 5000),
    ]


def test_invalid_row_rejects_entire_batch_without_affecting_others(merged_store):
    assert set(
        rows(
            merged_store[BATCH_LOG_TABLE].filter("NOT accepted"),
            "dimension",
            "batch_at",
        )
    ) == {
        ("employee", APR),
        ("employee", MAY),
        ("department", MAR),
        ("job", MAR),
        ("job", MAY),
        ("job", JUL),
        ("location", APR),
        ("location", MAY),
    }
    assert merged_store[EMPLOYEE.table].filter("employee_id IN (6, 7)").count() == 2


def test_salary_change_restates_all_years_but_transfer_does_not_reassign_facts(
    merged_store,
):
    star = warehouse.published_star(merged_store.snapshot())
    facts = star.facts_with("department_name", "job_id", "city").filter(
        "employee_id = 2"
    )
    columns = (
        "salary",
        "bonus",
        "total_compensation",
        "department_name",
        "job_id",
        "city",
    )
    assert row_multiset(facts, *columns) == {
        (114_000, None, None, "Tools and Dies", "DEV", "Alpha"): 20
    }


def test_merge_preserves_facts_and_remaps_keys_to_current_versions(merged_store):
    before = merged_store.snapshot(1)
    after = merged_store.snapshot()
    id_columns = (
        "employee_id",
        "year",
        "surrogate_fact_id",
        "surrogate_time_id",
        "effective_date",
    )
    assert row_multiset(after[FACT_TABLE], *id_columns) == row_multiset(
        before[FACT_TABLE], *id_columns
    )
    for dimension in DIMENSIONS:
        key = dimension.surrogate_key
        history = after[dimension.table]
        assert set(rows(after[FACT_TABLE], key)) <= set(
            rows(history.filter("is_current"), key)
        )
        key_map = dict(
            rows(build_surrogate_key_map(history, dimension), "old_key", "new_key")
        )
        assert key_map and not set(key_map) & set(key_map.values())


def test_merge_archives_and_clears_staging(merged_store, awkward):
    for dimension in DIMENSIONS:
        staging = merged_store[dimension.staging_table]
        assert (dict(staging.dtypes), rows(staging)) == (dimension.staging_columns, [])
        staged_rows = row_multiset(
            awkward.staged(dimension), *dimension.staging_columns
        )
        assert row_multiset(merged_store[dimension.archive_table]) == staged_rows


def test_merge_is_independent_of_dimension_order(store, awkward, merged_store):
    warehouse.seed(store, awkward, staging=DIMENSIONS)
    for dimension in reversed(DIMENSIONS):
        warehouse.merge(store, [dimension])
    assert contents(store) == contents(merged_store)


def test_incremental_merges_with_replayed_batches_match_single_merge(
    store, awkward, merged_store
):
    warehouse.seed(store, awkward)
    is_early_batch = col("batch_at") <= timestamp_ntz_literal(MAR)
    warehouse.stage(
        store, {d: awkward.staged(d).filter(is_early_batch) for d in DIMENSIONS}
    )
    warehouse.merge(store)
    warehouse.stage(store, {d: awkward.staged(d) for d in DIMENSIONS})
    warehouse.merge(store)
    assert contents(store) == contents(merged_store)


def test_merge_without_accepted_batches_does_not_rewrite_star_tables(
    spark, store, awkward
):
    warehouse.seed(store, awkward)
    warehouse.stage(
        store,
        {
            EMPLOYEE: make_df(
                spark, EMPLOYEE.staging_table, [make_staged_change(None, FEB)]
            )
        },
    )
    for _ in range(2):
        warehouse.merge(store)
    before = store.snapshot(1)
    after = store.snapshot()
    assert all(after.folders(name) == before.folders(name) for name in STAR_TABLES)
    assert rows(after[BATCH_LOG_TABLE], "batch_at", "accepted") == [(FEB, False)]


def test_batches_apply_exactly_once_after_failure_between_dimension_and_facts(
    spark, store, awkward
):
    warehouse.seed(store, awkward, staging=[EMPLOYEE])
    mid_merge_contents = {}

    def fail_on_march_batch(batch_at: datetime) -> None:
        mid_merge_contents[batch_at] = contents(store)
        if batch_at == MAR:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        warehouse.merge_batch_by_batch(store, midway=fail_on_march_batch)
    assert mid_merge_contents == {FEB: contents(store, 1), MAR: contents(store)}
    assert rows(store[EMPLOYEE.staging_table], "min(batch_at)") == [(MAR,)]

    warehouse.merge_batch_by_batch(Store(spark, store.root))
    expected_tables = awkward.star(EMPLOYEE).tables()
    assert contents(store) == {
        name: row_multiset(df) for name, df in expected_tables.items()
    }

    final_version = store.snapshot().version
    warehouse.merge_batch_by_batch(store)
    assert store.snapshot().version == final_version


def test_detects_hash_collisions_between_distinct_jobs(spark):
    history = make_df(spark, JOB.business_columns, [("DEV", "Programmer", 1000, 12000)])
    staged_rows = [
        ("DEV", "Programmer", 10001, 2000, FEB),
        ("A", "BC", 1, 23, MAR),
        ("AB", "C", 12, 3, MAR),
        ("A", "BC", 1, 23, APR),
        ("DEV", "Programmer1000", None, 12000, MAY),
    ]
    rules = StagingRules(JOB, DEFAULT_SETTINGS)
    results = rules.verdicts(make_df(spark, JOB.staging_table, staged_rows), history)
    assert sorted(rows(results, "batch_at", "colliding_rows", "accepted")) == [
        (FEB, 1, False),
        (MAR, 2, False),
        (APR, 0, True),
        (MAY, 0, False),
    ]


def test_merge_reports_duplicate_surrogate_key_and_does_not_publish(
    spark, store, awkward
):
    warehouse.seed(store, awkward)
    colliding_rows = [(1, "2x", 100, None, FEB), (12, "x", 100, None, FEB)]
    warehouse.stage(
        store, {DEPARTMENT: make_df(spark, DEPARTMENT.staging_table, colliding_rows)}
    )
    key = hashlib.md5(b"12x1002026-02-01 00:00:00").hexdigest()
    with pytest.raises(
        SystemExit, match=f"2 rows of department_dim break primary_key.*{key}"
    ):
        cli.main(["merge", store.root], spark)
    assert store.snapshot().version == 2


@pytest.mark.parametrize("seed", range(4))
def test_job_batch_validation_matches_sequential_replay(spark, seed):
    rng = random.Random(seed)
    initial_rows = [(job, "Clerk", 0, 9) for job in "AB"]
    batches = {
        datetime(2026, 2, day): [
            (job, "Clerk", rng.randrange(4), 9) for job in rng.choices("ABCDEF", k=2)
        ]
        for day in range(1, 26)
    }
    existing_rows, expected = set(initial_rows), []
    for batch_at, batch in batches.items():
        collision_count = sum(row in existing_rows for row in batch)
        accepted = not collision_count and batch[0][0] != batch[1][0]
        existing_rows |= set(batch) if accepted else set()
        expected.append((batch_at, collision_count, accepted))

    staged_df = make_df(
        spark, JOB.staging_table, [(*row, ts) for ts, b in batches.items() for row in b]
    )
    history = make_df(spark, JOB.business_columns, initial_rows)
    results = StagingRules(JOB, DEFAULT_SETTINGS).verdicts(staged_df, history)
    assert sorted(rows(results, "batch_at", "colliding_rows", "accepted")) == expected


def test_edits_apply_to_current_versions_of_selected_keys(spark, merged_store):
    keys_df = make_df(spark, {"department_id": "bigint"}, [(10,), (20,), (999,)])
    edits = {"department_name": upper("department_name"), "manager_id": lit(None)}
    history = merged_store[DEPARTMENT.table]
    batch = build_edit_batch(
        history, DEPARTMENT, keys_df, edits, where=col("department_id") == 10
    )
    assert sorted(rows(batch)) == [
        (10, "TOOLS AND DIES", 101, None),
        (20, "Sales\\Export", 101, None),
    ]
    with pytest.raises(ValueError, match="is_current"):
        build_edit_batch(history, DEPARTMENT, keys_df, {"is_current": lit(False)})


def test_reloading_merged_files_stages_no_changes(store, awkward):
    warehouse.seed(store, awkward)
    incoming_df = warehouse.load_files(store, awkward.inputs["employee_lines"])
    batch = detect_changed_rows(incoming_df, store[EMPLOYEE.table], EMPLOYEE)
    assert sorted(rows(batch, "employee_id", "change_type")) == [
        (4, "changed"),
        (40, "new"),
    ]
    warehouse.stage(
        store, {EMPLOYEE: batch.withColumn("batch_at", timestamp_ntz_literal(FEB))}
    )
    for batch_at in (FEB, MAR):
        warehouse.refresh_from_files(store, awkward.inputs["employee_lines"], batch_at)
    assert detect_changed_rows(incoming_df, store[EMPLOYEE.table], EMPLOYEE).isEmpty()
    assert rows(store[BATCH_LOG_TABLE], "batch_at", "row_count", "accepted") == [
        (FEB, 2, True)
    ]


def test_missing_columns_use_defaults_and_cleared_batches_are_archived(spark, store):
    changes_df = make_df(
        spark, EMPLOYEE.staging_table, [make_staged_change(1, FEB, manager_id=5)]
    )
    warehouse.stage(store, {EMPLOYEE: changes_df.drop("commission_pct", "manager_id")})
    warehouse.clear_staging(store, EMPLOYEE)
    assert store[EMPLOYEE.staging_table].isEmpty()
    assert rows(store[EMPLOYEE.archive_table], "commission_pct", "manager_id") == [
        (Decimal(0), None)
    ]


@pytest.mark.parametrize("batch_at", [None, datetime(2026, 2, 1, 0, 0, 0, 1)])
def test_staging_rejects_null_or_subsecond_batch_timestamp(spark, store, batch_at):
    with pytest.raises(Exception, match="needs a batch_at"):
        warehouse.stage(
            store,
            {
                EMPLOYEE: make_df(
                    spark, EMPLOYEE.staging_table, [make_staged_change(1, batch_at)]
                )
            },
        )
    assert store.snapshot().version == 0
