"""Tests for the initial load against hand-computed results for the edge-case company dataset."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from paystar import DEPARTMENT, EMPLOYEE, JOB, LOCATION, Settings, warehouse
from paystar.operators.constraints import ConstraintViolation
from paystar.plans import merging
from paystar.schema import FACT_TABLE, STAR_TABLES
from paystar.warehouse import loading
from paystar.warehouse.state import compute_table_checksums
from tests.awkward_company import BIG_ID
from tests.support import LOADED_AT, row_multiset, rows, write_inputs


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_employee_and_fact_rows_match_expected_values(loaded_store):
    effective_start = "2026-01-01 00:00:00"
    employee_key = md5(
        f"2Ada No22005-01-01DEV9000.000.15A2@hr.test+3595550100110{effective_start}"
    )
    employee_fields = (
        2,
        "Ada No2",
        date(2005, 1, 1),
        "DEV",
        Decimal(9000),
        Decimal("0.15"),
    )
    contact_fields = ("A2@hr.test", "+3595550100", 1, 10)
    assert rows(loaded_store[EMPLOYEE.table].filter("employee_id = 2")) == [
        (
            employee_key,
            *employee_fields,
            *contact_fields,
            "10+ years",
            LOADED_AT,
            None,
            True,
        )
    ]

    def build_expected_fact(year: int) -> tuple:
        foreign_keys = (
            employee_key,
            md5(f"10Tools1001{effective_start}"),
            md5("DEVProgrammer40009000"),
            str(zlib.crc32(f"{year}1231".encode())),
            md5(f'1001 "Main" St, Rear00123AlphaUSNorthland1Americas{effective_start}'),
        )
        fact_id = md5("".join(foreign_keys) + f"9000.00{effective_start}")
        return (2, year, fact_id, *foreign_keys, 108_000, 16_200, 124_200, LOADED_AT)

    facts_df = loaded_store[FACT_TABLE].filter("employee_id = 2")
    assert row_multiset(facts_df) == Counter(
        map(build_expected_fact, range(2005, 2025))
    )


def test_facts_start_at_hire_year_within_calendar_range(loaded_store):
    year_counts = dict(rows(loaded_store[FACT_TABLE].groupBy("employee_id").count()))
    counts_for_2022_hires = dict.fromkeys([6, 7, 8, 9, 10, 11, BIG_ID], 3)
    assert (
        year_counts == {1: 30, 2: 20, 3: 7, 4: 6, 5: 9, 12: 1} | counts_for_2022_hires
    )


@pytest.mark.parametrize(
    ("dimension", "keys_by_reason"),
    [
        (
            EMPLOYEE,
            {
                "missing": [None, 30],
                "bad_date": [31],
                "bad_number": [3, 32, 33],
                "too_long": [34],
                "conflict": [35, 35, 35],
            },
        ),
        (DEPARTMENT, {"missing": [None, 90], "too_long": [80], "conflict": [70, 70]}),
        (
            JOB,
            {
                "missing": [None],
                "bad_number": ["BIG", "NAN"],
                "too_long": ["VERYLONGJOB"],
                "conflict": ["TWO", "TWO"],
            },
        ),
        (
            LOCATION,
            {
                "unknown_country": [106, 110],
                "missing": [None, 107],
                "too_long": [108, 109],
                "conflict": [105, 105],
            },
        ),
    ],
)
def test_rejected_rows_are_quarantined_with_first_failure_reason(
    loaded_store, dimension, keys_by_reason
):
    quarantined = row_multiset(
        loaded_store[dimension.quarantine_table], "reason", dimension.natural_key
    )
    assert quarantined == Counter(
        (reason, key) for reason, keys in keys_by_reason.items() for key in keys
    )


def test_employees_with_yearly_pay_overflow_are_quarantined(loaded_store):
    assert sorted(rows(loaded_store[loading.PAY_OVERFLOW_TABLE], "employee_id")) == [
        (26,),
        (27,),
    ]


@pytest.mark.parametrize("state", ["loaded_store", "merged_store"])
def test_fact_files_are_ordered_by_employee_key_and_year(request, state):
    (table_dir,) = request.getfixturevalue(state).snapshot().folders(FACT_TABLE)
    records_by_file = [
        pq.read_table(path).to_pylist() for path in Path(table_dir).rglob("*.parquet")
    ]
    sort_keys_by_file = [
        [(row[EMPLOYEE.surrogate_key], row["year"]) for row in records]
        for records in records_by_file
    ]
    assert any(sort_keys_by_file) and all(
        keys == sorted(keys) for keys in sort_keys_by_file
    )


def test_published_tables_match_declared_schemas_and_are_queryable_as_views(
    spark, loaded_store
):
    loaded_store.snapshot().register_views(*STAR_TABLES)
    for name, columns in STAR_TABLES.items():
        assert spark.table(name).dtypes == list(columns.items())
    fact_time_join = f"{FACT_TABLE} JOIN time_dim USING (surrogate_time_id)"
    assert rows(spark.sql(f"SELECT count(*) FROM {fact_time_join} WHERE day = 31")) == [
        (94,)
    ]


def test_reset_empties_warehouse_and_reload_matches_initial_load(
    store, awkward, loaded_store
):
    warehouse.seed(store, awkward, staging=[JOB])
    warehouse.reset(store)
    assert set(store.snapshot().tables) == set(STAR_TABLES)
    assert row_multiset(compute_table_checksums(store.snapshot())) == Counter(
        (name, 0, 0) for name in STAR_TABLES
    )
    warehouse.load(store, awkward)
    assert row_multiset(compute_table_checksums(store.snapshot())) == row_multiset(
        compute_table_checksums(loaded_store.snapshot())
    )


def test_merge_jobs_start_from_facts_persisted_by_initial_load(
    spark, store, awkward_dir, loaded_store
):
    merging.merge_all_dimensions(spark, awkward_dir, store.root)
    load_snapshot = store.snapshot(store.snapshot().steps["load"])
    assert load_snapshot.folders(FACT_TABLE) not in (
        [],
        store.snapshot().folders(FACT_TABLE),
    )
    assert row_multiset(load_snapshot[FACT_TABLE]) == row_multiset(
        loaded_store[FACT_TABLE]
    )


def test_surrogate_key_collision_aborts_publish(spark, store, tmp_path):
    colliding_jobs = [("A", "BC", "1", "2"), ("AB", "C", "1", "2")]
    source = warehouse.derive(
        spark, write_inputs(tmp_path / "inputs", jobs=colliding_jobs)
    )
    with pytest.raises(
        ConstraintViolation, match="2 rows of job_dim break primary_key"
    ):
        warehouse.load(store, source)
    assert store.snapshot().version == 0


def test_mail_domain_phone_prefix_load_time_and_calendar_are_configurable(
    spark, awkward_dir
):
    settings = Settings(datetime(2024, 6, 15), "corp.example", "+1", 2023, 2026)
    star = warehouse.derive(spark, awkward_dir, settings).star()
    columns = ("email", "phone_number", "tenure_band", "effective_start_date")
    assert rows(star[EMPLOYEE].filter("employee_id = 4"), *columns) == [
        ("A4@corp.example", "+15550100", "4-6 years", settings.loaded_at)
    ]
    assert rows(star.facts().filter("employee_id = 4"), "min(year)", "max(year)") == [
        (2023, 2026)
    ]


def test_load_files_accounts_for_every_input_line(store, awkward):
    loaded_df = warehouse.load_files(store, awkward.inputs["employee_lines"])
    assert sorted(rows(loaded_df, "employee_id", "full_name", "commission_pct")) == [
        (3, "Ada No3", 0),
        (4, "Ada No4", 0),
        (40, 'Bo, "B" New\\Hire', None),
    ]
    assert sorted(
        rows(store[loading.REJECTED_LINES_TABLE], "file_name", "line_no", "reason")
    ) == [
        ("north.csv", 5, "conflict"),
        ("north.csv", 6, "malformed"),
        ("north.csv", 7, "bad_id"),
        ("north.csv", 8, "malformed"),
        ("north.csv", 9, "malformed"),
        ("south.csv", 3, "conflict"),
        ("south.csv", 4, "malformed"),
        ("south.csv", 5, "bad_id"),
        ("south.csv", 6, "missing"),
        ("south.csv", 7, "too_long"),
    ]
    assert sorted(rows(store[loading.LINE_OUTCOMES_TABLE])) == [
        ("north.csv", 9, 1, 3, 0, 5),
        ("south.csv", 7, 1, 0, 1, 5),
    ]
