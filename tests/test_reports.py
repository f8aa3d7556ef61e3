"""Tests for report parameters and consistency between stored and derived star schemas."""

from __future__ import annotations

from decimal import Decimal

import pytest

from paystar import DIMENSIONS, warehouse
from paystar.cli import REPORTS
from paystar.functions.currency import Currency
from paystar.operators.star import Star
from paystar.reports import pay
from tests import awkward_company
from tests.awkward_company import BIG_ID
from tests.support import row_multiset, make_employee, rows, write_inputs

REQUIRED_ARGUMENTS = {
    "year_roster": {"year": 2022},
    "employee_info": {"employee_id": 2},
}


@pytest.fixture(scope="module")
def star(loaded_store) -> Star:
    return warehouse.published_star(loaded_store.snapshot())


@pytest.fixture(scope="module")
def derived_star(awkward) -> Star:
    return awkward.star()


@pytest.fixture(scope="module")
def merged_stars(merged_store, awkward) -> tuple[Star, Star]:
    return warehouse.published_star(merged_store.snapshot()), awkward.star(*DIMENSIONS)


@pytest.mark.parametrize("name", REPORTS)
def test_report_results_match_for_stored_and_derived_facts(merged_stars, name):
    kwargs = REQUIRED_ARGUMENTS.get(name, {})
    stored, derived = (REPORTS[name](source, **kwargs) for source in merged_stars)
    expected = row_multiset(derived)
    assert expected and (stored.dtypes, row_multiset(stored)) == (
        derived.dtypes,
        expected,
    )


def test_eur_conversion_preserves_local_currency_sort_order_of_regions(star):
    assert rows(pay.total_compensation_by_region(star, eur=True))[2:] == [
        ("Atlantis", None, "EUR"),
        ("Africa", 3 * 12 * Decimal("3333.33") * Decimal("0.048"), "EUR"),
        ("Oceania", 0, "EUR"),
    ]


def test_exchange_rates_are_configurable(star):
    currencies = {"Atlantis": Currency("SHL", Decimal(2))}
    statement = pay.employee_info(star, 10, eur=True, currencies=currencies)
    assert rows(statement, "yearly_salary", "bonus") == [(120_000, 15_600)]
    assert rows(pay.employee_info(star, 10, currencies=currencies), "currency") == [
        ("SHL",)
    ]


@pytest.mark.parametrize(
    ("top", "ranks"),
    [
        (5, {1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5}),
        (3, {1: 1, 2: 2, 3: 3, 4: 3}),
        (0, {}),
        (-1, {}),
    ],
)
def test_top_paid_includes_ties_with_equal_rank(star, top, ranks):
    top_paid = pay.top_paid_per_department(star, top).filter("department_id = 10")
    assert dict(rows(top_paid, "employee_id", "salary_rank")) == ranks


@pytest.mark.parametrize("years", [(2018, 2020), (2020, 2018)])
def test_hire_year_bounds_are_inclusive_in_either_order(star, years):
    assert sorted(rows(pay.employees_hired_in_range(star, *years))) == [
        (3, "Ada No3"),
        (4, "Ada No4"),
    ]


def test_department_and_employee_reports_default_to_latest_year(star):
    assert rows(
        pay.department_rosters(star, 30), "year", "yearly_salary", "currency"
    ) == [(2024, Decimal("1919.99808"), "EUR")]
    roster_1999 = pay.department_rosters(star, 10, 1999, eur=False)
    assert rows(roster_1999, "full_name", "yearly_salary", "currency") == [
        ("Ada No1", 288_000, "USD")
    ]
    assert rows(
        pay.employee_info(star, BIG_ID), "year", "total_compensation", "currency"
    ) == [(2024, Decimal("9999999.96"), "EUR")]


def test_unknown_ids_and_years_return_no_rows(star, derived_star):
    for source in (star, derived_star):
        assert pay.department_rosters(source, 999).isEmpty()
        assert pay.employee_info(source, 999).isEmpty()
        assert pay.employee_info(source, 2, 2004).isEmpty()
        assert pay.year_roster(source, 2025).isEmpty()
        assert pay.average_salary_per_job_category(source, 1994).isEmpty()


def test_average_eur_salary_rounds_half_to_even(spark, tmp_path):
    employees = [
        make_employee(
            first_id + n, job_id=job, department_id=20, salary=salary if n == 0 else "0"
        )
        for first_id, job, salary in [(100, "DEV", "0.03"), (200, "CLRK", "0.01")]
        for n in range(8)
    ]
    data_dir = write_inputs(
        tmp_path, **awkward_company.TABLES | {"employees": employees}
    )
    averages = pay.average_salary_per_job_category(
        warehouse.derive(spark, data_dir).star()
    )
    assert rows(averages) == [
        ("Clerical/Support", Decimal("0.02")),
        ("Technical/Professional", Decimal("0.04")),
    ]


def test_reports_are_empty_after_warehouse_reset(store):
    warehouse.reset(store)
    assert pay.top_paid_per_department(
        warehouse.published_star(store.snapshot())
    ).isEmpty()
