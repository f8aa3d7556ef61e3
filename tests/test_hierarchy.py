"""Tests for org chart queries against a naive traversal in plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from paystar.operators.hierarchy import OrgChart
from tests.support import row_multiset, make_df, rows

Managers = dict[int, int | None]
UNKNOWN_MANAGER_ID = -1


def make_cyclic_hierarchy(seed: int) -> Managers:
    """Build cycles of varying length, a deep chain and orphans, with random subtrees attached."""
    rng = random.Random(seed)
    ids = iter(rng.sample(range(10_000), 700))
    managers: Managers = {}
    for length in (1, 2, 3, 4, 5, 16, 17, 70):
        cycle = [next(ids) for _ in range(length)]
        managers |= zip(cycle, cycle[1:] + cycle[:1], strict=True)
    for parent_id, depth in (
        (None, 66),
        (UNKNOWN_MANAGER_ID, 4),
        (cycle[0], 40),
        (None, 1),
    ):
        chain = [next(ids) for _ in range(depth)]
        managers |= zip(chain, [parent_id, *chain[:-1]], strict=True)
    for employee_id in ids:
        managers[employee_id] = rng.choice(list(managers))
    return managers | {20_000: 20_000, 20_001: None, 20_002: UNKNOWN_MANAGER_ID}


def get_reporting_line(employee_id: int, managers: Managers) -> list[int]:
    path = [employee_id]
    while managers[path[-1]] in managers and managers[path[-1]] not in path:
        path.append(managers[path[-1]])
    return path


def get_amount(employee_id: int) -> int | None:
    return None if employee_id % 7 == 0 else employee_id


@pytest.fixture(scope="module", params=[1, 2])
def company(request, spark) -> tuple[OrgChart, Managers, dict[int, list[int]]]:
    managers = make_cyclic_hierarchy(request.param)
    columns = {"employee_id": "bigint", "manager_id": "bigint", "amount": "bigint"}
    employees_df = make_df(
        spark, columns, [(e, m, get_amount(e)) for e, m in managers.items()]
    )
    return (
        OrgChart(employees_df),
        managers,
        {e: get_reporting_line(e, managers) for e in managers},
    )


def test_levels(company):
    chart, managers, paths = company

    def build_expected_row(path: list[int]) -> tuple:
        next_manager_id = managers[path[-1]]
        if next_manager_id in managers:
            return (path[0], None, None, "cyclic")
        return (
            path[0],
            path[-1],
            len(path) - 1,
            "rooted" if next_manager_id is None else "orphaned",
        )

    assert row_multiset(chart.levels()) == Counter(
        map(build_expected_row, paths.values())
    )


def test_bridge(company):
    chart, _, paths = company
    pairs = [
        (m, e, distance) for e, path in paths.items() for distance, m in enumerate(path)
    ]
    assert row_multiset(chart.bridge()) == Counter(pairs)


def test_cycles(company):
    chart, managers, paths = company
    path_counts = Counter(manager for path in paths.values() for manager in path)
    assert row_multiset(chart.cycles()) == Counter(
        (e, managers[e], min(path), len(path), path_counts[e] - len(path))
        for e, path in paths.items()
        if managers[path[-1]] == e
    )


def test_subtree_totals(company):
    chart, _, paths = company
    descendants_by_manager = defaultdict(list)
    for employee_id, path in paths.items():
        for distance, manager in enumerate(path[1:], 1):
            descendants_by_manager[manager].append(
                (distance, get_amount(employee_id) or 0)
            )
    assert row_multiset(chart.subtree_totals("amount")) == Counter(
        (
            manager,
            len(descendants),
            max(descendants)[0],
            sum(amount for _, amount in descendants),
        )
        for manager, descendants in descendants_by_manager.items()
    )


def test_subtree_totals_scale_to_deep_chain_without_transitive_closure(spark):
    length = 20_000
    chain_df = spark.range(length).selectExpr(
        "id AS employee_id", "id - 1 AS manager_id", "1L AS amount"
    )
    totals_df = OrgChart(chain_df).subtree_totals("amount")
    descendant_count_expr = f"{length - 1} - manager_id"
    match_count_expr = f"count_if(staff = {descendant_count_expr} AND levels = {descendant_count_expr} AND total = {descendant_count_expr})"
    assert rows(totals_df, "count(*)", match_count_expr) == [(length - 1, length - 1)]
