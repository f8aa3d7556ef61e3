"""Tests for query plan properties that matter with large tables and skewed keys."""

from __future__ import annotations

import random
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from paystar import DEPARTMENT, DIMENSIONS, EMPLOYEE, warehouse
from paystar.operators.extracts import validate_employees
from paystar.operators.relational import fits_broadcast, skew_safe_join
from paystar.operators.running import Ordering, compute_amount_positions
from paystar.operators.spells import get_valid_spells
from paystar.reports import careers, pay
from paystar.schema import FACT_TABLE
from paystar.settings import DEFAULT_SETTINGS
from paystar.sources.folders import materialize
from tests.support import (
    row_multiset,
    make_employee,
    get_final_plan,
    make_df,
    session_conf,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
SMALL_SCALE_SKEW_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_shuffled_columns(df) -> list[str]:
    """Return the input columns of each shuffle in the query plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    counts_df = spark.range(90_000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    with session_conf(spark, SMALL_SCALE_SKEW_CONF):
        plan = get_final_plan(
            skew_safe_join(skewed_df, counts_df, "key", how=how)
            .groupBy("key")
            .sum("id")
        )
    assert "skew=true" in plan


def test_validation_splits_skewed_key_and_compares_only_duplicate_keys(spark):
    fields = {
        name: lit(value) for name, value in make_employee(0, manager_id=1).items()
    }
    fields |= {
        "employee_id": expr("if(id % 3 = 0, 0, id)"),
        "email": expr("hex(hash(id))"),
    }
    raw_df = spark.range(0, 60_000, numPartitions=8).withColumns(fields).drop("id")
    with session_conf(spark, SMALL_SCALE_SKEW_CONF):
        accepted_df = validate_employees(raw_df, DEFAULT_SETTINGS).accepted()
        unique_keys_plan, _, duplicate_keys_plan = get_final_plan(
            accepted_df
        ).partition("SortAggregate")
        assert accepted_df.count() == 40_000
    assert re.search(r"skew=true.*LeftAnti", unique_keys_plan)
    assert re.search(r"skew=true.*LeftSemi", duplicate_keys_plan)


@pytest.mark.parametrize("dimension", DIMENSIONS)
def test_extract_validation_matches_with_and_without_broadcast(
    spark, awkward_dir, loaded_store, dimension
):
    with session_conf(spark, NO_BROADCAST_CONF):
        loaded_df = warehouse.derive(spark, awkward_dir).loaded(dimension)
        assert "LeftAnti" in get_final_plan(loaded_df)
        assert row_multiset(loaded_df) == row_multiset(loaded_store[dimension.table])


def test_joins_respect_broadcast_threshold(spark, awkward, loaded_store):
    assert fits_broadcast(loaded_store[EMPLOYEE.table])
    with session_conf(spark, NO_BROADCAST_CONF):
        assert not fits_broadcast(loaded_store[EMPLOYEE.table])
        facts = awkward.star().facts()
        assert "Broadcast" not in get_final_plan(facts)
        assert row_multiset(facts) == row_multiset(loaded_store[FACT_TABLE])


@pytest.mark.parametrize(("conf", "fact_shuffles"), [({}, 0), (NO_BROADCAST_CONF, 0)])
def test_merging_all_dimensions_does_not_shuffle_stored_facts(
    spark, awkward, loaded_store, conf, fact_shuffles
):
    new_versions = awkward.for_each(
        lambda dimension: materialize(awkward.opened(dimension)), DIMENSIONS
    )
    expected = row_multiset(awkward.star().merged(new_versions).facts())
    with session_conf(spark, conf):
        facts = (
            warehouse.published_star(loaded_store.snapshot())
            .merged(new_versions)
            .facts()
        )
        assert (
            sum(
                "surrogate_fact_id" in columns
                for columns in get_shuffled_columns(facts)
            )
            == fact_shuffles
        )
        assert row_multiset(facts) == expected


def test_star_join_over_all_years_shuffles_stored_facts_once(spark, loaded_store):
    star = warehouse.published_star(loaded_store.snapshot())
    expected = row_multiset(pay.employee_statements(star))
    with session_conf(spark, NO_BROADCAST_CONF):
        statements = pay.employee_statements(star)
        assert (
            sum("bonus" in columns for columns in get_shuffled_columns(statements)) == 1
        )
        assert row_multiset(statements) == expected


def test_years_are_generated_after_the_last_shuffle(spark, awkward):
    with session_conf(spark, NO_BROADCAST_CONF):
        shuffles = get_shuffled_columns(awkward.star(*DIMENSIONS).facts())
    assert shuffles and not [
        columns for columns in shuffles if re.search(r"\byear#", columns)
    ]


def test_report_prunes_partitions_and_columns_and_limits_ranks_before_shuffle(
    loaded_store,
):
    plan = get_final_plan(
        pay.top_paid_per_department(warehouse.published_star(loaded_store.snapshot()))
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert "EqualTo(year,2024)" in plan
    assert re.search(r"PartitionFilters: \[[^]]*2024", plan)
    assert "surrogate_fact_id" not in plan


def test_derived_report_skips_surrogate_key_hashing(awkward):
    assert "md5" not in get_final_plan(pay.total_compensation_by_region(awkward.star()))


def test_amount_positions_match_brute_force_counts(spark):
    rng = random.Random(3)
    amounts = [Decimal(rng.randrange(-20, 60)) * 2500 for _ in range(600)] + [
        Decimal(7)
    ] * 300
    pairs = [(rng.choice("ab"), amount) for amount in amounts]
    df = make_df(
        spark, {"peers": "string", "pay": "decimal(9,2)"}, [*pairs, ("a", None)]
    )
    positions = compute_amount_positions(df, ["peers"], "pay")
    groups = {
        name: [amount for group_key, amount in pairs if group_key == name]
        for name in "ab"
    }
    assert row_multiset(
        positions, "peers", "pay", "copies", "smaller", "group_size"
    ) == Counter(
        (
            name,
            amount,
            group.count(amount),
            sum(other < amount for other in group),
            len(group),
        )
        for name, group in groups.items()
        for amount in set(group)
    )


def test_career_reports_match_with_and_without_block_partitioning(
    spark, data_root, monkeypatch
):
    source = warehouse.derive(spark, str(data_root / "sf0.001"))
    employees = materialize(source.accepted(EMPLOYEE))
    (skewed_id,) = employees.selectExpr("min(employee_id)").first()
    spells = get_valid_spells(source.inputs["job_history"]).selectExpr(
        f"if(days % 3 = 0, {skewed_id}, employee_id) AS employee_id",
        "* EXCEPT (employee_id)",
    )

    def build_reports() -> list:
        return [
            careers.department_transfers(employees, spells),
            careers.job_history_gaps_overlaps(spells),
        ]

    def build_ordering_without_blocks(*tiebreakers: str) -> Ordering:
        return Ordering(["employee_id"], ["start_date", "end_date", *tiebreakers], None)

    partitioned_reports = build_reports()
    monkeypatch.setattr(careers, "career_ordering", build_ordering_without_blocks)
    for partitioned_df, baseline_df in zip(partitioned_reports, build_reports()):
        assert "_block" in get_final_plan(
            partitioned_df
        ) and "_block" not in get_final_plan(baseline_df)
        assert row_multiset(partitioned_df) == row_multiset(baseline_df)


@pytest.mark.parametrize("conf", [{}, NO_BROADCAST_CONF])
def test_fact_with_null_department_is_restated_with_and_without_broadcast(
    spark, awkward, loaded_store, conf
):
    star = warehouse.published_star(loaded_store.snapshot())
    key = DEPARTMENT.surrogate_key
    # Inject a synthetic null foreign key.
    facts = star.rows.withColumn(key, expr(f"if(year = 2024, NULL, {key})"))
    new_versions = awkward.for_each(
        lambda dimension: materialize(awkward.opened(dimension))
    )
    with session_conf(spark, conf):
        merged = (
            star.with_rows(facts).merged(new_versions).facts().filter("employee_id = 2")
        )
        assert row_multiset(merged, "salary", f"{key} IS NULL") == {
            (114_000, False): 19,
            (114_000, True): 1,
        }


def test_input_lines_are_not_shuffled_to_join_small_conflict_set(
    spark, store, awkward, executed
):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        warehouse.load_files(store, awkward.inputs["employee_lines"].repartition(8))
        shuffles = [columns for df in executed for columns in get_shuffled_columns(df)]
    assert not [
        columns
        for columns in shuffles
        if "line_text" in columns and "reason" in columns
    ]
    assert not store["refused_lines"].filter("reason = 'conflict'").isEmpty()
