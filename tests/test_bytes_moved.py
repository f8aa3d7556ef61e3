"""Tests for shuffle and write sizes of warehouse steps when tables are too large to broadcast."""

from __future__ import annotations

from hashlib import md5
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from paystar import DEPARTMENT, EMPLOYEE, LOCATION, warehouse
from paystar.operators import constraints
from paystar.operators.relational import skew_safe_join, bucketed_lookup
from paystar.schema import FACT_KEY, FACT_TABLE
from paystar.sources import buckets
from paystar.sources.buckets import BucketSpec
from paystar.sources.folders import materialize
from tests.support import row_multiset, make_df, session_conf
from tests.test_scale import NO_BROADCAST_CONF, get_shuffled_columns

OWNER = "employee_id"
UNIT = DEPARTMENT.surrogate_key
SITE = LOCATION.surrogate_key
EMPLOYEE_COUNT = 20_000
# Synthetic keys. Only the first matches the warehouse's hash format.
EDGE_CASE_KEYS = [
    "ab" * 16,
    "AB" * 16,
    "ab" * 15 + "a\n",
    "ab" * 8,
    "é" * 16,
    "\0" * 17,
    "",
    None,
]


def measure_shuffle_bytes(df: DataFrame, by: str = "") -> int:
    """Run the query and return shuffle bytes written; ``by`` filters on a partitioning column."""

    def sum_bytes_written(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_bytes_written(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_bytes_written(node.plan())
        is_matching_shuffle = (
            name == "Exchange" and by in node.outputPartitioning().toString()
        )
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if is_matching_shuffle
            else 0
        )
        return node_bytes + sum(
            sum_bytes_written(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_bytes_written(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def staff(spark) -> DataFrame:
    """Build bucketed employees with distinct departments, as in one bucket of a large company."""
    employees_df = spark.range(EMPLOYEE_COUNT).selectExpr(
        f"id AS {OWNER}", f"md5(string(id)) AS {UNIT}"
    )
    return materialize(employees_df, BucketSpec(OWNER, 4))


def test_key_remapping_shuffles_fewer_bytes_than_hex_encoded_keys(spark, staff):
    key_mapping_df = spark.range(EMPLOYEE_COUNT).selectExpr(
        f"md5(string(id)) AS {UNIT}", f"struct(md5(string(-id - 1)) AS {UNIT}) AS new"
    )
    with session_conf(spark, NO_BROADCAST_CONF):
        remapped_df = bucketed_lookup(staff, key_mapping_df, UNIT, OWNER, "left")
        hex_key_pair_round_trip_bytes = EMPLOYEE_COUNT * 4 * 32
        assert measure_shuffle_bytes(remapped_df) < hex_key_pair_round_trip_bytes
    assert row_multiset(remapped_df, f"new.{UNIT} = md5(string(-{OWNER} - 1))") == {
        (True,): EMPLOYEE_COUNT
    }


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_bucketed_lookup_preserves_non_hash_keys(spark, how):
    records = [
        *enumerate(EDGE_CASE_KEYS),
        *((20, key) for key in EDGE_CASE_KEYS),
        (21, "gone"),
        (0, None),
    ]
    employees_df = make_df(
        spark, {OWNER: "bigint", UNIT: "string"}, [*records, *records, (1, "gone")]
    )
    key_pairs = [
        *zip(EDGE_CASE_KEYS, reversed(EDGE_CASE_KEYS)),
        (EDGE_CASE_KEYS[0], EDGE_CASE_KEYS[0]),
    ]
    locations_df = make_df(
        spark, {UNIT: "string", SITE: "string"}, key_pairs
    ).selectExpr("*", f"if({SITE} = '', NULL, struct({SITE})) AS new")
    expected_df = skew_safe_join(employees_df, locations_df, UNIT, how=how)
    with session_conf(spark, NO_BROADCAST_CONF):
        actual_df = bucketed_lookup(employees_df, locations_df, UNIT, OWNER, how)
        assert (actual_df.dtypes, row_multiset(actual_df)) == (
            expected_df.dtypes,
            row_multiset(expected_df),
        )


def test_lookup_omits_join_key_from_return_shuffle_for_single_department_employees(
    spark, staff
):
    departments_df = spark.range(EMPLOYEE_COUNT).selectExpr(
        f"md5(string(id)) AS {UNIT}", "id AS department_id"
    )
    with session_conf(spark, NO_BROADCAST_CONF):
        enriched_df = bucketed_lookup(staff, departments_df, UNIT, OWNER)
        assert (
            0 < measure_shuffle_bytes(enriched_df, by=f"_{OWNER}") < EMPLOYEE_COUNT * 16
        )
    assert row_multiset(enriched_df, f"department_id = {OWNER}") == {
        (True,): EMPLOYEE_COUNT
    }


def test_fact_ids_compress_to_about_sixteen_bytes_each(spark, store):
    ids = [md5(str(number).encode()).hexdigest() for number in range(300_000)]
    facts_df = spark.range(len(ids), numPartitions=1).selectExpr(
        f"md5(string(id)) AS {FACT_KEY}"
    )
    snapshot = store.publish(
        "fill", {FACT_TABLE: facts_df, "ordered": facts_df.orderBy(FACT_KEY)}
    )
    (table_dir,) = snapshot.folders(FACT_TABLE)
    assert sum(
        file.stat().st_size for file in Path(table_dir).glob("*.parquet")
    ) < 16.5 * len(ids)
    last_pages_df = snapshot["ordered"].filter(f"{FACT_KEY} >= 'fe'")
    assert row_multiset(last_pages_df) == {(key,): 1 for key in ids if key >= "fe"}


def test_employee_key_repeated_in_consecutive_rows_is_stored_once(spark, store):
    key = EMPLOYEE.surrogate_key
    employees_df = spark.range(EMPLOYEE_COUNT, numPartitions=1).selectExpr(
        f"md5(string(id)) AS {key}"
    )
    repeat_key_expr = (
        f"explode(array_repeat({key}, pmod(hash({key}), 16) + 1)) AS {key}"
    )
    facts_df = employees_df.sortWithinPartitions(key).selectExpr(repeat_key_expr)
    snapshot = store.publish("fill", {FACT_TABLE: facts_df})
    (table_dir,) = snapshot.folders(FACT_TABLE)
    assert (
        sum(file.stat().st_size for file in Path(table_dir).glob("*.parquet"))
        < 20 * EMPLOYEE_COUNT
    )
    assert row_multiset(snapshot[FACT_TABLE]) == row_multiset(facts_df)


def test_merge_writes_each_employee_version_once(store, awkward, executed):
    warehouse.seed(store, awkward, staging=[EMPLOYEE])
    executed.clear()
    warehouse.merge(store, [EMPLOYEE])
    written_dfs = [df for df in executed if df.columns == list(EMPLOYEE.columns)]
    assert sum(df.count() for df in written_dfs) == store[EMPLOYEE.table].count()
    assert row_multiset(store[EMPLOYEE.table]) == row_multiset(awkward.merged(EMPLOYEE))


def test_primary_key_check_coalesces_to_default_parallelism_to_count_slots(
    spark, staff, monkeypatch
):
    plans, original_count = [], type(staff).count

    def capture_plan_and_count(df: DataFrame) -> int:
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_count(df)

    monkeypatch.setattr(constraints, "_HASHES_PER_SLOT", 1_000)
    monkeypatch.setattr(type(staff), "count", capture_plan_and_count)
    assert row_multiset(
        constraints.check_large_primary_key(staff, UNIT), "row_count"
    ) == {(EMPLOYEE_COUNT,): 1}
    (slot_plan,) = [plan for plan in plans if "slot#" in plan]
    assert f"Coalesce {spark.sparkContext.defaultParallelism}" in slot_plan


def test_large_extract_is_shuffled_to_buckets_in_blocks(
    spark, store, awkward_dir, loaded_store, executed
):
    with session_conf(spark, NO_BROADCAST_CONF):
        warehouse.seed(store, warehouse.derive(spark, awkward_dir))
        (written_df,) = [df for df in executed if df.columns == list(EMPLOYEE.columns)]
        assert "block#" in get_shuffled_columns(written_df)[-1]
    snapshot = store.snapshot()
    (table_dir,) = snapshot.folders(EMPLOYEE.table)
    assert (
        len(list(Path(table_dir).glob("*.parquet")))
        == snapshot.buckets(EMPLOYEE.table).count
    )
    for table in (EMPLOYEE.table, FACT_TABLE):
        assert row_multiset(snapshot[table]) == row_multiset(loaded_store[table])


@pytest.mark.parametrize("size", [0, 2 * EMPLOYEE_COUNT])
def test_compressed_repartition_matches_plain_and_halves_shuffle_bytes(
    spark, monkeypatch, size
):
    monkeypatch.setattr(buckets, "_HELD_BYTES", 1 << 20)
    # Synthetic employees, including duplicate IDs, null IDs and names that are invalid UTF-8.
    employees_df = spark.range(size, numPartitions=1).selectExpr(
        f"nullif(id % 30000, 7) AS {OWNER}",
        "elt(int(id % 9 + 1), NULL, '', 'Zoë', string(X'FF00'), 'A', 'B', 'C', 'D', 'E') AS name",
        "concat(hex(hash(id)), '@hr.test') AS email",
        "date_add(DATE '1580-01-01', pmod(hash(id), 2000)) AS hire_date",
        "CAST(nullif(hash(id) % 500, 0) / 4 AS decimal(8,2)) AS salary",
        "CAST(NULL AS decimal(2,2)) AS commission_pct",
    )
    plain_df = BucketSpec(OWNER, 4).deal(employees_df)
    compressed_df = BucketSpec(OWNER, 4).deal_compressed(employees_df)
    projection = ("* EXCEPT (name)", "hex(name)", "spark_partition_id()")
    assert row_multiset(compressed_df, *projection) == row_multiset(
        plain_df, *projection
    )
    plain_bytes, compressed_bytes = (
        measure_shuffle_bytes(df.selectExpr(*projection))
        for df in (plain_df, compressed_df)
    )
    assert compressed_bytes <= plain_bytes / 2
