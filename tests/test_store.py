"""Tests for atomic multi-table commits and incremental writes."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, raise_error

from paystar.sources import store as store_module
from tests.support import row_multiset, make_df, rows

COLUMNS = {"id": "bigint", "kind": "string", "amount": "int"}


def test_uncommitted_writes_are_not_visible_to_readers(spark, store):
    store.publish("first", {"a": spark.range(1), "b": spark.range(1)})
    with store.publishing("second") as txn:
        txn.replace("a", spark.range(2))
        assert (txn["a"].count(), store["a"].count()) == (2, 1)
        txn.replace("b", spark.range(2))
    assert (store["a"].count(), store["b"].count()) == (2, 2)
    assert store.snapshot(1)["a"].count() == 1
    assert store.snapshot().steps == {"first": 1, "second": 2}


def test_failed_publish_leaves_store_unchanged(spark, store):
    store.publish("first", {"a": spark.range(1)})
    failing_df = spark.range(1).select(
        raise_error("no disk left").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="no disk left"):
        store.publish("second", {"a": spark.range(5), "b": failing_df})
    assert (store.snapshot().version, store["a"].count()) == (1, 1)
    with pytest.raises(KeyError, match="no table b"):
        store["b"]


def test_second_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.publishing("slow"), store.publishing(
        "fast"
    ):
        pass
    assert store.snapshot().steps == {"fast": 1}


def test_snapshot_defaults_to_latest_version(store):
    for version in range(1, 20):
        store.publish("step", {})
        assert store.snapshot().version == version


def test_empty_table_preserves_schema(store):
    with store.publishing("create") as txn:
        txn.create("t", COLUMNS)
    assert (dict(store["t"].dtypes), rows(store["t"])) == (COLUMNS, [])


def test_append_resolves_columns_by_name_and_rejects_type_mismatch(spark, store):
    with store.publishing("append") as txn:
        txn.append("t", make_df(spark, COLUMNS, [(1, "a", 1)]))
        txn.append("t", make_df(spark, {"kind": "string", "id": "bigint"}, [("b", 2)]))
        with pytest.raises(TypeError, match="t.id is bigint"):
            txn.append("t", make_df(spark, {"id": "string"}, [("3",)]))
    assert row_multiset(store["t"]) == Counter([(1, "a", 1), (2, "b", None)])


def test_appends_beyond_max_parts_trigger_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    with store.publishing("append") as txn:
        for i in range(6):
            txn.append("t", spark.range(i, i + 1))
    assert sorted(rows(store["t"])) == rows(spark.range(6))
    assert len(store.snapshot().folders("t")) <= 3


def test_move_transfers_only_rows_with_matching_label(spark, store):
    with store.publishing("move") as txn:
        txn.append(
            "t", make_df(spark, COLUMNS, [(1, "a", 1), (2, "aa", 2)]), col("kind")
        )
        txn.move("t", "done", "a")
    assert (rows(store["t"]), rows(store["done"])) == ([(2, "aa", 2)], [(1, "a", 1)])


def test_write_sequence_matches_in_memory_reference(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 3)
    rng = random.Random(7)
    expected = [(n % 6, "first", n) for n in range(12)]
    store.publish("start", {"t": make_df(spark, COLUMNS, expected)})
    for step, operation in enumerate(
        ["upsert"] * 5 + ["update"] * 4 + ["append", "update", "compact"]
    ):
        ids = rng.sample(range(8), 3)
        new_rows = [(key, operation, step) for key in ids + ids[:1]]
        with store.publishing(operation) as txn:
            if operation == "upsert":
                txn.upsert("t", make_df(spark, COLUMNS, new_rows), "id")
                expected = [row for row in expected if row[0] not in ids] + new_rows
            elif operation == "update":
                amounts = dict(zip(ids, [step, None, -step], strict=True))
                txn.update(
                    "t",
                    make_df(spark, {"id": "bigint", "amount": "int"}, amounts.items()),
                    "id",
                )
                expected = [
                    (key, kind, amounts.get(key, amount))
                    for key, kind, amount in expected
                ]
            elif operation == "append":
                txn.append("t", make_df(spark, COLUMNS, new_rows))
                expected += new_rows
            else:
                txn.compact("t")
        assert row_multiset(store["t"], *COLUMNS) == Counter(expected), (
            step,
            operation,
        )
        assert store["t"].columns == list(COLUMNS)
    assert len(store.snapshot().folders("t")) == 1
