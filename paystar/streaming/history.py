"""Incremental updates to the employee dimension and fact table from a change stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from paystar.concurrency import run_concurrently
from paystar.operators.batches import StagingRules
from paystar.operators.facts import restated_columns
from paystar.operators.relational import build_key_filters
from paystar.operators.versions import (
    chain_versions,
    filter_by_natural_keys,
    open_versions,
)
from paystar.schema import EMPLOYEE, FACT_TABLE
from paystar.sources.buckets import BucketSpec
from paystar.sources.store import Transaction, Store
from paystar.streaming.sinks import publish_micro_batches
from paystar.warehouse.state import settings_of

REJECTED_CHANGES_TABLE = "refused_employee_changes"

PRECEDENCE_COLUMNS = ("arrived_at", EMPLOYEE.surrogate_key)
"""Tie-breakers for rows with the same employee and ``batch_at``; the greatest row is kept."""


def follow_employees(changes_df: DataFrame, store: Store) -> DataStreamWriter:
    """Publish the employee dimension, and the fact table if present, after each micro-batch.

    Rows are validated independently: invalid rows are quarantined with a reason, and no batch is
    rejected as a whole. Facts for all years are restated with the current version's key and pay.
    A micro-batch writes rows only for the employees it contains, and for small micro-batches their
    IDs are pushed down to the dimension scan.
    """

    def process_batch(draft: Transaction, batch_df: DataFrame) -> None:
        rules = StagingRules(EMPLOYEE, settings_of(draft))
        write_rejected = partial(
            draft.append, REJECTED_CHANGES_TABLE, rules.bad_rows(batch_df)
        )
        run_concurrently(
            store.spark,
            [write_rejected, partial(_apply_changes, draft, rules.good_rows(batch_df))],
        )

    return publish_micro_batches(changes_df, store, "follow_employees", process_batch)


def build_incoming_versions(valid: DataFrame) -> DataFrame:
    """Convert valid employee changes to versions effective from ``batch_at``, with ``arrived_at``."""
    return open_versions(valid, EMPLOYEE, col("batch_at"), "arrived_at")


def upsert_versions(
    existing_df: DataFrame, incoming_df: DataFrame, buckets: BucketSpec | None = None
) -> DataFrame:
    """Merge incoming versions into the existing SCD Type 2 history by effective start date.

    A late-arriving version may be inserted between existing ones, or replace one with the same
    start date. The merge is idempotent and independent of how the input is split into micro-batches.
    If the target table's ``buckets`` are given, versions are shuffled only once, into those buckets.
    """
    version_keys = (EMPLOYEE.natural_key, "effective_start_date")
    value_columns = [
        name
        for name in EMPLOYEE.columns
        if name not in (*version_keys, *PRECEDENCE_COLUMNS)
    ]
    versions_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
    deduplicated_df = (
        (buckets.deal(versions_df) if buckets else versions_df)
        .groupBy(*version_keys)
        .agg(
            expr(
                f"max(struct({', '.join([*PRECEDENCE_COLUMNS, *value_columns])})) AS winner"
            )
        )
    )
    return chain_versions(
        deduplicated_df.selectExpr(*version_keys, "winner.*"), EMPLOYEE
    )


def _apply_changes(draft: Transaction, valid: DataFrame) -> None:
    (key_filter,) = build_key_filters(valid, EMPLOYEE.natural_key).values()
    existing_df = filter_by_natural_keys(
        draft[EMPLOYEE.table].filter(key_filter), valid, EMPLOYEE
    )
    history_df = upsert_versions(
        existing_df, build_incoming_versions(valid), draft.buckets(EMPLOYEE.table)
    )
    upserted_df = draft.upsert(EMPLOYEE.table, history_df, EMPLOYEE.natural_key)
    if FACT_TABLE in draft:
        draft.update(FACT_TABLE, restated_columns(upserted_df), EMPLOYEE.natural_key)
