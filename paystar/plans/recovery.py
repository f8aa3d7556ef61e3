"""Inject a failure partway through a merge and verify that it resumes without data loss."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paystar import warehouse
from paystar.concurrency import run_concurrently
from paystar.functions.dates import timestamp_ntz_literal
from paystar.operators.audit import reconcile_pay
from paystar.schema import EMPLOYEE
from paystar.sources.store import Snapshot, Store
from paystar.warehouse import derive
from paystar.warehouse.merging import read_employee_batch_outcomes


class _SimulatedFailure(Exception):
    """Raised to deliberately interrupt a merge."""


def resume_interrupted_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interrupt and resume a batch-by-batch employee merge; summarize the state after each batch.

    The first run fails in the last accepted batch, between writing the versions and the facts.
    A second run completes the merge using only the state persisted in the store directory.
    """
    source = derive(spark, data_dir)
    store = Store(spark, output_dir)
    accepted_df = source.verdicts(EMPLOYEE).filter("accepted")
    seed_store = partial(warehouse.seed, store, source, staging=[EMPLOYEE])
    _, (last_accepted_at,) = run_concurrently(
        spark, [seed_store, accepted_df.selectExpr("max(batch_at)").first]
    )

    def fail_on_last_batch(batch_at: datetime) -> None:
        if batch_at == last_accepted_at:
            raise _SimulatedFailure

    try:
        warehouse.merge_batch_by_batch(store, midway=fail_on_last_batch)
    except _SimulatedFailure:
        _require_batch_unpublished(store.snapshot(), last_accepted_at)

    reopened_store = Store(spark, store.root)
    warehouse.merge_batch_by_batch(reopened_store)
    return read_employee_batch_outcomes(reopened_store)


def _require_batch_unpublished(snapshot: Snapshot, batch_at: datetime) -> None:
    """Raise unless the interrupted batch is still staged and none of its writes are visible."""
    versions_df = snapshot[EMPLOYEE.table]
    staging_df = snapshot[EMPLOYEE.staging_table]
    leaked_df = versions_df.filter(
        versions_df.effective_start_date == timestamp_ntz_literal(batch_at)
    )
    mismatched_df = reconcile_pay(warehouse.published_star(snapshot), versions_df)
    batch_df = staging_df.filter(staging_df.batch_at == timestamp_ntz_literal(batch_at))
    if not leaked_df.isEmpty() or not mismatched_df.isEmpty() or batch_df.isEmpty():
        raise RuntimeError(
            f"the stop in the batch of {batch_at} changed the published warehouse"
        )
