"""Merge staged batches into the SCD Type 2 dimensions and update the stored facts to match.

A batch is removed from staging in the same commit that publishes its changes and its validation
result. If a job is interrupted, each batch is therefore either fully merged or still pending, and
is never applied twice. Every merge validates the key constraints of the tables it wrote, and raises
``ConstraintViolation`` instead of publishing if one is violated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from paystar.concurrency import run_concurrently
from paystar.functions.dates import timestamp_ntz_literal
from paystar.functions.money import LOCAL_TOTAL_TYPE, sum_or_zero
from paystar.operators.batches import StagingRules, filter_accepted_rows
from paystar.operators.facts import restated_columns
from paystar.operators.relational import create_empty_df, union_all
from paystar.operators.versions import (
    detect_changed_rows,
    expire_versions,
    merge_versions,
    filter_by_natural_keys,
    open_versions,
    build_staged_versions,
)
from paystar.schema import DIMENSIONS, EMPLOYEE, FACT_TABLE, Dimension
from paystar.sources.folders import materialize
from paystar.sources.store import Transaction, Snapshot, Store
from paystar.warehouse.loading import load_files
from paystar.warehouse.staging import archive_batches, stage, list_pending_batches
from paystar.warehouse.state import published_star, require_keys, settings_of

BATCH_LOG_TABLE = "batch_log"
"""Audit log of all batch validation results, each with the ``version`` that published it."""

BATCH_OUTCOMES_TABLE = "batch_outcomes"
"""Control totals of the version published for each batch in a batch-by-batch merge."""

_OUTCOME_COLUMNS = {
    "batch_at": "timestamp_ntz",
    "status": "string",
    "dimension_rows": "bigint",
    "current_rows": "bigint",
    "fact_rows": "bigint",
    "total_compensation": LOCAL_TOTAL_TYPE,
}


class _BatchValidation(NamedTuple):
    """Validation results for a dimension's pending batches, and their new row versions, if any."""

    dimension: Dimension
    verdicts: DataFrame
    opened: DataFrame | None


def merge(store: Store, dimensions: Sequence[Dimension] = DIMENSIONS) -> None:
    """Merge all pending batches of the dimensions, and publish the result as one version.

    Batches are validated before any row is expired, and a rejected batch does not block the others.
    The fact table and each changed dimension are rewritten once regardless of the number of
    batches, or not at all if no batch is accepted.
    """
    with store.publishing("merge") as draft:
        pending = [
            dimension
            for dimension in dimensions
            if list_pending_batches(draft, dimension)
        ]
        validations = run_concurrently(
            store.spark, [partial(_validate_pending_batches, draft, d) for d in pending]
        )
        new_versions = {
            v.dimension: v.opened for v in validations if v.opened is not None
        }
        writes = [partial(add_versions, draft, new_versions)] if new_versions else []
        if validations:
            writes.append(
                partial(
                    _append_batch_log, draft, union_all(v.verdicts for v in validations)
                )
            )
        run_concurrently(store.spark, writes)
        for dimension in pending:
            archive_batches(draft, dimension)


def add_versions(draft: Transaction, opened: Mapping[Dimension, DataFrame]) -> None:
    """Add the new row versions in ``opened`` to the dimensions, and repoint the facts to them.

    The new versions are written first, as the initial contents of each replacement table. They are
    then read back to expire the earlier versions and update the facts, which avoids an
    intermediate copy.

    Raises:
        ConstraintViolation: The result would violate a key constraint.
    """
    star = published_star(draft)
    draft.replace_all(
        {dimension.table: versions_df for dimension, versions_df in opened.items()}
    )
    new_versions = {dimension: draft[dimension.table] for dimension in opened}
    prior_versions = {
        d.table: expire_versions(star[d], new_versions[d], d) for d in opened
    }
    writes = [partial(draft.append, *table) for table in prior_versions.items()]
    facts_df = star.merged(new_versions).facts()
    run_concurrently(
        draft.spark, [*writes, partial(draft.replace, FACT_TABLE, facts_df)]
    )
    require_keys(draft, *(dimension.table for dimension in opened))


def refresh_from_files(store: Store, lines: DataFrame, batch_at: datetime) -> None:
    """Validate, stage and merge a delivery of employee CSV lines.

    Rejected lines are stored with their location and reason. Only new or changed employees are
    staged, so reprocessing the same delivery is idempotent. If a previous run stopped after
    staging, its batch is still pending and only the merge is run.
    """
    if batch_at not in list_pending_batches(store.snapshot(), EMPLOYEE):
        delivered_df = load_files(store, lines, settings_of(store.snapshot()))
        batch_df = detect_changed_rows(delivered_df, store[EMPLOYEE.table], EMPLOYEE)
        stage(
            store,
            {
                EMPLOYEE: batch_df.withColumn(
                    "batch_at", timestamp_ntz_literal(batch_at)
                )
            },
        )
    merge(store, [EMPLOYEE])


def merge_batch_by_batch(
    store: Store, midway: Callable[[datetime], None] | None = None
) -> None:
    """Merge the pending employee batches chronologically, publishing a version after each.

    Only the row versions and updated pay of the employees in each batch are written, which suits
    small incremental batches. Call it again to resume after an interruption.

    Args:
        store: The warehouse store.
        midway: Callback invoked with ``batch_at`` after a batch's row versions are written and
            before its facts are updated.
    """
    snapshot = store.snapshot()
    pending_batches = list_pending_batches(snapshot, EMPLOYEE)
    if not pending_batches:
        return
    verdicts_df = materialize(_compute_batch_verdicts(snapshot, EMPLOYEE))
    for batch_at in pending_batches:
        batch_filter = col("batch_at") == timestamp_ntz_literal(batch_at)
        accepted = verdicts_df.filter(batch_filter).first().accepted
        with store.publishing("merge_batch") as draft:
            pre_commit_tasks = [
                partial(_append_batch_log, draft, verdicts_df.filter(batch_filter)),
                partial(_record_outcome, draft, batch_at, accepted),
            ]
            if accepted:
                batch_df = draft[EMPLOYEE.staging_table].filter(batch_filter)
                _patch_employees(draft, batch_df, batch_at, midway)
                pre_commit_tasks.append(partial(require_keys, draft, EMPLOYEE.table))
            run_concurrently(store.spark, pre_commit_tasks)
            archive_batches(draft, EMPLOYEE, batch_at)


def read_employee_batch_outcomes(store: Store) -> DataFrame:
    """Return the ``status`` and control totals recorded for each individually merged batch."""
    snapshot = store.snapshot()
    if BATCH_OUTCOMES_TABLE not in snapshot:
        return create_empty_df(store.spark, _OUTCOME_COLUMNS)
    return snapshot[BATCH_OUTCOMES_TABLE]


def _compute_batch_verdicts(snapshot: Snapshot, dimension: Dimension) -> DataFrame:
    history_df = snapshot[dimension.table]
    (latest_start_date,) = history_df.selectExpr("max(effective_start_date)").first()
    rules = StagingRules(dimension, settings_of(snapshot), after=latest_start_date)
    return rules.verdicts(snapshot[dimension.staging_table], history_df)


def _validate_pending_batches(
    snapshot: Snapshot, dimension: Dimension
) -> _BatchValidation:
    verdicts_df = materialize(_compute_batch_verdicts(snapshot, dimension))
    accepted_df = filter_accepted_rows(snapshot[dimension.staging_table], verdicts_df)
    new_versions_df = build_staged_versions(
        snapshot.alongside(dimension.table, accepted_df), dimension
    )
    return _BatchValidation(
        dimension,
        verdicts_df,
        None if verdicts_df.filter("accepted").isEmpty() else new_versions_df,
    )


def _append_batch_log(draft: Transaction, verdicts: DataFrame) -> DataFrame:
    return draft.append(
        BATCH_LOG_TABLE, verdicts.withColumn("version", lit(draft.version))
    )


def _record_outcome(draft: Transaction, batch_at: datetime, accepted: bool) -> None:
    combined_df = (
        draft[EMPLOYEE.table]
        .select("is_current")
        .unionByName(
            draft[FACT_TABLE].selectExpr("true AS is_fact", "total_compensation"),
            allowMissingColumns=True,
        )
    )
    totals_df = combined_df.agg(
        timestamp_ntz_literal(batch_at),
        lit("applied" if accepted else "refused"),
        count("is_current"),
        count_if("is_current"),
        count("is_fact"),
        sum_or_zero("total_compensation"),
    )
    draft.append(BATCH_OUTCOMES_TABLE, totals_df.toDF(*_OUTCOME_COLUMNS))


def _patch_employees(
    draft: Transaction,
    batch_df: DataFrame,
    batch_at: datetime,
    midway: Callable[[datetime], None] | None,
) -> None:
    new_versions_df = open_versions(
        draft.alongside(EMPLOYEE.table, batch_df),
        EMPLOYEE,
        timestamp_ntz_literal(batch_at),
    )
    new_versions_df = materialize(new_versions_df, draft.buckets(EMPLOYEE.table))
    existing_df = filter_by_natural_keys(
        draft[EMPLOYEE.table], new_versions_df, EMPLOYEE
    )
    draft.upsert(
        EMPLOYEE.table,
        merge_versions(existing_df, new_versions_df, EMPLOYEE),
        EMPLOYEE.natural_key,
    )
    if midway:
        midway(batch_at)
    draft.update(FACT_TABLE, restated_columns(new_versions_df), EMPLOYEE.natural_key)
