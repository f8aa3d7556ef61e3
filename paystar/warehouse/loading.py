"""Initial load of the dimension and fact tables from source extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from paystar.concurrency import run_concurrently
from paystar.functions.dates import timestamp_ntz_literal
from paystar.operators.calendar import Calendar
from paystar.operators.facts import employees_with_pay_overflow
from paystar.operators.file_lines import (
    count_line_outcomes,
    parse_lines,
    validate_lines,
)
from paystar.operators.relational import fits_broadcast
from paystar.operators.screening import ValidatedRows
from paystar.operators.star import DerivedStar
from paystar.operators.versions import open_versions
from paystar.schema import (
    DIMENSIONS,
    EMPLOYEE,
    FACT_TABLE,
    STAR_TABLES,
    TIME_TABLE,
    Dimension,
)
from paystar.settings import DEFAULT_SETTINGS, Settings
from paystar.sources.folders import materialize
from paystar.sources.store import Transaction, Store
from paystar.warehouse.derived import DerivedWarehouse
from paystar.warehouse.staging import add_batches
from paystar.warehouse.state import (
    choose_employee_buckets,
    configure_fact_layout,
    read_published_dimensions,
    record_settings,
    require_keys,
    settings_of,
    compute_table_checksums,
)

PAY_OVERFLOW_TABLE = "employees_with_pay_overflow"
DELIVERED_TABLE = "delivered_employees"
REJECTED_LINES_TABLE = "refused_lines"
LINE_OUTCOMES_TABLE = "line_account"


def reset(store: Store, **notes: Any) -> None:
    """Publish six empty typed tables, with ``notes`` as metadata. No files are deleted."""
    with store.publishing("reset") as draft:
        draft.clear()
        draft.notes.update(notes)
        for name, columns in STAR_TABLES.items():
            draft.create(name, columns)


def load(store: Store, source: DerivedWarehouse) -> None:
    """Publish the six star schema tables and quarantine each rejected row with its reason.

    Raises:
        ConstraintViolation: A primary or foreign key is violated. Nothing is published.
    """
    with store.publishing("load") as draft:

        def write_quarantine_tables() -> None:
            validated = {
                d: source.screened(d).with_stored_repeats() for d in DIMENSIONS
            }
            rejected = {
                d.quarantine_table: rows.refused() for d, rows in validated.items()
            }
            draft.replace_all({**rejected, **source.inputs.unreadable()})

        record_settings(draft, source.settings)
        write_star = partial(_write_star, draft, source)
        run_concurrently(store.spark, [write_star, write_quarantine_tables])


def build(store: Store, source: DerivedWarehouse) -> DataFrame:
    """Reset and load the warehouse, then register its six tables as views for ``spark.sql``.

    Returns each table's row count and key checksum, as read back from storage.
    """
    reset(store)
    load(store, source)
    snapshot = store.snapshot()
    snapshot.register_views(*STAR_TABLES)
    return compute_table_checksums(snapshot)


def seed(
    store: Store, source: DerivedWarehouse, staging: Sequence[Dimension] = ()
) -> None:
    """Publish the six tables as a job's initial state, without quarantining rejected rows.

    Args:
        store: The target store. Its existing contents are replaced.
        source: The inputs to load.
        staging: The dimensions whose staged batches are also loaded from the inputs.

    Raises:
        ConstraintViolation: A primary or foreign key is violated. Nothing is published.
    """
    with store.publishing("load") as draft:
        draft.clear()
        record_settings(draft, source.settings)
        writes = [partial(add_batches, draft, d, source.staged(d)) for d in staging]
        run_concurrently(store.spark, [partial(_write_star, draft, source), *writes])


def load_dimension(
    store: Store, source: DerivedWarehouse, dimension: Dimension
) -> DataFrame:
    """Publish one dimension and its rejected rows to a store without facts, and return it."""
    rejected_df = source.screened(dimension).refused()
    with store.publishing("load_dimension") as draft:
        record_settings(draft, source.settings)
        draft.replace_all(
            {
                dimension.table: source.loaded(dimension),
                dimension.quarantine_table: rejected_df,
            }
        )
    return draft[dimension.table]


def load_files(
    store: Store, lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the employee versions from a delivery of CSV files, and return the stored table.

    All files are treated as one extract, so duplicates and conflicts are detected across files.
    Rejected lines are stored with their location, text and reason, and a reconciliation table
    accounts for every line of every file.
    """
    parsed = validate_lines(parse_lines(lines), settings)
    validated = ValidatedRows(
        materialize(parsed.rows), parsed.key
    ).with_stored_repeats()
    versions_df = open_versions(
        validated.accepted(), EMPLOYEE, timestamp_ntz_literal(settings.loaded_at)
    )
    with store.publishing("load_files") as draft:

        def write_audit_tables() -> None:
            rejected_df = draft.replace(REJECTED_LINES_TABLE, validated.refused())
            draft.replace(
                LINE_OUTCOMES_TABLE, count_line_outcomes(lines, validated, rejected_df)
            )

        run_concurrently(
            store.spark,
            [partial(draft.replace, DELIVERED_TABLE, versions_df), write_audit_tables],
        )
    return draft[DELIVERED_TABLE]


def build_facts(draft: Transaction, effective_at: datetime) -> None:
    """Write the fact table from the current dimension versions in the transaction.

    Employees whose annual pay would overflow the fact columns are written to a separate table.
    """
    settings = settings_of(draft)
    calendar = Calendar(settings.first_year, settings.last_year)
    star = DerivedStar.of(
        read_published_dimensions(draft), calendar, effective_at, in_place=True
    )
    draft.create(FACT_TABLE, STAR_TABLES[FACT_TABLE], draft.buckets(EMPLOYEE.table))
    configure_fact_layout(draft)
    overflow_df = employees_with_pay_overflow(star[EMPLOYEE])
    draft.replace_all({FACT_TABLE: star.facts(), PAY_OVERFLOW_TABLE: overflow_df})


def _write_star(draft: Transaction, source: DerivedWarehouse) -> None:
    extract_df = source.inputs[EMPLOYEE.extract]
    buckets = choose_employee_buckets(extract_df)
    repartition = (
        buckets.deal if fits_broadcast(extract_df) else buckets.deal_compressed
    )
    draft.create(EMPLOYEE.table, EMPLOYEE.columns, buckets)
    # Compute the hash keys after the shuffle, as they would increase its size by about 50%.
    accepted_df = repartition(
        source.screened(EMPLOYEE).with_stored_repeats().accepted()
    )
    employees_df = open_versions(
        accepted_df, EMPLOYEE, timestamp_ntz_literal(source.settings.loaded_at)
    )
    tables = _build_dimension_tables(source)
    writes = {name: partial(draft.replace, name, df) for name, df in tables.items()}
    writes[EMPLOYEE.table] = partial(
        draft.replace, EMPLOYEE.table, employees_df, is_dealt=True
    )
    run_concurrently(draft.spark, list(writes.values()))
    build_facts(draft, settings_of(draft).loaded_at)
    require_keys(draft, *STAR_TABLES)


def _build_dimension_tables(source: DerivedWarehouse) -> dict[str, DataFrame]:
    tables = {dimension.table: df for dimension, df in source.dimensions().items()}
    return {**tables, TIME_TABLE: source.calendar.time_dim(source.inputs.spark)}
