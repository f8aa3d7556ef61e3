"""Helpers for accessing the warehouse tables, settings and layout in a store version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from paystar.functions.keys import key_checksum
from paystar.functions.money import LOCAL_TOTAL_TYPE, sum_or_zero
from paystar.operators.constraints import enforce_keys
from paystar.operators.facts import Dimensions
from paystar.operators.relational import union_all
from paystar.operators.star import Star, StoredStar
from paystar.schema import (
    DIMENSIONS,
    EMPLOYEE,
    FACT_TABLE,
    PRIMARY_KEYS,
    STAR_TABLES,
    TIME_TABLE,
)
from paystar.settings import DEFAULT_SETTINGS, Settings
from paystar.sources.buckets import BucketSpec
from paystar.sources.store import Transaction, Snapshot

EMPLOYEES_PER_BUCKET = 50_000
"""Maximum employees per bucket at load time, so that one task can sort their facts in memory."""

_MIN_BUCKET_SIZE = 5_000


def settings_of(snapshot: Snapshot) -> Settings:
    """Return the warehouse's load settings, including any later calendar extensions."""
    settings_json = snapshot.notes.get("settings")
    return Settings.from_json(settings_json) if settings_json else DEFAULT_SETTINGS


def record_settings(draft: Transaction, settings: Settings) -> None:
    """Store the settings in the transaction's metadata, to be published with the tables."""
    draft.notes["settings"] = settings.to_json()


def read_published_dimensions(snapshot: Snapshot) -> Dimensions:
    """Return the four versioned dimensions, without metadata columns added by streaming jobs."""
    return {d: snapshot[d.table].selectExpr(*d.columns) for d in DIMENSIONS}


def published_star(snapshot: Snapshot) -> Star:
    """Return the six star schema tables stored in a snapshot."""
    return StoredStar(
        read_published_dimensions(snapshot), snapshot[FACT_TABLE], snapshot[TIME_TABLE]
    )


def choose_employee_buckets(extract: DataFrame) -> BucketSpec:
    """Choose the bucketing for employees and facts: one bucket per core if the size warrants it."""
    num_employees = extract.count()
    num_cores = extract.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        num_employees // EMPLOYEES_PER_BUCKET + 1,
        min(num_employees // _MIN_BUCKET_SIZE, num_cores),
    )
    # Use at least two: Spark always shuffles to reach one partition, even if there is only one.
    return BucketSpec(EMPLOYEE.natural_key, max(num_buckets, 2))


def configure_fact_layout(draft: Transaction) -> None:
    """Store the calendar's latest year separately, and sort files by employee key and year.

    This keeps an employee's rows adjacent, so repeated values compress well with run-length
    encoding.
    """
    sort_columns = (EMPLOYEE.surrogate_key, "year")
    draft.lay_out_by_year(FACT_TABLE, settings_of(draft).last_year, sort_columns)


def require_keys(draft: Transaction, *changed: str) -> None:
    """Validate the key constraints of the ``changed`` tables as written, before publishing.

    Raises:
        ConstraintViolation: A constraint is violated, so the transaction must not be published.
    """
    enforce_keys(published_star(draft).tables(), changed)


def compute_table_checksums(snapshot: Snapshot) -> DataFrame:
    """Return ``row_count`` and ``key_checksum`` per star schema table, to compare warehouses."""
    return union_all(
        snapshot[name].agg(
            lit(name).alias("table_name"),
            expr("count(*) AS row_count"),
            key_checksum(key).alias("key_checksum"),
        )
        for name, key in PRIMARY_KEYS.items()
    )


def compute_control_totals(snapshot: Snapshot, *names: str) -> DataFrame:
    """Return control totals for the named star schema tables, or for all six by default.

    ``current_rows`` is populated for the versioned dimensions and ``total_compensation`` for the
    fact table, without currency conversion.
    """

    def compute_table_totals(name: str) -> DataFrame:
        current_rows_sql = (
            "count_if(is_current)" if "is_current" in STAR_TABLES[name] else "NULL"
        )
        total_compensation = (
            sum_or_zero("total_compensation") if name == FACT_TABLE else lit(None)
        )
        return snapshot[name].agg(
            expr(f"'{name}' AS table_name"),
            expr("count(*) AS row_count"),
            expr(f"CAST({current_rows_sql} AS bigint) AS current_rows"),
            total_compensation.cast(LOCAL_TOTAL_TYPE).alias("total_compensation"),
        )

    return union_all(map(compute_table_totals, names or STAR_TABLES))
