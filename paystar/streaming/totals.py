"""Streaming aggregates maintained incrementally from deltas, without re-aggregating all employees.

Each job needs its own store, which initialization clears and repopulates from the warehouse. Besides
the totals, the store holds the ``latest`` version of every employee, limited to the columns that
the totals need. Each micro-batch retracts its employees' previous contributions and adds their
current ones. For a duplicate or stale row, the two cancel out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline
from pyspark.sql.streaming import DataStreamWriter

from paystar.functions.money import sum_or_zero, yearly_pay
from paystar.operators.batches import StagingRules
from paystar.operators.star import Star
from paystar.operators.versions import get_current_versions, filter_by_natural_keys
from paystar.schema import EMPLOYEE, LOCATION
from paystar.settings import DEFAULT_SETTINGS, Settings
from paystar.sources.store import Transaction, Store
from paystar.streaming.history import PRECEDENCE_COLUMNS, build_incoming_versions
from paystar.streaming.sinks import publish_micro_batches

DEPARTMENT_PAYROLL_TABLE = "department_payroll"
REGION_TOTALS_TABLE = "region_compensation"
_LOCATION_TOTALS_TABLE = "location_compensation"
_EMPLOYEES_TABLE = "counted_employees"


def init_department_payroll(store: Store, employee_dim: DataFrame) -> None:
    """Publish headcount and monthly salary per department from the current employee versions."""
    with store.publishing("open") as txn:
        txn.clear()
        employees_df = txn.replace(
            _EMPLOYEES_TABLE, _get_initial_versions(employee_dim)
        )
        _publish_payroll(txn, _compute_payroll_deltas(employees_df, "latest", 1))


def follow_department_payroll(
    changes_df: DataFrame, store: Store, settings: Settings = DEFAULT_SETTINGS
) -> DataStreamWriter:
    """Publish updated department totals after each micro-batch of raises, transfers and hires.

    Employees without a department form one group, and departments with no employees are dropped.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        changed_df = _update_employee_state(txn, batch_df, settings)
        deltas_df = _compute_payroll_deltas(changed_df, "latest", 1).union(
            _compute_payroll_deltas(changed_df, "previous", -1)
        )
        _publish_payroll(txn, txn[DEPARTMENT_PAYROLL_TABLE].unionByName(deltas_df))

    return publish_micro_batches(
        changes_df, store, "follow_department_payroll", process_batch
    )


def init_region_compensation(store: Store, star: Star) -> None:
    """Publish fact row counts and compensation per region for all years. Facts are not reread."""
    employee_locations_df = (
        star.assignments("location_id")
        .groupBy("employee_id")
        .agg(expr("collect_list(struct(location_id, fact_rows)) AS workplaces"))
    )
    with store.publishing("open") as txn:
        txn.clear()
        employees_df = _get_initial_versions(star[EMPLOYEE]).join(
            employee_locations_df, "employee_id"
        )
        deltas_df = _compute_location_deltas(
            txn.replace(_EMPLOYEES_TABLE, employees_df), "latest", 1
        )
        region_assignments_df = _get_region_assignments(
            get_current_versions(star[LOCATION]), "effective_start_date"
        )
        _publish_region_totals(
            txn, deltas_df.unionByName(region_assignments_df, allowMissingColumns=True)
        )


def follow_region_compensation(
    employee_changes_df: DataFrame,
    location_changes_df: DataFrame,
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """Publish updated region totals after each micro-batch from either stream.

    Totals are maintained per location. A pay change adds a delta for each of the employee's facts,
    which keep their location, and a region change only reassigns that one location.
    """
    changes_df = employee_changes_df.selectExpr("struct(*) AS employee").unionByName(
        location_changes_df.selectExpr("struct(*) AS location"),
        allowMissingColumns=True,
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        def select_changes(source: str) -> DataFrame:
            return batch_df.filter(f"{source} IS NOT NULL").select(f"{source}.*")

        changed_df = _update_employee_state(txn, select_changes("employee"), settings)
        deltas_df = _compute_location_deltas(changed_df, "latest", 1).union(
            _compute_location_deltas(changed_df, "previous", -1)
        )
        region_assignments_df = _get_region_assignments(
            StagingRules(LOCATION, settings).good_rows(select_changes("location")),
            "batch_at",
        )
        updates_df = deltas_df.unionByName(
            region_assignments_df, allowMissingColumns=True
        )
        _publish_region_totals(txn, txn[_LOCATION_TOTALS_TABLE].unionByName(updates_df))

    return publish_micro_batches(
        changes_df, store, "follow_region_compensation", process_batch
    )


def _to_version_structs(versions_df: DataFrame) -> DataFrame:
    """Pack versions into structs ordered so that ``max`` selects each employee's latest."""
    fields = [
        "effective_start_date",
        *PRECEDENCE_COLUMNS,
        "department_id",
        "salary",
        "commission_pct",
    ]
    return versions_df.selectExpr(
        "employee_id", f"struct({', '.join(fields)}) AS latest"
    )


def _get_initial_versions(employee_dim: DataFrame) -> DataFrame:
    null_timestamp = expr("CAST(NULL AS timestamp_ntz)")
    return _to_version_structs(
        get_current_versions(employee_dim).withColumn("arrived_at", null_timestamp)
    )


def _update_employee_state(
    txn: Transaction, batch_df: DataFrame, settings: Settings
) -> DataFrame:
    """Upsert and return the batch's employees with their ``latest`` and ``previous`` versions."""
    valid_df = StagingRules(EMPLOYEE, settings).good_rows(batch_df)
    existing_df = filter_by_natural_keys(txn[_EMPLOYEES_TABLE], valid_df, EMPLOYEE)
    candidates_df = existing_df.withColumn("previous", col("latest")).unionByName(
        _to_version_structs(build_incoming_versions(valid_df)), allowMissingColumns=True
    )
    # Incoming rows only set ``latest``, so every other column keeps the existing row's value.
    key = EMPLOYEE.natural_key
    max_exprs = [
        F.max(name).alias(name) for name in candidates_df.columns if name != key
    ]
    return txn.upsert(_EMPLOYEES_TABLE, candidates_df.groupBy(key).agg(*max_exprs), key)


def _compute_payroll_deltas(
    employees_df: DataFrame, version_column: str, sign: int
) -> DataFrame:
    return employees_df.filter(f"{version_column} IS NOT NULL").selectExpr(
        f"{version_column}.department_id",
        f"{sign}L AS headcount",
        f"{sign} * {version_column}.salary AS monthly_salary",
    )


def _publish_payroll(txn: Transaction, contributions_df: DataFrame) -> None:
    totals_df = contributions_df.groupBy("department_id").agg(
        expr("sum(headcount) AS headcount"),
        sum_or_zero("monthly_salary").alias("monthly_salary"),
    )
    txn.replace(DEPARTMENT_PAYROLL_TABLE, totals_df.filter("headcount > 0"))


def _compute_location_deltas(
    employees_df: DataFrame, version_column: str, sign: int
) -> DataFrame:
    pay = yearly_pay(
        col(f"{version_column}.salary"), col(f"{version_column}.commission_pct")
    )
    contributions_df = employees_df.select(
        inline("workplaces"), pay["total_compensation"].alias("yearly")
    )
    return contributions_df.selectExpr(
        "location_id",
        f"{sign} * fact_rows AS fact_rows",
        f"{sign} * fact_rows * yearly AS total_compensation",
    )


def _get_region_assignments(locations_df: DataFrame, start_column: str) -> DataFrame:
    """Build region assignment structs. ``max`` picks the latest, breaking ties by region name."""
    return locations_df.selectExpr(
        "location_id", f"struct({start_column} AS since, region_name) AS siting"
    )


def _publish_region_totals(txn: Transaction, contributions_df: DataFrame) -> None:
    sum_exprs: list[Column] = [
        expr("sum(fact_rows) AS fact_rows"),
        sum_or_zero("total_compensation").alias("total_compensation"),
    ]
    location_totals_df = contributions_df.groupBy("location_id").agg(
        expr("max(siting) AS siting"), *sum_exprs
    )
    non_empty_locations_df = txn.replace(
        _LOCATION_TOTALS_TABLE, location_totals_df
    ).filter("fact_rows > 0")
    txn.replace(
        REGION_TOTALS_TABLE,
        non_empty_locations_df.groupBy("siting.region_name").agg(*sum_exprs),
    )
