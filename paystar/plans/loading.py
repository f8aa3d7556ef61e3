"""Load individual tables from raw extracts and delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paystar import warehouse
from paystar.operators.file_lines import parse_lines
from paystar.operators.spells import get_distinct_valid_spells, get_rejected_spells
from paystar.operators.star import DIMENSION_KEYS
from paystar.schema import (
    DEPARTMENT,
    EMPLOYEE,
    FACT_TABLE,
    JOB,
    LOCATION,
    TIME_KEY,
    TIME_TABLE,
)
from paystar.settings import DEFAULT_SETTINGS, Settings
from paystar.sources.inputs import Inputs
from paystar.sources.store import Store
from paystar.warehouse import derive, load_dimension
from paystar.warehouse.loading import LINE_OUTCOMES_TABLE


def load_employee_dim(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean and load employees as initial versions with surrogate keys and tenure bands."""
    return load_dimension(
        Store(spark, output_dir), derive(spark, data_dir, settings), EMPLOYEE
    )


def load_department_dim(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load the department extract as initial versions with surrogate keys."""
    return load_dimension(
        Store(spark, output_dir), derive(spark, data_dir, settings), DEPARTMENT
    )


def load_job_dim(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load the job extract as initial versions with surrogate keys and job categories."""
    return load_dimension(
        Store(spark, output_dir), derive(spark, data_dir, settings), JOB
    )


def load_location_dim(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Denormalize locations, countries and regions into initial versions with surrogate keys."""
    return load_dimension(
        Store(spark, output_dir), derive(spark, data_dir, settings), LOCATION
    )


def quarantine_employees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Quarantine invalid employee rows with their raw values and first rejection reason."""
    rejected_df = derive(spark, data_dir, settings).screened(EMPLOYEE).refused()
    table = EMPLOYEE.quarantine_table
    return Store(spark, output_dir).publish("quarantine", {table: rejected_df})[table]


def resolve_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the fact build by listing each employee's four dimension keys and fact count."""
    assignments_df = derive(spark, data_dir).star().assignments()
    return assignments_df.select("employee_id", *DIMENSION_KEYS, "fact_rows")


def build_salary_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build, validate and publish the fact table, with one row per employee per year since hire."""
    store = Store(spark, output_dir)
    warehouse.seed(store, derive(spark, data_dir, settings))
    return store[FACT_TABLE]


def build_time_dim(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the time dimension and return each date with the count of facts referencing it."""
    star = derive(spark, data_dir, settings).star()
    store = Store(spark, output_dir)
    time_df = store.publish("load_calendar", {TIME_TABLE: star.time_dim})[TIME_TABLE]
    counts_df = time_df.join(star.totals([TIME_KEY], facts=lit(1)), TIME_KEY, "left")
    return counts_df.selectExpr(*time_df.columns, "coalesce(facts, 0) AS fact_rows")


def scan_employee_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse delivered CSV lines into fields, and persist malformed lines with their raw text."""
    parsed_df = parse_lines(Inputs(spark, data_dir)["employee_lines"])
    malformed_df = parsed_df.filter("malformed").select(
        "file_name", "line_no", "line_text"
    )
    Store(spark, output_dir).publish("scan_files", {"malformed_lines": malformed_df})
    return parsed_df.drop("line_text")


def load_employee_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Parse, validate and load delivered employee CSV files as dimension versions."""
    lines_df = Inputs(spark, data_dir)["employee_lines"]
    return warehouse.load_files(Store(spark, output_dir), lines_df, settings)


def account_employee_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered employee files and return the line outcomes for each office's file."""
    store = Store(spark, output_dir)
    warehouse.load_files(store, Inputs(spark, data_dir)["employee_lines"])
    return store[LINE_OUTCOMES_TABLE]


def load_job_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the job history as deduplicated, typed spells and quarantine the rejected rows."""
    raw_df = Inputs(spark, data_dir)["job_history"]
    tables = {
        "job_spells": get_distinct_valid_spells(raw_df),
        "refused_job_history": get_rejected_spells(raw_df),
    }
    return Store(spark, output_dir).publish("load_job_history", tables)["job_spells"]
