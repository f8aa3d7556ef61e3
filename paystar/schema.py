"""The star schema: four SCD2 dimensions, the time dimension and the yearly salary fact table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]
"""Column names and their Spark SQL types, in table order."""

VALIDITY_COLUMNS: Columns = {
    "effective_start_date": "timestamp_ntz",
    "effective_end_date": "timestamp_ntz",
    "is_current": "boolean",
}

# Maximum length of each string column, in Unicode code points.
MAX_LENGTHS = {
    "full_name": 41,
    "job_id": 10,
    "email": 33,
    "phone_number": 20,
    "department_name": 30,
    "job_title": 35,
    "street_address": 40,
    "postal_code": 12,
    "city": 30,
    "state_province": 25,
    "country_id": 2,
    "country_name": 52,
    "region_name": 25,
}
SALARY_BOUND_DIGITS = 6


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False, repr=False)
class Dimension:
    """Definition of an SCD Type 2 dimension, used to drive loads, merges and validation.

    Attributes:
        name: Singular noun from which the table and key names are derived.
        business_columns: Schema of a staged row, natural key first. The surrogate key hashes
            the columns in this order.
        attributes: Descriptive columns that can be joined to facts.
        optional: Nullable business columns.
        label: Derived column that is computed when a version is created and never updated.
        dated_key: Whether the surrogate key includes the version's effective start date. If not,
            a version can never repeat the values of an earlier one.
    """

    name: str
    business_columns: Columns
    attributes: tuple[str, ...]
    optional: tuple[str, ...] = ()
    label: str | None = None
    dated_key: bool = True

    def __repr__(self) -> str:
        return f"Dimension({self.name})"

    @property
    def table(self) -> str:
        """Name of the dimension table."""
        return f"{self.name}_dim"

    @property
    def extract(self) -> str:
        """Name of the source extract that contains the natural keys."""
        return f"{self.name}s"

    @property
    def quarantine_table(self) -> str:
        """Name of the quarantine table for extract rows rejected by the load."""
        return f"refused_{self.extract}"

    @property
    def staging_table(self) -> str:
        """Name of the staging table for batches pending merge."""
        return f"staging_{self.extract}"

    @property
    def archive_table(self) -> str:
        """Name of the archive table for all batches removed from staging."""
        return f"archived_{self.staging_table}"

    @property
    def natural_key(self) -> str:
        """Name of the natural key column, shared by all versions of an entity."""
        return f"{self.name}_id"

    @property
    def surrogate_key(self) -> str:
        """Name of the surrogate key column, which facts use to reference a single version."""
        return f"surrogate_{self.name}_id"

    @property
    def required(self) -> list[str]:
        """Names of the non-nullable business columns."""
        return [name for name in self.business_columns if name not in self.optional]

    @property
    def columns(self) -> Columns:
        """Schema of the dimension table."""
        label_column = {self.label: "string"} if self.label else {}
        return {
            self.surrogate_key: "string",
            **self.business_columns,
            **label_column,
            **VALIDITY_COLUMNS,
        }

    @property
    def staging_columns(self) -> Columns:
        """Schema of the staging table. Rows with the same ``batch_at`` form a batch."""
        return {**self.business_columns, "batch_at": "timestamp_ntz"}


EMPLOYEE = Dimension(
    name="employee",
    business_columns={
        "employee_id": "bigint",
        "full_name": "string",
        "hire_date": "date",
        "job_id": "string",
        "salary": "decimal(8,2)",
        "commission_pct": "decimal(2,2)",
        "email": "string",
        "phone_number": "string",
        "manager_id": "bigint",
        "department_id": "bigint",
    },
    attributes=("full_name", "hire_date"),
    optional=("commission_pct", "manager_id", "department_id"),
    label="tenure_band",
)
DEPARTMENT = Dimension(
    name="department",
    business_columns={
        "department_id": "bigint",
        "department_name": "string",
        "location_id": "bigint",
        "manager_id": "bigint",
    },
    attributes=("department_id", "department_name"),
    optional=("manager_id",),
)
JOB = Dimension(
    name="job",
    business_columns={
        "job_id": "string",
        "job_title": "string",
        "min_salary": "int",
        "max_salary": "int",
    },
    attributes=("job_id", "job_title", "job_category"),
    label="job_category",
    dated_key=False,
)
LOCATION = Dimension(
    name="location",
    business_columns={
        "location_id": "bigint",
        "street_address": "string",
        "postal_code": "string",
        "city": "string",
        "state_province": "string",
        "country_id": "string",
        "country_name": "string",
        "region_id": "bigint",
        "region_name": "string",
    },
    attributes=("location_id", "city", "country_id", "country_name", "region_name"),
)
DIMENSIONS = (EMPLOYEE, DEPARTMENT, JOB, LOCATION)

TIME_TABLE = "time_dim"
TIME_KEY = "surrogate_time_id"
TIME_COLUMNS: Columns = {
    TIME_KEY: "string",
    "time_id": "string",
    "dates": "date",
    "year": "int",
    "quarter": "int",
    "month": "int",
    "week": "int",
    "day": "int",
    "day_of_week": "string",
    "fiscal_year": "int",
    "fiscal_quarter": "int",
}

FACT_TABLE = "employee_yearly_salary_fact"
FACT_KEY = "surrogate_fact_id"
FACT_AMOUNTS = ("salary", "bonus", "total_compensation")
FACT_COLUMNS: Columns = {
    "employee_id": "bigint",
    "year": "int",
    FACT_KEY: "string",
    EMPLOYEE.surrogate_key: "string",
    DEPARTMENT.surrogate_key: "string",
    JOB.surrogate_key: "string",
    TIME_KEY: "string",
    LOCATION.surrogate_key: "string",
    **dict.fromkeys(FACT_AMOUNTS, "decimal(9,2)"),
    "effective_date": "timestamp_ntz",
}

STAR_TABLES: Mapping[str, Columns] = {
    **{dimension.table: dimension.columns for dimension in DIMENSIONS},
    TIME_TABLE: TIME_COLUMNS,
    FACT_TABLE: FACT_COLUMNS,
}
PRIMARY_KEYS: Mapping[str, str] = {
    **{dimension.table: dimension.surrogate_key for dimension in DIMENSIONS},
    TIME_TABLE: TIME_KEY,
    FACT_TABLE: FACT_KEY,
}
