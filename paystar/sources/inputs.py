"""Input tables: raw HR extracts, lines of incoming files and staged changes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paystar.schema import DEPARTMENT, EMPLOYEE, JOB, LOCATION, Columns, to_ddl
from paystar.sources.folders import Folder

# Columns in file order. IDs are typed; all other fields are kept as raw strings.
EXTRACT_COLUMNS: Mapping[str, Columns] = {
    "employees": {
        "employee_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone_number": "string",
        "hire_date": "string",
        "job_id": "string",
        "salary": "string",
        "commission_pct": "string",
        "manager_id": "bigint",
        "department_id": "bigint",
    },
    "departments": {
        "department_id": "bigint",
        "department_name": "string",
        "manager_id": "bigint",
        "location_id": "bigint",
    },
    "jobs": {
        "job_id": "string",
        "job_title": "string",
        "min_salary": "string",
        "max_salary": "string",
    },
    "locations": {
        "location_id": "bigint",
        "street_address": "string",
        "postal_code": "string",
        "city": "string",
        "state_province": "string",
        "country_id": "string",
    },
    "countries": {
        "country_id": "string",
        "country_name": "string",
        "region_id": "bigint",
    },
    "regions": {"region_id": "bigint", "region_name": "string"},
    "job_history": {
        "employee_id": "bigint",
        "start_date": "string",
        "end_date": "string",
        "job_id": "string",
        "department_id": "bigint",
    },
}
STAR_EXTRACTS = (
    "employees",
    "departments",
    "jobs",
    "locations",
    "countries",
    "regions",
)

INPUT_COLUMNS: Mapping[str, Columns] = {
    **EXTRACT_COLUMNS,
    "employee_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    EMPLOYEE.staging_table: {**EMPLOYEE.staging_columns, "arrived_at": "timestamp_ntz"},
    DEPARTMENT.staging_table: DEPARTMENT.staging_columns,
    JOB.staging_table: JOB.staging_columns,
    LOCATION.staging_table: LOCATION.staging_columns,
}


@dataclass(frozen=True)
class Inputs:
    """A directory that stores each input table as ``<name>.parquet``.

    Schemas are declared, never inferred, and a table only needs to exist if a job reads it.
    """

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(INPUT_COLUMNS[table]))
        return reader.parquet("/".join(self.place(table)))

    def place(self, table: str) -> tuple[str, str]:
        """Return the table's parent directory and file name."""
        return str(self.folder), f"{table}.parquet"

    def fingerprint(self, tables: Iterable[str]) -> str:
        """Hash the names, sizes and timestamps of the tables' files without opening them."""
        locations = map(self.place, tables)
        files = [
            file
            for folder, name in locations
            for file in Folder(self.spark, folder).files(name)
        ]
        return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()

    def unreadable(self) -> dict[str, DataFrame]:
        """Return malformed records, keyed by the table they should be written to.

        Always empty for Parquet inputs.
        """
        return {}
