"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from paystar.schema import Columns, to_ddl
from paystar.sources.inputs import INPUT_COLUMNS

Record = Mapping[str, Any] | Sequence[Any]

LOADED_AT = datetime(2026, 1, 1)
FEB, MAR, APR, MAY, JUN, JUL = (datetime(2026, month, 1) for month in range(2, 8))

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(columns: Columns, records: Iterable[Record]) -> pa.Table:
    """Build a typed Arrow table from records given as mappings or positional sequences."""

    def to_arrow_type(sql_type: str) -> pa.DataType:
        return _ARROW_TYPES.get(sql_type) or pa.decimal128(
            *map(int, re.findall(r"\d+", sql_type))
        )

    schema = pa.schema(
        (name, to_arrow_type(sql_type)) for name, sql_type in columns.items()
    )
    row_dicts = [
        r if isinstance(r, Mapping) else dict(zip(columns, r, strict=True))
        for r in records
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_df(
    spark: SparkSession, columns: Columns | str, records: Iterable[Record]
) -> DataFrame:
    """Build a DataFrame with the given schema, or with the schema of the named input table."""
    columns = INPUT_COLUMNS[columns] if isinstance(columns, str) else columns
    return spark.createDataFrame(make_arrow_table(columns, records), to_ddl(columns))


def write_inputs(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in INPUT_COLUMNS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_employee(employee_id: int | None, **overrides: Any) -> dict[str, Any]:
    """Build a synthetic employee extract row from valid defaults and ``overrides``."""
    return {
        "employee_id": employee_id,
        "first_name": "Ada",
        "last_name": f"No{employee_id}",
        "email": f"A{employee_id}",
        "phone_number": "1.555.0100",
        "hire_date": "2022-06-15T00:00:00Z",
        "job_id": "DEV",
        "salary": "5000",
        "commission_pct": "",
        "manager_id": None,
        "department_id": 10,
        **overrides,
    }


def make_staged_change(
    employee_id: int | None, batch_at: datetime, **overrides: Any
) -> dict[str, Any]:
    """Build a staging row whose defaults match :func:`make_employee`; amounts may be strings."""
    row = {
        "employee_id": employee_id,
        "full_name": f"Ada No{employee_id}",
        "hire_date": date(2022, 6, 15),
        "job_id": "DEV",
        "salary": "5000",
        "commission_pct": "0",
        "email": f"A{employee_id}@hr.test",
        "phone_number": "+3595550100",
        "manager_id": None,
        "department_id": 10,
        "batch_at": batch_at,
        "arrived_at": batch_at,
        **overrides,
    }
    amounts = {
        n: Decimal(row[n]) for n in ("salary", "commission_pct") if row[n] is not None
    }
    return row | amounts


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, selecting ``columns`` if given."""
    return [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]


def row_multiset(df: DataFrame, *columns: str) -> Counter[tuple]:
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(rows(df, *columns))


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_COLUMNS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_as_sql(
    result: pa.Table, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that ``result`` matches the query's schema and rows, in order if ``ordered``."""
    with connect_duckdb(data_dir) as connection:
        actual = connection.from_arrow(result)
        expected = connection.sql(sql)
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        normalize = list if ordered else Counter
        assert normalize(actual.fetchall()) == normalize(expected.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_conf(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Override Spark session config values and restore the originals on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
