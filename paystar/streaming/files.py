"""Streaming ingestion of employee CSV lines as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from paystar.functions.dates import timestamp_ntz_literal
from paystar.operators.file_lines import parse_lines, validate_lines
from paystar.operators.versions import open_versions
from paystar.schema import EMPLOYEE, VALIDITY_COLUMNS, Columns, to_ddl
from paystar.settings import DEFAULT_SETTINGS, Settings
from paystar.sources.inputs import INPUT_COLUMNS
from paystar.streaming.sinks import append_deduplicated

_RECORD_COLUMNS = {
    name: sql_type
    for name, sql_type in EMPLOYEE.columns.items()
    if name not in VALIDITY_COLUMNS
}
_REJECTED_LINE_COLUMNS = {**INPUT_COLUMNS["employee_lines"], "reason": "string"}


def load_lines(
    lines_df: DataFrame, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataStreamWriter:
    """Write deduplicated valid records, and rejected lines with their source position and reason.

    Lines are validated independently, so conflicting records for one employee are all stored. Valid
    and rejected rows are partitions of one table, so each micro-batch is parsed once and committed
    atomically. The state holds the key of every stored row, because a record may be resent at any
    time; on a cluster, use the RocksDB state store.
    """
    validated_df = validate_lines(parse_lines(lines_df), settings).rows.selectExpr(
        "*", "cleaned.*"
    )
    versions_df = open_versions(
        validated_df,
        EMPLOYEE,
        timestamp_ntz_literal(settings.loaded_at),
        *_REJECTED_LINE_COLUMNS,
    )
    outcomes_df = versions_df.selectExpr(
        "if(reason IS NULL, 'loaded', 'refused') AS outcome",
        *(f"if(reason IS NULL, {name}, NULL) AS {name}" for name in _RECORD_COLUMNS),
        *(
            f"if(reason IS NULL, NULL, {name}) AS {name}"
            for name in _REJECTED_LINE_COLUMNS
        ),
    )
    dedup_keys = [EMPLOYEE.surrogate_key, "file_name", "line_no"]
    return append_deduplicated(outcomes_df, dedup_keys, output_dir).partitionBy(
        "outcome"
    )


def read_loaded_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the valid records that :func:`load_lines` has written so far."""
    return _read_by_outcome(spark, output_dir, "loaded", _RECORD_COLUMNS)


def refused_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines that :func:`load_lines` has rejected so far."""
    return _read_by_outcome(spark, output_dir, "refused", _REJECTED_LINE_COLUMNS)


def _read_by_outcome(
    spark: SparkSession, output_dir: str, outcome: str, columns: Columns
) -> DataFrame:
    df = spark.read.schema(to_ddl({**columns, "outcome": "string"})).parquet(
        f"{output_dir}/rows"
    )
    return df.filter(col("outcome") == outcome).drop("outcome")
