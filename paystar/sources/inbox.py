"""Structured Streaming file sources for landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystar.schema import to_ddl
from paystar.sources.inputs import INPUT_COLUMNS

# Process a backlog in micro-batches of about this size. Remaining files wait for the next trigger.
_TRIGGER_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(64 * 2**30)}


def stream_table(spark: SparkSession, landing_dir: str, table_name: str) -> DataFrame:
    """Stream the Parquet files in ``landing_dir`` using the schema of the given input table."""
    return (
        spark.readStream.options(**_TRIGGER_LIMIT_OPTIONS)
        .schema(to_ddl(INPUT_COLUMNS[table_name]))
        .parquet(landing_dir)
    )


def stream_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the lines of the text files in ``landing_dir``, with line numbers.

    A stream cannot number lines across tasks, so each file is read by a single task. This suits
    many medium-sized files; load large ones with :func:`paystar.sources.csv_files.read_lines`.
    """
    files_df = spark.readStream.options(**_TRIGGER_LIMIT_OPTIONS).text(
        landing_dir, wholetext=True
    )
    lines_df = files_df.selectExpr(
        "_metadata.file_path AS file_name",
        r"posexplode(split(regexp_replace(value, r'(\r\n?|\n)\z', ''), r'\r\n?|\n'))",
    )
    return lines_df.selectExpr("file_name", "pos + 1L AS line_no", "col AS line_text")
