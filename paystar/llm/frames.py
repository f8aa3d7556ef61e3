"""Column and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import gc
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
)

from paystar.sources.folders import materialize

# Spark's minimum file split size. Inputs smaller than one split per core leave cores idle.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_PARTITIONS = 2**31 - 1
_BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as UTF-8 bytes, treating null text as empty."""
    return docs.select(
        col(id_col).cast("long").alias("doc_id"), utf8_bytes(text_col).alias("text")
    )


def utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def text_digest(text_col: str) -> Column:
    """Return the SHA-256 digest of a text column, used in its place in comparisons and joins."""
    return unhex(sha2(utf8_bytes(text_col), 256))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that matches only rows with the same id and text."""
    return struct(
        col(id_col).cast("long").alias("doc_id"), text_digest(text_col).alias("digest")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def explode_indices(limit: Column | int) -> Column:
    """Generate one row per integer in ``[0, limit)``. ``limit`` must be positive."""
    return explode(sequence(lit(0), lit(limit) - 1))


def json_literal(value: list | dict, data_type: str) -> Column:
    """Build a large literal, sent to the JVM as one JSON string and then constant-folded."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small for one file split per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = _estimate_input_bytes(df) < num_cores * _MIN_SPLIT_BYTES
    return df.repartition(num_cores) if is_small else df


def prepare_for_arrow(df: DataFrame) -> DataFrame:
    """Apply :func:`ensure_parallelism` and configure small Arrow batches for Python workers.

    The JVM and the Python worker each hold two copies of a batch, so Spark's default size costs
    hundreds of megabytes per core. A smaller size is set on the session unless one is configured.
    """
    if df.sparkSession.conf.get(_BATCH_SIZE_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_SIZE_CONFIG_KEY, _BATCH_BYTES)
    return ensure_parallelism(df)


def partition_for_arrow(df: DataFrame, max_partition_bytes: int) -> DataFrame:
    """Apply :func:`prepare_for_arrow` and target partitions of up to ``max_partition_bytes``.

    There is at least one partition per core. Repartitioned input is materialized to keep the
    shuffle out of the downstream plan, because Spark re-optimizes a plan with a shuffle and
    regenerates its description after every stage, including any large literals.
    """
    prepared_df = prepare_for_arrow(df)
    if prepared_df is not df:
        return materialize(prepared_df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = min(
        _estimate_input_bytes(df) // (num_cores * max_partition_bytes) + 1,
        _MAX_PARTITIONS // num_cores,
    )
    return df.coalesce(tasks_per_core * num_cores)


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and trigger GC to clean up its upstream shuffle files.

    Spark deletes shuffle files only after their plan is garbage collected, and its periodic GC runs
    every 30 minutes. A job with several large steps would otherwise keep them all until then.
    """
    materialized_df = materialize(df)
    gc.collect()
    df.sparkSession._jvm.System.gc()
    return materialized_df


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's input sources from query plan statistics."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
