"""Joins and unions shared by the other operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from paystar.functions.keys import packed_key, unpacked_key
from paystar.schema import PRIMARY_KEYS, Columns

MAX_PUSHED_KEYS = 1_000
"""Maximum number of keys to collect and push down as a scan filter. Larger sets use a join."""


def skew_safe_join(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows`` to ``table`` on keys that may be skewed, such as a large department.

    Spark broadcasts ``table`` if it is small enough. Otherwise it shuffles, and adaptive query
    execution (AQE) splits skewed partitions across tasks. AQE skips this optimization when one
    side has just been grouped by the key, or when a later step relies on the join's partitioning.
    Joining on a computed copy of the key avoids both cases.
    """
    aliases = {key: f"_{key}" for key in keys}
    condition = " AND ".join(
        f"greatest({key}, {key}) = greatest({alias}, {alias})"
        for key, alias in aliases.items()
    )
    joined = rows.join(table.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def colocated_join(
    rows: DataFrame, table: DataFrame, key: str, bucket_key: str, how: str
) -> DataFrame:
    """Equi-join on ``bucket_key`` and ``key`` without shuffling or sorting the bucketed rows.

    Spark uses bucketing only if the bucket columns cover every equality predicate of the join, so
    the match on ``key`` is written as a range predicate.
    """
    right = table.withColumnsRenamed(
        {bucket_key: f"_{bucket_key}", key: f"_{key}"}
    ).hint("shuffle_hash")
    condition = expr(
        f"{bucket_key} = _{bucket_key} AND {key} >= _{key} AND {key} <= _{key}"
    )
    return rows.join(right, condition, how).drop(f"_{bucket_key}", f"_{key}")


def bucketed_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    bucket_key: str,
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join like :func:`skew_safe_join`, without shuffling wide ``rows`` bucketed by ``bucket_key``.

    Only the distinct join keys per bucket key are joined to ``table``, and only the matches are
    shuffled back. Pass ``key_source`` to read those keys from a cheaper DataFrame that ``rows``
    was derived from.
    """
    key_source = rows if key_source is None else key_source
    # Matches cannot be joined back to rows whose bucket key is null.
    if fits_broadcast(table) or key_source.filter(f"{bucket_key} IS NULL").count():
        return skew_safe_join(rows, table, key, how=how)
    return bucketed_hash_lookup(rows, table, key, bucket_key, how, key_source)


def bucketed_hash_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    bucket_key: str,
    how: str,
    key_source: DataFrame,
) -> DataFrame:
    """Perform :func:`bucketed_lookup` for a large table and rows with non-null bucket keys.

    When few keys match, it is cheapest to probe by hash and verify against the returned full key.
    In an inner join most keys match, so it probes by the full key and returns that key only for
    bucket keys with several join keys. ``key_source`` must contain every ``(bucket_key, key)``
    pair in ``rows``.
    """
    is_string_key = dict(table.dtypes)[key] == "string"
    full_key = packed_key(col(key)) if is_string_key else col(key)
    if how == "inner":
        probe_key = full_key
        is_ambiguous = count("*").over(Window.partitionBy(bucket_key)) > 1
    else:
        probe_key = xxhash64(key) if is_string_key else full_key
        is_ambiguous = lit(True)
    key_pairs = key_source.filter(isnotnull(key)).select(bucket_key, key).distinct()
    probes = key_pairs.select(
        bucket_key, probe_key.alias("short_key"), is_ambiguous.alias("in_doubt")
    ).distinct()
    lookup_df = pack_keys(
        table.withColumns({"short_key": probe_key, "whole_key": full_key}).drop(key)
    )
    value_cols = [name for name in table.columns if name != key]
    matches = skew_safe_join(probes, lookup_df, "short_key").selectExpr(
        f"{bucket_key} AS _{bucket_key}",
        "if(in_doubt, whole_key, NULL) AS whole_key",
        *value_cols,
    )
    same_key = isnotnull(key) & (isnull("whole_key") | (col("whole_key") == full_key))
    joined = rows.join(
        matches.hint("shuffle_hash"),
        expr(f"{bucket_key} = _{bucket_key}") & same_key,
        how,
    )
    return unpack_keys(joined.drop(f"_{bucket_key}", "whole_key"), *value_cols)


def pack_keys(table: DataFrame) -> DataFrame:
    """Encode surrogate keys, including those nested in structs, as binary to halve their size."""
    return _convert_keys(table, table.columns, StringType(), packed_key)


def unpack_keys(table: DataFrame, *columns: str) -> DataFrame:
    """Undo :func:`pack_keys` in the named columns."""
    return _convert_keys(table, columns, BinaryType(), unpacked_key)


def build_key_filters(rows: DataFrame, *keys: str) -> dict[str, Column]:
    """Return an ``IN`` filter per key, or always-true filters if there are too many values."""
    return build_exact_key_filters(rows, *keys) or dict.fromkeys(keys, lit(True))


def build_exact_key_filters(rows: DataFrame, *keys: str) -> dict[str, Column] | None:
    """Return an ``IN`` filter per key for its values in ``rows``, or ``None`` if too many."""
    key_rows = rows.select(*keys).distinct().take(MAX_PUSHED_KEYS + 1)
    if len(key_rows) > MAX_PUSHED_KEYS:
        return None
    return {
        key: col(key).isin(sorted({row[key] for row in key_rows} - {None}))
        for key in keys
    }


def coalesce_to_cores(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition per core before grouping by a key that occurs in every bucket.

    Each task shuffles a partial aggregate for every key it sees, and both the number of keys and
    the number of buckets grow with the table.
    """
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold.

    The estimate is based on file sizes and triggers no job. It overestimates join results.
    """
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    session_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return int(str(estimated_bytes)) <= session_conf.autoBroadcastJoinThreshold()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer can prune from plans."""
    null_exprs = [
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in columns.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def _convert_keys(
    table: DataFrame,
    columns: Sequence[str],
    kind: DataType,
    converter: Callable[[Column], Column],
) -> DataFrame:
    def convert_field(value: Column, field: StructField) -> Column:
        if isinstance(field.dataType, StructType):
            children = [
                convert_field(value[child.name], child).alias(child.name)
                for child in field.dataType
            ]
            return when(value.isNotNull(), struct(*children))
        is_key = field.name in PRIMARY_KEYS.values() and field.dataType == kind
        return converter(value) if is_key else value

    fields = [field for field in table.schema if field.name in columns]
    return table.withColumns(
        {field.name: convert_field(col(field.name), field) for field in fields}
    )
