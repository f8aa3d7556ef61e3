"""SCD Type 2 history: each change inserts a new dimension version and expires the previous one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, isnull, lead, lit, when

from paystar.functions.keys import row_hash
from paystar.functions.labels import job_category, tenure_band
from paystar.schema import Dimension

_DERIVED_COLUMNS = {
    "tenure_band": lambda: tenure_band(col("hire_date"), col("effective_start_date")),
    "job_category": lambda: job_category(col("job_title")),
}


def version_surrogate_key(dimension: Dimension, dated: bool) -> Column:
    """Hash a version's business columns and, if ``dated``, its effective start date."""
    return row_hash(
        *dimension.business_columns, *(["effective_start_date"] if dated else [])
    )


def open_versions(
    df: DataFrame, dimension: Dimension, effective_start: Column, *extra_cols: str
) -> DataFrame:
    """Convert rows of business columns into current versions starting at ``effective_start``.

    The result has the dimension's columns, followed by ``extra_cols``.
    """
    derived_cols = {
        dimension.surrogate_key: version_surrogate_key(dimension, dimension.dated_key),
        "effective_end_date": expr("CAST(NULL AS timestamp_ntz)"),
        "is_current": lit(True),
    }
    if dimension.label:
        derived_cols[dimension.label] = _DERIVED_COLUMNS[dimension.label]()
    versions = df.withColumn("effective_start_date", effective_start).withColumns(
        derived_cols
    )
    return versions.selectExpr(*dimension.columns, *extra_cols)


def chain_versions(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """End-date each version at the start of its key's next one, leaving only the latest current.

    A key has at most one version per batch, so window partitions stay small at any batch size.
    """
    window = Window.partitionBy(dimension.natural_key).orderBy("effective_start_date")
    end_dated = versions.withColumn(
        "effective_end_date", lead("effective_start_date").over(window)
    )
    return end_dated.withColumn("is_current", isnull("effective_end_date"))


def build_staged_versions(accepted_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build versions with contiguous effective dates from any number of accepted batches.

    Every row creates a version, even if its values are unchanged.
    """
    return chain_versions(
        open_versions(accepted_df, dimension, col("batch_at")), dimension
    )


def expire_versions(
    history: DataFrame, new_versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Expire each current version at the earliest start date in ``new_versions`` for its key."""
    key = dimension.natural_key
    expiry_dates = new_versions.groupBy(key).agg(
        expr("min(effective_start_date) AS succeeded_at")
    )
    updated = history.join(expiry_dates, key, "left").withColumns(
        {
            "effective_end_date": coalesce("effective_end_date", "succeeded_at"),
            "is_current": expr("is_current AND succeeded_at IS NULL"),
        }
    )
    return updated.selectExpr(*dimension.columns)


def merge_versions(
    history: DataFrame, new_versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Upsert later versions into a dimension. New keys are inserted and no keys are deleted.

    The dimension is read once, regardless of how many batches ``new_versions`` spans.
    """
    return expire_versions(history, new_versions, dimension).unionByName(new_versions)


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history.filter("is_current")


def filter_by_natural_keys(
    df: DataFrame, keys_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the rows of ``df`` whose natural key appears in ``keys_df``."""
    key = dimension.natural_key
    return df.join(keys_df.select(key).distinct(), key, "left_semi").selectExpr(
        *df.columns
    )


def build_surrogate_key_map(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each expired surrogate key (``old_key``) to its entity's current one (``new_key``)."""
    key = dimension.natural_key
    surrogate_key = dimension.surrogate_key
    key_map = history.selectExpr(
        key,
        "effective_end_date AS expired_at",
        f"{surrogate_key} AS old_key",
        f"max(if(is_current, {surrogate_key}, NULL)) OVER (PARTITION BY {key}) AS new_key",
    )
    return key_map.filter("expired_at IS NOT NULL")


def build_edit_batch(
    history: DataFrame,
    dimension: Dimension,
    keys_df: DataFrame,
    edits: Mapping[str, Column],
    where: Column | None = None,
) -> DataFrame:
    """Build a staging batch by applying bulk edits to the current versions of the given keys.

    Args:
        history: The dimension table. It is not modified.
        dimension: The dimension definition.
        keys_df: One row per natural key to stage. The edits may reference its other columns.
        edits: New values for business columns, each cast to the column's type.
        where: Restricts the edits to matching rows. Other rows are staged unchanged.

    Raises:
        ValueError: If an edit targets a column that is not a business column.
    """
    col_types = dimension.business_columns
    unknown_cols = sorted(set(edits) - set(col_types))
    if unknown_cols:
        raise ValueError(f"{dimension.staging_table} has no columns {unknown_cols}")
    condition = lit(True) if where is None else where
    edited_cols = {
        name: when(condition, value.cast(col_types[name])).otherwise(col(name))
        for name, value in edits.items()
    }
    df = get_current_versions(history).join(keys_df, dimension.natural_key)
    return df.select(
        *(
            edited_cols[name].alias(name) if name in edited_cols else name
            for name in col_types
        )
    )


def detect_changed_rows(
    incoming_df: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the incoming rows that are ``new`` or ``changed``, labeled in ``change_type``.

    A merge creates a version for every staged row, so use this first to reduce a full snapshot to
    its changes.
    """
    key, *value_cols = dimension.business_columns
    values_expr = f"struct({', '.join(value_cols)})"
    current = get_current_versions(history).selectExpr(key, f"{values_expr} AS known")
    changed = incoming_df.join(current, key, "left").filter(
        f"NOT (known <=> {values_expr})"
    )
    return changed.selectExpr(
        key, *value_cols, "if(known IS NULL, 'new', 'changed') AS change_type"
    )
