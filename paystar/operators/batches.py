"""Validate staged batches before merging. A batch is rejected if any of its rows is invalid."""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    from_json,
    lit,
    zeroifnull,
)

from paystar.functions.contacts import has_non_company_contact
from paystar.functions.dates import timestamp_ntz_literal
from paystar.functions.money import pay_overflows
from paystar.operators.relational import skew_safe_join
from paystar.operators.screening import any_null, any_too_long, first_failure_reason
from paystar.operators.versions import version_surrogate_key
from paystar.schema import EMPLOYEE, JOB, SALARY_BOUND_DIGITS, Dimension
from paystar.settings import Settings

MAX_KEY_CONFLICTS = 100_000
"""Maximum number of distinct key conflict patterns among a dimension's pending batches."""

_INITIAL_BATCH_SENTINEL = ""


@dataclass(frozen=True)
class StagingRules:
    """Validation rules for a dimension's staged rows. Referential integrity is not checked.

    Attributes:
        dimension: The target dimension.
        settings: Provides the company's email domain and phone prefix.
        after: Start time of the dimension's latest version. If set, rows that would start at or
            before it are rejected as ``backdated``, which also makes restaging a merged batch safe.
    """

    dimension: Dimension
    settings: Settings
    after: datetime | None = None

    def reason(self) -> Column:
        """Return the rejection reason for each row, or null if the row is valid."""
        rules = {
            "missing": any_null([*self.dimension.required, "batch_at"]),
            "too_long": any_too_long(self.dimension.business_columns),
        }
        if self.dimension is EMPLOYEE:
            rules["bad_contact"] = has_non_company_contact(self.settings)
            rules["overflow"] = pay_overflows(col("salary"), col("commission_pct"))
        elif self.dimension is JOB:
            limit = 10**SALARY_BOUND_DIGITS
            rules["overflow"] = expr(
                f"greatest(min_salary, max_salary) >= {limit}"
                f" OR least(min_salary, max_salary) <= -{limit}"
            )
        if self.after is not None:
            rules["backdated"] = col("batch_at") <= timestamp_ntz_literal(self.after)
        return first_failure_reason(rules)

    def bad_rows(self, staged_df: DataFrame) -> DataFrame:
        """Return the rows that fail validation, with all their columns plus ``reason``."""
        return staged_df.withColumn("reason", self.reason()).filter(
            "reason IS NOT NULL"
        )

    def good_rows(self, staged_df: DataFrame) -> DataFrame:
        """Return the rows that pass validation, regardless of whether their batch is accepted."""
        return staged_df.filter(self.reason().isNull())

    def verdicts(
        self, staged_df: DataFrame, history_df: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per batch with its validation failure counts and an ``accepted`` flag.

        A batch is rejected if it has any ``bad_rows``, ``repeated_keys`` or ``colliding_rows``.
        Collisions apply only to dimensions without a dated key, which require ``history_df``. A row
        collides if its surrogate key matches an existing version, a row in an earlier accepted
        batch, or a row with different values in the same batch.
        """
        dimension = self.dimension
        key = self.dimension.natural_key
        key_counts_df = staged_df.groupBy("batch_at", key).agg(
            expr("count(*) AS copies"), count(self.reason()).alias("bad")
        )
        batch_stats_df = key_counts_df.groupBy("batch_at").agg(
            expr("sum(copies) AS row_count"),
            expr("sum(bad) AS bad_rows"),
            expr(f"count_if({key} IS NOT NULL AND copies > 1) AS repeated_keys"),
        )
        if dimension.dated_key:
            collision_count = lit(0)
        elif history_df is None:
            raise ValueError(
                f"judging {dimension.staging_table} needs {dimension.table}"
            )
        else:
            collision_count = _count_colliding_rows(
                _find_key_conflicts(staged_df, batch_stats_df, history_df, dimension)
            )
        return batch_stats_df.withColumn(
            "colliding_rows", collision_count.cast("bigint")
        ).selectExpr(
            f"'{dimension.name}' AS dimension",
            "*",
            "bad_rows + repeated_keys + colliding_rows = 0 AS accepted",
        )


def filter_accepted_rows(staged_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Return the staged rows whose batch is marked as accepted in ``verdicts_df``."""
    return skew_safe_join(
        staged_df,
        verdicts_df.filter("accepted").select("batch_at"),
        "batch_at",
        how="semi",
    )


def _find_key_conflicts(
    staged_df: DataFrame,
    batch_stats_df: DataFrame,
    history_df: DataFrame,
    dimension: Dimension,
) -> DataFrame:
    """Group surrogate keys by the batches that use them (``claims``) and count the ``keys``.

    Only keys that can collide are included. Existing versions are treated as the earliest batch.
    """
    business_cols = list(dimension.business_columns)
    key = version_surrogate_key(dimension, dated=False).alias("key")
    staged_keys_df = (
        staged_df.dropna(subset=business_cols)
        .groupBy("batch_at", key)
        .agg(
            expr("count(*) AS rows"),
            (count_distinct(*business_cols) > 1).alias("differ"),
        )
    )
    batch_validity_df = batch_stats_df.selectExpr(
        "batch_at", "bad_rows + repeated_keys = 0 AS is_sound"
    )
    claims_df = skew_safe_join(
        staged_keys_df, batch_validity_df, "batch_at"
    ).selectExpr(
        "key", "struct(CAST(batch_at AS string), rows, differ, is_sound) AS claim"
    )
    existing_keys_df = history_df.select(
        key, expr(f"struct('{_INITIAL_BATCH_SENTINEL}', 1L, false, true)")
    )
    sorted_claims = expr("sort_array(collect_set(claim)) AS claims")
    claims_by_key_df = (
        claims_df.union(existing_keys_df).groupBy("key").agg(sorted_claims)
    )
    conflicting_keys_df = claims_by_key_df.filter(
        "size(claims) > 1 OR claims[0].differ"
    )
    return conflicting_keys_df.groupBy("claims").agg(expr("count(*) AS keys"))


def _count_colliding_rows(conflicts_df: DataFrame) -> Column:
    """Count, per ``batch_at``, the rows whose key is already in use or is shared by differing rows.

    A rejected batch reserves no keys, so each batch's result depends on the earlier ones. Spark
    reduces the rows to distinct conflict patterns, and the driver resolves only those, in
    chronological order.

    Raises:
        ValueError: There are more than ``MAX_KEY_CONFLICTS`` conflict patterns.
    """
    conflicts = conflicts_df.take(MAX_KEY_CONFLICTS + 1)
    if len(conflicts) > MAX_KEY_CONFLICTS:
        raise ValueError(
            "too many waiting batches share keys; stage and merge fewer at a time"
        )
    claims_by_batch = defaultdict(list)
    for conflict_id, (claims, key_count) in enumerate(conflicts):
        for batch_at, row_count, values_differ, is_valid in claims:
            claims_by_batch[batch_at, is_valid].append(
                (conflict_id, row_count * key_count, values_differ)
            )
    reserved_ids, collisions = set(), {}
    for (batch_at, is_valid), claims in sorted(claims_by_batch.items()):
        collision_count = sum(
            row_count
            for conflict_id, row_count, values_differ in claims
            if values_differ or conflict_id in reserved_ids
        )
        if collision_count:
            collisions[batch_at] = collision_count
        elif is_valid:
            reserved_ids.update(conflict_id for conflict_id, _, _ in claims)
    collisions_by_batch = from_json(lit(json.dumps(collisions)), "map<string, bigint>")
    return zeroifnull(collisions_by_batch[col("batch_at").cast("string")])
