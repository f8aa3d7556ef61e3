"""Validate rows and split them into accepted and rejected sets, so bad values never fail a load.

A rule is a condition that is true for invalid rows. Rules are given as a mapping from rejection
reason to condition, and are evaluated in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, when

from paystar.operators.relational import fits_broadcast, skew_safe_join
from paystar.schema import MAX_LENGTHS
from paystar.sources.folders import materialize

Rules = Mapping[str, Column]


def any_null(columns: Iterable[str]) -> Column:
    """Return a rule that flags rows in which any of the columns is null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in columns))


def any_too_long(columns: Iterable[str], within: str | None = None) -> Column:
    """Return a rule that flags rows in which any of the columns exceeds its maximum length.

    If ``within`` is given, ``columns`` names fields of that struct.
    """
    prefix = f"{within}." if within else ""
    bounded_cols = [name for name in columns if name in MAX_LENGTHS]
    return expr(
        " OR ".join(
            f"length({prefix}{name}) > {MAX_LENGTHS[name]}" for name in bounded_cols
        )
    )


def first_failure_reason(rules: Rules) -> Column:
    """Return the reason for the first rule a row violates, or null if the row is valid."""
    return coalesce(
        *(when(is_violated, reason) for reason, is_violated in rules.items())
    )


@dataclass(frozen=True)
class ValidatedRows:
    """Raw rows with row-level validation, to be deduplicated and checked for conflicts by key.

    Attributes:
        raw: The unmodified input rows.
        key: Deduplication key. Valid rows that share a key are deduplicated if their cleaned
            values are equal. Otherwise all are rejected as a ``conflict``, since there is no way
            to tell which is correct.
        assess: Adds the ``cleaned`` struct and the ``reason`` column, which is null for valid
            rows. Not needed if ``raw`` already has both.
        extract: The source table that ``raw`` was joined from, if any. Used only to estimate size.
        repeated: The duplicate keys, if already computed.
    """

    raw: DataFrame
    key: str
    assess: Callable[[DataFrame], DataFrame] | None = None
    extract: DataFrame | None = None
    repeated: DataFrame | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """The raw columns plus ``cleaned`` and ``reason``."""
        return self.assess(self.raw) if self.assess else self.raw

    def accepted(self) -> DataFrame:
        """Return the cleaned values of the accepted rows, deduplicated by key.

        Only rows with duplicate keys are shuffled and compared. Finding those keys first is not
        worth the cost if the extract is small enough to broadcast, or if its key had to be parsed.
        """
        extract = self.raw if self.extract is None else self.extract
        if self.assess is None or fits_broadcast(extract):
            return self._agreed()
        valid_expr = "inline(if(reason IS NULL, array(cleaned), NULL))"
        unique_df = self._by_repetition("anti").rows.selectExpr(self.key, valid_expr)
        return unique_df.union(self._by_repetition("semi")._agreed())

    def refused(self) -> DataFrame:
        """Return the rejected raw rows, including duplicates, each with its ``reason``."""
        conflicts = self._by_repetition("semi")._extremes().filter("least < greatest")
        conflict_flags = conflicts.selectExpr(self.key, "'conflict' AS conflict")
        if self.repeated is not None:
            conflict_flags = materialize(conflict_flags)
        flagged = skew_safe_join(
            self.rows.drop("cleaned"), conflict_flags, self.key, how="left"
        )
        validated = flagged.withColumn("reason", coalesce("reason", "conflict")).drop(
            "conflict"
        )
        return validated.filter("reason IS NOT NULL")

    def with_stored_repeats(self) -> ValidatedRows:
        """Materialize the duplicate keys, so that a small set joins without shuffling raw rows."""
        if fits_broadcast(self.raw if self.extract is None else self.extract):
            return self
        return replace(self, repeated=materialize(self._repeated_keys()))

    def _repeated_keys(self) -> DataFrame:
        keyed_df = self.raw.filter(f"{self.key} IS NOT NULL")
        return keyed_df.groupBy(self.key).count().filter("count > 1").select(self.key)

    def _by_repetition(self, how: str) -> ValidatedRows:
        """Filter to rows with duplicate keys (``semi``) or unique keys (``anti``).

        Only duplicate keys can conflict, and finding them requires reading just the key column.
        """
        keyed_df = self.raw.filter(f"{self.key} IS NOT NULL")
        duplicate_keys = (
            self._repeated_keys() if self.repeated is None else self.repeated
        )
        return replace(
            self, raw=skew_safe_join(keyed_df, duplicate_keys, self.key, how=how)
        )

    def _agreed(self) -> DataFrame:
        # Avoid "=", which would make Spark infer a duplicate of every downstream filter.
        return (
            self._extremes().filter("least >= greatest").selectExpr(self.key, "least.*")
        )

    def _extremes(self) -> DataFrame:
        """Return the min and max cleaned value per key, which are equal unless its rows conflict.

        Both are partially aggregated before the shuffle, so a heavily duplicated key causes no
        skew. Invalid rows are set to null rather than filtered out, because predicate pushdown
        would evaluate the cleaning expressions again.
        """
        keyed_df = self.rows.filter(f"{self.key} IS NOT NULL")
        masked_df = keyed_df.selectExpr(
            self.key, "if(reason IS NULL, cleaned, NULL) AS passing"
        )
        return masked_df.groupBy(self.key).agg(
            expr("min(passing) AS least"), expr("max(passing) AS greatest")
        )


def screen(raw_df: DataFrame, key: str, cleaned: Column, rules: Rules) -> ValidatedRows:
    """Validate each raw row against ``rules``, which may reference fields of ``cleaned``."""
    reason = first_failure_reason(rules)
    return ValidatedRows(
        raw_df,
        key,
        lambda df: df.withColumn("cleaned", cleaned).withColumn("reason", reason),
    )
