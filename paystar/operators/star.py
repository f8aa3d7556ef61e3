"""A consistent snapshot of the star schema, with operations to query and update its facts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, struct, when

from paystar.concurrency import run_concurrently
from paystar.functions.dates import timestamp_ntz_literal
from paystar.functions.money import yearly_pay
from paystar.operators.calendar import Calendar
from paystar.operators.facts import Dimensions, expand_years, build_fact_spans
from paystar.operators.relational import (
    fits_broadcast,
    colocated_join,
    build_key_filters,
    skew_safe_join,
    bucketed_hash_lookup,
    bucketed_lookup,
    coalesce_to_cores,
    build_exact_key_filters,
)
from paystar.operators.versions import get_current_versions, merge_versions
from paystar.schema import (
    DIMENSIONS,
    EMPLOYEE,
    FACT_COLUMNS,
    FACT_TABLE,
    TIME_TABLE,
    Dimension,
)
from paystar.sources.folders import materialize

DIMENSION_KEYS = tuple(dimension.surrogate_key for dimension in DIMENSIONS)


class _JoinSpec(NamedTuple):
    """A lookup table to join to the facts on its unique ``key``.

    ``is_small`` indicates that the table is known to be small enough to broadcast.
    """

    table: DataFrame
    key: str
    how: str
    is_small: bool


@dataclass(frozen=True)
class Star(ABC):
    """Dimension tables and the facts that reference them. Updates return a new, lazy star.

    Reports request facts by the attributes they need, and work with either a :class:`StoredStar`
    or a :class:`DerivedStar`. Attributes always come from the version that a fact references.

    Attributes:
        dimensions: The four versioned dimension tables.
        rows: The facts, at the grain used by the subclass.
    """

    dimensions: Dimensions
    rows: DataFrame

    def __getitem__(self, dimension: Dimension) -> DataFrame:
        return self.dimensions[dimension]

    @property
    @abstractmethod
    def time_dim(self) -> DataFrame:
        """The calendar dimension."""

    @property
    @abstractmethod
    def latest_year(self) -> int:
        """The last year of the calendar dimension, whether or not it has facts."""

    @abstractmethod
    def narrowed(
        self, dimension: Dimension, natural_key: int | str, year: int | None
    ) -> Star:
        """Return a star pruned for efficient reads of one employee, department, job or location.

        It contains at least that entity's facts for ``year`` (all years if ``None``) and the
        dimension rows they reference.
        """

    @abstractmethod
    def _by_year(self, df: DataFrame, year: int | None) -> DataFrame:
        """Return one row per fact in ``df`` for ``year``, or for all years if ``None``."""

    @abstractmethod
    def _by_assignment(self) -> DataFrame:
        """Return one row per employee and dimension key combination, with a ``fact_rows`` count."""

    def facts(self) -> DataFrame:
        """Return the fact table."""
        return self._by_year(self.rows, None).selectExpr(*FACT_COLUMNS)

    def tables(self) -> dict[str, DataFrame]:
        """Return all six tables, keyed by name."""
        dimensions = {dimension.table: self[dimension] for dimension in DIMENSIONS}
        return {**dimensions, TIME_TABLE: self.time_dim, FACT_TABLE: self.facts()}

    def facts_with(self, *attributes: str, year: int | None = None) -> DataFrame:
        """Return the facts for one year or all years, joined to at least the given attributes."""
        if year is not None:
            return self.describe(self._by_year(self.rows, year), *attributes)
        return self._by_year(
            self._join_rows(self._describing(self.rows, attributes)), None
        )

    def assignments(self, *attributes: str) -> DataFrame:
        """Return one row per assignment, with the given attributes and a ``fact_rows`` count."""
        return self.describe(self._by_assignment(), *attributes)

    def totals(
        self, by: Sequence[str], year: int | None = None, **measures: Column
    ) -> DataFrame:
        """Sum each of the ``measures`` over the facts, grouped by the attributes in ``by``.

        Facts are pre-aggregated by dimension key, so only the sums are joined to the dimensions.
        A measure must not depend on the fact's year.
        """
        joins = self._describing(self.rows, by)
        facts = self._by_year(self.rows, year)
        small_joins = [join for join in joins if join.is_small]
        if 0 < len(small_joins) < len(joins):
            # Join the small dimensions first: grouping by their keys together with a large
            # dimension's key would produce almost one group per fact.
            return self.with_rows(_apply_joins(self.rows, small_joins)).totals(
                by, year, **measures
            )
        keys = [name for name in by if name in facts.columns] + [
            join.key for join in joins
        ]
        sums = self._sums(keys, year, measures)
        if not joins:
            return sums
        return (
            _apply_joins(sums, joins)
            .groupBy(*by)
            .agg(*(F.sum(n).alias(n) for n in measures))
        )

    def describe(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Enrich the facts in ``df`` with missing attributes, joining only required dimensions."""
        return _apply_joins(df, self._describing(df, attributes))

    def best_paid(self, group_col: str, top_n: int, year: int) -> DataFrame:
        """Return the year's facts whose ``salary_rank`` within ``group_col`` is at most ``top_n``.

        Ties share a rank and are all kept.
        """
        return _get_top_paid(self.facts_with(group_col, year=year), group_col, top_n)

    def with_rows(self, df: DataFrame) -> Star:
        """Return a copy that uses ``df``, which is :attr:`rows` filtered or with extra columns."""
        return replace(self, rows=df)

    def merged(self, new_versions: Mapping[Dimension, DataFrame]) -> Star:
        """Merge ``new_versions`` into their dimensions and repoint facts to the current versions.

        Facts of all years are updated, and each key is remapped only within the same entity: a
        transferred employee's facts keep the old department. New employee versions also restate
        the amounts, so a raise rewrites past pay. No facts are inserted or deleted.
        """
        updated_dims = {
            d: merge_versions(self[d], versions, d)
            for d, versions in new_versions.items()
        }
        return self._succeeded(updated_dims, new_versions)

    def restored(self, restore_at: datetime) -> Star:
        """Roll back to ``restore_at``: drop later versions, repoint facts to those current then."""
        updated_dims, reopened = {}, {}
        for dimension in DIMENSIONS:
            retained = self[dimension].filter(
                col("effective_start_date") <= timestamp_ntz_literal(restore_at)
            )
            ended_later = col("effective_end_date") > timestamp_ntz_literal(restore_at)
            end_date = when(~ended_later, col("effective_end_date"))
            validity_cols = {
                "effective_end_date": end_date,
                "is_current": end_date.isNull(),
            }
            updated_dims[dimension] = retained.withColumns(validity_cols)
            reopened[dimension] = retained.filter(ended_later).withColumns(
                validity_cols
            )
        return self._succeeded(updated_dims, reopened)

    def rekeyed(self, dimension: Dimension, key_map: DataFrame) -> Star:
        """Replace each ``old_key`` with its ``new_key`` in a dimension and in all its facts."""
        key = dimension.surrogate_key
        lookup_df = key_map.selectExpr(
            f"old_key AS {key}", f"struct(new_key AS {key}) AS new_{dimension.name}"
        )
        update = _JoinSpec(lookup_df, key, "left", fits_broadcast(lookup_df))
        updated_dim = _apply_new_values(
            _apply_joins(self[dimension], [update]), dimension
        )
        return self._changed({dimension: updated_dim}, [update])

    def _sums(
        self, keys: Sequence[str], year: int | None, measures: dict[str, Column]
    ) -> DataFrame:
        grouped = self._by_year(self.rows, year).groupBy(*keys)
        return grouped.agg(
            *(F.sum(measure).alias(name) for name, measure in measures.items())
        )

    def _describing(self, df: DataFrame, attributes: Sequence[str]) -> list[_JoinSpec]:
        """Return the dimension joins needed to add the attributes missing from ``df``."""
        missing_cols = set(attributes) - set(df.columns)
        joins = []
        for dimension in DIMENSIONS:
            dim_cols = [name for name in dimension.attributes if name in missing_cols]
            if dim_cols:
                dim_df = self[dimension].selectExpr(dimension.surrogate_key, *dim_cols)
                joins.append(
                    _JoinSpec(
                        dim_df, dimension.surrogate_key, "inner", fits_broadcast(dim_df)
                    )
                )
        return joins

    def _succession(self, dimension: Dimension, new_versions: DataFrame) -> _JoinSpec:
        """Build the join that supplies updated fact values for each entity with a new version."""
        current = get_current_versions(new_versions)
        update_cols = [dimension.surrogate_key, *dimension.attributes]
        if dimension is EMPLOYEE:
            pay_cols = yearly_pay(col("salary"), col("commission_pct"))
            current, update_cols = current.withColumns(pay_cols), [
                *update_cols,
                *pay_cols,
            ]
        key = dimension.natural_key
        fact_cols = self.rows.columns
        fields = ", ".join(name for name in update_cols if name in fact_cols)
        lookup_df = current.selectExpr(key, f"struct({fields}) AS new_{dimension.name}")
        if key in fact_cols:
            return _JoinSpec(lookup_df, key, "left", fits_broadcast(lookup_df))
        old_keys = get_current_versions(self[dimension]).selectExpr(
            key, dimension.surrogate_key
        )
        lookup_df = materialize(lookup_df.join(old_keys, key).drop(key))
        return _JoinSpec(
            lookup_df, dimension.surrogate_key, "left", fits_broadcast(lookup_df)
        )

    def _succeeded(self, updated_dims: Dimensions, new_versions: Dimensions) -> Star:
        tasks = [partial(self._succession, *item) for item in new_versions.items()]
        return self._changed(
            updated_dims, run_concurrently(self.rows.sparkSession, tasks)
        )

    def _changed(self, updated_dims: Dimensions, updates: Sequence[_JoinSpec]) -> Star:
        df = self._join_updates(updates)
        for dimension in updated_dims:
            df = _apply_new_values(df, dimension)
        return replace(self, dimensions={**self.dimensions, **updated_dims}, rows=df)

    def _join_rows(self, joins: Sequence[_JoinSpec]) -> DataFrame:
        return _apply_joins(self.rows, joins)

    def _join_updates(self, updates: Sequence[_JoinSpec]) -> DataFrame:
        return _apply_joins(self.rows, updates)


@dataclass(frozen=True)
class StoredStar(Star):
    """A star backed by a stored fact table (``rows``) and calendar table (``days``).

    ``is_narrow`` indicates that the dimensions are filtered to a few keys, so they can be
    broadcast regardless of their file sizes.
    """

    days: DataFrame
    is_narrow: bool = False

    @property
    def time_dim(self) -> DataFrame:
        return self.days

    @cached_property
    def latest_year(self) -> int:
        calendar = Calendar.of(self.days)
        return calendar.last_year if calendar else 0

    @cached_property
    def is_aligned(self) -> bool:
        """Whether each fact references a version of its own employee, and so the same bucket."""
        key = EMPLOYEE.surrogate_key
        bucket_key = EMPLOYEE.natural_key
        fact_keys = self.rows.select(bucket_key, key)
        dim_keys = self[EMPLOYEE].select(bucket_key, key)
        return not colocated_join(fact_keys, dim_keys, key, bucket_key, "anti").count()

    def describe(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Enrich the facts with attributes, using the employee bucketing to avoid shuffling them."""
        joins = self._describing(df, attributes)
        bucket_key = EMPLOYEE.natural_key
        if (
            all(join.is_small for join in joins)
            or bucket_key not in df.columns
            or not self.is_aligned
        ):
            return _apply_joins(df, joins)
        enriched = df
        for join in joins:
            if join.is_small:
                enriched = _apply_joins(enriched, [join])
            elif join.key == EMPLOYEE.surrogate_key:
                employees = self[EMPLOYEE].select(bucket_key, *join.table.columns)
                enriched = colocated_join(
                    enriched, employees, join.key, bucket_key, join.how
                )
            else:
                enriched = bucketed_hash_lookup(
                    enriched, join.table, join.key, bucket_key, join.how, df
                )
        return enriched

    def best_paid(self, group_col: str, top_n: int, year: int) -> DataFrame:
        """Rank a narrow projection of the salaries, then join the ranks back to the facts."""
        facts = self._by_year(self.rows, year)
        bucket_key = EMPLOYEE.natural_key
        if fits_broadcast(facts) or not self.is_aligned:
            return super().best_paid(group_col, top_n, year)
        joins = self._describing(facts, [group_col])
        rank_key = struct(
            "salary", *([join.key for join in joins] or [group_col])
        ).alias("entry")
        top_paid = _get_top_paid(_apply_joins(facts, joins), group_col, top_n)
        ranks = top_paid.select(
            bucket_key, rank_key, *([group_col] if joins else []), "salary_rank"
        ).distinct()
        return colocated_join(
            facts.select("*", rank_key), ranks, "entry", bucket_key, "inner"
        ).drop("entry")

    def narrowed(
        self, dimension: Dimension, natural_key: int | str, year: int | None
    ) -> Star:
        """Filter to the entity's versions, their facts and the dimension rows those reference."""
        entity_filter = col(dimension.natural_key) == natural_key
        key = dimension.surrogate_key
        versions = self[dimension].filter(entity_filter)
        facts = self._by_year(self.rows, year)
        if dimension.natural_key in facts.columns:
            facts = facts.filter(entity_filter)
        else:
            facts = facts.filter(build_key_filters(versions, key)[key])
        exact_filters, (employee_key, *other_keys) = (
            build_exact_key_filters(facts, *DIMENSION_KEYS),
            DIMENSION_KEYS,
        )
        # Even with too many employee keys to push down, departments, jobs and locations are few.
        key_filters = exact_filters or {
            employee_key: lit(True),
            **build_key_filters(facts, *other_keys),
        }
        dimensions = {
            d: self[d].filter(key_filters[d.surrogate_key]) for d in DIMENSIONS
        }
        dimensions[dimension] = versions
        return replace(
            self, dimensions=dimensions, rows=facts, is_narrow=exact_filters is not None
        )

    def _describing(self, df: DataFrame, attributes: Sequence[str]) -> list[_JoinSpec]:
        joins = super()._describing(df, attributes)
        return (
            [join._replace(is_small=True) for join in joins]
            if self.is_narrow
            else joins
        )

    def _by_year(self, df: DataFrame, year: int | None) -> DataFrame:
        return df if year is None else df.filter(col("year") == year)

    def _by_assignment(self) -> DataFrame:
        return self.rows.groupBy("employee_id", *DIMENSION_KEYS).agg(
            expr("count(*) AS fact_rows")
        )

    def _sums(
        self, keys: Sequence[str], year: int | None, measures: dict[str, Column]
    ) -> DataFrame:
        """Aggregate per bucket when grouping by employee; otherwise coalesce the buckets first."""
        if EMPLOYEE.natural_key in keys or EMPLOYEE.surrogate_key in keys:
            return super()._sums(keys, year, measures)
        return Star._sums(
            self.with_rows(coalesce_to_cores(self.rows)), keys, year, measures
        )

    def _join_rows(self, joins: Sequence[_JoinSpec]) -> DataFrame:
        """Apply the joins, shuffling the facts at most once however many tables are large.

        Tables too large to broadcast are first combined into one lookup per employee. The join
        with the facts then includes the employee ID, so even the largest department causes no skew.
        """
        small_joins = [join for join in joins if join.is_small]
        large_joins = [join for join in joins if not join.is_small]
        if len(large_joins) <= 1:
            return _apply_joins(self.rows, [*large_joins, *small_joins])
        keys = list(dict.fromkeys(["employee_id", *(join.key for join in large_joins)]))
        aliases = {key: f"gathered_{key}" for key in keys}
        lookup_df = _apply_joins(self.rows.selectExpr(*keys).distinct(), large_joins)
        # Use null-safe equality so that a fact with one null key still matches on its other keys.
        condition = expr(
            " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
        )
        joined = self.rows.join(
            lookup_df.withColumnsRenamed(aliases), condition, large_joins[0].how
        )
        return _apply_joins(joined.drop(*aliases.values()), small_joins)

    def _join_updates(self, updates: Sequence[_JoinSpec]) -> DataFrame:
        """Join the updated values to the facts while preserving their employee bucketing."""
        df, bucket_key = self.rows, EMPLOYEE.natural_key
        for table, key, how, is_small in updates:
            if key == bucket_key:
                df = df.join(
                    table.hint("broadcast" if is_small else "shuffle_hash"), key, how
                )
            else:
                df = bucketed_lookup(df, table, key, bucket_key, how, self.rows)
        return df


@dataclass(frozen=True)
class DerivedStar(Star):
    """A star whose facts are derived from its dimensions rather than stored.

    Its ``rows`` are fact spans, which retain the dimension attributes they were joined with.
    Reports need no second join, and unused surrogate keys are never hashed.
    """

    calendar: Calendar

    @classmethod
    def of(
        cls,
        dimensions: Dimensions,
        calendar: Calendar,
        effective_at: datetime,
        in_place: bool = False,
    ) -> DerivedStar:
        """Create a star whose facts are derived from the current versions at ``effective_at``.

        With ``in_place``, the facts are built within the employee table's existing buckets.
        """
        return cls(
            dimensions,
            build_fact_spans(dimensions, calendar, effective_at, in_place),
            calendar,
        )

    @property
    def time_dim(self) -> DataFrame:
        return self.calendar.time_dim(self.rows.sparkSession)

    @property
    def latest_year(self) -> int:
        return self.calendar.last_year

    def narrowed(
        self, dimension: Dimension, natural_key: int | str, year: int | None
    ) -> Star:
        return self.with_rows(
            self.rows.filter(col(dimension.natural_key) == natural_key)
        )

    def _by_year(self, df: DataFrame, year: int | None) -> DataFrame:
        return expand_years(df, self.calendar, year)

    def _by_assignment(self) -> DataFrame:
        year_count = f"CAST({self.calendar.last_year} - first_year + 1 AS bigint)"
        return self.rows.withColumn("fact_rows", expr(year_count))

    def _sums(
        self, keys: Sequence[str], year: int | None, measures: dict[str, Column]
    ) -> DataFrame:
        """Weight each span by its length instead of exploding it when summing across all years."""
        exploded_sums = super()._sums(keys, year, measures)
        if year is not None or not set(keys) <= set(self.rows.columns):
            return exploded_sums
        weighted_sums = [
            F.sum(measure * col("fact_rows").cast("int"))
            .cast(exploded_sums.schema[n].dataType)
            .alias(n)
            for n, measure in measures.items()
        ]
        return self._by_assignment().groupBy(*keys).agg(*weighted_sums)


def _apply_joins(df: DataFrame, joins: Sequence[_JoinSpec]) -> DataFrame:
    """Apply the joins in order, broadcasting the small tables.

    Employee keys are not skewed, so they use plain joins that Spark can push filters through.
    """
    for table, key, how, is_small in joins:
        table = broadcast(table) if is_small else table
        if key in (EMPLOYEE.natural_key, EMPLOYEE.surrogate_key):
            df = df.join(table, key, how)
        else:
            df = skew_safe_join(df, table, key, how=how)
    return df


def _get_top_paid(facts: DataFrame, group_col: str, top_n: int) -> DataFrame:
    rank = F.rank().over(Window.partitionBy(group_col).orderBy(desc("salary")))
    return facts.withColumn("salary_rank", rank).filter(col("salary_rank") <= top_n)


def _apply_new_values(joined: DataFrame, dimension: Dimension) -> DataFrame:
    """Overwrite columns with the same-named fields of the ``new_<dimension>`` struct.

    Rows with a null struct are unchanged. Null fields of a non-null struct do overwrite.
    """
    struct_col = f"new_{dimension.name}"
    update_exprs = {
        name: f"if({struct_col} IS NULL, {name}, {struct_col}.{name}) AS {name}"
        for name in joined.schema[struct_col].dataType.fieldNames()
    }
    return joined.selectExpr(
        *(update_exprs.get(name, name) for name in joined.columns if name != struct_col)
    )
