"""A warehouse derived from an input directory, computed on demand and never materialized."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paystar.concurrency import run_concurrently
from paystar.functions.dates import timestamp_ntz_literal
from paystar.operators import extracts
from paystar.operators.batches import StagingRules, filter_accepted_rows
from paystar.operators.calendar import Calendar
from paystar.operators.facts import Dimensions
from paystar.operators.screening import ValidatedRows
from paystar.operators.star import DerivedStar, Star
from paystar.operators.versions import (
    merge_versions,
    filter_by_natural_keys,
    open_versions,
    build_staged_versions,
)
from paystar.schema import DEPARTMENT, DIMENSIONS, EMPLOYEE, JOB, Dimension
from paystar.settings import DEFAULT_SETTINGS, Settings
from paystar.sources.inputs import Inputs


class DerivedWarehouse:
    """Lazy query plans for the tables that loading and then merging the inputs would produce.

    A report built on it reads only the inputs and columns it needs, and writes nothing.
    """

    def __init__(self, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS) -> None:
        self.inputs = inputs
        self.settings = settings
        self.calendar = Calendar(settings.first_year, settings.last_year)
        self._screened: dict[Dimension, ValidatedRows] = {}
        self._loaded: dict[Dimension, DataFrame] = {}

    def screened(self, dimension: Dimension) -> ValidatedRows:
        """Return the dimension's extract, validated into accepted and rejected rows."""
        if dimension not in self._screened:
            self._screened[dimension] = self._screen(dimension)
        return self._screened[dimension]

    def accepted(self, dimension: Dimension) -> DataFrame:
        """Return the loaded dimension's business columns, for jobs that need no keys or labels."""
        return self.screened(dimension).accepted()

    def loaded(self, dimension: Dimension) -> DataFrame:
        """Return the dimension after the initial load: one current version per accepted key."""
        if dimension not in self._loaded:
            effective_start = timestamp_ntz_literal(self.settings.loaded_at)
            self._loaded[dimension] = open_versions(
                self.accepted(dimension), dimension, effective_start
            )
        return self._loaded[dimension]

    def dimensions(self) -> Dimensions:
        """Return all four dimensions after the initial load."""
        return self.for_each(self.loaded)

    def staged(self, dimension: Dimension) -> DataFrame:
        """Return the dimension's staged change batches from the inputs."""
        return self.inputs[dimension.staging_table]

    def staging_rules(self, dimension: Dimension) -> StagingRules:
        """Return the validation rules for the dimension's staged rows."""
        return StagingRules(dimension, self.settings, after=self.settings.loaded_at)

    def verdicts(self, dimension: Dimension) -> DataFrame:
        """Return the validation results that determine which staged batches can be merged."""
        history_df = None if dimension.dated_key else self.accepted(dimension)
        return self.staging_rules(dimension).verdicts(
            self.staged(dimension), history_df
        )

    def opened(self, dimension: Dimension) -> DataFrame:
        """Return the new versions created by the accepted batches."""
        accepted_df = filter_accepted_rows(
            self.staged(dimension), self.verdicts(dimension)
        )
        return build_staged_versions(accepted_df, dimension)

    def merged(self, dimension: Dimension) -> DataFrame:
        """Return the dimension after its accepted batches are merged."""
        return merge_versions(self.loaded(dimension), self.opened(dimension), dimension)

    def merged_staged_keys(self, dimension: Dimension) -> DataFrame:
        """Return :meth:`merged` restricted to staged keys, the only ones that can have history."""
        affected_df = filter_by_natural_keys(
            self.loaded(dimension), self.staged(dimension), dimension
        )
        return merge_versions(affected_df, self.opened(dimension), dimension)

    def star(self, *dimensions_to_merge: Dimension) -> Star:
        """Return the star schema after the initial load and after merging any given dimensions."""
        star = DerivedStar.of(self.dimensions(), self.calendar, self.settings.loaded_at)
        return star.merged(self.for_each(self.opened, dimensions_to_merge))

    def for_each(
        self,
        build_plan: Callable[[Dimension], DataFrame],
        dimensions: Sequence[Dimension] = DIMENSIONS,
    ) -> dict[Dimension, DataFrame]:
        """Call ``build_plan`` for each dimension concurrently and return the plans by dimension."""
        plans = run_concurrently(
            self.inputs.spark, [partial(build_plan, d) for d in dimensions]
        )
        return dict(zip(dimensions, plans, strict=True))

    def _screen(self, dimension: Dimension) -> ValidatedRows:
        raw_df = self.inputs[dimension.extract]
        if dimension is EMPLOYEE:
            return extracts.validate_employees(raw_df, self.settings)
        if dimension is DEPARTMENT:
            return extracts.validate_departments(raw_df)
        if dimension is JOB:
            return extracts.validate_jobs(raw_df)
        return extracts.validate_locations(
            raw_df, self.inputs["countries"], self.inputs["regions"]
        )


def derive(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DerivedWarehouse:
    """Create a derived warehouse from a directory of Parquet inputs."""
    return DerivedWarehouse(Inputs(spark, data_dir), settings)
