"""Model expected pay from job, region and tenure, for pay equity checks and new-hire offers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    exp,
    expr,
    greatest,
    least,
    lit,
    when,
)

from paystar.operators.facts import Dimensions, join_employee_dimensions
from paystar.operators.relational import skew_safe_join
from paystar.operators.star import Star
from paystar.sources.folders import materialize

MAX_REGIONS = 200
"""Maximum number of regions. The normal equations grow quadratically with the region count."""

_DAYS_PER_DECADE = 3652.5
# Per-row eigenvalue threshold. Directions below it are rounding noise, not determined by the data.
_TOLERANCE_PER_ROW = 1e-13
_MONTHLY_SALARY_RANGE = (0.01, 999_999.99)


@dataclass(frozen=True)
class PayModel:
    """Ordinary least squares model: ln(salary) = job effect + region effect + slope * tenure.

    Attributes:
        job_effects: ``job_id`` and ``job_effect``. A DataFrame because the job count is unbounded.
        region_effects: Effects by region name. The ``None`` key covers employees without a region.
        tenure_slope: Change in log salary per unit of ``tenure``.
        usual_job_effect: Mean job effect over the training rows, used for unseen jobs.
        usual_region_effect: Mean region effect over the training rows, used for unseen regions.
    """

    job_effects: DataFrame
    region_effects: Mapping[str | None, float]
    tenure_slope: float
    usual_job_effect: float
    usual_region_effect: float

    @classmethod
    def fit(cls, df: DataFrame) -> PayModel:
        """Fit in closed form on ``job_id``, ``region_name``, ``tenure`` and a positive ``salary``.

        A single pass aggregates the rows into moments per job and region. Centring these within
        each job removes the job effects (the Frisch-Waugh-Lovell theorem), leaving one equation per
        region and one for the slope, regardless of the number of rows or jobs.

        Raises:
            ValueError: There are more than ``MAX_REGIONS`` regions.
        """
        moments_df = materialize(
            df.groupBy("job_id", "region_name").agg(
                expr("count(*) AS n"),
                expr("avg(tenure) AS mean_tenure"),
                expr("avg(ln(salary)) AS mean_log"),
                expr("regr_sxx(ln(salary), tenure) AS tenure_scatter"),
                expr("regr_sxy(ln(salary), tenure) AS joint_scatter"),
            )
        )
        regions = [
            name
            for (name,) in moments_df.select("region_name")
            .distinct()
            .take(MAX_REGIONS + 1)
        ]
        if len(regions) > MAX_REGIONS:
            raise ValueError(f"cannot fit effects for more than {MAX_REGIONS} regions")
        means, coefficients = _solve_within_jobs(moments_df, regions)
        slope = float(coefficients[0])
        region_effects = dict(zip(regions, coefficients[1:].tolist()))
        residual = (
            col("mean_log")
            - slope * col("mean_tenure")
            - _region_effect(region_effects, 0.0)
        )
        job_effects = moments_df.groupBy("job_id").agg(
            (F.sum(col("n") * residual) / F.sum("n")).alias("job_effect")
        )
        mean_region_effect = float(means[1:-1] @ coefficients[1:])
        mean_job_effect = float(means[-1] - means[:-1] @ coefficients)
        return cls(
            job_effects, region_effects, slope, mean_job_effect, mean_region_effect
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``expected_salary``, predicted from ``job_id``, ``region_name`` and ``tenure``."""
        log_salary = (
            coalesce("job_effect", lit(self.usual_job_effect))
            + _region_effect(self.region_effects, self.usual_region_effect)
            + self.tenure_slope * col("tenure")
        )
        joined_df = skew_safe_join(df, self.job_effects, "job_id", how="left")
        return joined_df.withColumn("expected_salary", exp(log_salary)).drop(
            "job_effect"
        )


def pay_equity(star: Star) -> DataFrame:
    """Return the latest year's positive salaries with their expected salary and ``pay_ratio``."""
    year = star.latest_year
    output_cols = ("employee_id", "job_id", "region_name", "salary")
    facts_df = star.facts_with("job_id", "region_name", "hire_date", year=year).filter(
        "salary > 0"
    )
    features_df = materialize(
        facts_df.select(*output_cols, _tenure_decades(date(year, 12, 31)))
    )
    scored_df = PayModel.fit(features_df).score(features_df)
    return scored_df.selectExpr(
        *output_cols, "expected_salary", "salary / expected_salary AS pay_ratio"
    )


def predict_starting_salaries(
    dimensions: Dimensions, first_recent_year: int
) -> DataFrame:
    """Return a monthly ``predicted_salary``, in whole cents, for hires in or after the given year.

    The model is trained only on employees hired before that year; if there are none, the result is
    empty. Employees need a positive salary and a known job, but not a known department or location.
    """
    cutoff = date(first_recent_year, 1, 1)
    output_cols = ("employee_id", "job_id", "salary")
    employees_df = join_employee_dimensions(dimensions, how="left").filter(
        "salary > 0 AND job_title IS NOT NULL"
    )
    features_df = materialize(
        employees_df.select(*output_cols, "region_name", _tenure_decades(cutoff))
    )
    training_df = features_df.filter("tenure > 0")
    new_hires_df = features_df.filter("tenure <= 0")
    if training_df.isEmpty():
        new_hires_df = new_hires_df.filter("false")
    min_salary, max_salary = _MONTHLY_SALARY_RANGE
    clamped_salary = F.round(
        least(greatest("expected_salary", lit(min_salary)), lit(max_salary)), 2
    )
    return (
        PayModel.fit(training_df)
        .score(new_hires_df)
        .select(*output_cols, clamped_salary.alias("predicted_salary"))
    )


def _tenure_decades(as_of: date) -> Column:
    """Compute tenure at ``as_of`` in decades, to keep it on the same scale as the other terms."""
    return (datediff(lit(as_of), "hire_date") / _DAYS_PER_DECADE).alias("tenure")


def _region_effect(effects: Mapping[str | None, float], default: float) -> Column:
    region = col("region_name")
    cases = [when(region.eqNullSafe(name), effect) for name, effect in effects.items()]
    return coalesce(*cases, lit(default))


def _solve_within_jobs(
    moments_df: DataFrame, regions: list[str | None]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overall means (tenure, regions, log salary) and the tenure and region coefficients.

    The effects are not unique, since a constant can shift between job and region effects. The
    minimum-norm solution is used; all solutions give the same fitted values.
    """
    indicators = [
        col("region_name").eqNullSafe(name).cast("double") for name in regions
    ]
    terms = [col("mean_tenure"), *indicators, col("mean_log")]
    indices = range(len(terms))
    job_window = "OVER (PARTITION BY job_id)"
    centred_df = moments_df.withColumns(
        {f"t{i}": term for i, term in enumerate(terms)}
    ).selectExpr(
        "*",
        *(
            f"t{i} - sum(n * t{i}) {job_window} / sum(n) {job_window} AS c{i}"
            for i in indices
        ),
    )
    upper_triangle = [(i, j) for i in indices for j in indices[i:]]
    sums = centred_df.selectExpr(
        "sum(n) AS row_count",
        "sum(tenure_scatter) AS tenure_scatter",
        "sum(joint_scatter) AS joint_scatter",
        f"array({', '.join(f'sum(n * t{i})' for i in indices)}) AS totals",
        f"array({', '.join(f'sum(n * c{i} * c{j})' for i, j in upper_triangle)}) AS products",
    ).first()
    if not sums.row_count:
        return np.zeros(len(terms)), np.zeros(len(terms) - 1)

    scatter = np.zeros((len(terms), len(terms)))
    scatter[np.triu_indices(len(terms))] = sums.products
    scatter[0, 0] += sums.tenure_scatter
    scatter[0, -1] += sums.joint_scatter
    eigenvalues, eigenvectors = np.linalg.eigh(scatter[:-1, :-1], UPLO="U")
    above_tolerance = eigenvalues > _TOLERANCE_PER_ROW * sums.row_count
    basis = eigenvectors[:, above_tolerance]
    coefficients = basis @ (basis.T @ scatter[:-1, -1] / eigenvalues[above_tolerance])
    return np.array(sums.totals) / sums.row_count, coefficients
