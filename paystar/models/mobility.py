"""Predict each employee's probability of changing jobs from job history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, log, log1p

from paystar.functions.labels import JOB_CATEGORIES
from paystar.operators.relational import skew_safe_join
from paystar.sources.folders import materialize

_PROFILE_COLUMNS = ("job_category", "service", "past_moves")


def move_probabilities(
    employees: DataFrame,
    jobs: DataFrame,
    job_history: DataFrame,
    year: int,
    horizon: int = 3,
) -> DataFrame:
    """Predict the ``probability`` of a later move for each employee hired by the end of ``year``.

    A move is the end of a job history record. To avoid data leakage, the model is trained on
    features as of one horizon earlier, labelled with the moves made up to ``year``. ``moved`` is
    the actual outcome in the ``horizon`` years after ``year`` and is for evaluation only.
    """
    end_years_df = job_history.selectExpr("employee_id", "year(end_date) AS ended")
    move_counts_df = end_years_df.groupBy("employee_id").agg(
        expr(f"count_if(ended <= {year - horizon}) AS moves_earlier"),
        expr(f"count_if(ended <= {year}) AS moves_now"),
        expr(f"count_if(ended <= {year + horizon}) AS moves_later"),
    )
    tenure_df = employees.selectExpr(
        "employee_id", "job_id", f"{year} - year(hire_date) AS years"
    )
    careers_df = (
        tenure_df.filter("years >= 0")
        .join(move_counts_df, "employee_id", "left")
        .fillna(0)
    )
    categories_df = jobs.select("job_id", "job_category")
    careers_df = materialize(
        skew_safe_join(careers_df, categories_df, "job_id", how="left").drop("job_id")
    )

    training_df = careers_df.filter(f"years >= {horizon}").selectExpr(
        "job_category",
        f"years - {horizon} AS service",
        "moves_earlier AS past_moves",
        "moves_now > moves_earlier AS moved",
    )
    scoring_df = careers_df.selectExpr(
        "*",
        "years AS service",
        "moves_now AS past_moves",
        "moves_later > moves_now AS moved",
    )
    probability = 1 / (1 + exp(-_fit_log_odds(training_df)))
    return scoring_df.select("employee_id", "moved", probability.alias("probability"))


def _features() -> list[Column]:
    """Build the feature columns. Past moves and tenure together estimate the propensity to move."""
    log_moves = log1p("past_moves")
    log_service = log1p("service")
    category_indicators = [
        col("job_category").eqNullSafe(name).cast("double") for name in JOB_CATEGORIES
    ]
    return [log_moves, log_service, log_service * log_service, *category_indicators]


def _fit_log_odds(profiles: DataFrame) -> Column:
    """Fit a logistic regression for ``moved`` and return its log-odds expression (0 without data).

    Identical profiles are aggregated and weighted by their count. This leaves a few thousand rows
    at any scale, and fitting them in a fixed order makes the result exactly reproducible.
    """
    features = _features()
    counts_df = profiles.groupBy(*_PROFILE_COLUMNS, "moved").count()
    weighted_df = materialize(
        counts_df.repartition(1).sortWithinPartitions(*_PROFILE_COLUMNS, "moved")
    )
    if weighted_df.select("moved").distinct().count() < 2:
        moved_count, total_count = weighted_df.selectExpr(
            "sum(if(moved, count, 0))", "sum(count)"
        ).first()
        return log(
            lit(
                ((moved_count or 0) + 1) / ((total_count or 0) - (moved_count or 0) + 1)
            )
        )
    training_df = weighted_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("moved").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
    ).fit(training_df)
    terms = [
        weight * feature
        for weight, feature in zip(model.coefficients.tolist(), features)
    ]
    return sum(terms, lit(model.intercept))
