"""Benchmark pay against job salary bands, peer groups and the whole company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, lit, percentile_approx

from paystar.functions.currency import REGION_CURRENCIES, Currencies, convert_to_eur
from paystar.operators.relational import skew_safe_join
from paystar.operators.running import amount_at_position, compute_amount_positions
from paystar.operators.star import Star
from paystar.sources.folders import materialize

_QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}
_ALL_COMPANY_LABEL = "*"


def band_breach_side() -> Column:
    """Return ``below`` or ``above`` if ``salary`` is outside ``min_salary`` to ``max_salary``."""
    return expr(
        "CASE WHEN salary < min_salary THEN 'below' WHEN salary > max_salary THEN 'above' END"
    )


def salary_band_breaches(employees_df: DataFrame, jobs_df: DataFrame) -> DataFrame:
    """List employees paid outside their job's band, with the breach ``side`` and ``distance``."""
    bands_df = jobs_df.select("job_id", "min_salary", "max_salary")
    joined_df = skew_safe_join(
        employees_df.select("employee_id", "job_id", "salary"), bands_df, "job_id"
    )
    distance_expr = "if(side = 'below', min_salary - salary, salary - max_salary)"
    breaches_df = joined_df.withColumn("side", band_breach_side()).filter(
        "side IS NOT NULL"
    )
    return breaches_df.selectExpr(
        "*", f"CAST({distance_expr} AS decimal(9,2)) AS distance"
    )


def pay_percentiles_by_job(star: Star) -> DataFrame:
    """Compute exact, non-interpolated salary quartiles per job and region for the latest year."""
    group_cols = ["job_id", "region_name"]
    positions_df = compute_amount_positions(
        star.facts_with(*group_cols, year=star.latest_year), group_cols, "salary"
    )
    return positions_df.groupBy(*group_cols).agg(
        expr("sum(copies) AS headcount"),
        expr("min(salary) AS lowest"),
        *(
            amount_at_position("salary", f"group_size * 0.{p}").alias(f"p{p}")
            for p in (25, 50, 75)
        ),
        expr("max(salary) AS highest"),
    )


def company_pay_rank(
    star: Star, currencies: Currencies = REGION_CURRENCIES
) -> DataFrame:
    """Rank employees by latest compensation in EUR, company-wide and within their job category.

    Ties share a rank and leave gaps, as in SQL ``RANK``. Ranks are computed per distinct amount and
    joined back to avoid sorting all employees in a single task.
    """
    facts_df = _get_facts_in_eur(star, star.latest_year, currencies)
    pay_df = materialize(
        facts_df.selectExpr("employee_id", "job_category", "total_eur")
    )
    scope_col = explode(array("job_category", lit(_ALL_COMPANY_LABEL)))
    positions_df = compute_amount_positions(
        pay_df.withColumn("scope", scope_col), ["scope"], "total_eur"
    )
    rank_expr = "group_size - smaller - copies + 1"
    ranks_df = positions_df.selectExpr(
        "scope AS job_category",
        "total_eur",
        f"max(if(scope = '{_ALL_COMPANY_LABEL}', {rank_expr}, NULL)) OVER (PARTITION BY total_eur)"
        " AS company_rank",
        f"{rank_expr} AS category_rank",
    )
    return skew_safe_join(pay_df, ranks_df, "job_category", "total_eur")


def approx_compensation_quantiles(
    star: Star, rank_error: float = 0.001, currencies: Currencies = REGION_CURRENCIES
) -> DataFrame:
    """Estimate quantiles of compensation in EUR per year and job category with mergeable sketches.

    Each quantile is an observed value whose rank is off by at most ``rank_error`` * group size.
    """
    quantiles_col = percentile_approx(
        "total_eur", list(_QUANTILES.values()), round(1 / rank_error)
    )
    aggregated_df = (
        _get_facts_in_eur(star, None, currencies)
        .groupBy("year", "job_category")
        .agg(expr("count(*) AS fact_rows"), quantiles_col.alias("quantiles"))
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)
    ]
    return aggregated_df.selectExpr(
        "year", "job_category", "fact_rows", *quantile_exprs
    )


def _get_facts_in_eur(
    star: Star, year: int | None, currencies: Currencies
) -> DataFrame:
    """Return the facts with a non-null ``total_eur``, enriched with their job category."""
    enriched_df = star.describe(star.rows, "job_category", "region_name")
    converted_df = enriched_df.withColumn(
        "total_eur", convert_to_eur("total_compensation", currencies)
    )
    return star.with_rows(converted_df.filter("total_eur IS NOT NULL")).facts_with(
        year=year
    )
