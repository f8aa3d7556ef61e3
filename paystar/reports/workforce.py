"""Headcount and compensation reports by period, location and department."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, first, lit

from paystar.functions.currency import (
    REGION_CURRENCIES,
    Currencies,
    eur_rate,
    convert_to_eur,
)
from paystar.functions.labels import JOB_CATEGORIES, TENURE_BANDS
from paystar.functions.money import EUR_TOTAL_TYPE, sum_or_zero
from paystar.operators.relational import skew_safe_join
from paystar.operators.star import Star

_BAND_COLUMNS = ("under_1", "years_1_3", "years_4_6", "years_7_10", "over_10")


def payroll_trend_by_region(
    star: Star, currencies: Currencies = REGION_CURRENCIES
) -> DataFrame:
    """Return yearly headcount, hires, compensation and its year-over-year change per region."""
    yearly_df = (
        star.facts_with("region_name", "hire_date")
        .groupBy("region_name", "year")
        .agg(
            expr("count(*) AS headcount"),
            expr("count_if(year(hire_date) = year) AS hires"),
            sum_or_zero("total_compensation").alias("total_compensation"),
        )
    )
    prior_year_window = (
        Window.partitionBy("region_name").orderBy("year").rangeBetween(-1, -1)
    )
    prior_year_total = first("total_compensation").over(prior_year_window)
    return yearly_df.withColumns(
        {
            "total_eur": convert_to_eur("total_compensation", currencies),
            "change_from_prior": col("total_compensation") - prior_year_total,
        }
    )


def geography_compensation_rollup(
    star: Star, currencies: Currencies = REGION_CURRENCIES
) -> DataFrame:
    """Roll up yearly headcount and compensation in EUR by city, country, region and company.

    Facts with no total or exchange rate are counted in ``without_amount``. Subtotals are computed
    from the city-level aggregates, so each fact is summed once instead of four times.
    """
    geo_columns = ["region_name", "country_id", "city"]
    city_totals_df = star.totals(
        ["year", *geo_columns],
        facts=lit(1),
        unknown=expr("if(total_compensation IS NULL, 1, 0)"),
        local_total=col("total_compensation"),
    ).withColumn("rate", eur_rate(currencies))
    grouping_sets = [
        ["year", *geo_columns[:depth]] for depth in range(len(geo_columns) + 1)
    ]
    rollup_df = city_totals_df.groupingSets(grouping_sets, "year", *geo_columns).agg(
        expr("""CASE WHEN grouping(region_name) = 1 THEN 'all'
                    WHEN grouping(country_id) = 1 THEN 'region'
                    WHEN grouping(city) = 1 THEN 'country'
                    ELSE 'city' END AS level"""),
        expr("sum(facts) AS headcount"),
        sum_or_zero(expr("local_total * rate"), EUR_TOTAL_TYPE).alias("total_eur"),
        expr("sum(if(rate IS NULL, facts, unknown)) AS without_amount"),
    )
    return rollup_df.selectExpr(
        "year", "level", *geo_columns, "headcount", "total_eur", "without_amount"
    )


def tenure_band_mix(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Count employees per department and tenure band, including departments with no employees."""
    counts_df = employees.groupBy("department_id").agg(
        *(
            count_if(col("tenure_band") == band).alias(column)
            for column, band in zip(_BAND_COLUMNS, TENURE_BANDS, strict=True)
        ),
        expr("count(tenure_band) AS headcount"),
    )
    department_names_df = departments.select("department_id", "department_name")
    return department_names_df.join(counts_df, "department_id", "left").fillna(
        0, [*_BAND_COLUMNS, "headcount"]
    )


def hires_by_fiscal_quarter(
    employees: DataFrame, jobs: DataFrame, time_dim: DataFrame
) -> DataFrame:
    """Count hires per fiscal quarter and job category, including quarters with no hires.

    ``hired_to_date`` is a running total that includes hires before the start of the calendar. Its
    window processes one row per quarter and category, regardless of the number of employees.
    """
    quarter_columns = ["fiscal_year", "fiscal_quarter"]
    categories_df = jobs.select("job_id", "job_category")
    hires_df = skew_safe_join(employees, categories_df, "job_id").selectExpr(
        "year(hire_date) AS fiscal_year",
        "quarter(hire_date) AS fiscal_quarter",
        "job_category",
        "1 AS hires",
        "false AS is_reported",
    )
    quarter_spine_df = (
        time_dim.select(*quarter_columns)
        .distinct()
        .withColumn("job_category", explode(lit(list(JOB_CATEGORIES))))
        .join(
            categories_df.select("job_category").distinct(), "job_category", "left_semi"
        )
        .selectExpr("*", "0 AS hires", "true AS is_reported")
    )
    counts_df = (
        hires_df.unionByName(quarter_spine_df)
        .groupBy(*quarter_columns, "job_category")
        .agg(expr("sum(hires) AS hires"), expr("any(is_reported) AS is_reported"))
    )
    running_total = F.sum("hires").over(
        Window.partitionBy("job_category").orderBy(*quarter_columns)
    )
    return (
        counts_df.withColumn("hired_to_date", running_total)
        .filter("is_reported")
        .drop("is_reported")
    )


def hiring_calendar(employees: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Add a daily ``hires`` count to the time dimension, for slicing by week or weekday."""
    hires_df = employees.groupBy(col("hire_date").alias("dates")).agg(
        expr("count(*) AS hires")
    )
    calendar_df = time_dim.join(hires_df, "dates", "left")
    return calendar_df.selectExpr(*time_dim.columns, "coalesce(hires, 0) AS hires")
