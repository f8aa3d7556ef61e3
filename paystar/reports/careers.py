"""Reports on employee assignments over time, based on the job history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    hll_sketch_agg,
    least,
    lit,
    struct,
    year,
)

from paystar.functions.dates import explode_range
from paystar.operators.calendar import Calendar
from paystar.operators.relational import skew_safe_join
from paystar.operators.spells import career_ordering

# 2^14 registers give a standard error below 1%. Small sketches stay sparse and nearly exact.
_SKETCH_SIZE_LOG2 = 14


def department_transfers(employees: DataFrame, job_history: DataFrame) -> DataFrame:
    """Return each employee's transfers between departments, numbered by ``move_no``.

    Uses the job history records with a non-null department, followed by the current department.
    """
    history_df = job_history.filter("department_id IS NOT NULL").selectExpr(
        "employee_id", "start_date", "end_date", "department_id"
    )
    ordering = career_ordering("department_id")
    sentinel_date = "DATE '+10000-01-01'"
    current_df = employees.selectExpr(
        "employee_id",
        f"{sentinel_date} AS start_date",
        f"{sentinel_date} AS end_date",
        "department_id",
    )
    positions_df = ordering.max_before(
        history_df.distinct().unionByName(current_df), "post", struct(*ordering.order)
    )
    matched_df = positions_df.filter(f"post_overall.start_date = {sentinel_date}")
    transfers_df = matched_df.filter("post_before.department_id <> department_id")
    return ordering.sum_before(transfers_df, "moves", lit(1)).selectExpr(
        "employee_id",
        "CAST(moves_before + 1 AS int) AS move_no",
        "post_before.department_id AS from_department_id",
        "department_id AS to_department_id",
        "post_before.end_date AS left_on",
    )


def job_history_gaps_overlaps(job_history: DataFrame) -> DataFrame:
    """Return periods that do not start the day after the employee's latest preceding end date.

    ``days`` is the number of uncovered days for a ``gap``, or overlapping days for an ``overlap``.
    """
    periods_df = job_history.select("employee_id", "start_date", "end_date")
    coverage_df = career_ordering().max_before(
        periods_df.distinct(), "end", col("end_date")
    )
    return coverage_df.filter("datediff(start_date, end_before) <> 1").selectExpr(
        *periods_df.columns,
        "end_before AS covered_until",
        "if(start_date > end_before, 'gap', 'overlap') AS kind",
        """if(start_date > end_before,
              datediff(start_date, end_before) - 1,
              datediff(least(end_date, end_before), start_date) + 1) AS days""",
    )


def department_headcount_history(
    employees: DataFrame, job_history: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the point-in-time headcount per department as of each 31 December.

    The baseline counts employees in their current department, aggregated by hire-year cohort.
    Only year-ends covered by the job history are then corrected per employee, using the covering
    record with the latest start date.
    """
    first_year = lit(calendar.first_year)
    last_year = lit(calendar.last_year)
    hires_df = employees.selectExpr(
        "employee_id", "department_id", "year(hire_date) AS hire_year"
    )
    cohorts_df = hires_df.groupBy("department_id", "hire_year").count()
    baseline_df = cohorts_df.select(
        explode_range(greatest("hire_year", first_year), last_year).alias("year"),
        "department_id",
        col("count").alias("headcount"),
        lit(0).alias("from_history"),
    )

    covered_year_ends = explode_range(
        greatest(year("start_date"), first_year),
        least(expr("year(date_add(end_date, 1)) - 1"), last_year),
    )
    year_end_df = (
        job_history.filter("department_id IS NOT NULL")
        .withColumn("year", covered_year_ends)
        .groupBy("employee_id", "year")
        .agg(
            expr(
                "min(struct(-unix_date(start_date), department_id)).department_id AS back_then"
            )
        )
    )
    corrections_df = (
        year_end_df.join(hires_df, "employee_id")
        .filter("hire_year <= year")
        .selectExpr(
            "year",
            "stack(2, back_then, 1, 1, department_id, -1, 0)"
            " AS (department_id, headcount, from_history)",
        )
    )
    return (
        baseline_df.unionByName(corrections_df)
        .groupBy("year", "department_id")
        .agg(
            expr("sum(headcount) AS headcount"),
            expr("sum(from_history) AS from_history"),
        )
        .filter("department_id IS NOT NULL AND headcount > 0")
    )


def approx_distinct_staff(
    employees: DataFrame,
    job_history: DataFrame,
    departments: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Estimate the all-time distinct employee count per location, per region and company-wide.

    ``assignments`` is exact. ``people`` is estimated from one HyperLogLog sketch per location;
    higher levels merge those sketches instead of rescanning the rows.
    """
    assignments_df = job_history.select("employee_id", "department_id").unionByName(
        employees.select("employee_id", "department_id")
    )
    department_locations_df = skew_safe_join(
        departments.select("department_id", "location_id"),
        locations.select("location_id", "region_name"),
        "location_id",
    )
    sketches_df = (
        skew_safe_join(assignments_df, department_locations_df, "department_id")
        .groupBy("location_id", "region_name")
        .agg(
            expr("count(*) AS assignments"),
            hll_sketch_agg("employee_id", _SKETCH_SIZE_LOG2).alias("sketch"),
        )
    )
    levels_df = sketches_df.selectExpr(
        "stack(3, 'location', CAST(location_id AS string), 'region', region_name, 'all', 'all')"
        " AS (level, place)",
        "assignments",
        "sketch",
    )
    return levels_df.groupBy("level", "place").agg(
        expr("sum(assignments) AS assignments"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS people"),
    )
