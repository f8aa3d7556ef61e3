"""Parse and validate job history. A spell is a completed assignment with a start and end date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from paystar.functions.parsing import iso_date
from paystar.operators.running import Ordering
from paystar.operators.screening import any_null, first_failure_reason


def get_valid_spells(job_history: DataFrame) -> DataFrame:
    """Return the parsed valid spells, including duplicates, with their duration in ``days``.

    Jobs that are unaffected by duplicates can use this to avoid a shuffle. ``inline`` emits zero
    or one spell per row; a filter would be pushed down and repeat the parsing for every rule.
    """
    spell_expr = """struct(
        employee_id, first_day AS start_date, last_day AS end_date, job_id, department_id,
        datediff(last_day, first_day) + 1 AS days
    )"""
    return _validate_spells(job_history).selectExpr(
        f"inline(if(reason IS NULL, array({spell_expr}), NULL))"
    )


def get_distinct_valid_spells(job_history: DataFrame) -> DataFrame:
    """Return the deduplicated valid spells. Overlaps are kept and foreign keys are not checked."""
    return get_valid_spells(job_history).distinct()


def get_rejected_spells(job_history: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, each with its ``reason``."""
    return (
        _validate_spells(job_history)
        .filter("reason IS NOT NULL")
        .drop("first_day", "last_day")
    )


def career_ordering(*tiebreakers: str) -> Ordering:
    """Return the ordering of each employee's spells by start date, end date and ``tiebreakers``.

    A placeholder employee ID can cause arbitrary skew, so spells are split into blocks by start
    date.
    """
    return Ordering(
        ["employee_id"], ["start_date", "end_date", *tiebreakers], col("start_date")
    )


def _validate_spells(job_history: DataFrame) -> DataFrame:
    parsed_dates = {
        "first_day": iso_date(col("start_date")),
        "last_day": iso_date(col("end_date")),
    }
    rules = {
        "missing": any_null(["employee_id", "start_date", "end_date"]),
        "bad_date": any_null(parsed_dates),
        "reversed": expr("last_day < first_day"),
    }
    return job_history.withColumns(parsed_dates).withColumn(
        "reason", first_failure_reason(rules)
    )
