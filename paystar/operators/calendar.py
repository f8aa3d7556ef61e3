"""The calendar dimension."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paystar.functions.dates import date_id
from paystar.functions.keys import time_key
from paystar.schema import TIME_KEY


def date_spine(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per day in the inclusive date range, in the column ``dates``."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.selectExpr(
        f"date_add(DATE '{start_date.isoformat()}', CAST(id AS int)) AS dates"
    )


def add_calendar_attributes(dates_df: DataFrame) -> DataFrame:
    """Derive the time key and calendar attributes from the ``dates`` column.

    ISO week numbers are paired with the calendar year, so 2024-12-31 is in week 1 of 2024. The
    fiscal year is the calendar year.
    """
    keyed_df = dates_df.withColumns(
        {TIME_KEY: time_key(date_id("dates")), "time_id": date_id("dates")}
    )
    return keyed_df.selectExpr(
        TIME_KEY,
        "time_id",
        "dates",
        "year(dates) AS year",
        "quarter(dates) AS quarter",
        "month(dates) AS month",
        "weekofyear(dates) AS week",
        "day(dates) AS day",
        "date_format(dates, 'EEEE') AS day_of_week",
        "year(dates) AS fiscal_year",
        "quarter(dates) AS fiscal_quarter",
    )


def year_ends(time_dim: DataFrame) -> DataFrame:
    """Return the rows for 31 December, the date that each year's facts reference."""
    return time_dim.filter("month = 12 AND day = 31")


@dataclass(frozen=True)
class Calendar:
    """The date range of a calendar dimension: every day from ``first_year`` to ``last_year``."""

    first_year: int
    last_year: int

    def __post_init__(self) -> None:
        if not 1000 <= self.first_year <= self.last_year <= 9999:
            raise ValueError(
                f"not a range of four-digit years: {self.first_year}-{self.last_year}"
            )

    @classmethod
    def of(cls, time_dim: DataFrame) -> Calendar | None:
        """Return the year range of a stored calendar dimension, or ``None`` if it is empty."""
        first_year, last_year = (
            year_ends(time_dim).selectExpr("min(year)", "max(year)").first()
        )
        return None if first_year is None else cls(first_year, last_year)

    def time_dim(self, spark: SparkSession) -> DataFrame:
        """Build the calendar dimension for this year range."""
        start_date = date(self.first_year, 1, 1)
        end_date = date(self.last_year, 12, 31)
        return add_calendar_attributes(date_spine(spark, start_date, end_date))
