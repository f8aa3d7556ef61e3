"""Tenure band and job category labels, assigned when a dimension version is created."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from paystar.functions.dates import has_completed_years

# Minimum completed years of service for each tenure band.
TENURE_BANDS = {
    "Less than 1 year": 0,
    "1-3 years": 1,
    "4-6 years": 4,
    "7-10 years": 7,
    "10+ years": 11,
}

# Job title keywords for each category, in order of precedence.
CATEGORY_KEYWORDS = {
    "Management": ("President", "Manager"),
    "Technical/Professional": ("Programmer", "Accountant", "Representative"),
    "Clerical/Support": ("Assistant", "Clerk"),
}
OTHER_CATEGORY = "Other"
JOB_CATEGORIES = (*CATEGORY_KEYWORDS, OTHER_CATEGORY)

LABEL_VALUES = {"tenure_band": tuple(TENURE_BANDS), "job_category": JOB_CATEGORIES}


def tenure_band(hire_date: Column, as_of: Column) -> Column:
    """Return the tenure band at ``as_of``. Future hires get the lowest band; null stays null."""
    lowest_band, *higher_bands = TENURE_BANDS
    band_cases = [
        when(has_completed_years(hire_date, TENURE_BANDS[band], as_of), band)
        for band in reversed(higher_bands)
    ]
    return coalesce(*band_cases, when(hire_date.isNotNull(), lowest_band))


def job_category(title: Column) -> Column:
    """Return the first category with a keyword anywhere in the title, ignoring ASCII case."""
    category_cases = [
        when(title.rlike("(?i)" + "|".join(keywords)), category)
        for category, keywords in CATEGORY_KEYWORDS.items()
    ]
    return coalesce(*category_cases, lit(OTHER_CATEGORY))
