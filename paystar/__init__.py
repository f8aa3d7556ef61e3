"""An HR pay warehouse on Apache Spark: loading, SCD Type 2 merges, quality checks and reports."""

from paystar.schema import DEPARTMENT, DIMENSIONS, EMPLOYEE, JOB, LOCATION
from paystar.settings import Settings
from paystar.sources.inputs import Inputs
from paystar.sources.store import Store

__all__ = [
    "DEPARTMENT",
    "DIMENSIONS",
    "EMPLOYEE",
    "JOB",
    "LOCATION",
    "Inputs",
    "Settings",
    "Store",
]
