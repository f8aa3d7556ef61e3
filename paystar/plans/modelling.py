"""Fit statistical models and apply them to the loaded extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystar.models import mobility, pay, peers
from paystar.operators.spells import get_distinct_valid_spells
from paystar.schema import DEPARTMENT, EMPLOYEE, JOB
from paystar.warehouse import derive


def pay_equity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each salary's residual from a regression on job, region and tenure."""
    return pay.pay_equity(derive(spark, data_dir).star())


def predict_starting_salary(
    spark: SparkSession, data_dir: str, first_recent_year: int = 2025
) -> DataFrame:
    """Predict a monthly salary for each recent hire, using a model trained on earlier hires."""
    return pay.predict_starting_salaries(
        derive(spark, data_dir).dimensions(), first_recent_year
    )


def predict_internal_moves(
    spark: SparkSession, data_dir: str, year: int = 2022
) -> DataFrame:
    """Predict each employee's probability of an internal move in the three years after ``year``."""
    source = derive(spark, data_dir)
    spells_df = get_distinct_valid_spells(source.inputs["job_history"])
    return mobility.move_probabilities(
        source.accepted(EMPLOYEE), source.loaded(JOB), spells_df, year
    )


def department_peer_groups(
    spark: SparkSession, data_dir: str, groups: int = 6
) -> DataFrame:
    """Cluster departments by size, pay and tenure for peer comparison."""
    source = derive(spark, data_dir)
    profiles_df = peers.department_profiles(
        source.accepted(EMPLOYEE),
        source.accepted(DEPARTMENT),
        source.settings.loaded_at.date(),
    )
    return peers.assign_peer_groups(profiles_df, groups)
