"""Cluster departments into peer groups by size, pay and tenure."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, datediff, expr, lit, log, stddev_pop

from paystar.operators.running import amount_at_position, compute_amount_positions
from paystar.sources.folders import materialize


def department_profiles(
    employees: DataFrame, departments: DataFrame, as_of: date, min_headcount: int = 5
) -> DataFrame:
    """Return headcount, exact median monthly salary and mean tenure in days per department.

    Departments with fewer than ``min_headcount`` employees are excluded.
    """
    assigned_df = employees.filter("department_id IS NOT NULL")
    stats_df = assigned_df.groupBy("department_id").agg(
        expr("count(*) AS headcount"),
        avg(datediff(lit(as_of), "hire_date")).alias("mean_tenure"),
    )
    middle_pair_sum = amount_at_position(
        "salary", "group_size / 2"
    ) + amount_at_position("salary", "(group_size + 1) / 2")
    medians_df = (
        compute_amount_positions(assigned_df, ["department_id"], "salary")
        .groupBy("department_id")
        .agg((middle_pair_sum / 2).cast("double").alias("median_salary"))
    )
    return (
        stats_df.filter(col("headcount") >= min_headcount)
        .join(medians_df, "department_id")
        .join(departments, "department_id", "left_semi")
        .select("department_id", "headcount", "median_salary", "mean_tenure")
    )


def assign_peer_groups(
    profiles: DataFrame, num_groups: int = 6, seed: int = 1
) -> DataFrame:
    """Add a ``peer_group`` from 1 to ``num_groups`` using k-means on the standardized profiles.

    Headcount is log-transformed so that the largest departments do not each form their own cluster.
    """
    profiles = materialize(profiles)
    features = [col("median_salary"), col("mean_tenure"), log("headcount")]
    moments = profiles.select(*(array(avg(c), stddev_pop(c)) for c in features)).first()
    scaled_features = [
        (c - mean) / stddev for c, (mean, stddev) in zip(features, moments) if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("peer_group", lit(1))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    clustered_df = (
        KMeans(k=num_groups, seed=seed, maxIter=100, tol=0.01)
        .fit(features_df)
        .transform(features_df)
    )
    return clustered_df.selectExpr(*profiles.columns, "prediction + 1 AS peer_group")
