"""Validate sketches against exact results, and models against NumPy or held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from paystar import EMPLOYEE, JOB, warehouse
from paystar.models import mobility, pay, peers
from paystar.operators.spells import get_distinct_valid_spells
from paystar.plans import history, modelling, workforce
from paystar.plans.sql import load_query
from tests.support import row_multiset, connect_duckdb, make_df, rows, write_inputs

PAY_COLUMNS = {
    "job_id": "string",
    "region_name": "string",
    "tenure": "double",
    "salary": "double",
}


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module", params=["generated", "awkward"])
def either_dir(request, data_dir, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else data_dir


def run_reference_query(data_dir: str, query_name: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_query(query_name)).df()


def least_squares_fit(pdf: pd.DataFrame) -> np.ndarray:
    dummies = pd.get_dummies(pdf[["job_id", "region_name"]], dummy_na=True)
    design_matrix = np.column_stack([dummies.to_numpy(float), pdf["tenure"]])
    target = np.log(pdf["salary"].to_numpy(float))
    return np.exp(design_matrix @ np.linalg.lstsq(design_matrix, target, rcond=None)[0])


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, either_dir):
    facts = (
        run_reference_query(either_dir, "loaded_star")
        .eval("eur = total_compensation * rate")
        .dropna(subset="eur")
    )
    groups = dict(
        iter(facts.round({"eur": 5}).groupby(["year", "job_category"])["eur"])
    )
    estimates = rows(workforce.approx_compensation_quantiles(spark, either_dir))
    assert len(estimates) == len(groups)
    for year, category, fact_count, *quantiles in estimates:
        amounts = groups[year, category].to_numpy()
        assert fact_count == len(amounts) and quantiles == sorted(quantiles)
        for probability, estimate in zip(
            (0.1, 0.5, 0.9, 0.99), map(float, quantiles), strict=True
        ):
            assert estimate in amounts
            assert (amounts < estimate).mean() <= probability + 0.005
            assert (amounts <= estimate).mean() >= probability - 0.005


def test_approx_distinct_staff_is_within_five_percent(spark, either_dir):
    assignments = pd.concat(
        run_reference_query(either_dir, name)[["employee_id", "department_id"]]
        for name in ("load_job_history", "load_employee_dim")
    )
    with_locations = assignments.merge(
        run_reference_query(either_dir, "load_department_dim"), on="department_id"
    ).merge(run_reference_query(either_dir, "load_location_dim"), on="location_id")
    levels = {"location": "location_id", "region": "region_name", "all": "company"}
    exact_counts = {
        (level, str(group_key)): (len(employee_ids), employee_ids.nunique())
        for level, column in levels.items()
        for group_key, employee_ids in with_locations.assign(company="all").groupby(
            column
        )["employee_id"]
    }
    estimates = rows(history.approx_distinct_staff(spark, either_dir))
    assert len(estimates) == len(exact_counts)
    for level, group_key, assignment_count, employee_count in estimates:
        assert assignment_count == exact_counts[level, group_key][0]
        assert employee_count == pytest.approx(
            exact_counts[level, group_key][1], rel=0.05, abs=2
        )


def test_pay_equity_regression_matches_least_squares_fit(spark, either_dir):
    facts = run_reference_query(either_dir, "loaded_star").query(
        "year == 2024 and salary > 0"
    )
    facts = facts.assign(
        tenure=(pd.Timestamp("2024-12-31") - facts["hire_date"]).dt.days / 1000
    )
    expected = dict(zip(facts["employee_id"], least_squares_fit(facts), strict=True))
    fitted = modelling.pay_equity_regression(spark, either_dir).toPandas()
    actual = dict(zip(fitted["employee_id"], fitted["expected_salary"], strict=True))
    assert actual == pytest.approx(expected, rel=1e-9)
    for effect in ("job_id", "region_name"):
        assert (
            np.log(fitted["pay_ratio"]).groupby(fitted[effect]).mean().abs().max()
            < 1e-10
        )


@pytest.mark.parametrize(
    "records",
    [
        [("A", "North", 1.0, 10.0)],
        [
            ("A", "North", 0.1, 10.0),
            ("A", "South", 0.1, 20.0),
            ("A", "South", 0.1, 40.0),
        ],
        [("A", "North", 1.0, 10.0), ("A", "North", 2.0, 30.0), ("B", None, 3.0, 5.0)],
        [("A", "North", 1.0, 1.0), ("A", "South", 2.0, 9.0), ("B", "North", 1.0, 4.0)]
        * 3,
    ],
    ids=["one row", "constant tenure", "jobs share no region", "tenure follows region"],
)
def test_pay_model_handles_collinear_features(spark, records):
    df = make_df(spark, PAY_COLUMNS, records)
    scored = pay.PayModel.fit(df).score(df).toPandas()
    assert scored["expected_salary"].to_numpy() == pytest.approx(
        least_squares_fit(scored), rel=1e-9
    )


def test_unseen_job_and_region_fall_back_to_baseline_salary(spark):
    model = pay.PayModel.fit(
        make_df(spark, PAY_COLUMNS, [("A", "N", 1.0, 10.0), ("B", "S", 1.0, 40.0)])
    )
    scored = model.score(make_df(spark, PAY_COLUMNS, [("C", "E", 1.0, None)]))
    assert rows(scored, "expected_salary") == [(pytest.approx(20.0),)]


def test_starting_salary_model_beats_job_mean_without_target_leakage(spark, data_dir):
    predicted = (
        modelling.predict_starting_salary(spark, data_dir)
        .toPandas()
        .set_index("employee_id")
    )
    employees = run_reference_query(data_dir, "load_employee_dim").merge(
        run_reference_query(data_dir, "load_job_dim"), on="job_id"
    )
    training_set = employees.query("salary > 0 and hire_date < '2025-01-01'")
    assert (
        len(predicted) == len(employees.query("salary > 0")) - len(training_set) >= 500
    )

    train_log_salary = np.log(training_set["salary"])
    baseline = (
        predicted["job_id"]
        .map(train_log_salary.groupby(training_set["job_id"]).mean())
        .fillna(train_log_salary.mean())
    )
    actual = np.log(predicted["salary"].astype(float))
    mae = (np.log(predicted["predicted_salary"]) - actual).abs().mean()
    assert mae <= 0.8 * (baseline - actual).abs().mean()

    dimensions = warehouse.derive(spark, data_dir).dimensions()
    masked_salary = expr("if(year(hire_date) >= 2025 AND salary > 0, 1, salary)")
    masked_result = pay.predict_starting_salaries(
        {
            **dimensions,
            EMPLOYEE: dimensions[EMPLOYEE].withColumn("salary", masked_salary),
        },
        2025,
    )
    masked_predictions = dict(rows(masked_result, "employee_id", "predicted_salary"))
    assert masked_predictions == pytest.approx(
        predicted["predicted_salary"].to_dict(), rel=1e-12
    )


def test_mobility_model_meets_auc_threshold_without_target_leakage(spark, data_dir):
    scored = modelling.predict_internal_moves(spark, data_dir)
    pdf = scored.toPandas()
    n_positive = pdf["moved"].sum()
    n_negative = (~pdf["moved"]).sum()
    u_statistic = (
        pdf["probability"].rank()[pdf["moved"]].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert u_statistic / (n_positive * n_negative) >= 0.67
    assert pdf["probability"].mean() == pytest.approx(pdf["moved"].mean(), abs=0.04)

    source = warehouse.derive(spark, data_dir)
    spells_at_cutoff = get_distinct_valid_spells(source.inputs["job_history"]).where(
        "year(end_date) <= 2022"
    )
    scored_at_cutoff = mobility.move_probabilities(
        source.accepted(EMPLOYEE), source.loaded(JOB), spells_at_cutoff, 2022
    )
    assert row_multiset(scored_at_cutoff, "employee_id", "probability") == row_multiset(
        scored, "employee_id", "probability"
    )


def test_peer_groups_have_low_inertia_and_profiles_match_reference(spark, data_dir):
    clustered = modelling.department_peer_groups(spark, data_dir).toPandas()
    clustered = clustered.set_index("department_id").sort_index()
    employees = run_reference_query(data_dir, "load_employee_dim")
    employees = employees.merge(
        run_reference_query(data_dir, "load_department_dim"), on="department_id"
    )
    profiles = (
        employees.assign(
            days=(pd.Timestamp("2026-01-01") - employees["hire_date"]).dt.days
        )
        .groupby("department_id")
        .agg(
            headcount=("days", "size"),
            median_salary=("salary", "median"),
            mean_tenure=("days", "mean"),
        )
        .query("headcount >= 5")
    )
    assert list(clustered.index) == list(profiles.index)
    assert clustered[profiles.columns].to_numpy() == pytest.approx(profiles.to_numpy())

    features = clustered[profiles.columns].assign(
        headcount=np.log(clustered["headcount"])
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clustered["peer_group"]).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(features)), clustered["peer_group"] - 1
    ]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.45 * (features.to_numpy() ** 2).sum()


@pytest.mark.parametrize("departments", [1, 3])
def test_identical_departments_share_one_peer_group(spark, departments):
    columns = {
        "headcount": "bigint",
        "median_salary": "double",
        "mean_tenure": "double",
    }
    profiles = make_df(spark, columns, [(5, 10.0, 20.0)] * departments)
    assert row_multiset(peers.assign_peer_groups(profiles), "peer_group") == {
        (1,): departments
    }


@pytest.mark.parametrize(
    ("plan", "awkward_rows"),
    [
        (modelling.pay_equity_regression, 11),
        (modelling.predict_starting_salary, 2),
        (modelling.predict_internal_moves, 19),
        (modelling.department_peer_groups, 1),
        (history.approx_distinct_staff, 9),
    ],
)
def test_estimators_handle_small_and_empty_inputs(
    spark, awkward_dir, tmp_path, plan, awkward_rows
):
    small_df = plan(spark, awkward_dir)
    empty_df = plan(spark, write_inputs(tmp_path))
    pdf = small_df.toPandas()
    assert len(pdf) == awkward_rows and np.isfinite(pdf.select_dtypes("number")).all(
        axis=None
    )
    assert (empty_df.dtypes, rows(empty_df)) == (small_df.dtypes, [])
