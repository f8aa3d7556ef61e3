"""Tests that compare SQL-expressible corpus jobs with their reference queries in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from paystar.llm import queries
from paystar.plans.sql import load_query


@pytest.mark.parametrize(
    "name", sorted(path.stem for path in queries.SQL_FOLDER.glob("*.sql"))
)
def test_job_matches_reference_sql(spark, data_root, name):
    data_dir = data_root / "sf0.001"
    result = getattr(queries, name)(spark, str(data_dir)).toArrow()
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        actual = connection.from_arrow(result)
        expected = connection.sql(load_query(name, queries.SQL_FOLDER))
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert sorted(actual.fetchall()) == sorted(expected.fetchall())
