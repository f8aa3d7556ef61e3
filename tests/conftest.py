"""Shared fixtures for the Spark session, input directories and stores."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from paystar import DIMENSIONS, Store, warehouse
from paystar.session import get_spark_session
from tests import awkward_company
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = get_spark_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # This zone had DST transitions at midnight, which exposes any time zone dependence.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the generated datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward_company.TABLES)


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, awkward_dir: str) -> warehouse.DerivedWarehouse:
    return warehouse.derive(spark, awkward_dir)


@pytest.fixture(scope="session")
def loaded_store(spark: SparkSession, awkward: warehouse.DerivedWarehouse) -> Store:
    """A store loaded with the edge-case dataset. Tests must not modify it."""
    store = Store(spark)
    warehouse.load(store, awkward)
    return store


@pytest.fixture(scope="session")
def merged_store(spark: SparkSession, awkward: warehouse.DerivedWarehouse) -> Store:
    """The edge-case dataset, loaded (version 1) and merged (version 2). Must not be modified."""
    store = Store(spark)
    warehouse.seed(store, awkward, staging=DIMENSIONS)
    warehouse.merge(store)
    return store


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def executed(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list:
    """Record every DataFrame that is written or collected during the test."""
    executed_dfs = []

    def spy_on(cls: type, method_name: str) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            executed_dfs.append(self._df if cls is DataFrameWriter else self)
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(type(spark.range(0)), "collect")
    for method_name in ("save", "saveAsTable", "parquet"):
        spy_on(DataFrameWriter, method_name)
    return executed_dfs
