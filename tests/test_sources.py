"""Tests for CSV extracts, text lines, JSON exports and the shared folder."""

from __future__ import annotations

import csv
import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from paystar.sources.folders import materialize, get_shared_folder
from paystar.sources.inputs import STAR_EXTRACTS
from tests.support import rows


@pytest.fixture
def csv_dir(tmp_path) -> Path:
    for table in STAR_EXTRACTS:
        (tmp_path / f"{table}.csv").write_text("header\n")
    return tmp_path


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_shared_folder_defaults_to_warehouse_dir(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/sql"}
    )
    monkeypatch.delenv("PAYSTAR_LOCAL_DIR", raising=False)
    assert get_shared_folder(session) == "file:/sql/paystar"
    monkeypatch.setenv("PAYSTAR_LOCAL_DIR", "/elsewhere")
    assert get_shared_folder(session) == "/elsewhere"
