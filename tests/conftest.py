"""Shared test fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pomona.session import checkpoint_dir


def tables(scale: str) -> str:
    """A folder of test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    root = os.environ["TEST_DATA_DIR"]
    path = Path(root) / scale
    if not path.exists():
        pytest.skip(f"no {scale} tables under {root}")
    return str(path)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pomona-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pomona-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    if checkpoint_dir(session) is None:
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoint")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
