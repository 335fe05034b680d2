"""Shared fixtures: one local Spark session and the folders of stored test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from salesmart.session import build_session

    session = build_session("local[8]", shuffle_partitions=8, app_name="salesmart-tests")
    if session.sparkContext.getCheckpointDir() is None:
        configured = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="salesmart-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture()
def scratch(spark) -> str:
    """A new folder below the session's shared folder."""
    from salesmart.session import fresh_dir

    return fresh_dir(spark, "test")
