"""Shared fixtures: one local Spark session and the folder of captured tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from listing_lake.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and odd table folders")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="listing-lake-tests-")
    session = build_session(
        "local[8]",
        "listing_lake_tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def sf_large() -> str:
    return os.path.join(data_root(), "sf0.1")
