"""Shared fixtures: one local Spark session and the test data folder.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 data
roots (and the small 'odd' copy with nulls and repeats).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from marketlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marketlake-tests-")
    session = build_session("local[4]", "marketlake-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch})
    session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_root(data_dir) -> str:
    """The small copy of the tables with nulls, repeated rows and keys."""
    odd = os.path.join(data_dir, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_dir, "sf0.001")
