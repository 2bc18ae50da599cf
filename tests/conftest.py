"""Shared fixtures: one local Spark session and the dataset folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketgraph.session import local_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="marketgraph-test-ckpt-")
    session = local_session("marketgraph-tests", cores=4, shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": checkpoints,
                                  "spark.sql.adaptive.coalescePartitions.enabled": "true"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 dataset folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir():
    """A new scratch folder for one test."""
    return tempfile.mkdtemp(prefix="marketgraph-test-")
