"""Shared fixtures: one local Spark session per test run, a fresh warehouse, the data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from wavelens.session import WAREHOUSE_CONF, local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="wavelens-tests", cores=8, shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session.conf.set(WAREHOUSE_CONF, f"{scratch}/warehouse")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the data folders")
    return path
