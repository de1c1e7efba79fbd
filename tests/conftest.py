"""Shared fixtures: one local Spark session, the test-data folder and a
DuckDB connection with every table of a scale registered as a view."""

from __future__ import annotations

import os

import pytest
from rowcompare import assert_same_rows, duck_for

from tessera.session import local_session

__all__ = ["assert_same_rows", "duck_for"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="tessera-tests")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck01(sf01):
    return duck_for(sf01)
