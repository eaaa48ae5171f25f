"""Shared fixtures: a local session and the folders of test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders (and the small ``odd`` folder of awkward rows).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tillhouse.session import build_session


def _data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return folder


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tillhouse-tests",
        master="local[*]",
        shuffle_partitions=8,
        extra={"spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tillhouse-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


def folder_for(name: str) -> str:
    path = os.path.join(_data_dir(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables in {path}")
    return path


@pytest.fixture(scope="session")
def small_folder() -> str:
    return folder_for("sf0.001")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return folder_for("odd")
