"""Shared fixtures: one local Spark session, and the folders of the stored tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from fanpulse.session import builder

DATA = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    s = (
        builder("fanpulse-tests", master="local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="fanpulse-tests-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(DATA / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(DATA / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys, if present."""
    folder = DATA / "odd"
    if not folder.is_dir():
        pytest.skip("no odd-rows tables next to the scale factors")
    return str(folder)


@pytest.fixture()
def scratch() -> str:
    """A new folder for this test's files."""
    return tempfile.mkdtemp(prefix="fanpulse-test-")
