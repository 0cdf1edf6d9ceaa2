"""Shared fixtures: one local Spark session and the test tables folder.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from paytally import session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="paytally-test-ck-", dir="/tmp")
    s = session.local_session("paytally-tests", cores=8, checkpoint_dir=ck)
    s.sparkContext.setLogLevel("ERROR")
    yield s
