"""Shared fixtures: one local Spark session for the whole run, and the
folders of the test tables (taken from TEST_DATA_DIR)."""

from __future__ import annotations

import os
import tempfile

import pytest

from duowiki import get_session, use_checkpoint_dir


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[8]", 8, extra={
        "spark.driver.memory": "8g", "spark.ui.showConsoleProgress": "false"})
    use_checkpoint_dir(session, tempfile.mkdtemp(prefix="duowiki-test-ck-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="duowiki-test-", dir="/tmp")
