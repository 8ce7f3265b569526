"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder containing the sample data for each scale factor."""

import os
from pathlib import Path

import pytest

from tests import awkward_data
from wattvane.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        # Use a time zone with DST to expose unintended dependencies on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Dummy credential for the live source tests.
        "spark.executorEnv.WATTVANE_TEST_KEY": "made-up-key/123",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("awkward")
    awkward_data.write(folder)
    return folder
