"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest

from snapfold.session import build_session


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app_name="snapfold-tests",
                            extra={"spark.python.worker.reuse": "true"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="snapfold-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


def landed(spark, files):
    """A landed-files DataFrame from (file_name, payload) pairs, landing one second apart."""
    rows = []
    t0 = datetime(2024, 3, 1, tzinfo=timezone.utc).timestamp()
    for i, item in enumerate(files):
        name, payload = item[0], item[1]
        at = item[2] if len(item) > 2 else datetime.fromtimestamp(t0 + i, tz=timezone.utc)
        rows.append((f"landing/{name}#{i}", name, at, payload))
    return spark.createDataFrame(rows, "path string, file_name string, landed_at timestamp, "
                                       "payload string")
