"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


def data_dir(scale: str) -> str:
    """Folder of one copy of the test tables (``sf0.01``, ``odd``, ...);
    skips the test when that copy is not there."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from tidetable.runtime import RECOMMENDED_CONF

    work = tempfile.mkdtemp(prefix="tidetable-tests-")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("tidetable-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
    )
    for key, value in RECOMMENDED_CONF.items():
        if key != "spark.sql.streaming.stateStore.providerClass":
            builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
