from __future__ import annotations

import contextlib
import os
from pathlib import Path

import pytest

from tests import datasets
from threadmill.operators import dictionary, joins, quantiles, ranking
from threadmill.session import build_session
from threadmill.sources.inputs import create_local_dataframe
from threadmill.sources.store import TableStore

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a large UTC offset to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Start in a temp directory so that Python workers cannot import the package, as on most clusters.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def dirty_dir(small_dir, tmp_path_factory) -> Path:
    return datasets.copy_with_dirty_data(small_dir, tmp_path_factory.mktemp("dirty"))


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "output"))


@pytest.fixture
def large_data_paths(spark, monkeypatch):
    """Lower every size threshold so that small inputs exercise the code paths for very large tables."""
    monkeypatch.setattr(ranking, "SLICE_ROWS", 20)
    monkeypatch.setattr(ranking, "SMALL_SUMMARY_BYTES", 0)
    monkeypatch.setattr(quantiles, "MAX_DISTINCT_IN_MEMORY", 3)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(dictionary, "MAX_INLINE_WORDS", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
