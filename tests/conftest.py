"""Shared test fixtures.

Set `TEST_DATA_DIR` to the sample data folder and, optionally, `TEST_SAMPLE` to a scale factor.
"""

import os
from pathlib import Path

import pytest

from tallyweir.scaling.frames import GROUP_LIMIT_SETTING
from tallyweir.session import build_session
from tests.support import tangled
from tests.support.data import Dataset, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Tests run many plans once each, so limiting the JIT to the C1 compiler is faster.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "3",
        # A time zone with daylight saving exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(sample_folder):
    """Realistic sample dataset."""
    return Dataset(sample_folder / os.environ.get("TEST_SAMPLE", "sf0.01"))


@pytest.fixture(scope="session")
def large_sample(sample_folder):
    """Realistic dataset with enough labels to evaluate a model on rare cases."""
    return Dataset(sample_folder / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Small edge-case dataset with many ties, nulls, boundary values and malformed strings."""
    return Dataset.write(
        tmp_path_factory.mktemp("odd"), tangled.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Dataset in which every table is empty."""
    return Dataset.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def data(request):
    """Parametrise a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_tasks(spark):
    """Lower the per-task row limit so that small inputs exercise the large-group code paths."""
    settings = {
        GROUP_LIMIT_SETTING: "24",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
