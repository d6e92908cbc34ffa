from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import write_landing_tables, write_warehouse
from wardlight.session import get_session

# The tests run thousands of tiny jobs, so the JVM's optimising JIT compiler only adds overhead.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir) -> Path:
    return data_dir / "sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_dir) -> Path:
    return data_dir / "sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    input_dir = tmp_path_factory.mktemp("awkward")
    write_warehouse(input_dir, awkward.visits(), awkward.DIMENSIONS)
    return write_landing_tables(input_dir, awkward.deliveries())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return write_landing_tables(write_warehouse(tmp_path_factory.mktemp("empty")), {})


@pytest.fixture
def folder(request) -> Path:
    """Resolve the input directory fixture named through indirect parametrisation."""
    return request.getfixturevalue(request.param)
