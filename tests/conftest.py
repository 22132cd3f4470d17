"""Shared fixtures for the Spark session and sample extracts."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from rowgraft.io.tables import create_literal_table
from rowgraft.session import build_session
from tests.untidy import write_dirty_extract

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "rowgraft-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample extracts for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_extract(samples: Path) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def small_extract(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_extract(samples: Path) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def untidy_extract(tiny_extract: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("untidy")
    write_dirty_extract(Path(tiny_extract), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_table(spark, rows, schema)


@pytest.fixture(params=["small tables", "large tables"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice, with and without broadcast joins."""
    if request.param == "large tables":
        request.getfixturevalue("no_broadcast")


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that small inputs use the cluster-scale plans."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
