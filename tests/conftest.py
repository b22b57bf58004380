"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from funnelspark.session import build_session
from funnelspark.sources.folder import Folder
from funnelspark.sources.table import Table
from tests.odd_sources import generate_edge_case_tables
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with DST, which must not affect any result."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Most code runs only once in tests, so using just the C1 JIT compiler is fastest.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("funnelspark-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder with the sample data at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_dir(tmp_path: Path) -> str:
    return str(tmp_path / "ware house")


@pytest.fixture
def table(spark: SparkSession, warehouse_dir: str) -> Table:
    """Return a handle to a table that doesn't exist yet."""
    return Table(spark, f"{warehouse_dir}/table")


@pytest.fixture
def stop_at_commit(monkeypatch: pytest.MonkeyPatch):
    """Inject a one-time failure just before or just after a given table commit."""
    original_publish = Folder.publish_text

    def inject_failure(table_name: str, version: int, committed: bool = False) -> None:
        def failing_publish(folder: Folder, name: str, text: str) -> None:
            if not f"{folder.path}/{name}".endswith(
                f"/{table_name}/versions/{version:010d}.json"
            ):
                return original_publish(folder, name, text)
            monkeypatch.setattr(Folder, "publish_text", original_publish)
            if committed:
                original_publish(folder, name, text)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Folder, "publish_text", failing_publish)

    return inject_failure


@pytest.fixture
def set_conf(spark: SparkSession):
    """Override session settings for the duration of one test."""
    original_values = {}

    def override(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
