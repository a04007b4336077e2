import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from editlens.runtime import build_session
from editlens.sources import files
from editlens.sources.tables import Table, Version
from tests.awkward import generate_edge_case_tables
from tests.builders import write_data_folder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a non-UTC session, to expose time zone dependence, that retries failed tasks once."""
    settings = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("editlens-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def new_run(monkeypatch: pytest.MonkeyPatch):
    """Return a callable that makes existing files appear to come from an earlier process."""
    return lambda: monkeypatch.setattr(files, "_MADE_IN_THIS_RUN", set())


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch):
    """Return a context manager that fails a table version's commit after its rows are written."""

    @contextmanager
    def inject_commit_failure(table_name: str, version_number: int) -> Iterator[None]:
        original_publish = Table._publish

        def publish_or_fail(table: Table, version: Version) -> None:
            if (Path(table.path).name, version.number) == (table_name, version_number):
                raise InterruptedError("stopped for the test")
            original_publish(table, version)

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_publish", publish_or_fail)
            yield

    return inject_commit_failure
