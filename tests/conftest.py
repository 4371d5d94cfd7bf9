from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from mailtide.session import get_session
from tests import datasets


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Tests run many tiny jobs, for which the JVM's optimising JIT compiler costs more than it saves.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
    )
    os.environ.setdefault("JAVA_TOOL_OPTIONS", jvm_options)
    session = get_session(local_cores=4, memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return datasets.copy_with_edge_cases(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return datasets.copy_with_empty_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("empty")
    )
