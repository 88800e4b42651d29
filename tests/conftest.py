import os
from pathlib import Path

import pytest

from shelftally import build_session
from tests.support import offices, tables

# On tiny tables the optimizing JIT compiler costs more time than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session that mimics large-table plans: no auto-broadcast or AQE coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    rows = {**tables.generate_dirty_rows(seed=1), "workbook_files": offices.files()}
    return tables.write_tables(tmp_path_factory.mktemp("messy"), rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def example(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("example"), tables.make_example_rows()
    )
