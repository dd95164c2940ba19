import os
from pathlib import Path

import pytest

from roomair.session import build_session
from roomair.settings import NOW_ENV_VAR
from roomair.sources.store import Store
from roomair.sources.table import Layout
from tests.awkward import make_edge_case_rows
from tests.builders import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # Results must not depend on the session or JVM time zone, so use zones with DST for both.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.extraJavaOptions": "-Duser.timezone=Europe/London",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def pinned_now(monkeypatch):
    """Freeze the jobs' current time at the end time the SQL statements use for open-ended placements."""
    monkeypatch.setenv(NOW_ENV_VAR, "2021-10-31T02:00:00Z")


@pytest.fixture
def real_now(pinned_now, monkeypatch):
    monkeypatch.delenv(NOW_ENV_VAR)


@pytest.fixture(scope="session")
def test_data():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(test_data, tmp_path_factory):
    """Write the smallest sample dataset plus all edge-case rows and return its directory."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"),
        make_edge_case_rows(),
        base=test_data / "sf0.001",
    )


@pytest.fixture
def dataset(tmp_path_factory):
    """Provide a factory that writes rows as a dataset and returns its directory. Omitted tables are empty."""
    return lambda **tables: write_dataset(tmp_path_factory.mktemp("data"), tables)


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins so queries are planned as they would be for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"), Layout(period_hours=1, buckets=2))
