"""Shared fixtures for the Spark session and test data directories."""

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import FORCE_SKEW_CONF, settings
from varve.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "varve-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            # Queries on tiny tables finish long before the JVM's optimizing JIT would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["even keys", "hot keys"])
def either_plan(request, spark):
    """Run a test with the default plan, then with skew handling forced for every repeated key."""
    with settings(spark, FORCE_SKEW_CONF if request.param == "hot keys" else {}):
        yield


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=7)
    return str(data_dir)
