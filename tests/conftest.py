from __future__ import annotations

from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from martwright.session import build_session
from martwright.warehouse import Warehouse
from tests.messy_tables import generate_messy_tables
from tests.support import write_raw_tables

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose any dependence on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def messy_data(spark, tmp_path_factory):
    """Write small raw tables with nulls, ties, duplicates and boundary values, and return their directory."""
    return write_raw_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )
