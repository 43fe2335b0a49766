"""Fixtures shared by all tests."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from skyledger.session import build_session
from skyledger.sources.tables import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session in a non-UTC time zone with daylight saving, to expose time zone dependencies."""
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    """Provide an empty warehouse whose path contains a space, to exercise path escaping."""
    return Warehouse(spark, str(tmp_path / "ware house"), f"test_{uuid4().hex}")
