"""Shared fixtures: the Spark session, the sample tables, and synthetic park and ride dimensions."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import duckdb
import pytest

from tests.helpers import create_df
from waitlens import schemas
from waitlens.session import build_session
from waitlens.sources.tables import Dimensions

# Tests run many small plans once each, so the optimising JIT compiler costs more time than it saves.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn256m -XX:ReservedCodeCacheSize=400m -XX:TieredStopAtLevel=1"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the subfolder of TEST_DATA_DIR to run the plans on",
    )


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Local SparkSession with four cores and one retry per failed task, to mimic a cluster."""
    spark_conf = {
        # A time zone with a half-hour DST shift exposes expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder(request) -> str:
    """Path to the directory of sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def duck(folder):
    """DuckDB connection with the sample tables registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in schemas.TABLES:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        yield connection


@pytest.fixture(scope="session")
def world(spark) -> Dimensions:
    """Synthetic dimension tables. Park 1 is curated, and park 3's slug is a substring of park 2's."""
    parks_df = create_df(
        schemas.PARKS,
        (1, "sun_bay", "sunbay", "Sun Bay", "America/Sao_Paulo", 3, None, None),
        (
            2,
            "fun_pier_north",
            None,
            "Fun Pier North",
            "America/New_York",
            1,
            date(2026, 3, 1),
            date(2026, 3, 31),
        ),
        (3, "fun_pier", "oldpier", "Fun Pier", "Asia/Kolkata", 2, None, None),
    )
    rides_df = create_df(
        schemas.RIDES,
        (10, 1, "Pêndulo", "Cove"),
        (11, 1, "Sky Drop", None),
        (12, 1, "Sky Drop", "Peak"),
    )
    aliases_df = create_df(
        schemas.RIDE_ALIASES,
        (1, "exact", "Sky Tower", "Sky Drop"),
        (2, "exact", "Sky Tower", "Never Used"),
        (3, "folded", "PENDULO", "Pêndulo"),
        (4, "contains", "SKY DROP", "Sky Drop"),
        (5, "contains", "SKY", "Sky Ride"),
    )
    calendar_df = create_df(
        schemas.PARK_CALENDAR,
        (1, date(2026, 4, 10), True, "10:00:00", "19:00:00"),
        (1, date(2026, 4, 10), True, "10:00:00", "19:00:00"),
        (1, date(2026, 4, 11), False, "10:00:00", "19:00:00"),
        (1, date(2026, 5, 1), True, "10:00:00", "19:00:00"),
    )
    return Dimensions(parks_df, rides_df, aliases_df, calendar_df)
