"""Shared fixtures for the Spark session and test data directories."""

import os
from datetime import datetime

import pytest

from cabstand.schema import NEW_TRIPS, TRIP_FEED
from cabstand.session import build_local_session
from tests.builders import generate_city_trips, save


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Use a time zone with daylight saving time to verify that no result depends on it.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def built_tables(tmp_path_factory):
    """Return a directory of synthetic trips, including missing, invalid and heavily duplicated data."""
    data_dir = tmp_path_factory.mktemp("tables")
    save(data_dir / "trips.parquet", generate_city_trips(2000, seed=1, prefix="past"))
    save(
        data_dir / "new_trips.parquet",
        generate_city_trips(300, seed=2, prefix="new"),
        NEW_TRIPS,
    )
    messages = [
        row | {"message_id": message_id, "received_at": datetime(2024, 7, 1)}
        for message_id, row in enumerate(generate_city_trips(300, seed=3, prefix="fed"))
    ]
    save(data_dir / "trip_feed.parquet", messages, TRIP_FEED)
    return str(data_dir)


@pytest.fixture
def setting(spark, request):
    """Return a function that overrides a Spark config value for the duration of one test."""

    def set_conf(name, value):
        original_value = spark.conf.get(name)
        request.addfinalizer(lambda: spark.conf.set(name, original_value))
        spark.conf.set(name, value)

    return set_conf
