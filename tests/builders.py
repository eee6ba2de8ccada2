"""Test helpers for building small synthetic trip datasets."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cabstand.functions.geo import DROPOFF, PICKUP
from cabstand.schema import TRIPS

NAN = float("nan")
INF = float("inf")


def make_trip(trip_id, when="2024-03-04 08:00:00", **overrides):
    """Build a valid 2.7 km, ten-minute trip record, with optional column overrides."""
    return {
        "id": str(trip_id),
        "vendor_id": 1,
        "pickup_datetime": when and datetime.fromisoformat(when),
        "passenger_count": 1,
        "pickup_longitude": -41.6,
        "pickup_latitude": 43.2,
        "dropoff_longitude": -41.58,
        "dropoff_latitude": 43.22,
        "store_and_fwd_flag": "N",
        "trip_duration": 600,
    } | overrides


def make_message(message_id, received_at, trip_id, **overrides):
    metadata = {
        "message_id": message_id,
        "received_at": datetime.fromisoformat(received_at),
    }
    return make_trip(trip_id, **overrides) | metadata


def generate_trips(count, seed=0, prefix="t"):
    """Generate four days of trips whose duration depends on distance and hour, plus noise."""
    rng, trips = np.random.default_rng(seed), []
    for i in range(count):
        start = datetime(2024, 1, 30) + timedelta(seconds=int(rng.integers(4 * 86400)))
        lat_delta, lon_delta = rng.uniform(0.005, 0.04, 2)
        seconds_per_degree = 30_000 if 7 <= start.hour < 19 else 20_000
        seconds = int(
            np.hypot(lat_delta, lon_delta)
            * seconds_per_degree
            * rng.uniform(0.95, 1.05)
        )
        dropoff = {
            "dropoff_latitude": 43.2 + lat_delta,
            "dropoff_longitude": -41.6 + lon_delta,
        }
        trips.append(
            make_trip(f"{prefix}{i}", str(start), trip_duration=seconds, **dropoff)
        )
    return trips


def generate_city_trips(count, seed, prefix):
    """Generate six months of trips around two hotspots, followed by edge cases and duplicates."""
    rng, trips = np.random.default_rng(seed), []
    for i in range(count):
        start = datetime(2024, 1, 1) + timedelta(minutes=int(rng.integers(180 * 1440)))
        centres = rng.choice([(43.2, -41.64), (43.21, -41.6)], 2)
        endpoints = rng.normal(
            centres, rng.choice([0.003, 0.012], (2, 1), p=[0.85, 0.15])
        )
        seconds_per_degree = 30_000 if 7 <= start.hour < 19 else 20_000
        seconds = (
            120 + np.linalg.norm(endpoints[1] - endpoints[0]) * seconds_per_degree
        ) * rng.lognormal(0, 0.1)
        overrides = {
            **dict(zip((*PICKUP, *DROPOFF), endpoints.ravel().round(6).tolist())),
            "passenger_count": rng.choice([1, 1, 2, 5, None]),
            "trip_duration": int(seconds),
        }
        trips.append(make_trip(f"{prefix}{i}", str(start), **overrides))

    edge_cases = [
        {"when": None},
        {"when": "2001-01-01 00:00:00"},
        {"vendor_id": None, "passenger_count": 0},
        {"pickup_latitude": 0.0, "dropoff_latitude": 0.01},
        *({"pickup_latitude": latitude} for latitude in (None, NAN, INF)),
        *({"trip_duration": seconds} for seconds in (None, 0, -60, 2, 10**7)),
    ]
    dirty_trips = [
        make_trip(f"{prefix}odd{i}", **case) for i, case in enumerate(edge_cases)
    ]
    return trips + dirty_trips * 2 + [make_trip(f"{prefix}repeated")] * (count // 10)


def make_arrow_table(rows, schema=TRIPS):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=TRIPS):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def columns(spark, **column_data):
    return spark.createDataFrame(pa.table(column_data))


def save(path, rows, schema=TRIPS):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def collect_sorted_tuples(df):
    """Collect all rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def values(df, column):
    return [value for (value,) in collect_sorted_tuples(df.select(column))]


def get_parquet_mtimes(directory):
    """Return the modification time of each Parquet file under a directory."""
    return {
        file: file.stat().st_mtime_ns for file in Path(directory).rglob("*.parquet")
    }


def fail_on_call(monkeypatch, target, name, call_number=1):
    """Patch a function or method to raise on its n-th call, simulating a crash just before it."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(name)
        if len(calls) == call_number:
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
