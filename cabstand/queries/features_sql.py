"""DuckDB SQL for the feature queries."""

from cabstand.queries.inputs_sql import (
    COORDINATES,
    WITH_TRIP_STAGES,
    with_valid_features,
    fill_missing_passengers,
    with_calendar,
    with_distances,
)

CALENDAR_COLUMNS = "pickup_hour, pickup_day_of_week, pickup_month, is_weekend"
MODEL_FEATURES = f"passenger_count, {COORDINATES}, haversine_km, manhattan_km, bearing, {CALENDAR_COLUMNS}"

SECTOR = """CASE
    WHEN bearing < -157.5 THEN 'S' WHEN bearing < -112.5 THEN 'SW' WHEN bearing < -67.5 THEN 'W'
    WHEN bearing < -22.5 THEN 'NW' WHEN bearing < 22.5 THEN 'N' WHEN bearing < 67.5 THEN 'NE'
    WHEN bearing < 112.5 THEN 'E' WHEN bearing < 157.5 THEN 'SE' WHEN bearing <= 180 THEN 'S'
END"""

ALL_FEATURES = f"SELECT * FROM {with_valid_features('trips')}"

STUDY_FEATURES = f"{WITH_TRIP_STAGES} SELECT * FROM studied"

SCORING_FEATURES = f"""
SELECT * FROM {with_calendar(with_distances(fill_missing_passengers("new_trips")), derive_date=False)}
"""

DISTANCE_FEATURES = f"""
SELECT id, {COORDINATES}, haversine_km, manhattan_km, bearing FROM {with_distances("trips")}
"""

HAVERSINE_KM = f"SELECT id, haversine_km FROM {with_distances('trips')}"

MANHATTAN_KM = f"SELECT id, manhattan_km FROM {with_distances('trips')}"

BEARING = f"SELECT id, bearing, {SECTOR} AS sector FROM {with_distances('trips')}"

TIME_FEATURES = (
    f"SELECT * FROM {with_calendar('(SELECT id, pickup_datetime FROM trips)')}"
)

SPEED_FEATURES = f"""
SELECT id, trip_duration, haversine_km, duration_hours, average_speed FROM {with_valid_features("trips")}
"""

LOG_TARGET = """
SELECT id, trip_duration,
    CASE WHEN trip_duration >= 0 THEN ln(1 + trip_duration) END AS log_duration,
    CASE WHEN trip_duration >= 0 THEN trip_duration::DOUBLE END AS restored_seconds
FROM trips
"""

CAST_COLUMNS = f"""
SELECT id, passenger_count,
    {", ".join(f"{name}::FLOAT AS {name}" for name in COORDINATES.split(", "))},
    {", ".join(f"{name}::DOUBLE AS {name}" for name in CALENDAR_COLUMNS.split(", "))}
FROM {with_calendar(fill_missing_passengers("trips"))}
"""

SELECT_COLUMNS = f"{WITH_TRIP_STAGES} SELECT id, pickup_date, haversine_km, {COORDINATES} FROM studied"

NUMERIC_COLUMNS = f"""
SELECT * EXCLUDE (id, pickup_datetime, dropoff_datetime, store_and_fwd_flag, pickup_date)
FROM {with_valid_features("trips")}
"""

FEATURE_LABEL_COLUMNS = (
    f"{WITH_TRIP_STAGES} SELECT {MODEL_FEATURES}, trip_duration FROM studied"
)
