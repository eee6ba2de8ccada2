"""DuckDB SQL for the profiling queries."""

from itertools import combinations

from cabstand.queries.features_sql import MODEL_FEATURES, SECTOR
from cabstand.queries.inputs_sql import COORDINATES, WITH_TRIP_STAGES, with_calendar

_NUMERIC_COLUMNS = f"vendor_id, passenger_count, {COORDINATES}, trip_duration".split(
    ", "
)
_DERIVED_COLUMNS = (
    "log_duration, haversine_km, manhattan_km, bearing, duration_hours, average_speed"
)
_NON_NUMERIC_COLUMNS = [
    "id",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
]


def _count_trips_by(feature: str) -> str:
    return f"""{WITH_TRIP_STAGES}
    SELECT {feature}, count(*) AS trip_count FROM {with_calendar("trimmed")}
    WHERE {feature} IS NOT NULL GROUP BY ALL"""


def _correlations(column_pairs: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, regr_count({a}, {b})::BIGINT AS n,
            nullif(corr({a}, {b}), 'nan'::DOUBLE) AS r FROM studied"""
        for a, b in column_pairs
    )


SORT_BY_TIME = """
SELECT row_number() OVER (ORDER BY pickup_datetime NULLS LAST, id) AS row_no, * FROM trips
"""

HEAD_ROWS = (
    f"SELECT * REPLACE (row_no::INT AS row_no) FROM ({SORT_BY_TIME}) WHERE row_no <= 5"
)

SORT_RESULTS = """
SELECT row_number() OVER (ORDER BY trip_count DESC, pickup_date) AS row_no, *
FROM (SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trip_count FROM trips GROUP BY ALL)
WHERE pickup_date IS NOT NULL
"""

TABLE_SHAPE = """
SELECT count(*) AS row_count, (SELECT count(*)::INT FROM (DESCRIBE trips)) AS column_count,
    min(trip_duration) AS min_duration, max(trip_duration) AS max_duration
FROM trips
"""

TARGET_RANGE = f"SELECT min_duration, max_duration FROM ({TABLE_SHAPE})"

NULL_COUNTS = " UNION ALL ".join(f"""SELECT '{name}' AS column_name,
        count(*) FILTER ({name} IS NULL {f"OR isnan({name})" if name in _NUMERIC_COLUMNS else ""})
        AS missing_rows
    FROM trips""" for name in _NUMERIC_COLUMNS + _NON_NUMERIC_COLUMNS)

SUMMARY_STATS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM trips) WHERE isfinite(x)"""
    for name in _NUMERIC_COLUMNS
)

TRIPS_BY_HOUR = _count_trips_by("pickup_hour")

TRIPS_BY_DAY_OF_WEEK = _count_trips_by("pickup_day_of_week")

TRIPS_BY_MONTH = _count_trips_by("pickup_month")

TRIPS_BY_WEEKEND = _count_trips_by("is_weekend")

HOURLY_TRIP_PROFILE = f"""{WITH_TRIP_STAGES}
SELECT pickup_hour, count(*) AS trip_count, avg(trip_duration) AS mean_seconds,
    avg(haversine_km) AS mean_km, avg(average_speed) AS mean_speed
FROM timed GROUP BY ALL
"""

WEEKDAY_HOUR_CONGESTION = f"""{WITH_TRIP_STAGES}
SELECT pickup_day_of_week, pickup_hour, count(*) AS trip_count,
    median(trip_duration) AS median_seconds, median(average_speed) AS median_speed,
    (SELECT median(average_speed) FROM timed) / median(average_speed) AS slowdown
FROM timed GROUP BY pickup_day_of_week, pickup_hour
"""

BEARING_PROFILE = f"""{WITH_TRIP_STAGES}
SELECT {SECTOR} AS sector, count(*) AS trip_count, avg(haversine_km) AS mean_km,
    avg(trip_duration) AS mean_seconds, avg(average_speed) AS mean_speed
FROM studied GROUP BY ALL
"""

DISTANCE_BAND_PROFILE = f"""{WITH_TRIP_STAGES}
SELECT floor(haversine_km)::INT AS band_km, count(*) AS trip_count,
    avg(manhattan_km / haversine_km) AS mean_detour, median(trip_duration) AS median_seconds,
    avg(average_speed) AS mean_speed
FROM studied GROUP BY ALL
"""

TARGET_CORRELATION = f"""{WITH_TRIP_STAGES}
SELECT feature_a AS feature, n, r,
    row_number() OVER (ORDER BY round(r, 9) DESC NULLS LAST, feature_a)::INT AS rank_no
FROM ({_correlations([(name, "trip_duration") for name in _NUMERIC_COLUMNS + _DERIVED_COLUMNS.split(", ")])})
"""

CORRELATION_MATRIX = WITH_TRIP_STAGES + _correlations(
    list(combinations(sorted(MODEL_FEATURES.split(", ")), 2))
)
