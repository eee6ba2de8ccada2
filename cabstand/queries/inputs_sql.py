"""DuckDB SQL for the input datasets shared by multiple queries."""

COORDINATES = "pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude"
HAS_FINITE_COORDINATES = " AND ".join(
    f"isfinite({name})" for name in COORDINATES.split(", ")
)
MISSING_TOKENS = "('', 'NA', 'N/A', 'NaN', 'NULL', 'null')"


def _haversine_sql(latitude: str, longitude: str) -> str:
    return f"""2 * 6371 * asin(sqrt(greatest(0, least(1,
        pow(sin(radians({latitude} - pickup_latitude) / 2), 2)
        + cos(radians(pickup_latitude)) * cos(radians({latitude}))
            * pow(sin(radians({longitude} - pickup_longitude) / 2), 2)))))"""


def with_distances(relation: str) -> str:
    """Return a subquery that adds haversine distance, Manhattan distance and bearing to ``relation``."""
    return f"""(SELECT *,
        CASE WHEN {HAS_FINITE_COORDINATES} THEN {_haversine_sql("dropoff_latitude", "dropoff_longitude")}
        END AS haversine_km,
        CASE WHEN {HAS_FINITE_COORDINATES} THEN {_haversine_sql("dropoff_latitude", "pickup_longitude")}
            + {_haversine_sql("pickup_latitude", "dropoff_longitude")}
        END AS manhattan_km,
        CASE WHEN {HAS_FINITE_COORDINATES} THEN degrees(atan2(
            sin(radians(dropoff_longitude - pickup_longitude)) * cos(radians(dropoff_latitude)),
            cos(radians(pickup_latitude)) * sin(radians(dropoff_latitude))
            - sin(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                * cos(radians(dropoff_longitude - pickup_longitude))))
        END AS bearing
    FROM {relation})"""


def with_calendar(relation: str, derive_date: bool = True) -> str:
    """Return a subquery that adds the calendar features to ``relation``."""
    return f"""(SELECT *,
        hour(pickup_datetime)::INT AS pickup_hour,
        (isodow(pickup_datetime) - 1)::INT AS pickup_day_of_week,
        month(pickup_datetime)::INT AS pickup_month,
        {"pickup_datetime::DATE AS pickup_date," if derive_date else ""}
        coalesce(isodow(pickup_datetime) >= 6, false)::INT AS is_weekend
    FROM {relation})"""


def with_speed(relation: str) -> str:
    """Return a subquery that adds all ten features to ``relation`` without filtering on speed."""
    return f"""(SELECT *,
        trip_duration / 3600 AS duration_hours,
        haversine_km / (nullif(trip_duration, 0) / 3600) AS average_speed
    FROM {with_calendar(with_distances(relation))})"""


def with_valid_features(relation: str) -> str:
    """Return a subquery that adds all ten features and keeps only rows with a plausible speed."""
    return (
        f"(FROM {with_speed(relation)} WHERE average_speed > 1 AND average_speed < 200)"
    )


def fill_missing_passengers(relation: str) -> str:
    """Return a subquery that fills null passenger counts with 1."""
    return f"(SELECT * REPLACE (coalesce(passenger_count, 1) AS passenger_count) FROM {relation})"


def incoming(relation: str) -> str:
    """Return a subquery that adds the features available at pickup time to ``relation``."""
    return with_calendar(
        with_distances(fill_missing_passengers(relation)), derive_date=False
    )


def quartile_aggregates(column: str) -> str:
    """Return aggregate expressions for the quartiles and IQR outlier fences of ``column``."""
    return f"""quantile_cont({column}::DOUBLE, 0.25) AS q1,
        quantile_cont({column}::DOUBLE, 0.5) AS median,
        quantile_cont({column}::DOUBLE, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence"""


def daily_totals(relation: str) -> str:
    """Return a query for totals per pickup date, used to compare feature stores."""
    return f"""SELECT pickup_date, count(*) AS stored_rows, count(DISTINCT id) AS distinct_ids,
        sum(trip_duration)::BIGINT AS total_seconds, sum(haversine_km) AS total_km
    FROM {relation} GROUP BY ALL"""


def trip_stage_ctes(raw_table: str) -> str:
    """Return CTEs for the duration outlier fences and the filtered datasets derived from ``raw_table``."""
    return f"""
    fences AS (SELECT {quartile_aggregates("trip_duration")} FROM {raw_table}),
    trimmed AS (FROM {raw_table} WHERE trip_duration < (SELECT upper_fence FROM fences)),
    inside AS (FROM trimmed WHERE trip_duration > (SELECT lower_fence FROM fences)),
    stored AS {with_valid_features(fill_missing_passengers("inside"))},
    timed AS (FROM stored WHERE pickup_datetime IS NOT NULL),
    studied AS (SELECT *, ln(1 + trip_duration) AS log_duration FROM {with_valid_features("trimmed")})
    """


WITH_TRIP_STAGES = f"WITH {trip_stage_ctes('trips')}"
