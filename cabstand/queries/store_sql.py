"""DuckDB SQL for the feature store queries."""

from cabstand.queries.inputs_sql import (
    COORDINATES,
    WITH_TRIP_STAGES,
    daily_totals,
    with_valid_features,
)

LATEST_MESSAGES = """
SELECT * EXCLUDE (message_id, received_at), message_id, received_at FROM trip_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, message_id DESC) = 1
"""

BUILD_FEATURE_STORE = f"{WITH_TRIP_STAGES} SELECT * FROM stored"

STORE_QUERY = f"""{WITH_TRIP_STAGES}
SELECT id, pickup_date, passenger_count, store_and_fwd_flag, haversine_km, average_speed,
    trip_duration
FROM stored WHERE haversine_km > 5 AND (passenger_count >= 3 OR store_and_fwd_flag = 'Y')
"""

LOAD_FEATURES = f"""{WITH_TRIP_STAGES}
SELECT * FROM stored WHERE pickup_date BETWEEN '2024-05-01' AND '2024-05-18'
"""

STORE_WRITE = f"SELECT * FROM {with_valid_features('trips')}"

DATE_RANGE_FILTER = (
    f"{STORE_WRITE} WHERE pickup_date BETWEEN '2024-01-01' AND '2024-03-31'"
)

STORE_APPEND = daily_totals(
    with_valid_features("(FROM trips UNION ALL BY NAME FROM trip_feed)")
)

STORE_OVERWRITE = daily_totals(with_valid_features("trip_feed"))

STORE_UPSERT = f"""
WITH merged AS (FROM trips ANTI JOIN trip_feed USING (id) UNION ALL BY NAME ({LATEST_MESSAGES}))
SELECT id, pickup_datetime, pickup_date, passenger_count, trip_duration, haversine_km, average_speed
FROM {with_valid_features("merged")}
"""

STORE_BACKFILL_RESTART = f"{WITH_TRIP_STAGES} {daily_totals('stored')}"

DAILY_FEATURE_TABLE = f"""{WITH_TRIP_STAGES}
SELECT pickup_date::VARCHAR AS pickup_date, count(*) AS day_trips, avg(haversine_km) AS day_avg_km
FROM timed GROUP BY ALL
"""

FEATURE_JOIN = """
SELECT trip.*, days.id AS id_feat, days.* EXCLUDE (id, pickup_date)
FROM new_trips AS trip LEFT JOIN day_features AS days ON trip.pickup_date = days.pickup_date
"""

JOIN_FANOUT_AUDIT = f"""{WITH_TRIP_STAGES},
incoming AS (SELECT pickup_date, count(*) AS input_rows FROM new_trips GROUP BY ALL),
held AS (SELECT pickup_date::VARCHAR AS pickup_date, count(*) AS n FROM stored GROUP BY ALL)
SELECT pickup_date, input_rows, coalesce(n, 0) AS store_rows,
    input_rows * coalesce(n, 1) AS joined_rows
FROM incoming LEFT JOIN held USING (pickup_date)
"""

_SAME_ROUTE_CONDITION = " AND ".join(
    f"floor(past.{name} * 100) = floor(trip.{name} * 100)"
    for name in COORDINATES.split(", ")
)

RECENT_TRAFFIC_FEATURES = f"""{WITH_TRIP_STAGES},
past AS (SELECT *, pickup_datetime + to_seconds(trip_duration) AS ended FROM timed),
trip AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM new_trips),
by_hour AS (
    SELECT row_no, count(ended) AS hour_trips, avg(average_speed) AS hour_speed
    FROM trip LEFT JOIN past
        ON ended < trip.pickup_datetime AND ended >= trip.pickup_datetime - INTERVAL 1 HOUR
    GROUP BY ALL
),
by_route AS (
    SELECT row_no, count(ended) AS route_trips, avg(trip_duration) AS route_seconds
    FROM trip LEFT JOIN past ON ended < trip.pickup_datetime AND {_SAME_ROUTE_CONDITION}
    GROUP BY ALL
)
SELECT id, pickup_datetime, hour_trips, hour_speed, route_trips, route_seconds
FROM trip JOIN by_hour USING (row_no) JOIN by_route USING (row_no)
"""
