"""DuckDB SQL for the final state of the streaming queries."""

from cabstand.queries.cleaning_sql import SPEED_ANOMALY
from cabstand.queries.ingest_sql import LINES_PER_FILE
from cabstand.queries.inputs_sql import (
    WITH_TRIP_STAGES,
    with_valid_features,
    fill_missing_passengers,
    with_speed,
)
from cabstand.queries.scoring_sql import WRITE_PREDICTIONS, scoring_ctes
from cabstand.queries.store_sql import LATEST_MESSAGES

_DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM trip_feed)"

STREAM_CSV_INGEST = LINES_PER_FILE

STREAM_FEATURE_STORE = f"""
SELECT id, pickup_date, pickup_hour, is_weekend, trip_duration, haversine_km, manhattan_km,
    bearing, average_speed
FROM {with_valid_features("trips")}
"""

STREAM_LATEST_TRIPS = LATEST_MESSAGES

STREAM_INFERENCE = (
    f"SELECT id, pickup_date, id_feat, pred_trip_duration FROM ({WRITE_PREDICTIONS})"
)

STREAM_HOURLY_DEMAND = """
SELECT date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trip_count,
    sum(coalesce(passenger_count, 1))::BIGINT AS passengers, avg(trip_duration) AS mean_seconds
FROM (SELECT DISTINCT * FROM trips) WHERE pickup_datetime IS NOT NULL GROUP BY ALL
"""

STREAM_ANOMALY_ALERTS = f"""{WITH_TRIP_STAGES}
SELECT message_id, id, trip_duration,
    CASE WHEN trip_duration < lower_fence THEN 'too_short'
        WHEN trip_duration > upper_fence THEN 'too_long' END AS duration_alert,
    {SPEED_ANOMALY} AS speed_alert
FROM {with_speed(_DISTINCT_MESSAGES)}, fences WHERE coalesce(duration_alert, speed_alert) IS NOT NULL
"""

STREAM_DAILY_ERROR = f"""WITH RECURSIVE {scoring_ctes(with_valid_features(fill_missing_passengers(_DISTINCT_MESSAGES)))}
SELECT received_at::DATE AS received_date, count(*) AS n, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM (SELECT *, pred_trip_duration - trip_duration AS miss FROM scored) GROUP BY ALL
"""
