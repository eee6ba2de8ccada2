"""DuckDB SQL for the cleaning queries."""

from cabstand.queries.inputs_sql import (
    COORDINATES,
    WITH_TRIP_STAGES,
    with_valid_features,
    fill_missing_passengers,
    quartile_aggregates,
    with_speed,
)

CLEAN_TRIPS = f"{WITH_TRIP_STAGES} SELECT * FROM {fill_missing_passengers('inside')}"

REMOVE_OUTLIERS = f"{WITH_TRIP_STAGES} SELECT * FROM inside"

REMOVE_UPPER_OUTLIERS = f"{WITH_TRIP_STAGES} SELECT * FROM trimmed"

DROP_NULL_LABEL = "SELECT * FROM trips WHERE trip_duration IS NOT NULL"

FILL_PASSENGER_COUNT = f"SELECT * FROM {fill_missing_passengers('trips')}"

SPEED_FILTER = f"""
SELECT id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, {COORDINATES},
    store_and_fwd_flag, trip_duration, haversine_km, average_speed
FROM {with_valid_features("trips")}
"""

IQR_BOUNDS = f"""{WITH_TRIP_STAGES}
SELECT (SELECT count(trip_duration) FROM trips) AS n, q1, q3, lower_fence, upper_fence FROM fences
"""

OUTLIER_REPORT = f"""{WITH_TRIP_STAGES},
counts AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (trip_duration < lower_fence) AS low,
        count(*) FILTER (trip_duration > upper_fence) AS high
    FROM trips, fences
)
SELECT total_rows, q1, q3, lower_fence, upper_fence, low + high AS outliers,
    100 * (low + high) / nullif(total_rows, 0) AS outlier_pct,
    100 * high / nullif(total_rows, 0) AS upper_pct,
    100 * low / nullif(total_rows, 0) AS lower_pct
FROM counts, fences
"""

IQR_OUTLIERS = f"""{WITH_TRIP_STAGES}
SELECT id, pickup_datetime, trip_duration,
    if(trip_duration < lower_fence, 'lower', 'upper') AS side, lower_fence, upper_fence
FROM trips, fences WHERE trip_duration NOT BETWEEN lower_fence AND upper_fence
"""

SPEED_ANOMALY = """CASE
    WHEN average_speed > 200 OR (trip_duration = 0 AND haversine_km > 0) THEN 'too_fast'
    WHEN average_speed < 1 THEN 'too_slow'
END"""

SPEED_ANOMALIES = f"""{WITH_TRIP_STAGES}
SELECT id, trip_duration, haversine_km, average_speed, {SPEED_ANOMALY} AS anomaly
FROM {with_speed("trimmed")} WHERE anomaly IS NOT NULL
"""

CLEANING_FUNNEL = f"""{WITH_TRIP_STAGES},
rules(rule_no, outcome) AS (
    VALUES (1, 'no_duration'), (2, 'below_fence'), (3, 'above_fence'), (4, 'no_speed'),
        (5, 'too_slow'), (6, 'too_fast'), (7, 'kept')
),
judged AS (
    SELECT id, CASE
        WHEN trip_duration IS NULL THEN 1
        WHEN trip_duration <= lower_fence THEN 2
        WHEN trip_duration >= upper_fence THEN 3
        WHEN average_speed IS NULL THEN 4
        WHEN average_speed <= 1 THEN 5
        WHEN average_speed >= 200 THEN 6
        ELSE 7
    END AS rule_no
    FROM {with_speed("trips")}, fences
)
SELECT rule_no, outcome, count(id) AS trip_count,
    100 * count(id) / (SELECT nullif(count(*), 0) FROM trips) AS pct
FROM rules LEFT JOIN judged USING (rule_no) GROUP BY rule_no, outcome
"""

OUTLIER_REPORT_BY_COLUMN = " UNION ALL ".join(
    f"""(
    WITH finite AS (FROM (SELECT {name}::DOUBLE AS x FROM {with_speed("trips")}) WHERE isfinite(x)),
    fences AS (SELECT count(*) AS n, {quartile_aggregates("x")} FROM finite)
    SELECT '{name}' AS column_name, n, q1, q3, lower_fence, upper_fence,
        (SELECT count(*) FROM finite WHERE x < lower_fence - 1e-9) AS n_below,
        (SELECT count(*) FROM finite WHERE x > upper_fence + 1e-9) AS n_above
    FROM fences)"""
    for name in f"{COORDINATES}, trip_duration, haversine_km, average_speed".split(", ")
)

OUTLIER_REPORT_BY_DATE = f"""{WITH_TRIP_STAGES},
dated AS (
    SELECT pickup_datetime::DATE AS pickup_date, trip_duration AS x
    FROM trips WHERE trip_duration IS NOT NULL
),
own AS (SELECT pickup_date, {quartile_aggregates("x")} FROM dated GROUP BY pickup_date)
SELECT own.pickup_date, count(*) AS n, own.lower_fence, own.upper_fence,
    count(*) FILTER (x > own.lower_fence AND x < own.upper_fence) AS kept_by_date,
    count(*) FILTER (x > fences.lower_fence AND x < fences.upper_fence) AS kept_globally
FROM dated JOIN own ON dated.pickup_date IS NOT DISTINCT FROM own.pickup_date, fences
GROUP BY ALL
"""

VENDOR_QUALITY_REPORT = f"""{WITH_TRIP_STAGES}
SELECT vendor_id, count(*) AS trip_count, count(DISTINCT id) AS distinct_ids,
    count(*) - count(passenger_count) AS no_passengers,
    count(*) - count(pickup_datetime) AS no_pickup_time,
    count(*) - count(trip_duration) AS no_duration,
    count(*) - count(haversine_km) AS no_position,
    count(*) FILTER (trip_duration NOT BETWEEN lower_fence AND upper_fence) AS duration_outliers,
    count(*) FILTER (average_speed NOT BETWEEN 1 AND 200) AS bad_speed
FROM {with_speed("trips")}, fences GROUP BY ALL
"""
