"""DuckDB SQL for the splits and closed-form fits. Other models are tested by held-out accuracy."""

from cabstand.queries.features_sql import MODEL_FEATURES
from cabstand.queries.inputs_sql import WITH_TRIP_STAGES, incoming

_TIME_RANK = "row_number() OVER (ORDER BY pickup_datetime NULLS LAST, id)"

PREPARE_TRAINING_DATA = f"""{WITH_TRIP_STAGES}
SELECT {_TIME_RANK} AS row_no, id, trip_duration::DOUBLE AS label,
    [vendor_id, {MODEL_FEATURES}]::DOUBLE[] AS features
FROM stored
"""

TIME_SPLIT = f"""
SELECT id, pickup_datetime, trip_duration,
    if({_TIME_RANK} <= count(*) OVER () * 4 // 5, 'train', 'validation') AS subset
FROM trips WHERE trip_duration IS NOT NULL
"""

HOURLY_DISTANCE_FITS = f"""{WITH_TRIP_STAGES},
lines AS (
    SELECT is_weekend, pickup_hour,
        regr_intercept(trip_duration, haversine_km) AS intercept,
        regr_slope(trip_duration, haversine_km) AS seconds_per_km
    FROM timed GROUP BY ALL HAVING count(DISTINCT haversine_km) >= 3
)
SELECT is_weekend, pickup_hour, count(*) AS n, intercept, seconds_per_km,
    sqrt(avg(pow(intercept + seconds_per_km * haversine_km - trip_duration, 2))) AS rmse
FROM timed LEFT JOIN lines USING (is_weekend, pickup_hour) GROUP BY ALL
"""

MONTHLY_BACKTEST = f"""{WITH_TRIP_STAGES},
points AS (
    SELECT strftime(pickup_datetime, '%Y-%m') AS in_month,
        haversine_km AS u, manhattan_km AS v, trip_duration AS y
    FROM timed
),
earlier AS (
    SELECT validation_month, count(*) AS train_rows, avg(u) AS mu, avg(v) AS mv, avg(y) AS my,
        var_pop(u) AS uu, var_pop(v) AS vv, covar_pop(u, v) AS uv,
        covar_pop(u, y) AS uy, covar_pop(v, y) AS vy,
        CASE WHEN uu * vv - uv * uv > 1e-12 * uu * vv THEN uu * vv - uv * uv END AS determinant
    FROM (SELECT DISTINCT in_month AS validation_month FROM points)
    JOIN points ON in_month < validation_month
    GROUP BY validation_month HAVING train_rows >= 100
),
errors AS (
    SELECT validation_month, train_rows, my - y AS baseline,
        baseline + ((u - mu) * (vv * uy - uv * vy) + (v - mv) * (uu * vy - uv * uy)) / determinant
        AS miss
    FROM earlier JOIN points ON in_month = validation_month
)
SELECT validation_month, train_rows, count(*) AS validation_rows, sqrt(avg(miss * miss)) AS rmse,
    avg(abs(miss)) AS mae, sqrt(avg(baseline * baseline)) AS baseline_rmse
FROM errors GROUP BY ALL
"""


def _unpivot_features(source: str) -> str:
    feature_names = ["vendor_id", *MODEL_FEATURES.split(", ")]
    feature_values = f"[{', '.join(feature_names)}]::DOUBLE[]"
    return f"SELECT unnest({feature_names}) AS feature, unnest({feature_values}) AS raw FROM {source}"


FEATURE_DRIFT = f"""{WITH_TRIP_STAGES},
observed AS (
    SELECT feature, is_train, if(isfinite(raw), raw, NULL) AS x FROM (
        SELECT true AS is_train, * FROM ({_unpivot_features("stored")})
        UNION ALL SELECT false, * FROM ({_unpivot_features(incoming("new_trips"))})
    )
),
totals AS (
    SELECT feature, count(x) FILTER (is_train) AS train_n, count(x) FILTER (NOT is_train) AS new_n,
        count(*) FILTER (is_train) - train_n AS train_missing,
        count(*) FILTER (NOT is_train) - new_n AS new_missing,
        avg(x) FILTER (is_train) AS train_mean, avg(x) FILTER (NOT is_train) AS new_mean
    FROM observed GROUP BY feature
),
edged AS (
    SELECT feature, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS ordered FROM observed
        WHERE is_train AND x IS NOT NULL GROUP BY feature)
),
shares AS (
    SELECT feature,
        greatest(count(*) FILTER (is_train) / any_value(train_n + train_missing), 0.0001) AS a,
        greatest(count(*) FILTER (NOT is_train) / any_value(new_n + new_missing), 0.0001) AS b
    FROM observed JOIN totals USING (feature) JOIN edged USING (feature) WHERE new_n > 0
    GROUP BY feature, x IS NULL, len([edge FOR edge IN edges IF edge < x])
),
gaps AS (
    SELECT feature, abs(count(*) FILTER (is_train) OVER upto / train_n
        - count(*) FILTER (NOT is_train) OVER upto / new_n) AS gap
    FROM observed JOIN totals USING (feature) WHERE x IS NOT NULL AND train_n > 0 AND new_n > 0
    WINDOW upto AS (PARTITION BY feature ORDER BY x)
)
FROM totals
LEFT JOIN (SELECT feature, max(gap) AS ks FROM gaps GROUP BY ALL) USING (feature)
LEFT JOIN (SELECT feature, sum((a - b) * ln(a / b)) AS psi FROM shares GROUP BY ALL) USING (feature)
"""
