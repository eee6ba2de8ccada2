"""DuckDB SQL for the scoring queries, using a recursive CTE to traverse the trees."""

from cabstand.queries.features_sql import MODEL_FEATURES
from cabstand.queries.ingest_sql import (
    ACCEPTED_WITH_STRING_DATE,
    VALIDATED_NEW_TRIPS_CTES,
)
from cabstand.queries.inputs_sql import incoming, trip_stage_ctes

_TRIP_FEATURES = ["vendor_id", *MODEL_FEATURES.split(", ")]
_DAY_FEATURES = ["is_holiday", "temperature_c", "rain_mm", "road_closures"]
_LATEST_MODEL = "(FROM model_nodes QUALIFY model_version = max(model_version) OVER ())"
_OUTPUT_COLUMNS = (
    "id, pickup_date, id_feat, haversine_km, road_closures, pred_trip_duration"
)


def scoring_ctes(
    source: str, nodes: str = _LATEST_MODEL, with_days: bool = True
) -> str:
    """Build recursive CTEs ending in ``scored``: ``source`` with a prediction per model version."""
    if with_days:
        source = f"""(SELECT trip.*, days.id AS id_feat, days.* EXCLUDE (id, pickup_date)
            FROM {source} AS trip
            LEFT JOIN day_features AS days ON trip.pickup_date::VARCHAR = days.pickup_date)"""
    features = _TRIP_FEATURES + _DAY_FEATURES if with_days else _TRIP_FEATURES
    feature_cases = " ".join(f"WHEN '{name}' THEN {name}::DOUBLE" for name in features)
    return f"""
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {source}),
    nodes AS MATERIALIZED (FROM {nodes}),
    walk(row_no, model_version, tree_no, node_no) AS (
        SELECT row_no, model_version, tree_no, 1::BIGINT
        FROM numbered, (SELECT DISTINCT model_version, tree_no FROM nodes)
        UNION ALL
        SELECT row_no, model_version, tree_no,
            2 * node_no + if(nullif(CASE feature {feature_cases} END, 'nan'::DOUBLE) > node_value, 1, 0)
        FROM walk JOIN nodes USING (model_version, tree_no, node_no) JOIN numbered USING (row_no)
        WHERE feature IS NOT NULL
    ),
    sums AS (
        SELECT row_no, model_version,
            coalesce(sum(node_value) FILTER (feature IS NULL), 0) AS pred_trip_duration
        FROM walk LEFT JOIN nodes USING (model_version, tree_no, node_no) GROUP BY ALL
    ),
    scored AS (SELECT * EXCLUDE (row_no) FROM numbered JOIN sums USING (row_no))
    """


WRITE_PREDICTIONS = f"""WITH RECURSIVE {scoring_ctes(incoming("new_trips"))}
SELECT * EXCLUDE (model_version) FROM scored
"""

BATCH_INFERENCE = f"SELECT {_OUTPUT_COLUMNS} FROM ({WRITE_PREDICTIONS})"

BATCH_INFERENCE_CSV = f"""
WITH RECURSIVE {VALIDATED_NEW_TRIPS_CTES}, {scoring_ctes(incoming(ACCEPTED_WITH_STRING_DATE))}
SELECT {_OUTPUT_COLUMNS} FROM scored
"""

SCORE_MODEL = f"""WITH RECURSIVE {scoring_ctes(incoming("new_trips"), "model_nodes", with_days=False)}
SELECT id, model_version, pred_trip_duration FROM scored
"""

REGRESSION_METRICS = f"""WITH RECURSIVE {trip_stage_ctes("trips")}, {scoring_ctes("stored", "model_nodes")},
errors AS (
    SELECT model_version, trip_duration, pred_trip_duration - trip_duration AS miss,
        ln(1 + greatest(pred_trip_duration, 0)) - ln(1 + trip_duration) AS log_miss
    FROM scored
)
SELECT model_version, count(miss) AS n, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
    1 - avg(miss * miss) / nullif(var_pop(trip_duration), 0) AS r2,
    sqrt(avg(log_miss * log_miss)) AS rmse_log, avg(abs(log_miss)) AS mae_log
FROM (SELECT DISTINCT model_version FROM model_nodes) LEFT JOIN errors USING (model_version)
GROUP BY ALL
"""

ERROR_BY_HOUR = f"""WITH RECURSIVE {trip_stage_ctes("trips")}, {scoring_ctes("stored")}
SELECT is_weekend, pickup_hour, count(*) AS n, avg(miss) AS bias, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM (SELECT *, pred_trip_duration - trip_duration AS miss FROM scored) GROUP BY ALL
"""
