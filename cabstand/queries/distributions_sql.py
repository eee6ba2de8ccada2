"""DuckDB SQL for the box plots, histograms and density curves."""

from cabstand.queries.inputs_sql import WITH_TRIP_STAGES, quartile_aggregates

_SERIES_BY_SCALE_CTE = """series AS (
    SELECT 'raw' AS scale, trip_duration::DOUBLE AS v FROM trips WHERE trip_duration IS NOT NULL
    UNION ALL SELECT 'log', ln(1 + trip_duration) FROM trips WHERE trip_duration >= 0
)"""

_SERIES_BY_HOUR_CTE = """series AS (
    SELECT hour(pickup_datetime)::INT AS pickup_hour, trip_duration AS v
    FROM trimmed WHERE pickup_datetime IS NOT NULL
)"""

_BOX_PLOT_AGGREGATES = """count(v) AS n, max(q1) AS q1, max(median) AS median, max(q3) AS q3,
    min(v) FILTER (v >= lower_fence) AS lower_whisker,
    max(v) FILTER (v <= upper_fence) AS upper_whisker,
    count(*) FILTER (v < lower_fence) AS n_below,
    count(*) FILTER (v > upper_fence) AS n_above"""


def _histogram(group_key: str, num_bins: int) -> str:
    return f"""
    ranges AS (
        SELECT {group_key}, if(min(v) = max(v), 0.5, 0)::DOUBLE AS widening,
            min(v) - widening AS lo, max(v) + widening AS hi
        FROM series GROUP BY {group_key}
    ),
    binned AS (
        SELECT {group_key}, v, least(floor((v - lo) * {num_bins} / (hi - lo)), {num_bins - 1})::INT AS bin_no
        FROM series JOIN ranges USING ({group_key})
    ),
    bins AS (SELECT *, unnest(range({num_bins}))::INT AS bin_no FROM ranges)
    SELECT {group_key}, bin_no, lo + bin_no * (hi - lo) / {num_bins} AS bin_start,
        lo + (bin_no + 1) * (hi - lo) / {num_bins} AS bin_end, count(v) AS trip_count
    FROM bins LEFT JOIN binned USING ({group_key}, bin_no) GROUP BY ALL"""


BOX_STATS = f"{WITH_TRIP_STAGES} SELECT {_BOX_PLOT_AGGREGATES} FROM (SELECT trip_duration AS v FROM trips), fences"

BOX_STATS_BY_HOUR = f"""{WITH_TRIP_STAGES}, {_SERIES_BY_HOUR_CTE},
boxes AS (SELECT pickup_hour, {quartile_aggregates("v")} FROM series GROUP BY pickup_hour)
SELECT pickup_hour, {_BOX_PLOT_AGGREGATES} FROM series JOIN boxes USING (pickup_hour) GROUP BY pickup_hour
"""

DURATION_HISTOGRAM = f"WITH {_SERIES_BY_SCALE_CTE}, {_histogram('scale', 100)}"

HISTOGRAM_BY_HOUR = (
    f"{WITH_TRIP_STAGES}, {_SERIES_BY_HOUR_CTE}, {_histogram('pickup_hour', 30)}"
)

DURATION_DENSITY = f"""WITH {_SERIES_BY_SCALE_CTE},
curves AS (
    SELECT scale, count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(n, -0.2) AS h
    FROM series GROUP BY scale HAVING lo < hi
),
points AS (SELECT *, unnest(range(200))::INT AS point_no FROM curves),
summed AS (
    SELECT scale, point_no, n, hi - lo AS width, lo + point_no * (hi - lo) / 199 AS x,
        avg(exp(-pow((lo + point_no * (hi - lo) / 199 - v) / h, 2) / 2) / h) / sqrt(2 * pi()) AS d
    FROM points JOIN series USING (scale) GROUP BY ALL
)
SELECT scale, point_no, x, if(d < 1e-30, 0, d) AS density, density * n * width / 100 AS scaled_count
FROM summed
"""
