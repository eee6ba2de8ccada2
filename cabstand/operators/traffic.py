"""Point-in-time traffic features computed from trips completed before each pickup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.geo import DROPOFF, PICKUP, has_finite_coordinates
from cabstand.operators.running import with_prior_totals
from cabstand.schema import COORDINATES, LABEL, PICKUP_TIME, SPEED

RECENT_WINDOW_SECONDS = 3600
ROUTE_CELLS_PER_DEGREE = 100


def with_recent_traffic(trips_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add traffic features to each trip from the historical trips that ended before its pickup.

    ``hour_trips`` and ``hour_speed`` cover trips on any route that ended in the preceding hour.
    ``route_trips`` and ``route_seconds`` cover all prior trips between the same two grid cells.
    Later trips are excluded, so the features can be used for training without data leakage.
    """
    end_time = F.col(PICKUP_TIME) + F.make_dt_interval(secs=F.col(LABEL))
    completed_df = history_df.withColumn(PICKUP_TIME, end_time)

    # Each trip is added to the sliding window when it ends and subtracted an hour later.
    # Decimals make the two deltas cancel exactly.
    speed_sql = f"CAST({SPEED} AS decimal(18, 14))"
    deltas_df = completed_df.selectExpr(f"""stack(2,
            {PICKUP_TIME}, 1, {speed_sql},
            {PICKUP_TIME} + INTERVAL {RECENT_WINDOW_SECONDS} SECONDS, -1, -{speed_sql}
        ) AS ({PICKUP_TIME}, hour_trips, hour_speed)""")
    enriched_df = with_prior_totals(
        trips_df, deltas_df, [], PICKUP_TIME, ["hour_trips", "hour_speed"]
    )

    route_columns = {
        "_route": _route_key(),
        "route_trips": F.lit(1),
        "route_seconds": F.col(LABEL),
    }
    enriched_df = with_prior_totals(
        enriched_df.withColumn("_route", _route_key()),
        completed_df.withColumns(route_columns),
        ["_route"],
        PICKUP_TIME,
        ["route_trips", "route_seconds"],
    )
    means = {
        "hour_speed": F.try_divide(F.col("hour_speed").cast("double"), "hour_trips"),
        "route_seconds": F.try_divide("route_seconds", "route_trips"),
    }
    return (
        enriched_df.withColumns(means)
        .fillna(0, ["hour_trips", "route_trips"])
        .drop("_route")
    )


def _route_key() -> Column:
    """Return the grid indices of all four coordinates, or null if any coordinate is not finite."""
    scaled_coords = [F.col(name) * ROUTE_CELLS_PER_DEGREE for name in COORDINATES]
    # Doubles of magnitude 2 ** 53 or more are already integral, and flooring could overflow a long.
    cells = [
        F.when(F.abs(coord) < 2**53, F.floor(coord).cast("double")).otherwise(coord)
        for coord in scaled_coords
    ]
    return F.when(
        has_finite_coordinates(PICKUP) & has_finite_coordinates(DROPOFF),
        F.array(*cells),
    )
