"""Cluster trips into compact k-means zones, an alternative to hubs with no noise points."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.geo import Point, has_finite_coordinates
from cabstand.operators.columns import create_small_df
from cabstand.operators.splits import SEED
from cabstand.scratch import materialize

DEFAULT_ZONE_COUNT = 20
POINTS_PER_PARTITION = 1_000_000
MIN_PARTITIONS = 8

# The fit has converged when another iteration would cut the squared error by under this fraction.
CONVERGENCE_TOLERANCE = 0.002

Position = tuple[float, float]


class _Zone(NamedTuple):
    """A cluster centre and its trip statistics. ``farthest`` is None if all points coincide."""

    centre: Position
    trips: int
    error: float
    mean: Position
    farthest: Position | None


def find_zones(
    trips: DataFrame,
    point: Point,
    num_zones: int = DEFAULT_ZONE_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Cluster trips and return each zone's centre, trip count and sum of squared distances.

    Fewer than ``num_zones`` zones are returned only if there are fewer distinct points.
    """
    point_counts = trips.filter(has_finite_coordinates(point)).groupBy(*point).count()
    points = materialize(point_counts.toDF("y", "x", "weight"))
    zones = _refine_centres(points, _fit_centres(points, num_zones, seed), num_zones)
    return create_small_df(
        trips.sparkSession,
        [
            (zone_id, *zone.centre, zone.trips, zone.error)
            for zone_id, zone in enumerate(zones)
        ],
        "zone int, centre_latitude double, centre_longitude double,"
        " trip_count long, squared_error double",
    )


def _fit_centres(points: DataFrame, num_zones: int, seed: int) -> list[Position]:
    num_points = points.count()
    if num_points <= num_zones:
        return [(row.y, row.x) for row in points.take(num_zones)]
    # MLlib samples initial centres per partition, so partitioning must depend only on the data.
    num_partitions = max(math.ceil(num_points / POINTS_PER_PARTITION), MIN_PARTITIONS)
    partitioned = points.repartition(num_partitions, "y", "x").sortWithinPartitions(
        "y", "x"
    )
    estimator = KMeans(k=num_zones, weightCol="weight", seed=seed, solver="row")
    model = estimator.fit(
        partitioned.withColumn("features", array_to_vector(F.array("y", "x")))
    )
    return [_round_centre(centre) for centre in model.clusterCenters()]


def _refine_centres(
    points: DataFrame, centres: Sequence[Position], num_zones: int
) -> list[_Zone]:
    """Run Lloyd iterations until the fit has converged and no zone is missing.

    MLlib guarantees neither: it stops based on centre movement and may return too few centres.
    A missing zone is seeded at the farthest point of the zone with the largest error.
    """
    zones, prev_error = [], math.inf
    while centres:
        zones = _compute_zone_stats(points, sorted(set(centres)))
        by_error = sorted(zones, key=lambda zone: -zone.error)
        new_seeds = [zone.farthest for zone in by_error if zone.farthest][
            : num_zones - len(zones)
        ]
        error = sum(zone.error for zone in zones)
        gain = sum(
            zone.trips * math.dist(zone.centre, zone.mean) ** 2 for zone in zones
        )
        if error >= prev_error or (
            gain <= CONVERGENCE_TOLERANCE * error and not new_seeds
        ):
            break
        centres = [zone.mean for zone in zones] + new_seeds
        prev_error = error
    return zones


def _compute_zone_stats(points: DataFrame, centres: Sequence[Position]) -> list[_Zone]:
    """Aggregate points by nearest centre. Ties go to the lower index; empty zones are omitted."""
    distances = ", ".join(
        f"pow(y - ({y}D), 2) + pow(x - ({x}D), 2)" for y, x in centres
    )
    stats = (
        points.withColumn("distances", F.expr(f"array({distances})"))
        .withColumn("distance", F.array_min("distances"))
        .groupBy(F.expr("array_position(distances, distance) - 1 AS place"))
        .agg(
            F.expr("count(*) > 1 AS is_spread"),
            F.expr("sum(weight) AS trips"),
            F.expr("sum(weight * distance) AS error"),
            F.expr(
                "array(sum(weight * y) / sum(weight), sum(weight * x) / sum(weight)) AS mean"
            ),
            F.expr("slice(max(array(distance, y, x)), 2, 2) AS farthest"),
        )
    )
    zones = []
    for index, is_spread, trip_count, error, mean, farthest in sorted(
        stats.take(len(centres))
    ):
        geometry = (
            (_round_centre(mean), tuple(farthest))
            if is_spread
            else (tuple(farthest), None)
        )
        zones.append(_Zone(centres[index], trip_count, error, *geometry))
    return zones


def _round_centre(centre: Sequence[float]) -> Position:
    """Round off floating-point noise that depends on summation order."""
    return round(float(centre[0]), 10), round(float(centre[1]), 10)
