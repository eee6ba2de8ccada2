"""Spatial queries on pickup and dropoff locations."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.functions.geo import PICKUP, trip_endpoint
from cabstand.operators.profiling import profile_groups
from cabstand.queries.inputs import new_output_path, load_study_trips
from cabstand.schema import COORDINATES, HUB_FEATURES, LABEL, SPEED
from cabstand.scratch import materialize
from cabstand.sources.tables import load_table
from cabstand.spatial.density import isolation
from cabstand.spatial.grid import find_dense_areas, build_density_grid
from cabstand.spatial.hub_map import assign_hubs, save_hubs, summarise_hubs
from cabstand.spatial.hubs import with_hubs
from cabstand.spatial.zones import find_zones


def pickup_geohubs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each trip with its pickup hub, or as noise."""
    return _load_points_with_hubs(spark, sf_dir, "pickup")


def dropoff_geohubs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each trip with its dropoff hub, or as noise."""
    return _load_points_with_hubs(spark, sf_dir, "dropoff")


def geohub_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each pickup and dropoff hub by size, centroid and bounding box."""
    return summarise_hubs(_load_trips_with_hubs(spark, sf_dir))


def geohub_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute trip count, mean distance, mean speed and median duration per pickup/dropoff hub pair."""
    clustered_df = _load_trips_with_hubs(spark, sf_dir, LABEL, "haversine_km", SPEED)
    trips_df = materialize(
        clustered_df.select(*HUB_FEATURES, LABEL, "haversine_km", SPEED)
    )
    means = {"mean_km": "haversine_km", "mean_speed": SPEED}
    return profile_groups(
        trips_df, HUB_FEATURES, means, medians={"median_seconds": LABEL}
    )


def assign_geohubs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign incoming trips to hubs fitted on historical trips, for models that use hub features."""
    hubs_path = new_output_path(spark, "hubs")
    save_hubs(_load_trips_with_hubs(spark, sf_dir), hubs_path)
    incoming_df = load_table(spark, sf_dir, "new_trips").select("id", *COORDINATES)
    return assign_hubs(incoming_df, hubs_path).drop(*COORDINATES)


def pickup_isolation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each pickup point's distance to its 50th nearest pickup, to detect spatial outliers."""
    return isolation(load_study_trips(spark, sf_dir), PICKUP)


def location_density_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate pickups and dropoffs into grid cells for plotting on a map."""
    return build_density_grid(load_study_trips(spark, sf_dir))


def dense_pickup_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of grid cells with above-average pickup density."""
    return find_dense_areas(
        build_density_grid(load_study_trips(spark, sf_dir), sides=("pickup",))
    )


def kmeans_geohubs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster pickups into 20 zones with k-means, so no trip is labelled as noise."""
    return find_zones(load_study_trips(spark, sf_dir), PICKUP)


def _load_trips_with_hubs(
    spark: SparkSession, sf_dir: str, *extra_cols: str
) -> DataFrame:
    return with_hubs(load_study_trips(spark, sf_dir).select(*COORDINATES, *extra_cols))


def _load_points_with_hubs(spark: SparkSession, sf_dir: str, side: str) -> DataFrame:
    return with_hubs(
        load_study_trips(spark, sf_dir).select("id", *trip_endpoint(side)),
        sides=(side,),
    )
