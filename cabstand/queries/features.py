"""Queries for feature engineering and column selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions import geo
from cabstand.operators import columns, features
from cabstand.operators.cleaning import fill_passenger_count
from cabstand.queries.inputs import load_raw_trips, load_study_trips
from cabstand.schema import (
    COORDINATES,
    DISTANCE_FEATURES,
    LABEL,
    LOG_LABEL,
    PICKUP_DATE,
    PICKUP_TIME,
    SPEED,
    STUDY_FEATURES,
)
from cabstand.sources.tables import load_table

# Number of categories per calendar feature. Months start at 1, so index 0 is unused.
CALENDAR_CARDINALITIES = {
    "pickup_hour": 24,
    "pickup_day_of_week": 7,
    "pickup_month": 13,
    "is_weekend": 2,
}


def all_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add distance, bearing, calendar and speed features, and drop trips with implausible speeds."""
    return features.add_completed_trip_features(load_raw_trips(spark, sf_dir))


def study_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the study dataset: remove upper duration outliers, then add all features and the log label."""
    return load_study_trips(spark, sf_dir)


def scoring_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add label-independent features to incoming trips, using the same logic as training."""
    return features.add_incoming_trip_features(load_table(spark, sf_dir, "new_trips"))


def distance_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the coordinates, haversine and Manhattan distances, and bearing of each raw trip."""
    distances_df = features.with_distance_features(load_raw_trips(spark, sf_dir))
    return distances_df.select("id", *COORDINATES, *DISTANCE_FEATURES)


def haversine_km(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the great-circle distance of each raw trip."""
    return load_raw_trips(spark, sf_dir).select(
        "id", geo.haversine_km().alias("haversine_km")
    )


def manhattan_km(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Manhattan distance of each raw trip."""
    return load_raw_trips(spark, sf_dir).select(
        "id", geo.manhattan_km().alias("manhattan_km")
    )


def bearing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the bearing of each raw trip, in degrees and as a compass sector."""
    bearings_df = load_raw_trips(spark, sf_dir).select(
        "id", geo.bearing().alias("bearing")
    )
    return bearings_df.withColumn("sector", geo.compass_sector(F.col("bearing")))


def time_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the hour, day of week, month, date and weekend flag from each pickup timestamp."""
    return features.with_calendar_features(
        load_raw_trips(spark, sf_dir).select("id", PICKUP_TIME)
    )


def speed_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the duration in hours and straight-line speed of trips with a plausible speed."""
    return all_features(spark, sf_dir).select(
        "id", LABEL, "haversine_km", "duration_hours", SPEED
    )


def log_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-transform each duration to the training target, then invert the transform to seconds."""
    log_duration_df = features.with_log_duration(
        load_raw_trips(spark, sf_dir).select("id", LABEL)
    )
    return log_duration_df.withColumn("restored_seconds", F.expm1(LOG_LABEL))


def cast_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast model inputs to integer passenger counts, 32-bit coordinates and categorical calendar features."""
    trips_df = features.with_calendar_features(
        fill_passenger_count(load_raw_trips(spark, sf_dir))
    )
    float_coordinates = [F.col(name).cast("float") for name in COORDINATES]
    typed_df = trips_df.select(
        "id", "passenger_count", *float_coordinates, *CALENDAR_CARDINALITIES
    )
    return columns.mark_categorical(typed_df, CALENDAR_CARDINALITIES)


def select_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the ID, date, distance and coordinates from the study dataset for inspection on a map."""
    return load_study_trips(spark, sf_dir).select(
        "id", PICKUP_DATE, "haversine_km", *COORDINATES
    )


def numeric_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add all features and select the columns with a numeric data type."""
    features_df = all_features(spark, sf_dir)
    return features_df.select(*columns.numeric_columns(features_df))


def feature_label_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the twelve study features and the label, excluding columns that cause target leakage."""
    return load_study_trips(spark, sf_dir).select(*STUDY_FEATURES, LABEL)
