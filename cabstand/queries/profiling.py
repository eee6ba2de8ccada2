"""Queries that profile trips overall and by time, bearing and distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions.geo import compass_sector
from cabstand.operators import correlation, profiling
from cabstand.operators.features import (
    add_completed_trip_features,
    with_calendar_features,
)
from cabstand.operators.ordering import top_n_rows, number_rows, time_sort_keys
from cabstand.operators.quantiles import column_quantiles
from cabstand.queries.inputs import (
    load_raw_trips,
    load_study_trips,
    load_timestamped_trips,
    load_trimmed_trips,
)
from cabstand.schema import (
    COORDINATES,
    DISTANCE_FEATURES,
    LABEL,
    ROW_NO,
    SPEED,
    STUDY_FEATURES,
)
from cabstand.scratch import materialize

PREVIEW_ROWS = 5


def head_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic preview of the earliest trips by pickup time."""
    trips_df = load_raw_trips(spark, sf_dir)
    return top_n_rows(trips_df, time_sort_keys(trips_df), PREVIEW_ROWS, ROW_NO).select(
        ROW_NO, *trips_df.columns
    )


def sort_by_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign row numbers to all trips ordered by pickup time, with nulls last."""
    trips_df = load_raw_trips(spark, sf_dir)
    return number_rows(trips_df, time_sort_keys(trips_df)).rows


def sort_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank pickup dates by trip count in descending order."""
    counts_df = profiling.count_trips(
        with_calendar_features(load_raw_trips(spark, sf_dir)), "pickup_date"
    )
    return number_rows(counts_df, [F.desc("trip_count"), F.asc("pickup_date")]).rows


def table_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count, column count and label range of the raw trip table."""
    return profiling.shape(load_raw_trips(spark, sf_dir))


def target_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum and maximum trip duration."""
    return table_shape(spark, sf_dir).select("min_duration", "max_duration")


def null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw trips."""
    return profiling.count_missing_values(load_raw_trips(spark, sf_dir))


def summary_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric column of the raw trips, with exact quartiles."""
    return profiling.describe(load_raw_trips(spark, sf_dir))


def approx_summary_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics for continuous features in a single pass, with approximate quartiles."""
    features_df = add_completed_trip_features(load_raw_trips(spark, sf_dir))
    continuous_cols = [*COORDINATES, LABEL, *DISTANCE_FEATURES, SPEED]
    return profiling.describe(features_df, continuous_cols, rank_error=0.001)


def approx_speed_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate speed quartiles per day, per month and overall."""
    return profiling.approx_quartiles_by_period(
        load_timestamped_trips(spark, sf_dir), SPEED, rank_error=0.01
    )


def trips_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count trips per pickup hour to identify peak hours."""
    return _count_trips_by(spark, sf_dir, "pickup_hour")


def trips_by_day_of_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count trips per day of week, with Monday as 0."""
    return _count_trips_by(spark, sf_dir, "pickup_day_of_week")


def trips_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count trips per calendar month, aggregated across all years."""
    return _count_trips_by(spark, sf_dir, "pickup_month")


def trips_by_weekend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count weekend and weekday trips."""
    return _count_trips_by(spark, sf_dir, "is_weekend")


def hourly_trip_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute trip count and mean duration, distance and speed per pickup hour."""
    return profiling.profile_groups(
        load_timestamped_trips(spark, sf_dir), ["pickup_hour"]
    )


def weekday_hour_congestion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure congestion by day of week and hour; ``slowdown`` > 1 means slower than the overall median."""
    group_cols = ["pickup_day_of_week", "pickup_hour"]
    trips_df = materialize(
        load_timestamped_trips(spark, sf_dir).select(*group_cols, LABEL, SPEED)
    )
    [overall_median_speed] = column_quantiles(trips_df, SPEED, [0.5])
    medians = {"median_seconds": LABEL, "median_speed": SPEED}
    profile_df = profiling.profile_groups(
        trips_df, group_cols, means={}, medians=medians
    )
    return profile_df.withColumn(
        "slowdown", F.lit(overall_median_speed) / F.col("median_speed")
    )


def bearing_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute trip count and mean distance, duration and speed per compass sector."""
    trips_df = load_study_trips(spark, sf_dir).withColumn(
        "sector", compass_sector(F.col("bearing"))
    )
    profile_df = profiling.profile_groups(trips_df, ["sector"])
    return profile_df.select(
        "sector", "trip_count", "mean_km", "mean_seconds", "mean_speed"
    )


def distance_band_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the Manhattan-to-haversine ratio, duration and speed per 1 km distance band."""
    distance_band = F.floor("haversine_km").cast("int").alias("band_km")
    detour_ratio = (F.col("manhattan_km") / F.col("haversine_km")).alias("detour")
    trips_df = load_study_trips(spark, sf_dir).select(
        distance_band, detour_ratio, LABEL, SPEED
    )
    means = {"mean_detour": "detour", "mean_speed": SPEED}
    profile_df = profiling.profile_groups(
        trips_df, ["band_km"], means, {"median_seconds": LABEL}
    )
    return profile_df.select(
        "band_km", "trip_count", "mean_detour", "median_seconds", "mean_speed"
    )


def target_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the numeric columns by their correlation with trip duration."""
    return correlation.label_correlations(load_study_trips(spark, sf_dir))


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations between model features to identify redundant ones."""
    return correlation.all_correlations(load_study_trips(spark, sf_dir), STUDY_FEATURES)


def _count_trips_by(
    spark: SparkSession, sf_dir: str, calendar_feature: str
) -> DataFrame:
    trips_df = with_calendar_features(load_trimmed_trips(spark, sf_dir))
    return profiling.count_trips(trips_df, calendar_feature)
