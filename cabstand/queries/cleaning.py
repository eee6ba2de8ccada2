"""Queries that clean raw trips and report on their data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.operators import cleaning, outliers
from cabstand.operators.features import keep_plausible_speeds, with_calendar_features
from cabstand.queries.inputs import new_output_path, load_raw_trips, load_trimmed_trips
from cabstand.schema import COORDINATES, LABEL, PICKUP_DATE, PICKUP_TIME, SPEED
from cabstand.sources.parquet import write_parquet

FENCE_RANK_ERROR = 0.001


def clean_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duration outliers and fill in missing passenger counts."""
    return cleaning.clean(load_raw_trips(spark, sf_dir)).trips


def remove_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the trips whose duration lies strictly between the outlier fences."""
    return outliers.remove_outliers(load_raw_trips(spark, sf_dir))


def remove_upper_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim only the upper tail, keeping the trips strictly below the upper fence."""
    return load_trimmed_trips(spark, sf_dir)


def drop_null_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the trips with a missing duration label."""
    return cleaning.drop_unlabelled(load_raw_trips(spark, sf_dir))


def fill_passenger_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill missing passenger counts with 1."""
    return cleaning.fill_passenger_count(load_raw_trips(spark, sf_dir))


def speed_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add distance and speed columns, and keep the trips with a plausible speed."""
    return keep_plausible_speeds(cleaning.with_raw_speed(load_raw_trips(spark, sf_dir)))


def iqr_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count of non-null durations, their exact quartiles and the outlier fences."""
    trips_df = load_raw_trips(spark, sf_dir)
    return trips_df.agg(
        F.count(LABEL).alias("n"), *outliers.compute_iqr_fences(trips_df).as_columns()
    )


def outlier_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the duration fences and the percentage of trips beyond each."""
    trips_df = load_raw_trips(spark, sf_dir)
    return outliers.build_outlier_report(
        trips_df, outliers.compute_iqr_fences(trips_df)
    )


def iqr_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the trips whose duration is an outlier, along with the fences."""
    trips_df = load_raw_trips(spark, sf_dir).select("id", PICKUP_TIME, LABEL)
    return outliers.find_outliers(trips_df, outliers.compute_iqr_fences(trips_df)).drop(
        "q1", "q3"
    )


def approx_remove_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the fences in one pass, write the trips within them, and report the counts."""
    trips_df = load_raw_trips(spark, sf_dir)
    fences = outliers.compute_iqr_fences(trips_df, rank_error=FENCE_RANK_ERROR)
    write_parquet(trips_df.filter(fences.inside()), new_output_path(spark, "kept"))
    inlier_count = F.count_if(fences.inside()).alias("kept_rows")
    return trips_df.agg(F.count(LABEL).alias("n"), *fences.as_columns(), inlier_count)


def speed_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the trips with an implausibly high or low speed."""
    anomalies_df = cleaning.list_speed_anomalies(load_trimmed_trips(spark, sf_dir))
    return anomalies_df.select("id", LABEL, "haversine_km", SPEED, "anomaly")


def cleaning_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the raw trips dropped by each cleaning rule and those kept for the feature store."""
    return cleaning.cleaning_funnel(load_raw_trips(spark, sf_dir))


def outlier_report_by_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count IQR outliers in the coordinate, duration, distance and speed columns."""
    trips_df = cleaning.with_raw_speed(load_raw_trips(spark, sf_dir))
    return outliers.count_outliers_by_column(
        trips_df, [*COORDINATES, LABEL, "haversine_km", SPEED]
    )


def outlier_report_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each date's inlier counts under per-date and global fences."""
    trips_df = with_calendar_features(load_raw_trips(spark, sf_dir))
    comparison_df = outliers.compare_group_fences(trips_df, PICKUP_DATE)
    return comparison_df.withColumnRenamed("kept_by_group", "kept_by_date")


def vendor_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values, outliers and implausible speeds per vendor."""
    return cleaning.quality_report(load_raw_trips(spark, sf_dir), "vendor_id")
