"""Cleaning rules for raw trips, and reports on what each rule removes."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cabstand.functions.geo import haversine_km
from cabstand.functions.numbers import percentage
from cabstand.functions.speed import (
    MAX_SPEED,
    MIN_SPEED,
    is_implausible_speed,
    speed_anomaly,
    speed_kmh,
)
from cabstand.operators.columns import is_null_or_nan
from cabstand.operators.outliers import compute_iqr_fences, build_outlier_report
from cabstand.schema import LABEL, PICKUP_TIME, SPEED

logger = logging.getLogger(__name__)

DEFAULT_PASSENGERS = 1


class CleaningResult(NamedTuple):
    """Cleaned trips and the outlier report for the raw input."""

    trips: DataFrame
    report: Row


def fill_passenger_count(df: DataFrame) -> DataFrame:
    """Fill missing passenger counts with 1 and truncate to int. No-op if the column is absent."""
    if "passenger_count" not in df.columns:
        return df
    filled_df = df.fillna({"passenger_count": DEFAULT_PASSENGERS})
    return filled_df.withColumn("passenger_count", F.col("passenger_count").cast("int"))


def drop_unlabelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Drop rows with a null or NaN label. Rows that are only missing features are kept."""
    return df.filter(~is_null_or_nan(df, label))


def clean(trips: DataFrame) -> CleaningResult:
    """Remove duration outliers, fill missing passenger counts and log the outlier report."""
    fences = compute_iqr_fences(trips)
    report = build_outlier_report(trips, fences).first()
    logger.info("duration outliers: %s", report.asDict())
    return CleaningResult(fill_passenger_count(trips.filter(fences.inside())), report)


def list_speed_anomalies(trips: DataFrame) -> DataFrame:
    """Return implausibly fast or near-stationary trips, with distance, speed and ``anomaly``."""
    anomaly = speed_anomaly(F.col("haversine_km"), F.col(LABEL))
    return (
        with_raw_speed(trips)
        .withColumn("anomaly", anomaly)
        .filter(F.isnotnull("anomaly"))
    )


def with_raw_speed(trips: DataFrame) -> DataFrame:
    """Add ``haversine_km`` and ``average_speed`` without filtering out implausible speeds."""
    speed = speed_kmh(F.col("haversine_km"), F.col(LABEL))
    return trips.withColumn("haversine_km", haversine_km()).withColumn(SPEED, speed)


def cleaning_funnel(trips: DataFrame) -> DataFrame:
    """Count trips by the first cleaning rule that removes them, or as ``kept`` if none does."""
    fences = compute_iqr_fences(trips)
    rules = {
        "no_duration": is_null_or_nan(trips, LABEL),
        "below_fence": ~fences.clears_lower(),
        "above_fence": ~fences.clears_upper(),
        "no_speed": F.isnull(SPEED),
        "too_slow": F.col(SPEED) <= MIN_SPEED,
        "too_fast": F.col(SPEED) >= MAX_SPEED,
        "kept": F.lit(True),
    }
    first_rule = F.coalesce(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    steps = []
    for rule_no, name in enumerate(rules, start=1):
        count = F.count_if(F.col("rule") == name)
        steps.append(
            F.struct(
                F.lit(rule_no), F.lit(name), count, percentage(count, F.count("*"))
            )
        )
    classified_df = with_raw_speed(trips).select(first_rule.alias("rule"))
    funnel_df = classified_df.agg(F.array(*steps).alias("steps")).select(
        F.inline("steps")
    )
    return funnel_df.toDF("rule_no", "outcome", "trip_count", "pct")


def quality_report(trips: DataFrame, by: str) -> DataFrame:
    """Count rows, distinct IDs and failures of each data quality check per group."""
    checks = {
        "no_passengers": is_null_or_nan(trips, "passenger_count"),
        "no_pickup_time": is_null_or_nan(trips, PICKUP_TIME),
        "no_duration": is_null_or_nan(trips, LABEL),
        "no_position": F.isnull("haversine_km"),
        "duration_outliers": compute_iqr_fences(trips).outside(),
        "bad_speed": is_implausible_speed(F.col(SPEED)),
    }
    # For a distinct count Spark shuffles by (group, id) first, so skewed groups span partitions.
    return (
        with_raw_speed(trips)
        .groupBy(by)
        .agg(
            F.count("*").alias("trip_count"),
            F.count_distinct("id").alias("distinct_ids"),
            *(F.count_if(condition).alias(name) for name, condition in checks.items()),
        )
    )
