"""Distance, calendar and speed features, and the feature tables built from them.

Training and scoring share these transformations to avoid training-serving skew. They use only
projections and filters, so they need no shuffle and also work on streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions import geo
from cabstand.functions.speed import SECONDS_PER_HOUR, is_plausible_speed, speed_kmh
from cabstand.functions.times import is_weekend
from cabstand.operators.cleaning import fill_passenger_count
from cabstand.operators.columns import with_parsed_time
from cabstand.operators.outliers import remove_outliers, remove_upper_outliers
from cabstand.schema import LABEL, LOG_LABEL, PICKUP_DATE, PICKUP_TIME, SPEED


def with_distance_features(trips: DataFrame) -> DataFrame:
    """Add haversine distance, Manhattan distance and bearing from pickup to dropoff."""
    return trips.withColumns(
        {
            "haversine_km": geo.haversine_km(),
            "manhattan_km": geo.manhattan_km(),
            "bearing": geo.bearing(),
        }
    )


def with_calendar_features(trips: DataFrame, derive_date: bool = True) -> DataFrame:
    """Add the pickup hour, day of week (Monday = 0), month, date and weekend flag.

    The pickup time may be a string; unparseable values raise an error.
    """
    pickup_time = F.col(PICKUP_TIME)
    calendar_cols = {
        "pickup_hour": F.hour(pickup_time),
        "pickup_day_of_week": F.weekday(pickup_time),
        "pickup_month": F.month(pickup_time),
        PICKUP_DATE: pickup_time.cast("date"),
        "is_weekend": is_weekend(pickup_time),
    }
    if not derive_date:
        del calendar_cols[PICKUP_DATE]
    return with_parsed_time(trips, PICKUP_TIME).withColumns(calendar_cols)


def with_speed_features(trips: DataFrame) -> DataFrame:
    """Add the duration in hours and the average speed over ``haversine_km``. Requires the label."""
    return trips.withColumns(
        {
            "duration_hours": F.col(LABEL) / SECONDS_PER_HOUR,
            SPEED: speed_kmh(F.col("haversine_km"), F.col(LABEL)),
        }
    )


def with_log_duration(trips: DataFrame) -> DataFrame:
    """Add ln(1 + seconds) to compress the long tail; null for negative durations."""
    return trips.withColumn(LOG_LABEL, F.when(F.col(LABEL) >= 0, F.log1p(LABEL)))


def keep_plausible_speeds(trips: DataFrame) -> DataFrame:
    """Keep trips whose speed is non-null and strictly between 1 and 200 km/h."""
    return trips.filter(is_plausible_speed(F.col(SPEED)))


def add_completed_trip_features(trips: DataFrame) -> DataFrame:
    """Add all ten features to completed trips and drop those with an implausible speed."""
    return (
        trips.transform(with_distance_features)
        .transform(with_calendar_features)
        .transform(with_speed_features)
        .transform(keep_plausible_speeds)
    )


def add_incoming_trip_features(trips: DataFrame) -> DataFrame:
    """Add the features available at pickup, preserving all rows and any existing pickup date."""
    return (
        trips.transform(fill_passenger_count)
        .transform(with_distance_features)
        .transform(with_calendar_features, derive_date=PICKUP_DATE not in trips.columns)
    )


def build_feature_store_rows(raw_trips: DataFrame) -> DataFrame:
    """Build the feature store rows: remove outliers, fill passenger counts and add all features."""
    return add_completed_trip_features(fill_passenger_count(remove_outliers(raw_trips)))


def build_exploratory_rows(raw_trips: DataFrame) -> DataFrame:
    """Build the exploratory table: remove only upper outliers, add all features and the log label."""
    return with_log_duration(
        add_completed_trip_features(remove_upper_outliers(raw_trips))
    )
