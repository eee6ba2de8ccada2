"""Column names and table schemas shared across the package."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LABEL = "trip_duration"
LOG_LABEL = "log_duration"
PREDICTION = "pred_trip_duration"
PICKUP_TIME = "pickup_datetime"
PICKUP_DATE = "pickup_date"
SPEED = "average_speed"
ROW_NO = "row_no"

SIDES = ("pickup", "dropoff")
COORDINATES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
DISTANCE_FEATURES = ("haversine_km", "manhattan_km", "bearing")
CALENDAR_FEATURES = ("pickup_hour", "pickup_day_of_week", "pickup_month", "is_weekend")
HUB_FEATURES = ("pickup_cluster", "dropoff_cluster")
STUDY_FEATURES = (
    "passenger_count",
    *COORDINATES,
    *DISTANCE_FEATURES,
    *CALENDAR_FEATURES,
)

# The label and columns derived from it. None is known at pickup, so as features they would leak.
DURATION_COLUMNS = (LABEL, LOG_LABEL, "duration_hours", SPEED)

TRIPS = StructType(
    [
        StructField("id", StringType()),
        StructField("vendor_id", LongType()),
        StructField(PICKUP_TIME, TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", IntegerType()),
        *(StructField(name, DoubleType()) for name in COORDINATES),
        StructField("store_and_fwd_flag", StringType()),
        StructField(LABEL, LongType()),
    ]
)

TRIP_FEED = StructType(
    [
        *TRIPS,
        StructField("message_id", LongType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

_PICKUP_TIME_FIELDS = [
    field for field in TRIPS if field.name not in ("dropoff_datetime", LABEL)
]

# Producers send the pickup date as a string. CSV ingestion validates it and stores it as a date.
NEW_TRIPS = StructType([*_PICKUP_TIME_FIELDS, StructField(PICKUP_DATE, StringType())])
DATED_NEW_TRIPS = StructType(
    [*_PICKUP_TIME_FIELDS, StructField(PICKUP_DATE, DateType())]
)

CSV_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

CSV_REJECTS = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("reason", StringType()),
        StructField("bad_column", StringType()),
        StructField("line_text", StringType()),
    ]
)
