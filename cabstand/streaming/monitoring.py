"""Streaming queries that monitor incoming trips for hourly demand and anomalies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cabstand.functions.geo import haversine_km
from cabstand.functions.speed import speed_anomaly
from cabstand.functions.times import truncate_to_hour
from cabstand.operators.cleaning import fill_passenger_count
from cabstand.operators.outliers import IqrFences
from cabstand.schema import LABEL, PICKUP_TIME
from cabstand.sources.parquet import save_schema_if_absent
from cabstand.streaming.repeats import deduplicate_stream
from cabstand.streaming.runner import writer_to
from cabstand.streaming.tables import append_batch, totals_table


def track_hourly_demand(trips: DataFrame, output_path: str) -> DataStreamWriter:
    """Upsert hourly totals, deduplicated by trip id. Late trips count towards their pickup hour."""
    timestamped = fill_passenger_count(trips).filter(F.isnotnull(PICKUP_TIME))
    hour = truncate_to_hour(F.col(PICKUP_TIME)).alias("hour_start")
    new_trips = deduplicate_stream(
        timestamped.select("id", hour, "passenger_count", LABEL), "id"
    )
    increments = new_trips.selectExpr(
        "hour_start",
        "1L AS trip_count",
        "bigint(passenger_count) AS passengers",
        f"double({LABEL}) AS seconds",
        f"bigint({LABEL} IS NOT NULL) AS timed_trips",
    )
    table = totals_table(trips.sparkSession, output_path, "hour_start")
    return (
        writer_to(increments, output_path)
        .outputMode("update")
        .foreachBatch(table.upsert)
    )


def read_hourly_demand(spark: SparkSession, path: str) -> DataFrame:
    """Read the current trip count, passenger count and mean duration per hour."""
    totals = totals_table(spark, path, "hour_start").read()
    mean_seconds = F.try_divide("seconds", "timed_trips").alias("mean_seconds")
    return totals.select("hour_start", "trip_count", "passengers", mean_seconds)


def write_alerts(
    feed: DataFrame, fences: IqrFences, output_path: str
) -> DataStreamWriter:
    """Append one alert per message outside the duration IQR fences or the speed limits."""
    duration_alert = F.when(fences.too_low(), "too_short").when(
        fences.too_high(), "too_long"
    )
    flagged = feed.select(
        "message_id",
        "id",
        LABEL,
        duration_alert.alias("duration_alert"),
        speed_anomaly(haversine_km(), F.col(LABEL)).alias("speed_alert"),
    )
    # Filter before deduplicating, so the state store holds only the few messages with an alert.
    alerts = flagged.filter("duration_alert IS NOT NULL OR speed_alert IS NOT NULL")
    save_schema_if_absent(feed.sparkSession, output_path, alerts.schema)
    writer = writer_to(
        deduplicate_stream(alerts, "message_id"), output_path
    ).outputMode("update")
    return writer.foreachBatch(
        lambda df, batch_id: append_batch(df, output_path, batch_id)
    )
