"""Streaming inference with a saved model: score incoming trips, track error on completed ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cabstand.models.registry import Model
from cabstand.operators.cleaning import fill_passenger_count
from cabstand.operators.features import add_completed_trip_features
from cabstand.operators.joins import join_features
from cabstand.plans.inference import model_input
from cabstand.schema import LABEL, PREDICTION
from cabstand.sources.parquet import save_schema_if_absent
from cabstand.streaming.repeats import deduplicate_stream
from cabstand.streaming.runner import writer_to
from cabstand.streaming.tables import totals_table


def score_stream(
    trips: DataFrame, day_features: DataFrame, model: Model, output_path: str
) -> DataStreamWriter:
    """Append each incoming trip with its joined features and prediction to ``output_path``."""
    scored = model.predict(model_input(trips, day_features))
    save_schema_if_absent(trips.sparkSession, output_path, scored.schema)
    return writer_to(scored, output_path).format("parquet").option("path", output_path)


def track_daily_error(
    feed: DataFrame, day_features: DataFrame, model: Model, output_path: str
) -> DataStreamWriter:
    """Upsert the model's error totals per received date, deduplicated by message id."""
    table = totals_table(feed.sparkSession, output_path, "received_date")

    def upsert_errors(messages: DataFrame, batch_id: int) -> None:
        joined = join_features(
            add_completed_trip_features(fill_passenger_count(messages)), day_features
        )
        scored = model.predict(joined).withColumn(
            "error", F.col(PREDICTION) - F.col(LABEL)
        )
        errors = scored.selectExpr(
            "date(received_at) AS received_date",
            "1L AS n",
            "abs(error) AS absolute_error",
            "error * error AS squared_error",
        )
        table.upsert(errors, batch_id)

    # The string columns are not features, so drop them to keep the deduplication state small.
    new_messages = deduplicate_stream(
        feed.drop("id", "store_and_fwd_flag"), "message_id"
    )
    return (
        writer_to(new_messages, output_path)
        .outputMode("update")
        .foreachBatch(upsert_errors)
    )


def read_daily_error(spark: SparkSession, path: str) -> DataFrame:
    """Read the current scored row count, MAE and RMSE per day."""
    totals = totals_table(spark, path, "received_date").read()
    return totals.selectExpr(
        "received_date",
        "n",
        "absolute_error / n AS mae",
        "sqrt(squared_error / n) AS rmse",
    )
