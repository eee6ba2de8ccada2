"""Queries for batch inference and evaluation of saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.models.registry import load_all_versions, load_model
from cabstand.models.trees import predict_all_versions
from cabstand.operators.features import add_incoming_trip_features
from cabstand.operators.joins import join_features
from cabstand.operators.metrics import ACCURACY_METRICS, error_metrics
from cabstand.plans.inference import score_batch
from cabstand.queries.inputs import (
    unpack_csv_archive,
    new_output_path,
    load_store_trips,
)
from cabstand.schema import PICKUP_DATE, PREDICTION
from cabstand.sources.parquet import read_parquet
from cabstand.sources.tables import load_table, table_path


def write_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score incoming trips with the latest model, write the predictions and return all written columns."""
    return _run_inference(spark, sf_dir, table_path(sf_dir, "new_trips"))


def batch_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join incoming trips to the day features, score them and write the predictions."""
    return _select_output_columns(write_predictions(spark, sf_dir))


def batch_inference_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score incoming trips from CSV files, rejecting malformed lines."""
    return _select_output_columns(
        _run_inference(spark, sf_dir, unpack_csv_archive(spark, sf_dir, "new_trip_csv"))
    )


def score_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score incoming trips with every saved model version, without joining the day features."""
    models = load_all_versions(spark, table_path(sf_dir, "model_nodes"))
    incoming_df = add_incoming_trip_features(load_table(spark, sf_dir, "new_trips"))
    return predict_all_versions(models, incoming_df).select(
        "id", "model_version", PREDICTION
    )


def regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate every saved model version on the feature store rows, in seconds and on the log scale."""
    models = load_all_versions(spark, table_path(sf_dir, "model_nodes"))
    predictions_df = predict_all_versions(models, _load_labelled_input(spark, sf_dir))
    versions_df = (
        load_table(spark, sf_dir, "model_nodes").select("model_version").distinct()
    )
    metrics_df = versions_df.join(
        error_metrics(predictions_df, ["model_version"]), "model_version", "left"
    )
    return metrics_df.fillna({"n": 0}).select("model_version", "n", *ACCURACY_METRICS)


def error_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the latest model's bias, MAE and RMSE by weekend flag and pickup hour."""
    model = load_model(spark, table_path(sf_dir, "model_nodes"))
    group_cols = ["is_weekend", "pickup_hour"]
    metrics_df = error_metrics(
        model.predict(_load_labelled_input(spark, sf_dir)), group_cols
    )
    return metrics_df.select(*group_cols, "n", "bias", "mae", "rmse")


def _run_inference(spark: SparkSession, sf_dir: str, input_path: str) -> DataFrame:
    day_features_path = table_path(sf_dir, "day_features")
    models_path = table_path(sf_dir, "model_nodes")
    predictions_path = score_batch(
        spark,
        input_path,
        day_features_path,
        models_path,
        new_output_path(spark, "scored"),
    )
    return read_parquet(spark, predictions_path)


def _select_output_columns(predictions_df: DataFrame) -> DataFrame:
    formatted_df = predictions_df.withColumn(
        PICKUP_DATE, F.col(PICKUP_DATE).cast("string")
    )
    return formatted_df.select(
        "id", PICKUP_DATE, "id_feat", "haversine_km", "road_closures", PREDICTION
    )


def _load_labelled_input(spark: SparkSession, sf_dir: str) -> DataFrame:
    return join_features(
        load_store_trips(spark, sf_dir), load_table(spark, sf_dir, "day_features")
    )
