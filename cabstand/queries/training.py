"""Queries that split trips into train and validation sets and fit duration models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.models.boosting import fit_boosted_trees
from cabstand.models.boosting_settings import BoostingSettings
from cabstand.models.forest import fit_forest
from cabstand.models.linear import (
    backtest_by_month,
    fit_least_squares,
    fit_lines_by_group,
)
from cabstand.models.registry import ModelRegistry
from cabstand.models.selection import select_features_forward
from cabstand.operators import splits
from cabstand.operators.cleaning import drop_unlabelled
from cabstand.operators.columns import feature_columns
from cabstand.operators.drift import compare_distributions
from cabstand.operators.features import add_incoming_trip_features
from cabstand.plans.inference import score_batch
from cabstand.plans.study import (
    fit_log_duration,
    run_study,
    train_hub_models,
    with_validation_report,
)
from cabstand.plans.training import (
    DEFAULT_MODEL_NAME,
    TrainingData,
    compare_settings,
    train_model,
)
from cabstand.queries.inputs import (
    create_populated_store,
    new_output_path,
    load_raw_trips,
    load_store_trips,
    load_study_trips,
    load_timestamped_trips,
)
from cabstand.schema import (
    HUB_FEATURES,
    LABEL,
    PICKUP_TIME,
    PREDICTION,
    ROW_NO,
    STUDY_FEATURES,
)
from cabstand.sources.parquet import read_parquet
from cabstand.sources.tables import load_table, table_path

FEBRUARY_TO_MAY = ("2024-02-01", "2024-05-31")
PARAM_GRID = [
    BoostingSettings(learning_rate=rate, num_leaves=leaves)
    for rate in (0.1, 0.2)
    for leaves in (15, 31)
]


def prepare_training_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a time-ordered matrix of numeric features and the label from the feature store."""
    return splits.build_training_matrix(load_store_trips(spark, sf_dir))


def time_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the earliest 80% of labelled trips to training and the rest to validation."""
    labelled_trips = drop_unlabelled(load_raw_trips(spark, sf_dir))
    return splits.split_by_time(labelled_trips.select("id", PICKUP_TIME, LABEL)).drop(
        ROW_NO
    )


def random_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign exactly 20% of labelled trips to validation using a reproducible random split."""
    trips = load_raw_trips(spark, sf_dir).select("id", "vendor_id", PICKUP_TIME, LABEL)
    return splits.split_at_random(drop_unlabelled(trips)).drop(ROW_NO)


def train_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the boosted model on a random split of the store; return the logged run."""
    registry = _create_registry(spark)
    train_model(registry, TrainingData(create_populated_store(spark, sf_dir).path))
    return registry.runs().drop("validation_start")


def train_job_time_based(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on a date range, validate on its latest trips and register the model."""
    registry = _create_registry(spark)
    data = TrainingData(
        create_populated_store(spark, sf_dir).path, *FEBRUARY_TO_MAY, time_based=True
    )
    train_model(registry, data, register_as=DEFAULT_MODEL_NAME)
    return registry.runs()


def parameter_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid search learning rate and leaf count on one split, and register the best model."""
    registry = _create_registry(spark)
    data = TrainingData(create_populated_store(spark, sf_dir).path)
    best_run, *_ = compare_settings(
        registry, data, PARAM_GRID, register_as=DEFAULT_MODEL_NAME
    )
    result_columns = ("run_id", "nrows", "validation_rows", "best_round", "rmse")
    is_best = (F.col("run_id") == best_run.run_id).alias("is_best")
    return registry.runs().select(
        "learning_rate", "num_leaves", *result_columns, is_best
    )


def train_then_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the store, train and register a model, then reload it and score incoming trips."""
    registry = _create_registry(spark)
    data = TrainingData(create_populated_store(spark, sf_dir).path)
    train_model(registry, data, register_as=DEFAULT_MODEL_NAME)
    predictions_path = score_batch(
        spark,
        input_path=table_path(sf_dir, "new_trips"),
        store_path=None,
        models_path=registry.path,
        output=new_output_path(spark, "scored"),
        model_version=f"models:/{DEFAULT_MODEL_NAME}/1",
    )
    return read_parquet(spark, predictions_path).select(
        "id", "haversine_km", PREDICTION
    )


def gbt_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the production boosted model on duration in seconds and score every stored trip."""
    split_df = splits.split_at_random(
        splits.select_training_rows(load_store_trips(spark, sf_dir))
    )
    scored_df = fit_boosted_trees(split_df, feature_columns(split_df)).model.predict(
        split_df
    )
    return with_validation_report(
        scored_df.select("id", LABEL, splits.SUBSET, PREDICTION)
    )


def linear_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the least-squares baseline and score every trip in the study dataset."""
    split_df = _split_study_trips(spark, sf_dir)
    model = fit_least_squares(
        split_df.filter(splits.in_subset(splits.TRAIN)), STUDY_FEATURES
    )
    return with_validation_report(model.predict(split_df).drop(ROW_NO, *STUDY_FEATURES))


def random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a 200-tree random forest and score every trip in the study dataset."""
    split_df = _split_study_trips(spark, sf_dir)
    forest = fit_forest(split_df.filter(splits.in_subset(splits.TRAIN)), STUDY_FEATURES)
    return with_validation_report(
        forest.predict(split_df).drop(ROW_NO, *STUDY_FEATURES)
    )


def feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the features by gain-based random forest importance."""
    train_df = _split_study_trips(spark, sf_dir).filter(splits.in_subset(splits.TRAIN))
    return fit_forest(train_df, STUDY_FEATURES).importances(spark)


def gbt_log_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit boosted trees on log duration with early stopping and score the study dataset."""
    split_df = _split_study_trips(spark, sf_dir)
    scored_df = fit_log_duration(split_df).model.predict(split_df)
    return with_validation_report(scored_df.drop(ROW_NO, *STUDY_FEATURES))


def early_stopping_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the train and validation error per boosting round, and the early stopping point."""
    return fit_log_duration(_split_study_trips(spark, sf_dir)).curve(spark)


def duration_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the study end to end from raw trips and compare its three models."""
    return run_study(load_raw_trips(spark, sf_dir), new_output_path(spark, "study"))


def hub_model_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the study's three models with their hub clusters, then reload and score new trips."""
    registry = _create_registry(spark)
    model_uris = train_hub_models(load_raw_trips(spark, sf_dir), registry)
    input_path = table_path(sf_dir, "new_trips")
    output_path = new_output_path(spark, "scored")
    scored_df = read_parquet(
        spark,
        score_batch(spark, input_path, None, registry.path, output_path, model_uris),
    )
    model_name = F.split("model_version", "/")[1].alias("model")
    return scored_df.select("id", model_name, *HUB_FEATURES, "haversine_km", PREDICTION)


def feature_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run forward feature selection for the linear model, validating on the latest trips."""
    trips = load_study_trips(spark, sf_dir).select(
        "id", PICKUP_TIME, LABEL, *STUDY_FEATURES
    )
    return select_features_forward(splits.split_by_time(trips), STUDY_FEATURES)


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the drift of each feature between the training data and the incoming trips."""
    stored_trips = load_store_trips(spark, sf_dir)
    new_trips = add_incoming_trip_features(load_table(spark, sf_dir, "new_trips"))
    return compare_distributions(stored_trips, new_trips, feature_columns(stored_trips))


def hourly_distance_fits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regress duration on distance for each pickup hour, separately for weekdays and weekends."""
    fits = fit_lines_by_group(
        load_timestamped_trips(spark, sf_dir),
        ["is_weekend", "pickup_hour"],
        "haversine_km",
    )
    return fits.withColumnRenamed("slope", "seconds_per_km")


def monthly_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest a distance model, training on all earlier months and validating on the next."""
    return backtest_by_month(
        load_store_trips(spark, sf_dir), ["haversine_km", "manhattan_km"]
    )


def _create_registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, new_output_path(spark, "registry"))


def _split_study_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return splits.split_at_random(
        load_study_trips(spark, sf_dir).select("id", LABEL, *STUDY_FEATURES)
    )
