"""CLI for the batch and streaming jobs: ``python -m cabstand <command> --help``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from cabstand.models.boosting_settings import BoostingSettings
from cabstand.models.registry import ModelRegistry, load_model
from cabstand.operators.outliers import compute_iqr_fences
from cabstand.plans import inference, ingest, store_jobs, study, training
from cabstand.schema import NEW_TRIPS, PICKUP_DATE, TRIP_FEED, TRIPS
from cabstand.session import build_session
from cabstand.sources.csv import CsvFormat
from cabstand.sources.parquet import read_parquet
from cabstand.sources.store import FeatureStore
from cabstand.streaming import monitoring, scoring
from cabstand.streaming.ingest import feed_store, ingest_csv, track_latest_trips
from cabstand.streaming.refresh import ModelRefresh
from cabstand.streaming.runner import file_stream, parquet_stream, run_stream

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cabstand").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(), args)


def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert trip CSV files to a typed Parquet table."""
    csv_format = _build_csv_format(args)
    if args.lenient:
        ingest.convert_csv_leniently(
            spark, args.input, args.output, args.partitions, csv_format
        )
    else:
        ingest.convert_csv(spark, args.input, args.output, args.quarantine, csv_format)


def build_store(spark: SparkSession, args: Namespace) -> None:
    """Clean raw trips and overwrite the feature store with their features."""
    store_jobs.build_store(spark, args.input, args.store, args.quarantine)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the feature store month by month, resuming any earlier run."""
    trips = read_parquet(spark, args.input)
    store = FeatureStore(spark, args.store)
    print(
        "months still to do:",
        len(store_jobs.backfill_store(trips, store, args.max_months)),
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge late and corrected trips into the feature store."""
    store_jobs.merge_feed(
        FeatureStore(spark, args.store), read_parquet(spark, args.feed)
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Show rows of the feature store."""
    FeatureStore(spark, args.store).read(args.where).show(args.rows)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train the boosted duration model from the feature store, and print its URI."""
    data = training.TrainingData(
        args.store,
        args.start,
        args.end,
        args.label,
        args.time_based,
        args.validation_fraction,
    )
    settings = BoostingSettings(args.n_estimators, args.learning_rate, args.num_leaves)
    registry = ModelRegistry(spark, args.registry)
    record = training.train_model(
        registry, data, settings, args.experiment, args.register_as
    )
    print(f"runs:/{record.run_id}")


def score(spark: SparkSession, args: Namespace) -> None:
    """Score incoming trips from Parquet or CSV, and print the path of the predictions."""
    paths = args.input, args.store, args.models, args.output
    options = args.version, args.limit, args.join_on, _build_csv_format(args)
    print(inference.score_batch(spark, *paths, *options))


def run_study(spark: SparkSession, args: Namespace) -> None:
    """Profile raw trips, find hubs and compare three duration models."""
    trips = ingest.read_trips(spark, args.input, f"{args.output}/quarantine")
    registry = args.registry and ModelRegistry(spark, args.registry)
    study.run_study(trips, args.output, registry).show()


def stream_csv(spark: SparkSession, args: Namespace) -> None:
    """Convert trip CSV files as they arrive."""
    quarantine = args.quarantine or ingest.default_quarantine_path(args.output)
    run_stream(
        ingest_csv(file_stream(spark, args.input), args.output, quarantine),
        args.interval,
    )


def stream_features(spark: SparkSession, args: Namespace) -> None:
    """Append incoming trips to a feature store."""
    trips = parquet_stream(spark, args.input, TRIPS)
    run_stream(feed_store(trips, FeatureStore(spark, args.store)), args.interval)


def stream_latest(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest version of every trip."""
    feed = parquet_stream(spark, args.feed, TRIP_FEED)
    run_stream(track_latest_trips(feed, args.output), args.interval)


def stream_demand(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly trip totals."""
    trips = parquet_stream(spark, args.input, TRIPS)
    run_stream(monitoring.track_hourly_demand(trips, args.output), args.interval)


def stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Flag messages outside the historical IQR fences for duration or the speed thresholds."""
    feed = parquet_stream(spark, args.feed, TRIP_FEED)
    fences = compute_iqr_fences(read_parquet(spark, args.history))
    run_stream(monitoring.write_alerts(feed, fences, args.output), args.interval)


def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score incoming trips as they arrive."""
    trips = parquet_stream(spark, args.input, NEW_TRIPS)
    features = read_parquet(spark, args.store)
    model = load_model(spark, args.models, args.version)
    run_stream(scoring.score_stream(trips, features, model, args.output), args.interval)


def stream_errors(spark: SparkSession, args: Namespace) -> None:
    """Track a model's daily prediction error on completed trips."""
    feed = parquet_stream(spark, args.feed, TRIP_FEED)
    features = read_parquet(spark, args.store)
    model = load_model(spark, args.models, args.version)
    run_stream(
        scoring.track_daily_error(feed, features, model, args.output), args.interval
    )


def stream_refresh(spark: SparkSession, args: Namespace) -> None:
    """Retrain as trips arrive, and register each model that outperforms the current one."""
    history = read_parquet(spark, args.history)
    registry = ModelRegistry(spark, args.registry)
    feed = parquet_stream(spark, args.feed, TRIP_FEED)
    run_stream(ModelRefresh(history, registry, args.output).follow(feed), args.interval)


def _build_csv_format(args: Namespace) -> CsvFormat:
    return CsvFormat(
        args.separator, args.infer_types, args.time_columns, args.text_columns
    )


_OPTIONS = {
    "input": {"help": "trips to read: a file, folder or glob"},
    "output": {"help": "folder to write"},
    "store": {"help": "feature store folder"},
    "feed": {"help": "Parquet trip messages"},
    "history": {"help": "Parquet table of past raw trips"},
    "registry": {"help": "model registry folder"},
    "models": {
        "help": "model registry folder, or Parquet table of versioned tree nodes"
    },
    "version": {
        "help": "runs:/<id>, models:/<name>/<version|latest>, or a node table's version"
    },
    "quarantine": {
        "help": "folder for rejected CSV lines (default: beside the output)"
    },
    "separator": {"default": CsvFormat.separator, "help": "what separates CSV fields"},
    "infer-types": {
        "action": "store_true",
        "help": "keep every CSV column, typed by its values",
    },
    "time-columns": {
        "nargs": "*",
        "default": CsvFormat.time_columns,
        "help": "not inferred: time",
    },
    "text-columns": {
        "nargs": "*",
        "default": CsvFormat.text_columns,
        "help": "not inferred: text",
    },
    "lenient": {
        "action": "store_true",
        "help": "make unfit values null, and numbers doubles",
    },
    "partitions": {"type": int, "default": 8, "help": "partitions of a lenient read"},
    "max-months": {"type": int, "help": "stop after this many months"},
    "where": {"help": "Spark SQL predicate"},
    "rows": {"type": int, "default": 20, "help": "rows to show"},
    "start": {"type": date.fromisoformat, "help": "first pickup date"},
    "end": {"type": date.fromisoformat, "help": "last pickup date"},
    "label": {"default": training.TrainingData.label, "help": "column to predict"},
    "time-based": {"action": "store_true", "help": "validate on the latest trips"},
    "validation-fraction": {
        "type": float,
        "default": training.TrainingData.validation_fraction,
    },
    "n-estimators": {"type": int, "default": BoostingSettings.n_estimators},
    "learning-rate": {"type": float, "default": BoostingSettings.learning_rate},
    "num-leaves": {"type": int, "default": BoostingSettings.num_leaves},
    "experiment": {
        "default": training.DEFAULT_EXPERIMENT,
        "help": "name to log the run under",
    },
    "register-as": {"help": "register the model as the next version of this name"},
    "limit": {"type": int, "help": "score only this many joined rows"},
    "join-on": {"default": PICKUP_DATE, "help": "column that trips and store share"},
    "interval": {"help": "keep running with a batch this often, such as '1 minute'"},
}

_CSV_OPTIONS = "separator infer-types time-columns text-columns"

# Maps each command to its (required, optional) option names.
_COMMANDS: dict[Command, tuple[str, str]] = {
    convert: ("input output", f"quarantine lenient partitions {_CSV_OPTIONS}"),
    build_store: ("input store", "quarantine"),
    backfill: ("input store", "max-months"),
    merge: ("feed store", ""),
    query: ("store", "where rows"),
    train: (
        "store registry",
        "start end label time-based validation-fraction n-estimators learning-rate num-leaves"
        " experiment register-as",
    ),
    score: ("input models output", f"store version limit join-on {_CSV_OPTIONS}"),
    run_study: ("input output", "registry"),
    stream_csv: ("input output", "quarantine interval"),
    stream_features: ("input store", "interval"),
    stream_latest: ("feed output", "interval"),
    stream_demand: ("input output", "interval"),
    stream_alerts: ("feed history output", "interval"),
    stream_scores: ("input store models output", "version interval"),
    stream_errors: ("feed store models output", "version interval"),
    stream_refresh: ("feed history registry output", "interval"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cabstand", description="Cab trip analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, (required, optional) in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser
