"""Input datasets and scratch directories shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.features import build_feature_store_rows, build_exploratory_rows
from cabstand.operators.outliers import remove_upper_outliers
from cabstand.plans.store_jobs import build_store
from cabstand.schema import PICKUP_TIME
from cabstand.scratch import create_scratch_folder
from cabstand.sources.archive import unpack_archive
from cabstand.sources.store import FeatureStore
from cabstand.sources.tables import load_table, table_path


def load_raw_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw table of completed trips."""
    return load_table(spark, sf_dir, "trips")


def load_trimmed_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw trips whose duration is strictly below the upper outlier fence."""
    return remove_upper_outliers(load_raw_trips(spark, sf_dir))


def load_study_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the study dataset: trimmed trips with plausible speeds, all features and the log label."""
    return build_exploratory_rows(load_raw_trips(spark, sf_dir))


def load_store_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute feature store rows from the raw trips without writing a store."""
    return build_feature_store_rows(load_raw_trips(spark, sf_dir))


def load_timestamped_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feature store rows with a non-null pickup timestamp."""
    return load_store_trips(spark, sf_dir).dropna(subset=[PICKUP_TIME])


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return an unused output path inside a new scratch directory."""
    return f"{create_scratch_folder(spark, name)}/{name}"


def create_empty_store(spark: SparkSession) -> FeatureStore:
    """Create an empty feature store at an unused path."""
    return FeatureStore(spark, new_output_path(spark, "store"))


def create_populated_store(spark: SparkSession, sf_dir: str) -> FeatureStore:
    """Build a new feature store from the raw trips."""
    store = create_empty_store(spark)
    build_store(spark, table_path(sf_dir, "trips"), store.path)
    return store


def unpack_csv_archive(spark: SparkSession, sf_dir: str, archive_table: str) -> str:
    """Extract CSV files from a table with one row per line, and return the output directory."""
    output_dir = new_output_path(spark, "exports")
    unpack_archive(load_table(spark, sf_dir, archive_table), output_dir)
    return output_dir
