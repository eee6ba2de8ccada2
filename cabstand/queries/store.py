"""Queries that build, update, read and join the feature store."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.features import add_completed_trip_features
from cabstand.operators.joins import join_fanout, join_features
from cabstand.operators.profiling import build_daily_features, compute_daily_totals
from cabstand.operators.traffic import with_recent_traffic
from cabstand.operators.versions import as_trips
from cabstand.plans.store_jobs import backfill_store, merge_feed
from cabstand.queries.inputs import (
    create_populated_store,
    create_empty_store,
    load_raw_trips,
    load_store_trips,
)
from cabstand.schema import COORDINATES, LABEL, PICKUP_DATE, PICKUP_TIME, SPEED
from cabstand.sources.store import FeatureStore, in_date_range
from cabstand.sources.tables import load_table

LONG_GROUP_OR_FORWARDED_FILTER = (
    "haversine_km > 5 AND (passenger_count >= 3 OR store_and_fwd_flag = 'Y')"
)
EARLY_MAY = ("2024-05-01", "2024-05-18")
FIRST_QUARTER = ("2024-01-01", "2024-03-31")


def build_feature_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the raw trips, write their features partitioned by date, and read the store back."""
    return create_populated_store(spark, sf_dir).read()


def store_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query the store for long trips with 3+ passengers or the store-and-forward flag set."""
    matching_trips = create_populated_store(spark, sf_dir).read(
        LONG_GROUP_OR_FORWARDED_FILTER, limit=0
    )
    return matching_trips.select(
        "id",
        PICKUP_DATE,
        "passenger_count",
        "store_and_fwd_flag",
        "haversine_km",
        SPEED,
        LABEL,
    )


def load_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a date range as training does, using partition pruning to skip other dates."""
    return create_populated_store(spark, sf_dir).read(in_date_range(*EARLY_MAY))


def date_range_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add trip features and filter to one quarter, including its start and end dates."""
    return add_completed_trip_features(load_raw_trips(spark, sf_dir)).filter(
        in_date_range(*FIRST_QUARTER)
    )


def store_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write trip features partitioned by date, without trimming outliers, and read them back."""
    return _build_untrimmed_store(spark, sf_dir).read()


def store_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the feed's trips to a store, keeping all existing rows, and return daily totals."""
    store = _build_untrimmed_store(spark, sf_dir)
    store.append(_load_feed_features(spark, sf_dir))
    return compute_daily_totals(store.read())


def store_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite a store with the feed's trips, dropping old partitions, and return daily totals."""
    store = _build_untrimmed_store(spark, sf_dir)
    store.replace(_load_feed_features(spark, sf_dir))
    return compute_daily_totals(store.read())


def store_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert late and corrected trips into a store, keeping only the latest version of each."""
    store = _build_untrimmed_store(spark, sf_dir)
    merge_feed(store, load_table(spark, sf_dir, "trip_feed"))
    return store.read().select(
        "id", PICKUP_TIME, PICKUP_DATE, "passenger_count", LABEL, "haversine_km", SPEED
    )


def store_backfill_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill one month of a store, resume the backfill, and return daily totals."""
    store = create_empty_store(spark)
    backfill_store(load_raw_trips(spark, sf_dir), store, max_months=1)
    backfill_store(load_raw_trips(spark, sf_dir), store)
    return compute_daily_totals(store.read())


def daily_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish one feature row per day, so incoming trips can join on date without fan-out."""
    store = create_empty_store(spark)
    store.replace(
        build_daily_features(load_store_trips(spark, sf_dir)), partitioned=False
    )
    return store.read()


def feature_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join incoming trips to the daily features, keeping the columns of both sides."""
    new_trips = load_table(spark, sf_dir, "new_trips")
    return join_features(new_trips, load_table(spark, sf_dir, "day_features"))


def join_fanout_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the fan-out from joining incoming trips to the per-trip store on date."""
    return join_fanout(
        load_table(spark, sf_dir, "new_trips"), load_store_trips(spark, sf_dir)
    )


def recent_traffic_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add point-in-time traffic and route duration features as of each incoming trip's pickup."""
    new_trips = load_table(spark, sf_dir, "new_trips").select(
        "id", PICKUP_TIME, *COORDINATES
    )
    return with_recent_traffic(
        new_trips, create_populated_store(spark, sf_dir).read()
    ).drop(*COORDINATES)


def _build_untrimmed_store(spark: SparkSession, sf_dir: str) -> FeatureStore:
    store = create_empty_store(spark)
    store.replace(add_completed_trip_features(load_raw_trips(spark, sf_dir)))
    return store


def _load_feed_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return add_completed_trip_features(as_trips(load_table(spark, sf_dir, "trip_feed")))
