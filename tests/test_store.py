from datetime import date

import pytest
from pyspark.errors import AnalysisException

from cabstand.operators.features import add_completed_trip_features
from cabstand.operators.outliers import compute_iqr_fences, build_outlier_report
from cabstand.schema import TRIP_FEED
from cabstand.sources import parquet
from cabstand.sources.parquet import write_parquet
from cabstand.sources.store import FeatureStore, in_date_range
from tests.builders import (
    columns,
    get_parquet_mtimes,
    make_df,
    make_trip,
    collect_sorted_tuples,
    values,
)
from tests.comparison import assert_same_rows


def make_january_timestamp(day):
    return day and f"2024-01-{day:02d} 10:00:00"


def make_features_for_days(spark, *id_day_pairs):
    return add_completed_trip_features(
        make_df(
            spark,
            [
                make_trip(trip_id, make_january_timestamp(day))
                for trip_id, day in id_day_pairs
            ],
        )
    )


def collect_pickup_days(store):
    return collect_sorted_tuples(store.read().selectExpr("id", "day(pickup_date)"))


@pytest.fixture
def store(spark, tmp_path):
    return FeatureStore(spark, str(tmp_path / "store"))


@pytest.mark.parametrize(
    "placed", [[], [("a", None)], [("a", 1), ("a", 1), ("b", None)]]
)
def test_store_round_trip_preserves_rows(spark, store, placed):
    store.replace(make_features_for_days(spark, *placed))
    assert_same_rows(store.read(), make_features_for_days(spark, *placed))


def test_store_round_trip_preserves_nested_and_decimal_columns(spark, store):
    extra_columns = (
        "map('k', 1) AS tags",
        "array(1, 2) AS stops",
        "struct(1 AS x) AS at",
        "1.50 AS fare",
    )
    features_df = make_features_for_days(spark, ("a", 1)).selectExpr(
        "*", *extra_columns
    )
    store.replace(features_df)
    assert store.read().collect() == features_df.collect()


def test_append_does_not_rewrite_existing_files(spark, store):
    store.replace(make_features_for_days(spark, ("a", 1)))
    mtimes_before = get_parquet_mtimes(store.path)
    store.append(make_features_for_days(spark, ("a", 1), ("b", 2)))
    assert collect_pickup_days(store) == [("a", 1), ("a", 1), ("b", 2)]
    assert mtimes_before.items() < get_parquet_mtimes(store.path).items()


def test_append_rejects_unpartitioned_store_and_schema_mismatch(spark, store):
    store.replace(make_features_for_days(spark, ("a", 1)), partitioned=False)
    with pytest.raises(ValueError, match="not partitioned"):
        store.append(make_features_for_days(spark, ("b", 2)))

    store.replace(make_features_for_days(spark, ("a", 1)))
    with pytest.raises(ValueError, match="columns differ.*fare"):
        store.append(
            make_features_for_days(spark, ("b", 2)).selectExpr("*", "9 AS fare")
        )
    assert collect_pickup_days(store) == [("a", 1)]


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, store, setting
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    store.replace(make_features_for_days(spark, ("a", 1), ("b", 2)))
    store.replace(make_features_for_days(spark, ("c", 2)))
    assert collect_pickup_days(store) == [("c", 2)]


def test_write_parquet_does_not_overwrite_by_default(spark, store):
    write_parquet(make_features_for_days(spark, ("a", 1)), store.path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_parquet(make_features_for_days(spark, ("b", 1)), store.path)


@pytest.mark.parametrize("partitioned", [True, False])
def test_read_applies_date_range_predicate_and_limit(spark, store, partitioned):
    store.replace(
        make_features_for_days(spark, *zip("abcde", [1, 2, 3, 4, None])), partitioned
    )
    assert values(store.read(in_date_range("2024-01-02", date(2024, 1, 3))), "id") == [
        "b",
        "c",
    ]
    assert values(store.read(in_date_range("2024-01-04", None)), "id") == ["d"]
    assert store.read(in_date_range(None, None), limit=0).count() == 5
    assert values(store.read("id = 'e'", limit=1), "id") == ["e"]


def test_read_prunes_partitions_outside_date_range(spark, store):
    store.replace(make_features_for_days(spark, ("a", 1), ("b", 2)))
    # Corrupt this partition's files so the read fails unless the partition is pruned.
    for file in get_parquet_mtimes(f"{store.path}/pickup_date=2024-01-01"):
        file.write_bytes(b"not parquet")
    assert values(store.read(in_date_range("2024-01-02", "2024-01-31")), "id") == ["b"]


def test_read_with_glob_path_preserves_partition_column(spark, store):
    store.replace(make_features_for_days(spark, ("a", 1), ("b", 12), ("c", 13)))
    glob_store = FeatureStore(spark, f"{store.path}/pickup_date=2024-01-1*/*.parquet")
    assert collect_pickup_days(glob_store) == [("b", 12), ("c", 13)]
