import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cabstand.operators import splits
from cabstand.operators.ordering import number_rows, time_sort_keys
from tests.builders import (
    NAN,
    columns,
    make_df,
    make_trip,
    collect_sorted_tuples,
    values,
    generate_trips,
)
from tests.comparison import assert_same_rows

parametrize_splits = pytest.mark.parametrize(
    "split", [splits.split_by_time, splits.split_at_random]
)


def get_validation_rows(df):
    return df.filter(splits.in_subset(splits.VALIDATION))


@parametrize_splits
@pytest.mark.parametrize(
    ("rows", "fraction", "expected"),
    [(0, 0.2, 0), (1, 0.2, 1), (11, 0.2, 3), (100, 0.07, 7)],
)
def test_validation_size_rounds_up_without_float_error(
    spark, split, rows, fraction, expected
):
    subsets = values(split(make_df(spark, generate_trips(rows)), fraction), "subset")
    assert subsets == ["train"] * (rows - expected) + ["validation"] * expected


@parametrize_splits
def test_splits_are_independent_of_row_order_and_partitioning(spark, split):
    rows = (
        generate_trips(150)
        + [make_trip("same id", trip_duration=seconds) for seconds in range(50)] * 2
    )
    assert_same_rows(
        split(make_df(spark, rows)), split(make_df(spark, rows[::-1]).repartition(7))
    )


def test_time_split_breaks_ties_by_id_and_sorts_nulls_last(spark):
    early_trips = [make_trip(trip_id, "2024-01-01 00:00:00") for trip_id in range(7)]
    rows = [
        make_trip("a", None),
        make_trip("d"),
        make_trip("c"),
        make_trip("b"),
        *early_trips,
    ]
    assert values(
        get_validation_rows(splits.split_by_time(make_df(spark, rows))), "id"
    ) == ["a", "c", "d"]


def test_random_split_is_proportional_within_duplicates_and_groups(spark):
    rows = [make_trip(trip_id, vendor_id=trip_id % 5) for trip_id in range(2000)] + [
        make_trip("hot", vendor_id=9)
    ] * 1000
    split_df = splits.split_at_random(make_df(spark, rows))
    counts = dict(get_validation_rows(split_df).groupBy("vendor_id").count().collect())
    assert counts.pop(9) == 200
    assert all(abs(count - 80) <= 2 * math.sqrt(400) for count in counts.values())


def test_different_seeds_produce_different_splits(spark):
    trips_df = make_df(spark, generate_trips(100))
    first_df, second_df = (
        get_validation_rows(splits.split_at_random(trips_df, seed=seed))
        for seed in (1, 2)
    )
    assert values(first_df, "id") != values(second_df, "id")


def test_row_numbering_spreads_skewed_duplicates_across_tasks(spark):
    duplicates_df = make_df(spark, [make_trip("hot")] * 4000).repartition(8)
    numbered = number_rows(duplicates_df, time_sort_keys(duplicates_df))
    assert values(numbered.rows, "row_no") == list(range(1, 4001))
    rows_per_file_df = (
        numbered.rows.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert max(values(rows_per_file_df, "count")) <= 2000


def test_training_matrix_keeps_rows_with_missing_features_or_timestamps(spark):
    df = columns(
        spark,
        id=["a", "b", "c"],
        pickup_datetime=["not a time", "2024-01-01 10:00:00", "2023-01-01 10:00:00"],
        trip_duration=[5.0, 6.0, NAN],
        size=[NAN, 2.0, 3.0],
        note=["x", "y", "z"],
        average_speed=[1.0, 1.0, 1.0],
    )
    assert collect_sorted_tuples(splits.build_training_matrix(df)) == [
        (1, "b", 6, [2]),
        (2, "a", 5, [None]),
    ]


def test_out_of_range_fraction_raises(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.split_at_random(make_df(spark, []), 20)


@pytest.mark.parametrize("fraction", [0.2, 0.35, 0.999, 0.123456789, 1 / 3, 1e-12])
def test_row_is_assigned_to_validation_when_cumulative_quota_increases(spark, fraction):
    split_df = splits.split_at_random(columns(spark, x=range(300)), fraction)
    quotas = [math.ceil(row_no * Fraction(str(fraction))) for row_no in range(301)]
    expected = [
        row_no for row_no in range(1, 301) if quotas[row_no] > quotas[row_no - 1]
    ]
    assert values(get_validation_rows(split_df), "row_no") == expected


def test_random_split_query_plan_has_no_decimal_arithmetic(spark, capsys):
    splits.split_at_random(columns(spark, x=range(10))).explain()
    plan = capsys.readouterr().out
    assert splits.VALIDATION in plan and "decimal(" not in plan
