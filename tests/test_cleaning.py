import pytest

from cabstand.operators import cleaning, outliers
from tests.builders import (
    INF,
    NAN,
    columns,
    make_df,
    make_trip,
    collect_sorted_tuples,
    values,
)

# Q1 is 400 and Q3 is 600, so the IQR fences are exactly 100 and 900.
DURATIONS = [10, 100, 400, 450, 500, 550, 600, 900, 5000, None]


def make_trips_with_durations(spark, durations):
    return make_df(
        spark,
        [
            make_trip(trip_id, trip_duration=seconds)
            for trip_id, seconds in enumerate(durations)
        ],
    )


def test_value_equal_to_fence_is_dropped_but_not_flagged_as_outlier(spark):
    trips_df = make_trips_with_durations(spark, DURATIONS)
    fences = outliers.compute_iqr_fences(trips_df)
    assert (fences.lower, fences.upper) == (100, 900)
    outliers_df = outliers.find_outliers(trips_df, fences).select(
        "trip_duration", "side"
    )
    assert collect_sorted_tuples(outliers_df) == [(10, "lower"), (5000, "upper")]
    assert values(outliers.remove_outliers(trips_df), "trip_duration") == DURATIONS[2:7]
    assert (
        values(outliers.remove_upper_outliers(trips_df), "trip_duration")
        == DURATIONS[:7]
    )


def test_fractional_fences_filter_integers_correctly(spark):
    fences = outliers.IqrFences("seconds", q1=0.0, q3=1.0, whole_numbers=True)
    df = columns(spark, seconds=[-2, -1, 2, 3])
    assert values(df.filter(fences.inside()), "seconds") == [-1, 2]
    assert values(df.filter(fences.outside()), "seconds") == [-2, 3]


def test_treats_nan_as_missing_and_infinity_as_outlier(spark):
    df = columns(spark, x=[1.0, 2.0, 3.0, NAN, INF])
    fences = outliers.compute_iqr_fences(df, "x")
    assert values(df.filter(fences.outside()), "x") == [INF]
    assert values(df.filter(fences.inside()), "x") == [1, 2, 3]


def test_report_percentages_are_relative_to_total_rows(spark):
    report = cleaning.clean(make_trips_with_durations(spark, DURATIONS)).report
    assert (report.total_rows, report.outliers) == (10, 2)
    assert (report.outlier_pct, report.upper_pct, report.lower_pct) == (20, 10, 10)


@pytest.mark.parametrize(
    ("durations", "share"), [([7] * 5, 0), ([None, None], 0), ([], None)]
)
def test_zero_or_undefined_iqr_yields_no_rows_and_no_outliers(spark, durations, share):
    cleaned_df, report = cleaning.clean(make_trips_with_durations(spark, durations))
    assert (cleaned_df.count(), report.outliers, report.outlier_pct) == (0, 0, share)


def test_passenger_counts_are_filled_and_truncated(spark):
    filled_df = cleaning.fill_passenger_count(
        columns(spark, passenger_count=[None, NAN, 0, 2.9])
    )
    assert values(filled_df, "passenger_count") == [0, 1, 1, 2]
    assert cleaning.fill_passenger_count(columns(spark, other=[1])).columns == ["other"]


def test_zero_duration_is_too_fast_only_with_nonzero_distance(spark):
    zero_distance = {"dropoff_latitude": 43.2, "dropoff_longitude": -41.6}
    trips = [
        make_trip("jump", trip_duration=0),
        make_trip("void", trip_duration=0, **zero_distance),
        make_trip("backwards", trip_duration=-600),
        make_trip("parked", **zero_distance),
        make_trip("lost", trip_duration=0, pickup_latitude=NAN),
        make_trip("normal"),
    ]
    assert collect_sorted_tuples(
        cleaning.list_speed_anomalies(make_df(spark, trips)).select("id", "anomaly")
    ) == [
        ("backwards", "too_slow"),
        ("jump", "too_fast"),
        ("parked", "too_slow"),
    ]


def test_funnel_accounts_for_every_trip(spark):
    funnel_df = cleaning.cleaning_funnel(make_trips_with_durations(spark, DURATIONS))
    assert [row[2] for row in collect_sorted_tuples(funnel_df)] == [1, 2, 2, 0, 0, 0, 5]
    empty_funnel_df = cleaning.cleaning_funnel(make_trips_with_durations(spark, []))
    assert (
        collect_sorted_tuples(empty_funnel_df.select("trip_count", "pct"))
        == [(0, None)] * 7
    )


def test_outlier_report_includes_column_with_only_missing_values(spark):
    report_df = outliers.count_outliers_by_column(columns(spark, x=[NAN, None]), ["x"])
    assert collect_sorted_tuples(report_df) == [("x", 0, None, None, None, None, 0, 0)]
