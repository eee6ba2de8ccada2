"""Check reports against hand-computed values on a small dataset with nulls, ties and duplicates."""

import math
from datetime import date

import pytest

from cabstand.operators.drift import compare_distributions
from cabstand.operators.features import add_completed_trip_features
from cabstand.operators.running import running_totals
from cabstand.operators.traffic import with_recent_traffic
from cabstand.queries import cleaning, places, profiling, store
from tests.builders import (
    INF,
    NAN,
    columns,
    save,
    make_df,
    make_trip,
    collect_sorted_tuples,
)

# Length of 0.01 degrees of latitude, in kilometres.
STEP_KM = 6371 * math.radians(0.01)

MONDAY = "2024-03-04 08:00:00"
SATURDAY = "2024-04-06 17:00:00"


def make_northbound_trip(trip_id, pickup_time, seconds, steps=1, **overrides):
    pickup = {"pickup_latitude": 10.0005, "pickup_longitude": 20.0005}
    dropoff = {"dropoff_latitude": 10.0005 + steps / 100, "dropoff_longitude": 20.0005}
    defaults = {"vendor_id": 1, "passenger_count": 2, "trip_duration": seconds}
    return make_trip(trip_id, pickup_time, **pickup | dropoff | defaults | overrides)


def speed(seconds, steps=1):
    return steps * STEP_KM * 3600 / seconds


def rows(*expected):
    return [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a query on the sample trips and collects the sorted rows.

    The duration quartiles are 200 and 500 seconds, so the IQR fences are -250 and 950.
    """
    data_dir = tmp_path_factory.mktemp("handful")
    trips = [
        make_northbound_trip("b", MONDAY, 200),
        make_northbound_trip("b", MONDAY, 200),
        make_northbound_trip("a", MONDAY, 100, passenger_count=None),
        make_northbound_trip("c", SATURDAY, 400, steps=2, vendor_id=2),
        make_northbound_trip("d", SATURDAY, 600, steps=2, vendor_id=2),
        make_northbound_trip("e", SATURDAY, 9000, vendor_id=2),
        make_northbound_trip("f", None, 300, vendor_id=None),
        make_northbound_trip("g", None, None, vendor_id=None, pickup_latitude=NAN),
    ]
    save(data_dir / "trips.parquet", trips)
    return lambda query, *cols: collect_sorted_tuples(
        query(spark, str(data_dir)).select(*cols or "*")
    )


def test_time_ordering_and_ranking_break_ties(report):
    assert report(profiling.head_rows, "row_no", "id") == list(
        enumerate("abbcd", start=1)
    )
    assert report(profiling.sort_results) == [
        (1, date(2024, 3, 4), 3),
        (2, date(2024, 4, 6), 3),
    ]


@pytest.mark.parametrize(
    ("query", "keys"),
    [
        (profiling.trips_by_hour, (8, 17)),
        (profiling.trips_by_day_of_week, (0, 5)),
        (profiling.trips_by_month, (3, 4)),
        (profiling.trips_by_weekend, (0, 1)),
    ],
)
def test_trip_counts_exclude_upper_outliers(report, query, keys):
    # A trip with a null pickup time has no hour, day or month, but counts as non-weekend.
    first_group_count = 4 if query is profiling.trips_by_weekend else 3
    assert report(query) == list(zip(keys, (first_group_count, 2)))


def test_vendor_quality_report(report):
    assert report(cleaning.vendor_quality_report) == [
        (None, 2, 2, 0, 2, 1, 1, 0, 0),
        (1, 3, 2, 1, 0, 0, 0, 0, 0),
        (2, 3, 3, 0, 0, 0, 0, 1, 1),
    ]


def test_outlier_report_by_date(report):
    assert report(cleaning.outlier_report_by_date) == [
        (None, 1, 300, 300, 0, 1),
        (date(2024, 3, 4), 3, 75, 275, 3, 3),
        (date(2024, 4, 6), 3, -5950, 11250, 3, 2),
    ]


def test_daily_features(report):
    expected = rows(("2024-03-04", 3, STEP_KM), ("2024-04-06", 2, 2 * STEP_KM))
    assert report(store.daily_feature_table) == expected


def test_congestion_is_relative_to_overall_median_speed(report):
    saturday_speed = (speed(400, 2) + speed(600, 2)) / 2
    assert report(profiling.weekday_hour_congestion) == rows(
        (0, 8, 3, 200, speed(200), 1),
        (5, 17, 2, 500, saturday_speed, speed(200) / saturday_speed),
    )


def test_distance_bands(report):
    assert report(profiling.distance_band_profile) == rows(
        (1, 4, 1, 200, sum(map(speed, (100, 200, 200, 300))) / 4),
        (2, 2, 1, 500, (speed(400, 2) + speed(600, 2)) / 2),
    )


def test_density_grid(report):
    assert report(places.location_density_grid) == [
        ("dropoff", 10010, 20000, 4, 200),
        ("dropoff", 10020, 20000, 2, 500),
        ("pickup", 10000, 20000, 6, 300),
    ]


def test_correlation_ranking_breaks_ties_by_name_and_puts_constant_columns_last(report):
    _, names, correlations = zip(
        *report(profiling.target_correlation, "rank_no", "feature", "r")
    )
    assert names[:4] == ("duration_hours", "trip_duration", "log_duration", "vendor_id")
    assert names[4:8] == (
        "dropoff_latitude",
        "haversine_km",
        "manhattan_km",
        "average_speed",
    )
    assert correlations[3:7] == pytest.approx(
        [math.sqrt(5 / 6), *[math.sqrt(3 / 4)] * 3]
    )
    assert set(correlations[8:]) == {None} and list(names[8:]) == sorted(names[8:])


def test_running_totals_accumulate_across_range_partitions(spark):
    keys = ["hot"] * 300 + [None] * 3
    increments_df = columns(spark, key=keys, at=range(303), n=[2] * 303)
    totals_df = running_totals(increments_df, ["key"], "at", ["n"])
    assert collect_sorted_tuples(totals_df.select("at", "n_before")) == [
        (i, i % 300 * 2) for i in range(303)
    ]


def test_recent_traffic_only_counts_trips_completed_before_pickup(spark):
    historical_trips = [
        make_northbound_trip("a", MONDAY, 100),
        *[make_northbound_trip("b", MONDAY, 200)] * 2,
        make_trip("c", None),
    ]
    incoming_trips = [
        make_northbound_trip("as a ends", "2024-03-04 08:01:40", None),
        make_northbound_trip("b is an hour ago", "2024-03-04 09:03:20", None),
        make_northbound_trip("much later", SATURDAY, None),
        make_northbound_trip(
            "no place", "2024-03-04 08:01:41", None, dropoff_latitude=NAN
        ),
        make_northbound_trip("no time", None, None),
    ]
    enriched_df = with_recent_traffic(
        make_df(spark, incoming_trips),
        add_completed_trip_features(make_df(spark, historical_trips)),
    )
    traffic_df = enriched_df.select(
        "id", "hour_trips", "hour_speed", "route_trips", "route_seconds"
    )
    assert collect_sorted_tuples(traffic_df) == rows(
        ("as a ends", 0, None, 0, None),
        ("b is an hour ago", 2, speed(200), 3, 500 / 3),
        ("much later", 0, None, 3, 500 / 3),
        ("no place", 1, speed(100), 0, None),
        ("no time", 0, None, 0, None),
    )


def test_drift(spark):
    train_df = columns(spark, moved=[1.0, 1, 2, 2], same=[1.0, 2, 3, 4], gone=[1.0] * 4)
    new_df = columns(spark, moved=[1, 2, 2, INF], same=[4.0, 3, 2, 1], gone=[NAN] * 4)
    psi = 0.25 * math.log(2) + 0.2499 * math.log(2500)
    assert collect_sorted_tuples(
        compare_distributions(train_df, new_df, train_df.columns)
    ) == rows(
        ("gone", 4, 0, 0, 4, 1, None, None, None),
        ("moved", 4, 3, 0, 1, 1.5, 5 / 3, 1 / 6, psi),
        ("same", 4, 4, 0, 0, 2.5, 2.5, 0, 0),
    )
