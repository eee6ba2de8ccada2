from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from cabstand.functions import geo
from cabstand.functions.times import truncate_to_hour
from cabstand.operators import features
from cabstand.operators.columns import mark_categorical, feature_columns
from cabstand.schema import CALENDAR_FEATURES, DISTANCE_FEATURES, STUDY_FEATURES
from tests.builders import (
    INF,
    NAN,
    columns,
    make_df,
    make_trip,
    collect_sorted_tuples,
    values,
    generate_trips,
)
from tests.comparison import assert_same_rows


def between(spark, *routes):
    coordinate_cols = (*geo.PICKUP, *geo.DROPOFF)
    return make_df(
        spark,
        [
            make_trip(1, **dict(zip(coordinate_cols, (*start, *end))))
            for start, end in routes
        ],
    )


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        ((0, 0), (0, 1), (111.194927, 111.194927, 90)),
        ((0, 0), (1, 0), (111.194927, 111.194927, 0)),
        ((0, 0), (0, -1), (111.194927, 111.194927, -90)),
        ((1, 0), (0, 0), (111.194927, 111.194927, 180)),
        ((0, 179.5), (0, -179.5), (111.194927, 111.194927, 90)),
        ((40.75, -74), (40.75, -74), (0, 0, 0)),
        ((40.75, -73.99), (40.64, -73.78), (21.518739, 29.921288, 124.570829)),
        ((40.64, -73.78), (40.75, -73.99), (21.518739, 29.950519, -55.292244)),
    ],
)
def test_distances_and_bearings_match_known_values(spark, start, end, expected):
    distances_df = features.with_distance_features(between(spark, (start, end)))
    assert tuple(distances_df.select(*DISTANCE_FEATURES).first()) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("unknown", [None, NAN, INF, -INF])
def test_null_or_non_finite_coordinate_yields_null_distances(spark, unknown):
    trips_df = between(spark, ((unknown, 0), (1, 1)), ((0, 0), (1, unknown)))
    distances_df = features.with_distance_features(trips_df).select(*DISTANCE_FEATURES)
    assert collect_sorted_tuples(distances_df) == [(None, None, None)] * 2


coordinate_strategy = st.tuples(st.floats(-400, 400), st.floats(-400, 400))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    journeys=st.lists(
        st.tuples(coordinate_strategy, coordinate_strategy), min_size=1, max_size=30
    )
)
def test_distance_is_symmetric_and_bounded_even_for_out_of_range_coordinates(
    spark, journeys
):
    distance_cols = geo.haversine_km(), geo.haversine_km(geo.DROPOFF, geo.PICKUP)
    for forward_km, reverse_km in (
        between(spark, *journeys).select(*distance_cols).collect()
    ):
        assert 0 <= forward_km <= 20_016
        assert reverse_km == pytest.approx(forward_km, abs=1e-3)


def test_sector_boundary_maps_to_next_sector_clockwise(spark):
    headings_df = columns(
        spark, heading=[-180, -157.5, -22.6, -22.5, 22.4, 22.5, 157.5, 180.0]
    )
    sectors = [
        row[0]
        for row in headings_df.select(geo.compass_sector(F.col("heading"))).collect()
    ]
    assert sectors == ["S", "SW", "NW", "N", "N", "NE", "S", "S"]


def test_calendar_features_from_strings_ignore_session_time_zone(spark):
    dst_gap_timestamp = "2024-03-10 02:30:00"
    timestamps = ["2024-01-06 23:59:59", "2024-01-08 00:00:00", dst_gap_timestamp, None]
    calendar_df = features.with_calendar_features(
        columns(spark, pickup_datetime=timestamps)
    )
    assert collect_sorted_tuples(
        calendar_df.select("pickup_date", *CALENDAR_FEATURES)
    ) == [
        (None, None, None, None, 0),
        (date(2024, 1, 6), 23, 5, 1, 1),
        (date(2024, 1, 8), 0, 0, 1, 0),
        (date(2024, 3, 10), 2, 6, 3, 1),
    ]
    latest_hour = F.max(truncate_to_hour(F.col("pickup_datetime"))).cast("string")
    assert calendar_df.select(latest_hour).first()[0] == "2024-03-10 02:00:00"


def test_unparseable_timestamp_raises(spark):
    with pytest.raises(SparkRuntimeException, match="unreadable time: soon"):
        features.with_calendar_features(
            columns(spark, pickup_datetime=["soon"])
        ).collect()


def test_speed_filter_excludes_boundary_values_and_zero_durations(spark):
    trips_df = columns(
        spark,
        haversine_km=[0.5, 1, 30, 200, 250, 1, 0, 30],
        trip_duration=[3600] * 5 + [0, 0, None],
    )
    valid_df = features.keep_plausible_speeds(features.with_speed_features(trips_df))
    assert values(valid_df, "average_speed") == [30]


def test_scoring_features_match_training_features(spark):
    trips_df = make_df(spark, generate_trips(40))
    scoring_df = features.add_incoming_trip_features(trips_df.drop("trip_duration"))
    training_df = features.add_completed_trip_features(trips_df)
    assert_same_rows(
        scoring_df.select("id", *STUDY_FEATURES),
        training_df.select("id", *STUDY_FEATURES),
    )


def test_feature_columns_have_no_target_leakage(spark):
    exploratory_df = features.build_exploratory_rows(make_df(spark, generate_trips(10)))
    assert feature_columns(exploratory_df) == ["vendor_id", *STUDY_FEATURES]
    assert feature_columns(exploratory_df, label="log_duration") == [
        "vendor_id",
        *STUDY_FEATURES,
    ]


def test_mllib_treats_marked_columns_as_categorical(spark):
    categorical_df = mark_categorical(columns(spark, day=[0, 6]), {"day": 7})
    assembled_df = VectorAssembler(inputCols=["day"], outputCol="vector").transform(
        categorical_df
    )
    assert list(assembled_df.schema["vector"].metadata["ml_attr"]["attrs"]) == [
        "nominal"
    ]
