"""Queries that compute statistics for box plots, histograms and density curves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.operators.columns import (
    MEASURE_COLUMN,
    complete_column_report,
    unpivot_measures,
)
from cabstand.operators.distributions import box_plot, density_curve, histogram
from cabstand.plans.study import (
    DURATION_BINS,
    HOURLY_BINS,
    duration_scales,
    hourly_durations,
)
from cabstand.queries.inputs import (
    load_raw_trips,
    load_timestamped_trips,
    load_trimmed_trips,
)
from cabstand.schema import LABEL, LOG_LABEL, SPEED

SCALE_NAMES = {LABEL: "raw", LOG_LABEL: "log"}


def box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics for raw trip durations."""
    stats_df = box_plot(unpivot_measures(load_raw_trips(spark, sf_dir), [LABEL]))
    single_row_df = complete_column_report(
        stats_df, [LABEL], counts=["n", "n_below", "n_above"]
    )
    return _cast_whiskers_to_long(single_row_df.drop("column_name"))


def box_stats_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics for trip durations by pickup hour."""
    return _cast_whiskers_to_long(
        box_plot(hourly_durations(load_trimmed_trips(spark, sf_dir))).drop(
            MEASURE_COLUMN
        )
    )


def duration_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute histograms of trip durations in seconds and on the log scale."""
    return _with_scale_column(
        histogram(duration_scales(load_raw_trips(spark, sf_dir)), DURATION_BINS)
    )


def histogram_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a duration histogram per pickup hour, with bins spanning that hour's value range."""
    return histogram(
        hourly_durations(load_trimmed_trips(spark, sf_dir)), HOURLY_BINS
    ).drop(MEASURE_COLUMN)


def duration_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute kernel density estimates of trip durations, also scaled to the histogram counts."""
    density_df = _with_scale_column(
        density_curve(duration_scales(load_raw_trips(spark, sf_dir)))
    )
    scaled_count_expr = f"density * n * (high - low) / {DURATION_BINS} AS scaled_count"
    return density_df.selectExpr("scale", "point_no", "x", "density", scaled_count_expr)


def approx_density_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an approximate kernel density estimate of trip speeds for each pickup hour."""
    speeds_df = unpivot_measures(
        load_timestamped_trips(spark, sf_dir), [SPEED], by=["pickup_hour"]
    )
    density_df = density_curve(speeds_df, cells_per_bandwidth=16)
    return density_df.select("pickup_hour", "point_no", "n", "x", "density")


def _cast_whiskers_to_long(stats_df: DataFrame) -> DataFrame:
    whisker_cols = ("lower_whisker", "upper_whisker")
    return stats_df.withColumns(
        {name: F.col(name).cast("long") for name in whisker_cols}
    )


def _with_scale_column(df: DataFrame) -> DataFrame:
    return df.replace(SCALE_NAMES, subset=MEASURE_COLUMN).withColumnRenamed(
        MEASURE_COLUMN, "scale"
    )
