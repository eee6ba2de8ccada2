"""Data profiling: table shape, missing values, and overall and per-group summary statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.times import year_month
from cabstand.operators.columns import (
    MEASURE_COLUMN,
    VALUE_COLUMN,
    complete_column_report,
    is_null_or_nan,
    unpivot_measures,
    numeric_columns,
    quoted,
    create_small_df,
)
from cabstand.operators.quantiles import (
    MEDIAN,
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
    exact_summary,
)
from cabstand.schema import LABEL, PICKUP_DATE, SPEED

TRIP_MEAN_COLUMNS = {
    "mean_seconds": LABEL,
    "mean_km": "haversine_km",
    "mean_speed": SPEED,
}


def shape(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return one row with the row count, column count, and minimum and maximum label."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.min(label).alias("min_duration"),
        F.max(label).alias("max_duration"),
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    counts_df = df.agg(
        *(F.count_if(is_null_or_nan(df, name)).alias(name) for name in df.columns)
    )
    return counts_df.unpivot([], df.columns, "column_name", "missing_rows")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, row count, null count, exact distinct count and sum if numeric."""
    column_types = [(name, dtype.removesuffix("_ntz")) for name, dtype in df.dtypes]
    types_df = create_small_df(
        df.sparkSession, column_types, "column_name string, stored_type string"
    )
    numeric_names = numeric_columns(df)

    def to_cell_struct(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0, so that equal values cast to the same string.
        value = (
            F.col(quoted(name)) + 0 if name in numeric_names else F.col(quoted(name))
        )
        numeric_value = value if name in numeric_names else F.lit(None)
        return F.struct(F.lit(name), value.cast("string"), numeric_value.cast("double"))

    cells_schema = "array<struct<column_name: string, text: string, amount: double>>"
    cells_df = df.select(
        F.inline(F.array(*map(to_cell_struct, df.columns)).cast(cells_schema))
    )
    counts = {
        "stored_rows": F.count("*"),
        "null_rows": F.count_if(F.isnull("text")),
        "distinct_values": F.count_distinct("text"),
    }
    agg_exprs = [count.alias(name) for name, count in counts.items()]
    stats_df = cells_df.groupBy("column_name").agg(
        *agg_exprs, F.sum("amount").alias("total")
    )
    return types_df.join(stats_df, "column_name", "left").fillna(0, list(counts))


def describe(
    df: DataFrame, columns: Sequence[str] | None = None, rank_error: float | None = None
) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and quartiles of each numeric column.

    Only finite values are included. Quartiles are exact unless ``rank_error`` is given, in which
    case all statistics are computed in a single pass.
    """
    columns = columns or numeric_columns(df)
    values_df = unpivot_measures(df, columns)
    if rank_error is None:
        stats_df = exact_summary(values_df)
    else:
        stats_df = values_df.groupBy(MEASURE_COLUMN).agg(
            F.count("*").alias("n"),
            F.avg(VALUE_COLUMN).alias("mean"),
            F.stddev_samp(VALUE_COLUMN).alias("std"),
            F.min(VALUE_COLUMN).alias("min_value"),
            F.max(VALUE_COLUMN).alias("max_value"),
            *approximate_quantiles(F.col(VALUE_COLUMN), rank_error),
        )
    report_df = stats_df.select(
        MEASURE_COLUMN, "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )
    return complete_column_report(report_df, columns, counts=["n"])


def count_trips(df: DataFrame, group_by: str) -> DataFrame:
    """Count trips per non-null value of a column, sorted by that value."""
    return profile_groups(
        df.filter(F.isnotnull(group_by)), [group_by], means={}
    ).orderBy(group_by)


def profile_groups(
    df: DataFrame,
    group_by: Sequence[str],
    means: Mapping[str, str] = TRIP_MEAN_COLUMNS,
    medians: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return ``trip_count``, means and exact medians per group.

    ``means`` and ``medians`` map output column names to input columns.
    """
    mean_exprs = [F.avg(column).alias(name) for name, column in means.items()]
    profile_df = df.groupBy(*group_by).agg(
        F.count("*").alias("trip_count"), *mean_exprs
    )
    if not medians:
        return profile_df

    medians_df = exact_quantiles(
        unpivot_measures(df, list(medians.values()), group_by), MEDIAN
    ).withColumns(
        {
            name: F.when(F.col(MEASURE_COLUMN) == column, F.col("median"))
            for name, column in medians.items()
        }
    )
    # Each metric is set in exactly one row per group, so max() merges them into a single row.
    agg_exprs = [F.max(name).alias(name) for name in ("trip_count", *medians, *means)]
    return (
        profile_df.unionByName(medians_df, allowMissingColumns=True)
        .groupBy(*group_by)
        .agg(*agg_exprs)
    )


def approx_quartiles_by_period(
    df: DataFrame, column: str, rank_error: float
) -> DataFrame:
    """Approximate quartiles per date, per month and over ``all`` dated rows, in one pass."""
    pickup_date = F.col(PICKUP_DATE)
    periods = F.explode(
        F.array(pickup_date.cast("string"), year_month(pickup_date), F.lit("all"))
    )
    return (
        df.filter(pickup_date.isNotNull())
        .select(periods.alias("period"), column)
        .groupBy("period")
        .agg(
            F.count(column).alias("n"),
            *approximate_quantiles(F.col(column), rank_error),
        )
    )


def compute_daily_totals(features_df: DataFrame) -> DataFrame:
    """Compute control totals per pickup date for reconciling two feature store snapshots."""
    return features_df.groupBy(PICKUP_DATE).agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.sum(LABEL).alias("total_seconds"),
        F.sum("haversine_km").alias("total_km"),
    )


def build_daily_features(features_df: DataFrame) -> DataFrame:
    """Aggregate to one row per date, keyed by date string, so joins to trips do not fan out."""
    return (
        features_df.filter(F.isnotnull(PICKUP_DATE))
        .groupBy(PICKUP_DATE)
        .agg(F.count("*").alias("day_trips"), F.avg("haversine_km").alias("day_avg_km"))
        .withColumn(PICKUP_DATE, F.col(PICKUP_DATE).cast("string"))
    )
