"""Outlier detection and reporting with the interquartile range (IQR) rule."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cabstand.functions.numbers import percentage
from cabstand.operators.columns import (
    MEASURE_COLUMN,
    VALUE_COLUMN,
    complete_column_report,
    unpivot_measures,
)
from cabstand.operators.lookup import Lookup
from cabstand.operators.quantiles import column_quantiles, exact_quantiles
from cabstand.operators.skew import MAX_COUNTED_GROUPS, GroupSizes, hash_group_key
from cabstand.schema import LABEL

# The fences lie this many interquartile ranges beyond the first and third quartile.
IQR_MULTIPLIER = 1.5
OUTER_QUARTILES = {"q1": 0.25, "q3": 0.75}

# Computed values this close to a fence are treated as equal to it, to allow for rounding error.
FENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class IqrFences:
    """The IQR outlier fences of one column.

    Missing values and values equal to a fence are neither inliers nor outliers.
    A column with no values has no quartiles, so none of the predicates match.
    """

    column: str
    q1: float | None
    q3: float | None
    whole_numbers: bool = False

    @property
    def lower(self) -> float | None:
        """The lower fence."""
        return (
            None if self.q1 is None else self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1)
        )

    @property
    def upper(self) -> float | None:
        """The upper fence."""
        return (
            None if self.q3 is None else self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1)
        )

    def clears_lower(self) -> Column:
        """Return a predicate for values strictly above the lower fence."""
        return F.col(self.column) > self._limit(self.lower, math.floor)

    def clears_upper(self) -> Column:
        """Return a predicate for values strictly below the upper fence."""
        return F.col(self.column) < self._limit(self.upper, math.ceil)

    def inside(self) -> Column:
        """Return a predicate for values strictly between the fences."""
        return self.clears_lower() & self.clears_upper()

    def too_low(self) -> Column:
        """Return a predicate for values strictly below the lower fence."""
        return F.col(self.column) < self._limit(self.lower, math.ceil)

    def too_high(self) -> Column:
        """Return a predicate for values strictly above the upper fence, excluding NaN."""
        is_above = F.col(self.column) > self._limit(self.upper, math.floor)
        return is_above if self.whole_numbers else is_above & ~F.isnan(self.column)

    def outside(self) -> Column:
        """Return a predicate for values strictly outside the fences."""
        return self.too_low() | self.too_high()

    def as_columns(self) -> list[Column]:
        """Return ``q1``, ``q3``, ``lower_fence`` and ``upper_fence`` as literal columns."""
        stats = {
            "q1": self.q1,
            "q3": self.q3,
            "lower_fence": self.lower,
            "upper_fence": self.upper,
        }
        return [
            F.lit(value).cast("double").alias(name) for name, value in stats.items()
        ]

    def _limit(self, fence: float | None, round_fn: Callable[[float], int]) -> Column:
        # Parquet predicate pushdown on an integer column requires an integer literal.
        if fence is not None and self.whole_numbers and abs(fence) < 2**53:
            return F.lit(round_fn(fence))
        return F.lit(fence).cast("double")


def compute_iqr_fences(
    df: DataFrame, column: str = LABEL, rank_error: float | None = None
) -> IqrFences:
    """Compute a column's fences over all of ``df``; exact unless ``rank_error`` is given."""
    q1, q3 = column_quantiles(df, column, list(OUTER_QUARTILES.values()), rank_error)
    return IqrFences(
        column, q1, q3, isinstance(df.schema[column].dataType, IntegralType)
    )


def with_fences(quartiles_df: DataFrame) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence`` to a DataFrame with ``q1`` and ``q3``."""
    q1, q3 = F.col("q1"), F.col("q3")
    margin = (q3 - q1) * IQR_MULTIPLIER
    return quartiles_df.withColumns(
        {"lower_fence": q1 - margin, "upper_fence": q3 + margin}
    )


def remove_outliers(df: DataFrame, column: str = LABEL) -> DataFrame:
    """Keep the rows strictly between the fences. The result is empty if the IQR is zero."""
    return df.filter(compute_iqr_fences(df, column).inside())


def remove_upper_outliers(df: DataFrame, column: str = LABEL) -> DataFrame:
    """Keep the rows strictly below the upper fence."""
    return df.filter(compute_iqr_fences(df, column).clears_upper())


def find_outliers(df: DataFrame, fences: IqrFences) -> DataFrame:
    """Return the outlier rows with their ``side`` (lower or upper), the quartiles and the fences."""
    side = F.when(fences.too_low(), "lower").otherwise("upper")
    return df.filter(fences.outside()).select(
        "*", side.alias("side"), *fences.as_columns()
    )


def build_outlier_report(df: DataFrame, fences: IqrFences) -> DataFrame:
    """Return one row with the fences and outlier percentages of all rows, including nulls."""
    return df.agg(*_report_columns(fences))


def build_report_with_group_sizes(
    df: DataFrame, fences: IqrFences, group_key: Column
) -> tuple[Row, GroupSizes]:
    """Compute :func:`build_outlier_report` and the largest per-group inlier counts in one pass."""
    level = F.grouping_id().alias("_level")
    inlier_count = F.count_if(fences.inside()).alias("_kept")
    rollup = df.withColumn("_group", hash_group_key(group_key)).rollup("_group")
    counts_df = rollup.agg(
        level, inlier_count, F.struct(*_report_columns(fences)).alias("_report")
    )
    rows = counts_df.orderBy(F.desc("_level"), F.desc("_kept")).take(
        1 + MAX_COUNTED_GROUPS
    )
    if not rows:
        return build_outlier_report(df, fences).first(), {}
    total_row, *group_rows = rows
    return total_row["_report"], {row["_group"]: row["_kept"] for row in group_rows}


def _report_columns(fences: IqrFences) -> tuple[Column, ...]:
    total = F.count("*")
    n_below = F.count_if(fences.too_low())
    n_above = F.count_if(fences.too_high())
    return (
        total.alias("total_rows"),
        *fences.as_columns(),
        (n_below + n_above).alias("outliers"),
        percentage(n_below + n_above, total).alias("outlier_pct"),
        percentage(n_above, total).alias("upper_pct"),
        percentage(n_below, total).alias("lower_pct"),
    )


def count_outliers_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the quartiles, fences and outlier counts of each column's finite values."""
    values_df = unpivot_measures(df, columns)
    fences = Lookup.compute(with_fences(exact_quantiles(values_df, OUTER_QUARTILES)))
    report_df = (
        fences.join_to(values_df, [MEASURE_COLUMN])
        .groupBy(*fences.rows.columns)
        .agg(
            F.count_if(
                F.col(VALUE_COLUMN) < F.col("lower_fence") - FENCE_TOLERANCE
            ).alias("n_below"),
            F.count_if(
                F.col(VALUE_COLUMN) > F.col("upper_fence") + FENCE_TOLERANCE
            ).alias("n_above"),
        )
    )
    return complete_column_report(
        report_df, columns, counts=["n", "n_below", "n_above"]
    )


def compare_group_fences(
    df: DataFrame, group_by: str, column: str = LABEL
) -> DataFrame:
    """Return each group's fences and its inlier counts under the group and global fences."""
    global_fences = compute_iqr_fences(df, column)
    quartiles_df = exact_quantiles(
        unpivot_measures(df, [column], [group_by]), OUTER_QUARTILES
    )
    group_fences = Lookup.compute(
        with_fences(quartiles_df).select(group_by, "n", "lower_fence", "upper_fence")
    )
    is_group_inlier = (F.col(column) > F.col("lower_fence")) & (
        F.col(column) < F.col("upper_fence")
    )
    return (
        group_fences.join_to(df.select(group_by, column), [group_by])
        .groupBy(*group_fences.rows.columns)
        .agg(
            F.count_if(is_group_inlier).alias("kept_by_group"),
            F.count_if(global_fences.inside()).alias("kept_globally"),
        )
    )
