"""Feature drift metrics between two datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.operators.columns import (
    MEASURE_COLUMN,
    VALUE_COLUMN,
    unpivot_measures,
    create_small_df,
)
from cabstand.operators.lookup import Lookup
from cabstand.operators.running import running_totals

PSI_BINS = 10

# Lower bound on a bin's share of the rows, which keeps PSI finite for empty bins.
MIN_BIN_SHARE = 0.0001

_SIDES = ("train", "new")


def compare_distributions(
    train_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each dataset's value count, missing count and mean per ``feature``, with drift metrics.

    ``ks`` is the exact Kolmogorov-Smirnov statistic of the non-missing values. ``psi`` is the
    population stability index over the deciles of ``train_df``, with an extra bin for missing
    values. Both are null if either dataset has no values. Non-finite values count as missing.
    """
    union_df = train_df.select(*features, F.lit(1).alias("train")).union(
        new_df.select(*features, F.lit(0))
    )
    union_df = union_df.withColumn("new", 1 - F.col("train"))
    row_counts = dict(
        zip(
            _SIDES,
            union_df.selectExpr("nvl(sum(train), 0)", "nvl(sum(new), 0)").first(),
        )
    )
    counts_df = running_totals(
        unpivot_measures(union_df, features, _SIDES),
        [MEASURE_COLUMN],
        VALUE_COLUMN,
        _SIDES,
    )
    totals = Lookup.compute(
        counts_df.groupBy(MEASURE_COLUMN).agg(
            *(F.expr(f"sum({side}) AS {side}_n") for side in _SIDES),
            *(
                F.expr(f"try_divide(sum({s} * {VALUE_COLUMN}), sum({s})) AS {s}_mean")
                for s in _SIDES
            ),
        )
    )

    def psi_term_sql(suffix: str) -> str:
        a, b = (
            f"greatest({side}{suffix} / {row_counts[side] or 1}, {MIN_BIN_SHARE}D)"
            for side in _SIDES
        )
        return f"({a} - {b}) * ln({a} / {b})"

    # A value is above the k-th decile edge iff at least k tenths of the training values are below it.
    bin_index = f"least({PSI_BINS} * train_before DIV train_n, {PSI_BINS - 1})"
    cdf_diff = "abs((train_before + train) / train_n - (new_before + new) / new_n)"
    drift_df = (
        totals.join_to(counts_df, [MEASURE_COLUMN])
        .filter("train_n > 0 AND new_n > 0")
        .groupBy(MEASURE_COLUMN, F.expr(bin_index))
        .agg(
            F.expr(f"max({cdf_diff}) AS ks"),
            *(F.sum(side).alias(side) for side in _SIDES),
        )
        .groupBy(MEASURE_COLUMN)
        .agg(F.max("ks").alias("ks"), F.expr(f"sum({psi_term_sql('')}) AS psi"))
    )
    names_df = create_small_df(
        train_df.sparkSession, zip(features), f"{MEASURE_COLUMN} string"
    )
    report_df = names_df.join(totals.rows, MEASURE_COLUMN, "left").join(
        drift_df, MEASURE_COLUMN, "left"
    )
    return report_df.fillna(0, ["train_n", "new_n"]).selectExpr(
        f"{MEASURE_COLUMN} AS feature",
        "train_n",
        "new_n",
        *(f"{row_counts[side]} - {side}_n AS {side}_missing" for side in _SIDES),
        "train_mean",
        "new_mean",
        "ks",
        f"psi + {psi_term_sql('_missing')} AS psi",
    )
