"""Pearson correlations with pairwise deletion of missing values."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.operators.columns import numeric_columns, create_small_df
from cabstand.operators.ordering import top_n_rows
from cabstand.schema import CALENDAR_FEATURES, LABEL

# A sum of squared deviations this small relative to the raw sum of squares is rounding error.
_EPSILON = 1e-9


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column's finite values, or 0 if it has none."""
    means_df = df.selectExpr(
        *(f"coalesce(avg({_finite_or_null_sql(name)}), 0)" for name in columns)
    )
    return dict(zip(columns, means_df.first(), strict=True))


def centred_sql(name: str, centre: float) -> str:
    """Return SQL that subtracts ``centre`` from a column, giving null for non-finite values."""
    return f"({_finite_or_null_sql(name)} - ({centre!r}D))"


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return the row count ``n`` and correlation ``r`` for each pair of columns.

    Each pair uses only the rows where both columns are finite, and ``r`` is null if either is
    constant over those rows. Rows are pre-aggregated by null pattern, which has low cardinality,
    and each pair then sums the patterns in which both its columns are present. Columns are
    centred first for numerical stability.
    """
    columns = sorted({name for pair in pairs for name in pair})
    means = column_means(df, columns)
    aliases = {name: f"c{index}" for index, name in enumerate(columns)}
    centred_df = df.selectExpr(
        *(f"{centred_sql(name, means[name])} AS {aliases[name]}" for name in columns)
    )

    null_pattern = F.array(*map(F.isnull, aliases.values()))
    sums_sql = ", ".join(_pair_sums_sql(aliases[a], aliases[b]) for a, b in pairs)
    pattern_sums_df = centred_df.groupBy(null_pattern).agg(
        F.expr(f"array({sums_sql}) AS pairs")
    )
    pair_stats_df = (
        pattern_sums_df.selectExpr("posexplode(pairs) AS (pair_no, sums)")
        .select("pair_no", "sums.*")
        .filter("ab IS NOT NULL")
        .groupBy("pair_no")
        .agg(
            F.sum("n").alias("n"),
            F.expr("sum(ab) - sum(a) * sum(b) / sum(n) AS together"),
            F.expr("sum(aa) - sum(a) * sum(a) / sum(n) AS spread_a"),
            F.expr("sum(bb) - sum(b) * sum(b) / sum(n) AS spread_b"),
            F.sum("aa").alias("aa"),
            F.sum("bb").alias("bb"),
        )
    )
    pairs_df = create_small_df(
        df.sparkSession,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "pair_no int, feature_a string, feature_b string",
    )
    both_have_variance = f"spread_a > {_EPSILON} * aa AND spread_b > {_EPSILON} * bb"
    return pairs_df.join(pair_stats_df, "pair_no", "left").selectExpr(
        "feature_a",
        "feature_b",
        "coalesce(n, 0) AS n",
        f"if({both_have_variance}, try_divide(together, sqrt(spread_a * spread_b)), NULL) AS r",
    )


def all_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation of each pair of distinct columns, once per pair and in name order."""
    return correlations(df, list(combinations(sorted(columns), 2)))


def label_correlations(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rank numeric columns by signed correlation with the label, excluding calendar features."""
    features = [name for name in numeric_columns(df) if name not in CALENDAR_FEATURES]
    corr_df = correlations(df, [(name, label) for name in features])
    # Round so that columns differing only in units tie, regardless of summation order.
    order_by = [F.desc_nulls_last(F.round("r", 9)), F.asc("feature")]
    feature_corr_df = corr_df.selectExpr("feature_a AS feature", "n", "r")
    return top_n_rows(feature_corr_df, order_by, len(features), "rank_no")


def _finite_or_null_sql(name: str) -> str:
    return f"if(abs(double(`{name}`)) < double('inf'), double(`{name}`), NULL)"


def _pair_sums_sql(a: str, b: str) -> str:
    return f"""struct(
        count(*) AS n, sum({a}) AS a, sum({b}) AS b,
        sum({a} * {a}) AS aa, sum({a} * {b}) AS ab, sum({b} * {b}) AS bb
    )"""
