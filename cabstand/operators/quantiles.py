"""Exact and approximate quantiles.

Spark's exact ``percentile`` collects all distinct values of a group in one task. This module
instead builds a histogram and iteratively refines only the buckets that contain a target rank.
Each pass shuffles bucket counts rather than rows, so a hot key costs no more than any other.
Integer durations in seconds usually take one pass, and continuous values two to four.

The quantile for probability p is interpolated at index p * (n - 1) of the sorted values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import is_finite
from cabstand.operators.columns import VALUE_COLUMN, unpivot_measures, series_keys
from cabstand.operators.lookup import Lookup
from cabstand.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MEDIAN = {"median": 0.5}

# Factor by which each pass narrows the search range.
BUCKETS_PER_SPLIT = 8192

# Initial buckets are logarithmic, so the value range need not be known. Refined buckets are
# equal-width splits of a parent bucket, whose min and max always fall into different buckets.
_INITIAL_BUCKET_SQL = f"signum(value) * ceil(ln(abs(value) + 1) * {BUCKETS_PER_SPLIT})"
_REFINED_BUCKET_SQL = f"floor((value - low) / (high - low) * {BUCKETS_PER_SPLIT})"

# In a resolved bucket, every value equals the bucket's min or max.
_IS_RESOLVED_SQL = "(low = high OR size <= 2)"


def exact_quantiles(
    values_df: DataFrame, probabilities: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Return the count ``n`` and one column per quantile for each ``unpivot_measures`` series."""
    initial_buckets_df = _aggregate_buckets(
        values_df, series_keys(values_df), _INITIAL_BUCKET_SQL
    )
    return _refine_quantiles(values_df, initial_buckets_df, probabilities)


def exact_summary(values_df: DataFrame) -> DataFrame:
    """Return exact quartiles, plus ``mean``, ``std``, min and max from the same initial pass."""
    keys = series_keys(values_df)
    moment_exprs = "avg(value) AS centre", "var_pop(value) AS spread"
    buckets_df = materialize(
        _aggregate_buckets(values_df, keys, _INITIAL_BUCKET_SQL, *moment_exprs)
    )
    series_window = Window.partitionBy(*keys)
    mean = F.sum(F.col("size") * F.col("centre")).over(series_window) / F.sum(
        "size"
    ).over(series_window)
    sum_of_squares_sql = "sum(size * (spread + pow(centre - mean, 2)))"
    agg_exprs = (
        f"sqrt(try_divide({sum_of_squares_sql}, sum(size) - 1)) AS std",
        "min(low) AS min_value",
        "max(high) AS max_value",
    )
    summary_df = (
        buckets_df.withColumn("mean", mean)
        .groupBy(*keys, "mean")
        .agg(*map(F.expr, agg_exprs))
    )
    return summary_df.join(
        _refine_quantiles(values_df, buckets_df.drop("centre", "spread"), QUARTILES),
        keys,
    )


def column_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    rank_error: float | None = None,
) -> list[float | None]:
    """Compute quantiles of a column's finite values; exact unless ``rank_error`` is given."""
    named_probabilities = {f"share_{index}": p for index, p in enumerate(probabilities)}
    values_df = df.select(F.col(column).cast("double").alias(VALUE_COLUMN)).filter(
        is_finite(F.col(VALUE_COLUMN))
    )
    if rank_error is not None:
        return list(
            values_df.agg(
                *approximate_quantiles(
                    F.col(VALUE_COLUMN), rank_error, named_probabilities
                )
            ).first()
        )

    # The weighted quantiles of the bucket mins and maxes bound the result, and are often equal.
    probabilities_sql = f"array({', '.join(f'{p}D' for p in probabilities)})"
    bounds_df = _aggregate_buckets(values_df, [], _INITIAL_BUCKET_SQL).selectExpr(
        f"percentile(low, {probabilities_sql}, size)",
        f"percentile(high, {probabilities_sql}, size)",
    )
    [(lower_bounds, upper_bounds)] = bounds_df.collect()
    if lower_bounds == upper_bounds:
        return lower_bounds or [None] * len(probabilities)
    return list(
        exact_quantiles(unpivot_measures(df, [column]), named_probabilities)
        .select(*named_probabilities)
        .first()
    )


def approximate_quantiles(
    value: Column, rank_error: float, probabilities: Mapping[str, float] = QUARTILES
) -> list[Column]:
    """Return aggregates that estimate quantiles in one pass, to within ``rank_error`` * n ranks."""
    # Merging partial sketches weakens their error bound, so use a higher accuracy than requested.
    estimates = F.percentile_approx(
        value, list(probabilities.values()), round(4 / rank_error)
    )
    return [
        estimates[index].cast("double").alias(name)
        for index, name in enumerate(probabilities)
    ]


def _refine_quantiles(
    values_df: DataFrame,
    initial_buckets_df: DataFrame,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute quantiles by splitting the buckets that contain them until all are resolved."""
    keys = series_keys(values_df)
    has_target_rank = " OR ".join(
        _contains_rank_sql(rank)
        for p in probabilities.values()
        for rank in _bounding_ranks_sql(p)
    )
    ranked_df = _with_ranks(initial_buckets_df, keys).withColumn(
        "n", F.sum("size").over(Window.partitionBy(*keys))
    )
    buckets = Lookup.compute(ranked_df.filter(has_target_rank))
    while not buckets.rows.filter(f"NOT {_IS_RESOLVED_SQL}").isEmpty():
        refined_df = _split_unresolved_buckets(values_df, buckets, keys).filter(
            has_target_rank
        )
        buckets = Lookup.compute(
            refined_df.unionByName(buckets.rows.filter(_IS_RESOLVED_SQL))
        )

    quantiles = [_interpolate(p).alias(name) for name, p in probabilities.items()]
    return buckets.rows.groupBy(*keys, "n").agg(*quantiles)


def _aggregate_buckets(
    values_df: DataFrame, keys: Sequence[str], bucket_sql: str, *extra_aggs: str
) -> DataFrame:
    agg_exprs = map(
        F.expr,
        ("count(*) AS size", "min(value) AS low", "max(value) AS high", *extra_aggs),
    )
    return values_df.groupBy(*keys, F.expr(f"{bucket_sql} AS bucket")).agg(*agg_exprs)


def _with_ranks(buckets_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    first_rank = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("bucket")
    ) - F.col("size")
    return buckets_df.withColumn("first_rank", first_rank).drop("bucket")


def _split_unresolved_buckets(
    values_df: DataFrame, buckets: Lookup, keys: Sequence[str]
) -> DataFrame:
    unresolved_df = (
        buckets.join_to(values_df, keys)
        .filter(f"NOT {_IS_RESOLVED_SQL} AND value >= low AND value <= high")
        .withColumnRenamed("first_rank", "passed")
    )
    parent_keys = [*keys, "n", "passed"]
    refined_df = _with_ranks(
        _aggregate_buckets(unresolved_df, parent_keys, _REFINED_BUCKET_SQL), parent_keys
    )
    return refined_df.withColumn("first_rank", F.expr("passed + first_rank")).drop(
        "passed"
    )


def _bounding_ranks_sql(probability: float) -> tuple[str, str]:
    return f"floor((n - 1) * {probability}D)", f"ceil((n - 1) * {probability}D)"


def _contains_rank_sql(rank: str) -> str:
    return f"({rank} >= first_rank AND {rank} < first_rank + size)"


def _interpolate(probability: float) -> Column:
    lower_sql, upper_sql = (
        f"max(if({rank} = first_rank, low, high)) FILTER (WHERE {_contains_rank_sql(rank)})"
        for rank in _bounding_ranks_sql(probability)
    )
    return F.expr(
        f"{lower_sql} + ({upper_sql} - {lower_sql}) * ((n - 1) * {probability}D % 1)"
    )
