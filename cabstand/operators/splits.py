"""Exact-size train/validation splits that do not depend on row order or file layout.

Splitting adds two columns: ``subset``, and a ``row_no`` that is unique even for duplicate rows.
The models use ``row_no`` to partition the rows evenly and deterministically.
"""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.numbers import nan_to_null
from cabstand.operators.cleaning import drop_unlabelled
from cabstand.operators.columns import content_hash, feature_columns, with_parsed_time
from cabstand.operators.ordering import number_rows, time_sort_keys
from cabstand.schema import LABEL, PICKUP_TIME, ROW_NO

SUBSET = "subset"
TRAIN = "train"
VALIDATION = "validation"

VALIDATION_FRACTION = 0.2
SEED = 42


def in_subset(name: str) -> Column:
    """Return a predicate for rows in the given subset, ``TRAIN`` or ``VALIDATION``."""
    return F.col(SUBSET) == name


def select_training_rows(
    df: DataFrame, label: str = LABEL, time_column: str = PICKUP_TIME
) -> DataFrame:
    """Select the id, time, label and features of labelled rows. Unparseable times become null."""
    training_columns = {"id", time_column, label, *feature_columns(df, label)}
    labelled_df = drop_unlabelled(df, label).select(
        *(name for name in df.columns if name in training_columns)
    )
    if time_column not in df.columns:
        return labelled_df
    return with_parsed_time(labelled_df, time_column, strict=False)


def build_training_matrix(
    df: DataFrame, label: str = LABEL, time_column: str = PICKUP_TIME
) -> DataFrame:
    """Number the labelled rows in time order and assemble their numeric features into an array."""
    training_df = select_training_rows(df, label, time_column)
    feature_names = feature_columns(training_df, label)
    numbered = number_rows(training_df, time_sort_keys(training_df, time_column))
    return numbered.rows.select(
        ROW_NO,
        "id",
        F.col(label).cast("double").alias("label"),
        F.array(*(nan_to_null(F.col(name)) for name in feature_names)).alias(
            "features"
        ),
    )


def split_by_time(
    df: DataFrame, fraction: float = VALIDATION_FRACTION, time_column: str = PICKUP_TIME
) -> DataFrame:
    """Assign the latest ``fraction`` of the rows, rounded up, to the validation set.

    The split is by row count, so one timestamp may appear in both subsets. Null times sort last.
    """
    decimal_fraction = _to_decimal_fraction(fraction)
    numbered = number_rows(df, time_sort_keys(df, time_column))
    train_count = numbered.total - math.ceil(numbered.total * decimal_fraction)
    return _with_subset(numbered.rows, F.col(ROW_NO) > train_count)


def split_at_random(
    df: DataFrame, fraction: float = VALIDATION_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign a random ``fraction`` of the rows, rounded up, to the validation set.

    Rows are ordered by a seeded hash of their id, or of their content if there is no id column,
    and then sampled systematically. Duplicates are adjacent, so they are also split proportionally.
    """
    decimal_fraction = _to_decimal_fraction(fraction)
    row_key = F.col("id") if "id" in df.columns else content_hash(df)
    hashed_df = df.withColumn("_shuffle", F.xxhash64(F.lit(seed), row_key))
    shuffled_df = number_rows(hashed_df, [F.col("_shuffle")]).rows.drop("_shuffle")
    return _with_subset(shuffled_df, _is_systematic_sample(decimal_fraction))


def _is_systematic_sample(fraction: Decimal) -> Column:
    """Return a predicate for the rows at which ``ceil(row_no * fraction)`` increases.

    It is re-evaluated on every scan of the split, so it uses much faster integer arithmetic
    unless that could overflow.
    """
    row_no, (numerator, denominator) = F.col(ROW_NO), fraction.as_integer_ratio()
    if numerator * denominator >= 2**63:
        return F.ceil(row_no * F.lit(fraction)) > F.ceil((row_no - 1) * F.lit(fraction))
    return F.pmod(row_no % denominator * numerator - 1, F.lit(denominator)) < numerator


def _to_decimal_fraction(fraction: float) -> Decimal:
    """Validate the fraction and convert it to a Decimal to avoid float error when rounding up."""
    if not 0 < fraction < 1:
        raise ValueError(
            f"the validation fraction must lie between 0 and 1, not {fraction}"
        )
    return Decimal(str(fraction))


def _with_subset(numbered_df: DataFrame, is_validation: Column) -> DataFrame:
    subset = F.when(is_validation, VALIDATION).otherwise(TRAIN)
    return numbered_df.withColumn(SUBSET, subset)
