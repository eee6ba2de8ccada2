"""Numeric expressions that treat null, NaN and division by zero as missing values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value.cast("double")) < math.inf


def nan_to_null(value: Column) -> Column:
    """Cast to double and replace NaN with null, so that comparisons with it evaluate to null."""
    return F.nanvl(value.cast("double"), F.lit(None))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage (0 to 100) of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)
