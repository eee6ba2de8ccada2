"""Straight-line trip speed and plausibility checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600

# Thresholds in km/h. Below the minimum a cab is stationary; above the maximum a record is invalid.
MIN_SPEED = 1.0
MAX_SPEED = 200.0


def speed_kmh(km: Column, seconds: Column) -> Column:
    """Compute the speed in km/h; null for a zero duration and negative for a negative one."""
    return F.try_divide(km, seconds / SECONDS_PER_HOUR)


def is_plausible_speed(speed: Column) -> Column:
    """Return whether the speed is strictly between the thresholds."""
    return (speed > MIN_SPEED) & (speed < MAX_SPEED)


def is_implausible_speed(speed: Column) -> Column:
    """Return whether the speed is strictly outside the thresholds.

    A speed equal to a threshold is neither plausible nor implausible.
    """
    return (speed < MIN_SPEED) | (speed > MAX_SPEED)


def speed_anomaly(km: Column, seconds: Column) -> Column:
    """Return ``too_fast``, ``too_slow`` or null. A positive distance in zero time is too fast."""
    speed = speed_kmh(km, seconds)
    is_instant = (seconds == 0) & (km > 0)
    return F.when(is_instant | (speed > MAX_SPEED), "too_fast").when(
        speed < MIN_SPEED, "too_slow"
    )
