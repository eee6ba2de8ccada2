"""Wall-clock timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Saturday and Sunday, with Monday as 0.
WEEKEND_DAYS = (5, 6)


def parse_time(value: Column, strict: bool = True) -> Column:
    """Parse an ISO string as ``timestamp_ntz``. Invalid input raises if strict, else gives null."""
    parsed = value.try_cast("timestamp_ntz")
    if not strict:
        return parsed
    parse_error = F.raise_error(
        F.concat(F.lit("unreadable time: "), value.cast("string"))
    )
    return F.when(value.isNotNull(), F.coalesce(parsed, parse_error))


def is_weekend(timestamp: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for any other day or a null timestamp."""
    return F.when(F.weekday(timestamp).isin(*WEEKEND_DAYS), 1).otherwise(0)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate to the hour without ``date_trunc``, which converts via the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def year_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.date_format(timestamp.cast("date"), "yyyy-MM")
