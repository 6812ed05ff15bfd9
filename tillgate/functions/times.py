"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

from tillgate.functions.values import to_column, integer_divide

HOUR = 3600
DAY = 24 * HOUR
MICROSECOND = 1e-6

_ORIGIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def interval_seconds(seconds: float) -> Column:
    return expr(f"INTERVAL '{seconds:.6f}' SECOND")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` precedes ``start``."""
    return (to_column(end) - to_column(start)).cast("decimal(20,6)").cast("double")


def time_bucket(timestamp: Column | str, width_seconds: float) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return integer_divide(
        to_column(timestamp) - expr(_ORIGIN_TIMESTAMP), interval_seconds(width_seconds)
    )


def truncate_to_day(timestamp: Column | str) -> Column:
    return to_column(timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    return trunc(truncate_to_day(timestamp), "month")
