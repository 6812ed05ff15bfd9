"""Live data quality metrics over a stream of submitted rows. State is one row of counters per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window

from tillgate.functions.names import merchant_of
from tillgate.operators.summary import (
    invalid_counters,
    reason_counters,
    reject_rate,
    row_counters,
)
from tillgate.operators.validation import validate
from tillgate.streaming.live import Live, start_upsert_stream


def track_merchant_quality(
    rows: DataFrame, folder: str, every: str | None = None
) -> Live:
    """Maintain running counts of rows, reject reasons and validation warnings per merchant."""
    rows_by_merchant = validate(rows).groupBy(merchant_of().alias("merchant_id"))
    counters = rows_by_merchant.agg(
        *row_counters(),
        *reason_counters(),
        *invalid_counters(),
        F.max("arrived_at").alias("last_arrival")
    )
    return start_upsert_stream(counters, ["merchant_id"], folder, every)


def track_reject_rates(
    rows: DataFrame,
    folder: str,
    length: str = "24 hours",
    slide: str = "6 hours",
    min_rows: int = 20,
    max_rate: float = 0.2,
    every: str | None = None,
) -> Live:
    """Maintain each merchant's reject rate over sliding windows of arrival time, with an ``alert`` flag."""
    rows_by_window = validate(rows).groupBy(
        merchant_of().alias("merchant_id"), window("arrived_at", length, slide)
    )
    rates = rows_by_window.agg(*row_counters()).select(
        "merchant_id",
        col("window.start").alias("window_start"),
        "total_rows",
        "rejected_rows",
        reject_rate().alias("reject_rate"),
        ((col("total_rows") >= min_rows) & (reject_rate() > max_rate)).alias("alert"),
    )
    return start_upsert_stream(rates, ["merchant_id", "window_start"], folder, every)
