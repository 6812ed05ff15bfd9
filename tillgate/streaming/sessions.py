"""Sessionization of card activity over a stream of loaded transactions.

Spark's ``session_window`` requires a watermark, which drops late rows, and shuffles all rows for a card to one task.
Merchant files can arrive months late and card activity can be heavily skewed, so state is keyed by card and
time bucket instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillgate.functions.times import interval_seconds, time_bucket
from tillgate.functions.values import positive_or_zero
from tillgate.operators.cards import filter_rows_with_card
from tillgate.streaming.live import Live, start_upsert_stream


def track_card_sessions(
    stored: DataFrame, folder: str, gap: int = 1800, every: str | None = None
) -> Live:
    """Maintain per-card sessions in which consecutive transactions are at most ``gap`` seconds apart.

    The table stores one partial session per card and time bucket, and adjacent ones are merged on read. A late row
    that bridges two sessions therefore writes only one partial session, regardless of their length.
    """
    live = start_upsert_stream(
        _build_partial_sessions(filter_rows_with_card(stored), gap),
        ["card_id", "slot"],
        folder,
        every,
    )
    return live.viewed(lambda df: _merge_partial_sessions(df, gap))


def _build_partial_sessions(transactions: DataFrame, gap: int) -> DataFrame:
    """Aggregate transactions by card and time bucket of ``gap`` seconds.

    A card's rows in one bucket always belong to the same session, so even a hot key reduces to one row per bucket.
    """
    rows_by_bucket = transactions.groupBy(
        "card_id", time_bucket("date", gap).alias("slot")
    )
    return rows_by_bucket.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("uses"),
        count("errors").alias("error_rows"),
        F.sum(positive_or_zero("amount")).alias("session_amount"),
    )


def _merge_partial_sessions(partial_sessions: DataFrame, gap: int) -> DataFrame:
    card_window = Window.partitionBy("card_id").orderBy("first_date")
    previous_end = F.max("last_date").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = when(
        col("first_date") - previous_end <= interval_seconds(gap), None
    ).otherwise(col("first_date"))
    sessionized = partial_sessions.withColumn("start", session_start).withColumn(
        "start", F.max("start").over(card_window)
    )
    return sessionized.groupBy("card_id", col("start").alias("first_date")).agg(
        F.max("last_date").alias("last_date"),
        *[
            F.sum(column).alias(column)
            for column in ("uses", "error_rows", "session_amount")
        ],
    )
