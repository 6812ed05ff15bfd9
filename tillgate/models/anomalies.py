"""Anomaly scoring for files that pass validation but deviate from their merchant's history.

Amounts in cents, timestamps in the wrong time zone and another merchant's export all pass validation. Each shifts
the mean of a simple signal, and a file's score is its largest such shift, measured in standard errors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    hour,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillgate.functions.names import merchant_of
from tillgate.functions.values import is_positive
from tillgate.operators.spend import normalized_channel, normalized_state
from tillgate.operators.validation import filter_accepted, cast_to_stored_types
from tillgate.plans.joins import lookup_join

# Weight, in rows, of the global prior used to smooth each merchant's history. New merchants rely on it entirely.
_PRIOR_ROWS = 5
# Expected drift of normal files, in standard deviations, regardless of file size.
_EXPECTED_DRIFT = 0.15
# Prevents a single outlier from producing an infinite score when the historical variance is zero.
_MIN_VARIANCE = 0.02


def _signal_columns() -> dict[str, Column]:
    return {
        "log_amount": when(is_positive("amount"), log("amount")),
        "whole_amounts": when(is_positive("amount"), col("amount") % 1 == 0),
        "no_positive_amount": ~is_positive("amount"),
        "at_night": hour("date") < 6,
        "online": normalized_channel() == "online",
        "swiped": normalized_channel() == "swipe",
        "declined": isnotnull("errors"),
        "no_channel": isnull("use_chip"),
        "no_state": normalized_state().isNull(),
        "no_category": isnull("mcc"),
    }


def _compute_moments(df: DataFrame, key: str) -> DataFrame:
    """Compute the non-null count (``n``), sum (``total``) and sum of squares (``squares``) per key and signal."""
    signals = _signal_columns()
    signal_values = df.select(
        key, *[expr.cast("double").alias(name) for name, expr in signals.items()]
    )
    moments = [
        F.expr(
            f"struct('{name}' AS signal, count({name}) AS n, sum({name}) AS total, sum({name} * {name}) AS squares)"
        )
        for name in signals
    ]
    return (
        signal_values.groupBy(key)
        .agg(array(*moments).alias("moments"))
        .select(key, inline("moments"))
    )


def build_merchant_profiles(transactions: DataFrame) -> DataFrame:
    """Compute sufficient statistics per merchant and signal. Profiles are additive across loads."""
    return _compute_moments(transactions, "merchant_id")


def score_files(
    tagged: DataFrame, profiles: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return one row per file with accepted rows: its ``score`` and its top signal's observed and expected means."""
    global_stats = profiles.groupBy("signal").agg(
        F.expr("try_divide(sum(total), sum(n))").alias("usual"),
        F.expr("try_divide(sum(squares), sum(n))").alias("usual_square"),
    )
    file_stats = _compute_moments(
        cast_to_stored_types(filter_accepted(tagged)), "file_id"
    ).select(
        "file_id",
        merchant_of().alias("merchant_id"),
        "signal",
        col("n").alias("file_rows"),
        try_divide("total", "n").alias("observed"),
    )
    joined = lookup_join(file_stats, profiles, ["merchant_id", "signal"]).fillna(
        0, ["n", "total", "squares"]
    )

    effective_count = col("n") + _PRIOR_ROWS
    expected = (col("total") + col("usual") * _PRIOR_ROWS) / effective_count
    variance = (
        col("squares") + col("usual_square") * _PRIOR_ROWS
    ) / effective_count - expected * expected
    variance_scale = (
        try_divide(lit(1), "file_rows") + 1 / effective_count + _EXPECTED_DRIFT**2
    )
    z_score = F.abs(col("observed") - expected) / sqrt(
        (variance + _MIN_VARIANCE) * variance_scale
    )
    signal_score = struct(
        zeroifnull(z_score).alias("score"),
        "signal",
        "observed",
        expected.alias("expected"),
    )
    return (
        lookup_join(joined, global_stats, "signal")
        .groupBy("file_id", "merchant_id")
        .agg(
            F.max("file_rows").alias("accepted_rows"),
            F.max("n").alias("history_rows"),
            F.max(signal_score).alias("worst"),
        )
        .select("file_id", "merchant_id", "accepted_rows", "history_rows", "worst.*")
        .withColumn("suspicious", col("score") > threshold)
    )
