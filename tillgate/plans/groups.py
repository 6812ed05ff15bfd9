"""Per-group row and value selection. Each function reduces its input map-side, before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(struct(*order, *other_cols)).alias("_row")
    )
    return aggregated.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by the ``order`` columns."""
    return _select_row_per_key(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, sorted by the ``order`` columns."""
    return _select_row_per_key(df, keys, order, F.max)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based row number in ``rank_col``.

    Spark plans this as a window group limit, so each map task emits at most ``n`` rows per key, as long as
    ``n`` is within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def mode_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the mode of ``value_col`` per key and its ``share``, ignoring nulls. Ties go to the smallest value."""
    value_counts = df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    return value_counts.groupBy(*keys).agg(
        F.min(struct(-col("count"), value_col))[value_col].alias(value_col),
        (F.max("count") / F.sum("count")).alias("share"),
    )
