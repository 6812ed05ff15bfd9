"""Exact quantiles per group. Spark's built-in ``percentile`` keeps all of a group's values in one task's memory."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, log1p, signum, when

from tillgate.plans.joins import lookup_join

_BLOCKS_PER_LOG_UNIT = 4


def magnitude_block(value_col: str) -> Column:
    """Bucket values into log-scale blocks. Fewer than 6,000 blocks cover the full range of doubles."""
    return floor(signum(value_col) * log1p(F.abs(value_col)) * _BLOCKS_PER_LOG_UNIT)


def rank_at_percentile(percent: int) -> Column:
    """Return the nearest-rank position of a percentile among a group's ``n`` values; 50 gives the lower median."""
    return expr(f"(n * {percent} + 99) div 100")


def compute_order_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: dict[str, Column]
) -> DataFrame:
    """Return each key's value count ``n`` and the value at each of ``ranks``, which are 1-based and may use ``n``.

    A log-scale histogram locates the block that contains each rank, and only the distinct values in those blocks
    are sorted. ``df`` is scanned twice.
    """
    blocked_df = df.select(*keys, value_col, magnitude_block(value_col).alias("_block"))
    key_window = Window.partitionBy(*keys).orderBy("_block")
    target_blocks = (
        blocked_df.groupBy(*keys, "_block")
        .agg(count("*").alias("_size"))
        .withColumns(
            {
                "_below": F.sum("_size").over(key_window) - col("_size"),
                "n": F.sum("_size").over(
                    key_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
        .filter(
            reduce(
                or_,
                [
                    (rank - col("_below")).between(1, col("_size"))
                    for rank in ranks.values()
                ],
            )
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(value_col)
    return (
        lookup_join(blocked_df, target_blocks, [*keys, "_block"], "inner")
        .groupBy(*keys, "_block", "_below", "n", value_col)
        .agg(count("*").alias("_count"))
        .withColumn("_reached", col("_below") + F.sum("_count").over(block_window))
        .groupBy(*keys, "n")
        .agg(
            *[
                F.min(when(col("_reached") >= rank, col(value_col))).alias(name)
                for name, rank in ranks.items()
            ]
        )
    )


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact ``median`` per key, averaging the two middle values when the count is even."""
    middle_values = compute_order_statistics(
        df,
        keys,
        value_col,
        {"lower": rank_at_percentile(50), "upper": expr("n div 2 + 1")},
    )
    return middle_values.selectExpr(*keys, "lower / 2 + upper / 2 AS median")
