"""Detect outlier amounts per merchant and compute amount limits per category using robust statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, lit, log, sqrt

from tillgate.operators.spend import select_distinct_sales
from tillgate.plans.joins import lookup_join
from tillgate.plans.quantiles import rank_at_percentile, compute_order_statistics
from tillgate.plans.workspace import materialize

# Prevents floating-point error from dropping a value that lies exactly on a limit.
_EPSILON = 1e-12


def find_outliers(
    stored: DataFrame, num_mads: int = 20, min_sales: int = 20
) -> DataFrame:
    """Find sales over ``num_mads`` median absolute deviations above the merchant's median, compared in whole cents."""
    sales = select_distinct_sales(
        stored.filter(isnotnull("merchant_id")), "id", "date", "merchant_id"
    )
    sales = materialize(sales.withColumn("cents", F.round(col("amount") * 100)))
    medians = materialize(
        compute_order_statistics(
            sales, ["merchant_id"], "cents", {"middle": rank_at_percentile(50)}
        ).filter(col("n") >= min_sales)
    )
    deviations = lookup_join(sales, medians, "merchant_id", "inner").withColumn(
        "distance", expr("abs(cents - middle)")
    )
    mad_stats = materialize(
        compute_order_statistics(
            deviations,
            ["merchant_id", "middle"],
            "distance",
            {"spread": rank_at_percentile(50)},
        )
    )
    return (
        lookup_join(sales, mad_stats.filter("spread > 0"), "merchant_id", "inner")
        .filter(col("cents") - col("middle") > col("spread") * num_mads)
        .selectExpr(
            "id",
            "date",
            "merchant_id",
            "amount",
            "middle / 100 AS median_amount",
            "spread / 100 AS deviation",
        )
    )


def compute_sigma_clipped_limits(
    stored: DataFrame, num_sigmas: float = 3.0
) -> DataFrame:
    """Compute amount limits per category by sigma clipping the log amounts until convergence.

    The table is scanned once and aggregated to a count per category and amount. The retained amounts always form a
    contiguous range, so each iteration only needs its bounds and only reprocesses unconverged categories.
    """
    amount_counts = materialize(
        select_distinct_sales(stored.filter(isnotnull("mcc")), "mcc")
        .groupBy("mcc", "amount")
        .count()
    )
    initial_stats = amount_counts.groupBy("mcc").agg(
        F.sum("count").alias("sale_count"), log(F.min("amount")).alias("mean")
    )
    stats = materialize(
        _compute_moments(
            lookup_join(amount_counts, initial_stats, "mcc", "inner"), num_sigmas
        )
    )

    needs_clipping = ~(_within_limits("least") & _within_limits("most"))
    while not stats.filter(needs_clipping).isEmpty():
        unconverged = lookup_join(
            amount_counts, stats.filter(needs_clipping), "mcc", "inner"
        )
        inliers = unconverged.filter(
            expr("amount BETWEEN least AND most") & _within_limits("amount")
        )
        stats = materialize(
            stats.filter(~needs_clipping).unionByName(
                _compute_moments(inliers, num_sigmas)
            )
        )

    return stats.selectExpr(
        "mcc",
        "sale_count",
        "kept_count",
        "least(exp(mean - reach), least) AS low_limit",
        "greatest(exp(mean + reach), most) AS high_limit",
    )


def _within_limits(amount_col: str) -> Column:
    return F.abs(log(amount_col) - col("mean")) <= col("reach") + _EPSILON


def _compute_moments(amount_counts: DataFrame, num_sigmas: float) -> DataFrame:
    """Compute each category's mean log amount and clipping half-width (``reach``).

    Sums are centered on the previous ``mean`` for numerical stability.
    """
    offset = log("amount") - col("mean")
    weight = col("count")
    mean_offset = F.sum(weight * offset) / F.sum(weight)
    variance = greatest(
        F.sum(weight * offset * offset) / F.sum(weight) - mean_offset * mean_offset,
        lit(0.0),
    )
    return amount_counts.groupBy("mcc", "sale_count").agg(
        F.sum(weight).alias("kept_count"),
        F.min("amount").alias("least"),
        F.max("amount").alias("most"),
        (F.max("mean") + mean_offset).alias("mean"),
        (sqrt(variance) * num_sigmas).alias("reach"),
    )
