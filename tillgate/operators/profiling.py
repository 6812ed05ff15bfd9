"""Profile submitted values and compare them with the stored history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from tillgate.functions.cleaning import clean_zip
from tillgate.functions.rules import ZIP_PATTERN
from tillgate.functions.values import is_not_blank, is_finite, format_mask
from tillgate.operators.validation import filter_accepted
from tillgate.plans.groups import mode_per_key
from tillgate.plans.joins import lookup_join
from tillgate.plans.ordered import with_running_totals
from tillgate.plans.quantiles import magnitude_block
from tillgate.schemas import FIELDS


def profile_columns(df: DataFrame, columns: Sequence[str] = FIELDS) -> DataFrame:
    """Compute null and blank counts, exact cardinality, length range and mode for each string column."""
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero count per column so that every column is profiled even if the table is empty.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("count")
    )
    is_not_null = isnotnull("value")
    count = col("count")
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(when(~is_not_null, count).otherwise(0)).alias("null_rows"),
            F.sum(when(~is_not_blank("value"), count).otherwise(0)).alias("blank_rows"),
            F.count("value").alias("distinct_values"),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
            F.min(when(is_not_null, struct(-count, "value")))["value"].alias(
                "top_value"
            ),
            F.max(when(is_not_null, count).otherwise(0)).alias("top_rows"),
        )
    )


def profile_value_formats(
    df: DataFrame, columns: Sequence[str] = ("id", "date", "amount", "zip")
) -> DataFrame:
    """Return the value formats found in each column, with row and file counts and an example value."""
    values = df.unpivot("file_id", list(columns), "column_name", "value")
    return values.groupBy("column_name", format_mask("value").alias("shape")).agg(
        F.count("*").alias("row_count"),
        count_distinct("file_id").alias("files"),
        F.min("value").alias("example"),
    )


def impute_missing_states(submitted_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Impute missing states of non-online rows using the most frequent stored state by zip, falling back to city."""
    known_states = stored_df.filter(is_not_blank("merchant_state")).withColumnRenamed(
        "merchant_state", "filled_state"
    )

    def build_state_lookup(df: DataFrame, key: str, basis: str) -> DataFrame:
        imputation = struct(
            "filled_state", lit(basis).alias("basis"), col("share").alias("support")
        )
        return mode_per_key(df, [key], "filled_state").select(
            key, imputation.alias(f"by_{basis}")
        )

    zip_lookup = build_state_lookup(
        known_states.filter(col("zip").rlike(ZIP_PATTERN)), "zip", "zip"
    )
    city_lookup = build_state_lookup(
        known_states.filter(isnotnull("merchant_city")), "merchant_city", "city"
    )
    missing_df = submitted_df.filter(
        "merchant_state IS NULL AND merchant_city IS DISTINCT FROM 'ONLINE'"
    )
    joined_df = lookup_join(
        lookup_join(missing_df.withColumn("zip", clean_zip("zip")), zip_lookup, "zip"),
        city_lookup,
        "merchant_city",
    )
    return joined_df.withColumn("best", coalesce("by_zip", "by_city")).select(
        "file_id", "line_no", "best.*"
    )


def compute_amount_drift(validated_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compare new and stored amounts per category using exact medians and the Kolmogorov-Smirnov distance."""
    new_df = filter_accepted(validated_df).select(
        "mcc", "amount", lit(True).alias("is_new")
    )
    old_df = stored_df.select("mcc", "amount", lit(False).alias("is_new"))
    amounts = new_df.unionByName(old_df).filter(isnotnull("mcc") & is_finite("amount"))
    histogram = amounts.groupBy("mcc", "amount").agg(
        count_if("is_new").alias("new"), count_if(~col("is_new")).alias("old")
    )

    def compute_median(prefix: str) -> Column:
        doubled_rank = col(f"{prefix}_so_far") * 2
        total = col(f"{prefix}_total")
        amount = col("amount")
        return (
            F.min(when(doubled_rank >= total, amount)) / 2
            + F.min(when(doubled_rank > total, amount)) / 2
        )

    cdf_diff = F.abs(
        try_divide("new_so_far", "new_total") - try_divide("old_so_far", "old_total")
    )
    return (
        with_running_totals(
            histogram, ["mcc"], "amount", magnitude_block("amount"), ["new", "old"]
        )
        .groupBy("mcc")
        .agg(
            F.sum("new").alias("new_rows"),
            F.sum("old").alias("old_rows"),
            compute_median("new").alias("new_median"),
            compute_median("old").alias("old_median"),
            F.max(cdf_diff).alias("distance"),
        )
    )
