"""Approximate queries backed by data sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillgate.operators import sketches
from tillgate.operators.validation import validate
from tillgate.plans.workspace import new_output_dir, save
from tillgate.sources.tables import read_table, read_tables


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards and clients per merchant, monthly and overall, from persisted, mergeable sketches."""
    monthly_sketches = sketches.build_monthly_card_sketches(
        read_table(spark, data_dir, "stored_transactions")
    )
    return sketches.estimate_distinct_cards(
        save(monthly_sketches, new_output_dir(spark, "card-sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of accepted amounts, per category and overall."""
    return sketches.estimate_amount_quantiles(
        validate(read_table(spark, data_dir, "raw_transactions"))
    )


def frequent_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent invalid amounts, dates and ZIP codes, which are typically placeholder values."""
    return sketches.find_frequent_invalid_values(
        read_table(spark, data_dir, "raw_transactions")
    )


def screen_already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check submitted ids against a persisted Bloom filter of stored ids."""
    raw_df, stored_df = read_tables(
        spark, data_dir, "raw_transactions", "stored_transactions"
    )
    return sketches.probe_id_bloom_filter(
        raw_df,
        save(
            sketches.build_id_bloom_filter(stored_df),
            new_output_dir(spark, "stored-id-filter"),
        ),
    )
