"""Clean submitted rows, tag them with their first failing rule, and cast accepted rows to the stored types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, when

from tillgate.functions.cleaning import (
    clean_amount,
    clean_zip,
    repair_amount,
    repair_date,
)
from tillgate.functions.conversion import as_bigint, as_calendar_time, load_error
from tillgate.functions.rules import ACCEPTED, RULES, Rule, is_accepted, reject_reason
from tillgate.functions.values import prevent_inlining


def clean(df: DataFrame) -> DataFrame:
    """Parse ``amount`` as a double and strip the decimal suffix from ``zip``."""
    return df.withColumns(
        {"amount": prevent_inlining(clean_amount("amount")), "zip": clean_zip("zip")}
    )


def validate(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Clean the rows and add ``reject_reason``."""
    return clean(df).withColumn("reject_reason", reject_reason(rules))


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the accepted rows. ``reject_reason`` is replaced with a literal to avoid re-evaluating the rules."""
    return validated_df.filter(is_accepted()).withColumn("reject_reason", lit(ACCEPTED))


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(~is_accepted())


def with_load_error(validated_df: DataFrame) -> DataFrame:
    return validated_df.withColumn("load_error", load_error())


def cast_to_stored_types(validated_df: DataFrame) -> DataFrame:
    """Cast ``id`` and ``date`` to their stored types; unparseable values become null."""
    return validated_df.withColumns(
        {"id": as_bigint("id"), "date": as_calendar_time("date")}
    )


def get_loadable_rows(validated_df: DataFrame) -> DataFrame:
    """Cast and return accepted rows with no load error. Each row is checked independently of the rest of its file."""
    return cast_to_stored_types(
        filter_accepted(validated_df).filter(load_error().isNull())
    )


def merge_error() -> Column:
    """Return the reason a validated row cannot be merged into a table keyed by transaction id, or null if it can."""
    unloadable_reason = concat(lit("Unloadable "), load_error())
    return coalesce(
        when(~is_accepted(), col("reject_reason")),
        unloadable_reason,
        when(isnull("id"), "No id"),
    )


def repair_rejects(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Repair and revalidate the rows that fail validation. ``old_reason`` holds the original reject reason."""
    rejected_df = filter_rejected(
        validate(df.withColumns({"_amount": col("amount")}), rules)
    )
    repaired_df = rejected_df.withColumns(
        {"amount": repair_amount("_amount"), "date": repair_date("date")}
    ).drop("_amount")
    return validate(repaired_df.withColumnRenamed("reject_reason", "old_reason"), rules)
