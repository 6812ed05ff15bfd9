"""Lookups against the merchant directory and the merchant category code (MCC) table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    sort_array,
    trim,
    when,
)

from tillgate.functions.names import merchant_of
from tillgate.operators.validation import filter_accepted, validate
from tillgate.plans.groups import first_per_key
from tillgate.plans.joins import lookup_join, semi_join, anti_join

MERCHANT_DETAIL_COLUMNS = ("merchant_name", "business_type", "merchant_state")


def deduplicate_merchants(directory: DataFrame) -> DataFrame:
    """Keep each merchant's first complete row in sort order, since the directory enforces no constraints."""
    complete = directory.select("merchant_id", *MERCHANT_DETAIL_COLUMNS).dropna()
    return first_per_key(complete, ["merchant_id"], MERCHANT_DETAIL_COLUMNS)


def with_merchant(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Join merchant details on ``merchant_id``. The details are null for unknown merchants."""
    return lookup_join(df, deduplicate_merchants(directory), "merchant_id")


def with_file_merchant(files: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``merchant_id``, parsed from the file name, and that merchant's details."""
    return with_merchant(files.withColumn("merchant_id", merchant_of()), directory)


def get_recipients(contacts: DataFrame) -> DataFrame:
    """Build each merchant's ``recipient``: its distinct emails containing ``@``, trimmed, sorted and comma-joined."""
    by_merchant = contacts.filter(col("email").contains("@")).groupBy("merchant_id")
    return by_merchant.agg(
        array_join(sort_array(collect_set(trim("email"))), ",").alias("recipient")
    )


def with_category(df: DataFrame, mcc_codes: DataFrame) -> DataFrame:
    """Add the category ``description`` and a ``listed`` flag indicating whether ``mcc`` is a known code."""
    mcc_lookup = mcc_codes.select(
        col("mcc_code").alias("mcc"), lit(True).alias("listed"), "description"
    )
    return lookup_join(df, mcc_lookup, "mcc").fillna({"listed": False})


def find_unknown_merchant_files(
    files: DataFrame, directory: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Find files whose merchant is not in the directory, and count the accepted rows that would go unreported."""
    unmatched_files = anti_join(
        files.withColumn("merchant_id", merchant_of()),
        _merchant_ids(directory),
        "merchant_id",
    )
    accepted_by_file = filter_accepted(
        validate(semi_join(transactions, unmatched_files, "file_id"))
    ).groupBy("file_id")
    file_counts = unmatched_files.join(
        accepted_by_file.agg(count("*").alias("accepted_rows")), "file_id", "left"
    ).fillna(0)
    return file_counts.select("file_id", "merchant_id", "arrived_at", "accepted_rows")


def count_invalid_references(
    transactions: DataFrame, directory: DataFrame, mcc_codes: DataFrame
) -> DataFrame:
    """Count rows per file with a null or unknown merchant or MCC, or a merchant that does not match the file's."""
    key_counts = with_category(
        transactions.groupBy("file_id", "merchant_id", "mcc").count(), mcc_codes
    )
    flagged = lookup_join(
        key_counts,
        _merchant_ids(directory).withColumn("known", lit(True)),
        "merchant_id",
    )
    failure_conditions = {
        "null_merchant": isnull("merchant_id"),
        "other_merchant": col("merchant_id") != merchant_of(),
        "unknown_merchant": isnotnull("merchant_id") & isnull("known"),
        "null_mcc": isnull("mcc"),
        "unknown_mcc": isnotnull("mcc") & ~col("listed"),
    }
    return flagged.groupBy("file_id").agg(
        F.sum("count").alias("total_rows"),
        *[
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in failure_conditions.items()
        ],
    )


def _merchant_ids(directory: DataFrame) -> DataFrame:
    return directory.select("merchant_id").dropna().distinct()
