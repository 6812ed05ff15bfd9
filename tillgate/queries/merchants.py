"""Lookups and referential integrity checks against the merchant directory and MCC codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillgate import statuses
from tillgate.functions.names import merchant_of
from tillgate.operators.directory import (
    count_invalid_references,
    find_unknown_merchant_files,
    with_category,
    with_file_merchant,
)
from tillgate.operators.ledger import REPORT_COLUMNS, derive_report_outcomes
from tillgate.queries import sql_parts as sql
from tillgate.queries.inputs import compute_file_counts
from tillgate.sources.tables import read_table, read_tables


def merchant_from_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the merchant id from each input file's name."""
    return read_table(spark, data_dir, "input_files").select(
        "file_id", merchant_of().alias("merchant_id")
    )


MERCHANT_FROM_FILE_NAME_SQL = (
    f"SELECT file_id, {sql.FILE_MERCHANT} AS merchant_id FROM input_files"
)


def merchant_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each input file with its merchant's name, business type and state, or nulls if unmatched."""
    files, merchants = read_tables(spark, data_dir, "input_files", "merchant_info")
    return with_file_merchant(files.select("file_id"), merchants)


MERCHANT_LOOKUP_SQL = f"SELECT * FROM ({MERCHANT_FROM_FILE_NAME_SQL}) LEFT JOIN {sql.MERCHANTS} USING (merchant_id)"


def merchant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report data for every file from a known merchant, regardless of ledger status."""
    outcomes = derive_report_outcomes(
        compute_file_counts(spark, data_dir),
        read_table(spark, data_dir, "merchant_info"),
    )
    return outcomes.filter(col("status") == statuses.COMPLETE).select(
        "file_id", "merchant_id", *REPORT_COLUMNS
    )


MERCHANT_REPORT_SQL = f"SELECT * FROM {sql.reports(sql.ALL_FILES)}"


def unknown_merchant_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input files from unknown merchants and count the accepted rows that would go unreported."""
    files, merchants, raw_df = read_tables(
        spark, data_dir, "input_files", "merchant_info", "raw_transactions"
    )
    return find_unknown_merchant_files(files, merchants, raw_df)


UNKNOWN_MERCHANT_FILES_SQL = f"""
SELECT file_id, merchant_id, arrived_at, accepted_rows
FROM input_files JOIN {sql.ALL_FILES} USING (file_id) ANTI JOIN merchant_info USING (merchant_id)
"""


def describe_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored transaction with its category description."""
    stored_df, mcc_codes = read_tables(
        spark, data_dir, "stored_transactions", "mcc_codes"
    )
    return with_category(
        stored_df.select("id", "date", "merchant_id", "amount", "mcc"), mcc_codes
    )


DESCRIBE_CATEGORIES_SQL = """
SELECT id, date, merchant_id, amount, mcc, mcc_code IS NOT NULL AS listed, description
FROM stored_transactions LEFT JOIN mcc_codes ON mcc = mcc_code
"""


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per file with a null or unknown merchant or category, or a merchant that differs from the file's."""
    return count_invalid_references(
        *read_tables(spark, data_dir, "raw_transactions", "merchant_info", "mcc_codes")
    )


REFERENCE_INTEGRITY_SQL = f"""
SELECT file_id, count(*) AS total_rows, count(*) - count(merchant_id) AS null_merchant,
    count(*) FILTER (merchant_id <> {sql.FILE_MERCHANT}) AS other_merchant,
    count(merchant_id) - count(known) AS unknown_merchant,
    count(*) - count(mcc) AS null_mcc, count(mcc) - count(mcc_code) AS unknown_mcc
FROM raw_transactions
LEFT JOIN (SELECT DISTINCT merchant_id AS known FROM merchant_info) ON merchant_id = known
LEFT JOIN mcc_codes ON mcc = mcc_code
GROUP BY file_id
"""
