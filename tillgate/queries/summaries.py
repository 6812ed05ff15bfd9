"""Queries for the per-file quality summary and its individual sections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillgate import zones
from tillgate.functions.rules import (
    CHECKS,
    CHIP_CHECK,
    RULES,
    STATE_CHECK,
    ZIP_CHECK,
    Check,
    Rule,
)
from tillgate.operators.summary import RECORDS_LABEL, ROW_COUNTERS, build_summary_lines
from tillgate.plans.workspace import materialize
from tillgate.queries import sql_parts as sql
from tillgate.queries.inputs import compute_file_counts, create_sandbox_bucket
from tillgate.sources.csv_outputs import read_outputs, write_summary_outputs
from tillgate.sources.objects import raise_on_write_failures


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's total, accepted and rejected rows."""
    return compute_file_counts(spark, data_dir).select("file_id", *ROW_COUNTERS)


RECORD_COUNTS_SQL = f"SELECT file_id, {sql.ROW_COUNTS} FROM {sql.ALL_FILES}"


def summary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first line of each summary: accepted and rejected row counts."""
    return build_summary_lines(
        compute_file_counts(spark, data_dir), rules=(), checks=()
    ).drop("position")


def _summary_line_sql(label: str, valid: str, invalid: str) -> str:
    select_list = (
        f"'{label}' AS label, {valid} AS valid_count, {invalid} AS invalid_count"
    )
    return f"SELECT file_id, {select_list} FROM {sql.ALL_FILES}"


SUMMARY_RECORDS_SQL = _summary_line_sql(
    "Records",
    "CASE WHEN total_rows > 0 THEN accepted_rows END",
    "CASE WHEN total_rows > 0 THEN rejected_rows END",
)


def _build_detail_lines(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[Rule] = (),
    checks: Sequence[Check] = (),
) -> DataFrame:
    lines = build_summary_lines(compute_file_counts(spark, data_dir), rules, checks)
    return lines.filter(col("label") != RECORDS_LABEL).drop("position")


def summary_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary line for each reject reason that occurs in a file."""
    return _build_detail_lines(spark, data_dir, rules=RULES)


SUMMARY_REJECT_REASONS_SQL = f"""
SELECT file_id, reject_reason AS label, count(*) AS valid_count, CAST(NULL AS BIGINT) AS invalid_count
FROM {sql.TAGGED} WHERE reject_reason <> '-' GROUP BY file_id, reject_reason
"""


def profile_chip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted rows with and without a payment channel."""
    return _build_detail_lines(spark, data_dir, checks=[CHIP_CHECK])


PROFILE_CHIP_SQL = _summary_line_sql("Chip", "accepted_rows - no_chip", "no_chip")


def profile_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted rows with and without a five-digit zip code."""
    return _build_detail_lines(spark, data_dir, checks=[ZIP_CHECK])


PROFILE_ZIP_SQL = _summary_line_sql("ZipCode", "accepted_rows - bad_zip", "bad_zip")


def profile_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted rows that have a state or are online, and those with a city but no state."""
    return _build_detail_lines(spark, data_dir, checks=[STATE_CHECK])


PROFILE_STATE_SQL = _summary_line_sql("Merchant State", "with_state", "no_state")


def profile_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary lines for all three advisory checks in a single scan."""
    return _build_detail_lines(spark, data_dir, checks=CHECKS)


PROFILE_UNION_SQL = (
    f"{PROFILE_CHIP_SQL} UNION ALL {PROFILE_ZIP_SQL} UNION ALL {PROFILE_STATE_SQL}"
)


def _write_summaries(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    bucket = create_sandbox_bucket(spark, data_dir)
    summary = materialize(build_summary_lines(compute_file_counts(spark, data_dir)))
    raise_on_write_failures(
        write_summary_outputs(
            bucket.store, summary, summary.filter(col("label") == RECORDS_LABEL)
        )
    )
    return bucket.root, summary.drop("position")


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each file's summary: row counts, reject reasons and completeness of accepted rows."""
    _, summary = _write_summaries(spark, data_dir)
    return summary


QUALITY_SUMMARY_SQL = f"{SUMMARY_RECORDS_SQL} UNION ALL {SUMMARY_REJECT_REASONS_SQL} UNION ALL {PROFILE_UNION_SQL}"


def sink_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summaries to CSV and read them back."""
    root, _ = _write_summaries(spark, data_dir)
    return read_outputs(spark, root, zones.SUMMARY)


SINK_SUMMARY_CSV_SQL = QUALITY_SUMMARY_SQL
