"""Transaction validation queries: the end-to-end job, its individual steps, and its CSV outputs."""

from pyspark.sql import DataFrame, SparkSession

from tillgate import zones
from tillgate.functions import cleaning, rules
from tillgate.jobs.load import release_repaired
from tillgate.jobs.process import write_split
from tillgate.operators.quality import count_failure_combinations, build_rule_funnel
from tillgate.operators.validation import (
    filter_accepted,
    clean,
    filter_rejected,
    validate,
)
from tillgate.plans.workspace import new_output_dir
from tillgate.queries import sql_parts as sql
from tillgate.queries.inputs import create_sandbox_bucket
from tillgate.schemas import STORED_COLUMNS, TAGGED_SCHEMA
from tillgate.sources.csv_outputs import read_outputs
from tillgate.sources.file_table import FileTable
from tillgate.sources.tables import read_table

_ROW = ("file_id", "line_no")


def _read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions")


def clean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's amount as a number."""
    return _read_raw_transactions(spark, data_dir).select(
        *_ROW, cleaning.clean_amount("amount").alias("amount")
    )


CLEAN_AMOUNT_SQL = f"SELECT file_id, line_no, amount FROM {sql.TAGGED}"


def clean_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the decimal suffix from each row's ZIP code."""
    return _read_raw_transactions(spark, data_dir).select(
        *_ROW, cleaning.clean_zip("zip").alias("zip")
    )


CLEAN_ZIP_SQL = f"SELECT file_id, line_no, zip FROM {sql.TAGGED}"


def _get_failing_rows(
    spark: SparkSession, data_dir: str, rule: rules.Rule, *shown: str
) -> DataFrame:
    return (
        clean(_read_raw_transactions(spark, data_dir))
        .filter(rule.fails())
        .select(*_ROW, "id", *shown)
    )


def rule_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose amount is missing, or negative without an insufficient balance error."""
    return _get_failing_rows(spark, data_dir, rules.AMOUNT_RULE, "amount", "errors")


RULE_AMOUNT_SQL = (
    f"SELECT file_id, line_no, id, amount, errors FROM {sql.TAGGED} WHERE fails_amount"
)


def rule_client_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a null ``client_id``, regardless of other rule failures."""
    return _get_failing_rows(spark, data_dir, rules.CLIENT_RULE)


RULE_CLIENT_ID_SQL = (
    "SELECT file_id, line_no, id FROM raw_transactions WHERE client_id IS NULL"
)


def rule_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a missing or incorrectly formatted date, regardless of other rule failures."""
    return _get_failing_rows(spark, data_dir, rules.DATE_RULE, "date")


RULE_DATE_SQL = f"SELECT file_id, line_no, id, date FROM {sql.TAGGED} WHERE fails_date"


def rule_card_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a null ``card_id``, regardless of other rule failures."""
    return _get_failing_rows(spark, data_dir, rules.CARD_RULE)


RULE_CARD_ID_SQL = (
    "SELECT file_id, line_no, id FROM raw_transactions WHERE card_id IS NULL"
)


def tag_reject_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every row and tag it with the first rule it fails, or ``-`` if it is valid."""
    return validate(_read_raw_transactions(spark, data_dir)).select(
        *_ROW, *STORED_COLUMNS
    )


TAG_REJECT_REASON_SQL = (
    f"SELECT file_id, line_no, {sql.FIELDS}, reject_reason FROM {sql.TAGGED}"
)


def accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that pass every rule."""
    return filter_accepted(tag_reject_reason(spark, data_dir))


ACCEPTED_RECORDS_SQL = f"{TAG_REJECT_REASON_SQL} WHERE reject_reason = '-'"


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that fail at least one rule."""
    return filter_rejected(tag_reject_reason(spark, data_dir))


REJECTED_RECORDS_SQL = f"{TAG_REJECT_REASON_SQL} WHERE reject_reason <> '-'"


def _write_validation_outputs(spark: SparkSession, data_dir: str) -> str:
    bucket = create_sandbox_bucket(spark, data_dir)
    write_split(bucket.store, _read_raw_transactions(spark, data_dir))
    return bucket.root


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every row, write each file's accepted and rejected rows as CSV, and return the tagged rows."""
    return write_split(
        create_sandbox_bucket(spark, data_dir).store,
        _read_raw_transactions(spark, data_dir),
    ).select(*_ROW, *STORED_COLUMNS)


VALIDATE_TRANSACTIONS_SQL = TAG_REJECT_REASON_SQL


def sink_accepted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV outputs and read back the accepted rows. Empty strings are read as null."""
    return read_outputs(spark, _write_validation_outputs(spark, data_dir), zones.VALID)


_AS_READ_BACK = (
    "file_id, amount, nullif(COLUMNS(* EXCLUDE (file_id, line_no, amount)), '')"
)
SINK_ACCEPTED_CSV_SQL = f"SELECT {_AS_READ_BACK} FROM ({ACCEPTED_RECORDS_SQL})"


def write_and_read_rejected_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV outputs and read back the rejected rows. Empty strings are read as null."""
    return read_outputs(spark, _write_validation_outputs(spark, data_dir), zones.REJECT)


SINK_REJECTED_CSV_SQL = f"SELECT {_AS_READ_BACK} FROM ({REJECTED_RECORDS_SQL})"


def read_file_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted rows of all files, then read back the largest file's rows without a full scan."""
    table = FileTable(
        spark,
        new_output_dir(spark, "accepted"),
        f"file_id string, line_no bigint, {TAGGED_SCHEMA}",
    )
    table.write(accepted_records(spark, data_dir))
    row_counts = _read_raw_transactions(spark, data_dir).groupBy("file_id").count()
    largest_file = row_counts.orderBy(row_counts["count"].desc(), "file_id").first()
    return table.fetch(largest_file and largest_file.file_id)


READ_FILE_OUTPUT_SQL = f"""
{ACCEPTED_RECORDS_SQL}
AND file_id = (SELECT file_id FROM raw_transactions GROUP BY file_id ORDER BY count(*) DESC, file_id LIMIT 1)
"""


def repair_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair thousands separators and date formats in rejected rows, and return their old and new reject reasons."""
    recovered, still_rejected = release_repaired(
        _read_raw_transactions(spark, data_dir), new_output_dir(spark, "repairs")
    )
    repaired = recovered.unionByName(still_rejected)
    return repaired.selectExpr(
        *_ROW, "old_reason", "amount", "date", "reject_reason AS new_reason"
    )


_REPAIRED = rf"""(
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(replace(amount, '$', ''), ' *-?\d\d?\d?(,\d\d\d)+(\.\d+)? *')
             THEN replace(amount, ',', '') ELSE amount END AS amount,
        CASE WHEN regexp_full_match(date, ' *\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)? *')
             THEN replace(left(trim(date), 19), 'T', ' ') ELSE date END AS date)
    FROM raw_transactions
    JOIN (SELECT file_id, line_no, reject_reason AS old_reason FROM ({REJECTED_RECORDS_SQL})) USING (file_id, line_no)
)"""
REPAIR_REJECTED_ROWS_SQL = f"""
SELECT file_id, line_no, old_reason, amount, date, reject_reason AS new_reason FROM {sql.tagged_sql(_REPAIRED)}
"""


def rule_failure_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count combinations of failed rules per merchant, since the reject reason records only the first failure."""
    return count_failure_combinations(_read_raw_transactions(spark, data_dir))


RULE_FAILURE_OVERLAP_SQL = f"""
SELECT {sql.FILE_MERCHANT} AS merchant_id, fails_amount AS bad_amount, client_id IS NULL AS bad_client_id,
    fails_date AS bad_date, card_id IS NULL AS bad_card_id, count(*) AS row_count, count(DISTINCT file_id) AS files
FROM {sql.TAGGED} GROUP BY 1, 2, 3, 4, 5
"""


def validate_with_rule_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's rejection funnel with the state, ZIP code and chip rules also enforced."""
    return build_rule_funnel(
        _read_raw_transactions(spark, data_dir), rules.STRICT_RULES
    )


VALIDATE_WITH_RULE_LIST_SQL = f"""
SELECT file_id, CAST(n AS INTEGER) AS rule_no,
    ['Amount', 'client_id', 'Date', 'card_id', 'Merchant State', 'ZipCode', 'Chip'][n] AS rule_name,
    count(*) FILTER (fails[n]) AS failing_rows,
    count(*) FILTER (list_position(fails, true) = n) AS rejected_rows,
    count(*) FILTER (NOT list_contains(fails[:n], true)) AS remaining_rows
FROM (
    SELECT file_id, unnest(range(1, 8)) AS n,
        [fails_amount, client_id IS NULL, fails_date, card_id IS NULL,
         fails_state, fails_zip, use_chip IS NULL] AS fails
    FROM {sql.TAGGED}
)
GROUP BY file_id, n
"""
