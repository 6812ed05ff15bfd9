"""Queries that list, parse and audit uploaded files and bucket contents."""

from pyspark.sql import DataFrame, SparkSession

from tillgate import zones
from tillgate.functions.names import arrival_status
from tillgate.operators.files import (
    get_latest_outputs,
    find_ledger_mismatches,
    find_sequence_gaps,
    find_structure_issues,
)
from tillgate.plans.workspace import new_output_dir, save
from tillgate.queries import sql_parts as sql
from tillgate.queries.inputs import create_sandbox_bucket
from tillgate.sources.objects import list_objects
from tillgate.sources.submissions import (
    filter_zone_files,
    has_valid_header,
    parse_bodies,
    read_files,
)
from tillgate.sources.tables import read_table, read_tables


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_zone_files(read_table(spark, data_dir, "landing_objects"))


def list_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in a sandbox bucket's landing zone, including empty files but excluding directory markers."""
    store = create_sandbox_bucket(spark, data_dir, landing=True).store
    return filter_zone_files(list_objects(spark, store, zones.LANDING)).select(
        "file_id", "size_bytes"
    )


LIST_LANDING_FILES_SQL = f"SELECT file_id, size_bytes FROM {sql.LANDED}"


def check_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file's name and return the resulting arrival status."""
    return _read_landing_files(spark, data_dir).select(
        "file_id", arrival_status().alias("status")
    )


CHECK_FILE_NAME_SQL = f"SELECT file_id, status FROM {sql.LANDED}"


def parse_submission_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploads that have a valid header, and write a list of the skipped files."""
    landing_files = _read_landing_files(spark, data_dir)
    save(
        landing_files.filter(~has_valid_header()).drop("body"),
        new_output_dir(spark, "files-set-aside"),
    )
    return parse_bodies(landing_files).rows.drop("line_no")


PARSE_SUBMISSION_CSV_SQL = f"SELECT * FROM {sql.PARSED}"


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the same rows as ``parse_submission_csv`` from the CSV files in a sandbox bucket's landing zone."""
    store = create_sandbox_bucket(spark, data_dir, landing=True).store
    return read_files(
        store,
        filter_zone_files(list_objects(spark, store, zones.LANDING)),
        zones.LANDING,
    ).rows.drop("line_no")


SCAN_CSV_SQL = PARSE_SUBMISSION_CSV_SQL


def check_file_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload for header drift and records with too few or too many fields."""
    return find_structure_issues(_read_landing_files(spark, data_dir))


CHECK_FILE_STRUCTURE_SQL = f"""
SELECT file_id,
    CASE WHEN len(names) = 0 THEN 'empty' WHEN names = expected THEN 'good'
         WHEN list_sort(names) = list_sort(expected) THEN 'reordered' ELSE 'different' END AS verdict,
    list_filter(expected, lambda name: NOT list_contains(names, name)) AS missing_columns,
    len(list_filter(names, lambda name: NOT list_contains(expected, name))) AS unknown_columns,
    len(data) AS records,
    len(list_filter(data, lambda cells: len(cells) < len(names))) AS short_records,
    len(list_filter(data, lambda cells: len(cells) > len(names))) AS long_records
FROM (
    SELECT file_id, coalesce(names, []) AS names, records[2:] AS data, {sql.EXPECTED_NAMES} AS expected
    FROM {sql.LANDED}
)
"""


def file_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each merchant's file sequence numbers, which indicate undelivered files."""
    return find_sequence_gaps(read_table(spark, data_dir, "job_info"))


FILE_SEQUENCE_GAPS_SQL = rf"""
SELECT merchant_id, lag(n) OVER (PARTITION BY merchant_id ORDER BY n) + 1 AS gap_from, n - 1 AS gap_to,
    n - gap_from AS missing_files
FROM (
    SELECT DISTINCT {sql.FILE_MERCHANT} AS merchant_id, CAST(regexp_extract(file_id, '(\d+)\.csv$', 1) AS BIGINT) AS n
    FROM job_info WHERE regexp_full_match(file_id, '(?s).+_\d{{1,18}}\.csv')
)
QUALIFY missing_files > 0
"""


def latest_output_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest CSV in each output directory, with the count and total size of the older files."""
    return get_latest_outputs(read_table(spark, data_dir, "bucket_objects"))


LATEST_OUTPUT_FILE_SQL = r"""
SELECT split_part(object_key, '/', 1) AS zone, split_part(object_key, '/', 2) AS file_id,
    object_key, modified_at, size_bytes, count(*) OVER folder - 1 AS older_files,
    CAST(sum(size_bytes) OVER folder - size_bytes AS BIGINT) AS older_bytes
FROM bucket_objects WHERE regexp_full_match(object_key, '(valid|reject|summary)Files/[^/]*/[^/]*\.csv')
WINDOW folder AS (PARTITION BY regexp_replace(object_key, '[^/]*$', ''))
QUALIFY row_number() OVER (folder ORDER BY modified_at DESC, object_key DESC) = 1
"""


def reconcile_ledger_with_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives, outputs and reports that the ledger expects but the bucket lacks, and archives with no job."""
    return find_ledger_mismatches(
        *read_tables(spark, data_dir, "job_info", "bucket_objects")
    )


RECONCILE_LEDGER_WITH_BUCKET_SQL = f"""
WITH jobs AS (SELECT file_id, max(job_id) AS job_id, arg_max(status, job_id) AS status FROM job_info GROUP BY file_id)
SELECT file_id, 'no archive' AS problem, job_id, status FROM jobs
WHERE 'processedFiles/' || file_id NOT IN (SELECT object_key FROM bucket_objects)
UNION ALL
SELECT file_id, 'no ' || zone, job_id, status
FROM (SELECT *, unnest(['validFiles', 'rejectFiles', 'summaryFiles']) AS zone FROM jobs)
WHERE status IN ('PROCESSED', 'GENERATING REPORT', 'INGESTION COMPLETE') AND zone || '/' || file_id NOT IN (
    SELECT regexp_replace(object_key, '/[^/]*$', '') FROM bucket_objects WHERE ends_with(object_key, '.csv'))
UNION ALL
SELECT file_id, 'no report', job_id, status FROM jobs
WHERE status = 'INGESTION COMPLETE'
  AND 'reportPdfs/' || {sql.REPORT_NAME} NOT IN (SELECT object_key FROM bucket_objects)
UNION ALL
SELECT substr(object_key, 16), 'no job', NULL, NULL FROM bucket_objects
WHERE starts_with(object_key, 'processedFiles/') AND NOT ends_with(object_key, '/')
  AND substr(object_key, 16) NOT IN (SELECT file_id FROM jobs)
"""
