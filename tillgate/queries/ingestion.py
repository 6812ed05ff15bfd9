"""Ingestion stages and recovery jobs, each run against a sandbox bucket."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillgate.jobs import resend
from tillgate.jobs.bucket import DELIVERY_DETAIL_COLUMNS, Bucket
from tillgate.jobs.deliver import MailConfig
from tillgate.jobs.flow import ingest, resume
from tillgate.jobs.process import process_received
from tillgate.jobs.rebuild import rebuild_outputs
from tillgate.jobs.register import register_landed_files
from tillgate.jobs.report import report_processed_jobs
from tillgate.operators.ledger import REPORT_COLUMNS
from tillgate.operators.summary import ROW_COUNTERS
from tillgate.queries import sql_parts as sql
from tillgate.queries.files import RECONCILE_LEDGER_WITH_BUCKET_SQL
from tillgate.queries.inputs import read_submissions, create_sandbox_bucket
from tillgate.sources.tables import read_table, read_tables

RUN_DATE = date(2024, 4, 16)


def register_arrivals(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Register and archive the landed files, and return their new ledger entries."""
    bucket = create_sandbox_bucket(spark, data_dir, ledger=True, landing=True)
    return register_landed_files(spark, bucket.root, run_date).select(
        "job_id", "status", "time_updated", "file_id"
    )


REGISTER_ARRIVALS_SQL = f"""
SELECT {sql.NEXT_JOB_ID} AS job_id, status, DATE '{RUN_DATE}' AS time_updated, file_id FROM {sql.LANDED}
"""


def process_received_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, write and load the file of every received job, and return each job's outcome."""
    bucket = create_sandbox_bucket(spark, data_dir, ledger=True)
    jobs = process_received(spark, bucket.root, read_submissions(spark, data_dir))
    return jobs.select("job_id", "file_id", "status", *ROW_COUNTERS, "loaded_rows")


PROCESS_RECEIVED_FILES_SQL = f"""
SELECT job_id, file_id, CASE WHEN loads THEN 'PROCESSED' ELSE 'FAILED DUE TO ERROR' END AS status,
    {sql.zero_if_null(sql.ROW_COUNTS)}, CASE WHEN loads THEN accepted_rows ELSE 0 END AS loaded_rows
FROM job_info LEFT JOIN {sql.INPUT_FILES} USING (file_id) WHERE job_info.status = 'RECEIVED'
"""


def _run_reporting(
    spark: SparkSession, data_dir: str, root: str, mailing: MailConfig | None = None
) -> DataFrame:
    merchants = read_table(spark, data_dir, "merchant_info")
    return report_processed_jobs(
        spark, root, merchants, read_submissions(spark, data_dir), mailing
    )


def generate_file_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reports for the processed jobs, finalize the jobs, and return each with its report content."""
    jobs = _run_reporting(
        spark, data_dir, create_sandbox_bucket(spark, data_dir, ledger=True).root
    )
    return jobs.select("job_id", "file_id", "merchant_id", "status", *REPORT_COLUMNS)


GENERATE_FILE_REPORTS_SQL = f"""
SELECT job_id, file_id, {sql.FILE_MERCHANT} AS merchant_id,
    CASE WHEN report_name IS NULL THEN 'FAILED DUE TO ERROR' ELSE 'INGESTION COMPLETE' END AS status,
    reports.* EXCLUDE (file_id, merchant_id)
FROM job_info LEFT JOIN {sql.reports(sql.INPUT_FILES)} reports USING (file_id) WHERE job_info.status = 'PROCESSED'
"""


def deliver_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each processed job's PDF and email before finalizing it, and return the jobs with delivery details."""
    bucket = create_sandbox_bucket(spark, data_dir, ledger=True)
    jobs = _run_reporting(
        spark,
        data_dir,
        bucket.root,
        MailConfig(read_table(spark, data_dir, "merchant_contacts")),
    )
    job_deliveries = jobs.join(bucket.deliveries.read(), "job_id", "left")
    return job_deliveries.select(
        "job_id",
        "file_id",
        "merchant_id",
        "status",
        *ROW_COUNTERS,
        *DELIVERY_DETAIL_COLUMNS,
    )


DELIVER_REPORT_DOCUMENTS_SQL = f"""
SELECT job_id, file_id, jobs.merchant_id, status, {sql.ROW_COUNTS}, 'reportPdfs/' || report_name AS document_key,
    CASE WHEN report_name IS NOT NULL THEN max(job_id) OVER (PARTITION BY report_name) END AS document_job_id,
    recipient, CASE WHEN recipient IS NOT NULL THEN 'outbox/' || job_id || '.eml' END AS mail_key,
    CASE WHEN recipient IS NOT NULL THEN 'Data Submission Report' END AS subject
FROM ({GENERATE_FILE_REPORTS_SQL}) jobs
LEFT JOIN {sql.RECIPIENTS} contacts ON jobs.merchant_id = contacts.merchant_id AND report_name IS NOT NULL
"""


def rebuild_missing_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the CSVs and PDFs that the ledger expects but the bucket lacks, and report any that cannot be rebuilt."""
    bucket = Bucket(
        spark,
        create_sandbox_bucket(spark, data_dir, ledger=True).root,
        read_submissions(spark, data_dir),
    )
    return rebuild_outputs(
        bucket, *read_tables(spark, data_dir, "bucket_objects", "merchant_info")
    )


REBUILD_MISSING_OUTPUTS_SQL = f"""
SELECT file_id, problem, job_id,
    CASE WHEN total_rows IS NULL THEN 'input gone'
         WHEN problem = 'no report' AND merchant_name IS NULL THEN 'no merchant' ELSE 'rebuilt' END AS outcome,
    CASE WHEN outcome <> 'rebuilt' THEN NULL WHEN problem = 'no report' THEN 'reportPdfs/' || {sql.REPORT_NAME}
         ELSE problem[4:] || '/' || file_id || '/' END AS target,
    CASE WHEN outcome <> 'rebuilt' THEN NULL WHEN problem = 'no report' THEN total_rows
         WHEN problem = 'no validFiles' THEN accepted_rows WHEN problem = 'no rejectFiles' THEN rejected_rows
         ELSE 4 + len(list_filter([{sql.REASON_COUNTS}], lambda n: n > 0)) END AS output_rows
FROM ({RECONCILE_LEDGER_WITH_BUCKET_SQL})
LEFT JOIN {sql.INPUT_FILES} USING (file_id) LEFT JOIN {sql.MERCHANTS} USING (merchant_id)
WHERE problem NOT IN ('no archive', 'no job')
"""


def ingest_landing_to_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run every landed file through registration, processing and reporting, and return its final outcome."""
    bucket = create_sandbox_bucket(spark, data_dir, ledger=True, landing=True)
    jobs = ingest(
        spark, bucket.root, read_table(spark, data_dir, "merchant_info"), run_date
    )
    return jobs.select(
        "job_id", "file_id", "status", "failed_step", *ROW_COUNTERS, "loaded_rows"
    )


INGEST_LANDING_TO_REPORT_SQL = f"""
SELECT {sql.NEXT_JOB_ID} AS job_id, file_id, status, failed_step, {sql.zero_if_null(sql.ROW_COUNTS)}, loaded_rows
FROM {sql.FINISHED}
"""


def reprocess_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the original submissions, apply the resent versions, and return each file's final state."""
    root = create_sandbox_bucket(spark, data_dir).root
    resend.apply_first_submissions(
        spark, root, read_table(spark, data_dir, "raw_transactions")
    )
    resend.apply_resends(
        spark, root, read_table(spark, data_dir, "resent_transactions")
    )
    return resend.get_file_version_summary(spark, root)


_EVERY_VERSION = """(
    SELECT *, TIMESTAMP '-infinity' AS version FROM raw_transactions
    UNION ALL SELECT *, arrived_at FROM resent_transactions
)"""
REPROCESS_RESENT_FILES_SQL = f"""
SELECT file_id, count(*) FILTER (isfinite(version)) AS resends,
    arg_max(accepted, version) AS accepted_rows, arg_max(rejected, version) AS rejected_rows,
    coalesce(arg_max(accepted, version) FILTER (unloadable = 0), 0) AS stored_rows
FROM (
    SELECT file_id, version, count(*) FILTER (reject_reason = '-') AS accepted,
        count(*) FILTER (reject_reason <> '-') AS rejected, count(load_error) FILTER (reject_reason = '-') AS unloadable
    FROM {sql.tagged_sql(_EVERY_VERSION)} GROUP BY file_id, version
)
GROUP BY file_id
"""


def resume_interrupted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the jobs that the ledger shows as in progress, and return each with its final status."""
    bucket = create_sandbox_bucket(spark, data_dir, ledger=True)
    jobs = resume(
        spark,
        bucket.root,
        read_table(spark, data_dir, "merchant_info"),
        read_submissions(spark, data_dir),
    )
    return jobs.select("job_id", "file_id", "resumed_from", "status", "loaded_rows")


RESUME_INTERRUPTED_JOBS_SQL = f"""
SELECT job_id, file_id, jobs.status AS resumed_from,
    CASE WHEN merchant_name IS NOT NULL AND (loads OR jobs.status = 'GENERATING REPORT')
         THEN 'INGESTION COMPLETE' ELSE 'FAILED DUE TO ERROR' END AS status,
    CASE WHEN loads AND jobs.status = 'PROCESSING' THEN accepted_rows ELSE 0 END AS loaded_rows
FROM job_info jobs LEFT JOIN {sql.INPUT_FILES} USING (file_id) LEFT JOIN {sql.MERCHANTS} USING (merchant_id)
WHERE jobs.status IN ('PROCESSING', 'GENERATING REPORT')
"""
