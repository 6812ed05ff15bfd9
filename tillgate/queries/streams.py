"""Run each streaming job until all available input is processed, then return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tillgate.jobs.deliver import MailConfig
from tillgate.jobs.register import LANDED
from tillgate.operators.summary import REASON_COUNTERS
from tillgate.plans.workspace import new_output_dir, save
from tillgate.queries import sql_parts as sql
from tillgate.queries.inputs import read_submissions, create_sandbox_bucket
from tillgate.schemas import FIELDS
from tillgate.sources.tables import read_table, read_tables, stream_table
from tillgate.streaming.job_events import track_job_status, track_processing_outcomes
from tillgate.streaming.landing import watch_and_ingest, watch_and_report
from tillgate.streaming.loads import keep_newest_versions, load_each_id_once
from tillgate.streaming.quality import track_merchant_quality, track_reject_rates
from tillgate.streaming.sessions import track_card_sessions


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the landing folder: ingest each file once, validate its name and archive it."""
    return (
        watch_and_ingest(
            spark, create_sandbox_bucket(spark, data_dir, landing=True).root
        )
        .drain()
        .drop("modified_at")
    )


STREAM_INGEST_FILES_SQL = f"""
SELECT file_id, status,
    CASE WHEN status = 'RECEIVED' AND names = {sql.EXPECTED_NAMES} THEN len(records) - 1 ELSE 0 END AS ingested_rows,
    'processedFiles/' || file_id AS archive_key
FROM {sql.LANDED}
"""


def stream_landing_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, write, load and report each file as it arrives; return each file's outcome and report."""
    bucket = create_sandbox_bucket(spark, data_dir, landing=True)
    jobs = watch_and_report(
        spark, bucket.root, read_table(spark, data_dir, "merchant_info")
    ).drain()
    reports = bucket.reports.read().select(
        "job_id", "merchant_name", "report_name", "accepted_rows", *REASON_COUNTERS
    )
    return (
        jobs.select("job_id", "file_id", "status", "loaded_rows")
        .join(reports, "job_id", "left")
        .drop("job_id")
    )


STREAM_LANDING_TO_REPORT_SQL = f"""
WITH finished AS {sql.FINISHED}
SELECT * FROM (SELECT file_id, status, loaded_rows FROM finished)
LEFT JOIN (
    SELECT file_id, replace(merchant_name, ' ', '_') AS merchant_name, {sql.REPORT_NAME} AS report_name,
        accepted_rows, {sql.REASON_COUNTS}
    FROM finished WHERE failed_step IS NULL
) USING (file_id)
"""


def stream_backlog_to_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process pending ledger jobs and all uploads end to end, including PDF generation and email delivery."""
    bucket = create_sandbox_bucket(spark, data_dir, ledger=True, landing=True)
    merchants, contacts = read_tables(
        spark, data_dir, "merchant_info", "merchant_contacts"
    )
    options = {
        "mailing": MailConfig(contacts),
        "backlog": True,
        "parsed": read_submissions(spark, data_dir),
    }
    jobs = watch_and_report(spark, bucket.root, merchants, **options).drain()
    ledger_job_id_expr = f"if(origin = '{LANDED}', NULL, job_id) AS ledger_job_id"
    return (
        jobs.selectExpr(
            "job_id", "file_id", ledger_job_id_expr, "origin", "status", "loaded_rows"
        )
        .join(
            bucket.reports.read().select("job_id", "accepted_rows", "rejected_rows"),
            "job_id",
            "left",
        )
        .join(
            bucket.deliveries.read().select("job_id", "document_key", "recipient"),
            "job_id",
            "left",
        )
        .drop("job_id")
    )


STREAM_BACKLOG_TO_DELIVERY_SQL = f"""
WITH jobs AS (
    SELECT file_id, job_id AS ledger_job_id, status AS origin,
        merchant_name IS NOT NULL AND (loads OR status = 'PROCESSED') AS done,
        CASE WHEN loads AND status = 'RECEIVED' THEN accepted_rows ELSE 0 END AS loaded_rows,
        accepted_rows, rejected_rows, merchant_id
    FROM job_info LEFT JOIN {sql.INPUT_FILES} USING (file_id) LEFT JOIN {sql.MERCHANTS} USING (merchant_id)
    WHERE status IN ('RECEIVED', 'PROCESSED')
    UNION ALL
    SELECT file_id, NULL, 'LANDED', failed_step IS NULL, loaded_rows, accepted_rows, rejected_rows, merchant_id
    FROM {sql.FINISHED}
)
SELECT file_id, ledger_job_id, origin, loaded_rows,
    CASE WHEN done THEN 'INGESTION COMPLETE' WHEN origin = 'LANDED' AND length(file_id) > 100 THEN 'MERCHANT_ID INVALID'
         ELSE 'FAILED DUE TO ERROR' END AS status,
    if(done, accepted_rows, NULL) AS accepted_rows, if(done, rejected_rows, NULL) AS rejected_rows,
    if(done, 'reportPdfs/' || {sql.REPORT_NAME}, NULL) AS document_key, if(done, recipient, NULL) AS recipient
FROM jobs LEFT JOIN {sql.RECIPIENTS} USING (merchant_id)
"""


def stream_merchant_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running quality counts per merchant from the stream of submitted rows."""
    raw_stream = stream_table(spark, data_dir, "raw_transactions")
    return (
        track_merchant_quality(raw_stream, new_output_dir(spark, "merchant-quality"))
        .drain()
        .drop("rejected_rows")
    )


_SUMMED = (
    f"total_rows, accepted_rows, {sql.REASON_COUNTS}, no_chip, bad_zip, no_state".split(
        ", "
    )
)
STREAM_MERCHANT_QUALITY_SQL = f"""
SELECT merchant_id, {", ".join(f"CAST(sum({name}) AS BIGINT) AS {name}" for name in _SUMMED)},
    max(arrived_at) AS last_arrival
FROM {sql.SUBMITTED_FILES}
JOIN (SELECT file_id, max(arrived_at) AS arrived_at FROM raw_transactions GROUP BY file_id) USING (file_id)
GROUP BY merchant_id
"""


def stream_reject_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's reject rate over a one-day sliding window, flagging rates above the alert threshold."""
    raw_stream = stream_table(spark, data_dir, "raw_transactions")
    return track_reject_rates(raw_stream, new_output_dir(spark, "reject-rates")).drain()


STREAM_REJECT_RATE_WINDOWS_SQL = f"""
SELECT {sql.FILE_MERCHANT} AS merchant_id, time_bucket(INTERVAL 6 HOUR, arrived_at) - to_hours(back) AS window_start,
    count(*) AS total_rows, count(*) FILTER (reject_reason <> '-') AS rejected_rows,
    rejected_rows / total_rows AS reject_rate, total_rows >= 20 AND rejected_rows * 5 > total_rows AS alert
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM {sql.TAGGED}) GROUP BY 1, 2
"""


def stream_job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each job's latest status, handling late, duplicate and out-of-order events."""
    events = stream_table(spark, data_dir, "job_events")
    ledger = read_table(spark, data_dir, "job_info")
    return track_job_status(events, ledger, new_output_dir(spark, "job-status")).drain()


STREAM_JOB_STATUS_SQL = """
SELECT job_id, file_id, arg_max(e.status, seq) AS status, max(seq) AS last_seq, arg_max(changed_at, seq) AS changed_at,
    count(DISTINCT seq) AS event_count, count(DISTINCT seq) FILTER (e.status = 'FAILED DUE TO ERROR') AS failures
FROM job_events e LEFT JOIN job_info USING (job_id) GROUP BY job_id, file_id
"""


def stream_processing_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each processing start event to its outcome, or mark it as timed out if none occurs within 30 minutes."""
    events = stream_table(spark, data_dir, "job_events")
    return track_processing_outcomes(
        events, new_output_dir(spark, "processing-outcomes")
    ).drain()


STREAM_PROCESSING_TIMEOUTS_SQL = """
SELECT s.job_id, s.seq, s.changed_at AS started_at, coalesce(a.status, 'TIMED OUT') AS outcome, a.changed_at AS ended_at
FROM job_events s
LEFT JOIN (SELECT * FROM job_events WHERE status IN ('PROCESSED', 'FAILED DUE TO ERROR')) a
    ON a.job_id = s.job_id AND a.seq > s.seq AND a.changed_at BETWEEN s.changed_at AND s.changed_at + INTERVAL 30 MINUTE
WHERE s.status = 'PROCESSING' QUALIFY row_number() OVER (PARTITION BY s.job_id, s.seq ORDER BY a.seq) = 1
"""


def stream_deduplicate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction stream, deduplicating by transaction id."""
    raw_stream = stream_table(spark, data_dir, "raw_transactions")
    return (
        load_each_id_once(raw_stream, new_output_dir(spark, "unique-load"))
        .drain()
        .select(*FIELDS, "file_id", "line_no")
    )


STREAM_DEDUPLICATE_LOAD_SQL = f"""
SELECT {sql.TYPED_FIELDS}, file_id, line_no FROM {sql.ACCEPTED} WHERE load_error IS NULL AND typed_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY typed_id ORDER BY arrived_at, file_id, line_no) = 1
"""


def stream_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrected files as they arrive, keeping only the latest version of each file."""
    resent_stream = stream_table(spark, data_dir, "resent_transactions")
    latest_df = keep_newest_versions(
        resent_stream, new_output_dir(spark, "newest-versions")
    ).drain()
    return latest_df.select(
        "file_id", "line_no", "arrived_at", "id", "amount", "reject_reason"
    )


STREAM_RESENT_FILES_SQL = f"""
SELECT file_id, line_no, arrived_at, id, amount, reject_reason FROM {sql.tagged_sql("resent_transactions")}
QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY file_id)
"""


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the transaction stream by card."""
    stored_stream = stream_table(spark, data_dir, "stored_transactions")
    output_dir = new_output_dir(spark, "card-sessions")
    return save(
        track_card_sessions(stored_stream, output_dir).drain(), f"{output_dir}/sessions"
    )


STREAM_CARD_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, epoch(date - lag(date) OVER (PARTITION BY card_id ORDER BY date)) AS gap
    FROM stored_transactions WHERE {sql.HAS_CARD}
)
SELECT card_id, min(date) AS first_date, max(date) AS last_date, count(*) AS uses, count(errors) AS error_rows,
    sum({sql.POSITIVE_AMOUNT}) AS session_amount
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY card_id ORDER BY date) AS burst FROM gaps)
GROUP BY card_id, burst
"""
