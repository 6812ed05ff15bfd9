"""Pipeline orchestration: end-to-end runs from the landing zone to reports, and recovery of interrupted runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, when

from tillgate import statuses
from tillgate.jobs.bucket import Bucket
from tillgate.jobs.deliver import MailConfig
from tillgate.jobs.process import process_jobs
from tillgate.jobs.register import LANDED, register_landed_files
from tillgate.jobs.report import report_jobs
from tillgate.operators.ledger import JOB_COUNTERS
from tillgate.plans.workspace import materialize_with_count
from tillgate.sources.submissions import Submissions


def ingest(
    spark: SparkSession,
    root: str,
    merchant_directory: DataFrame,
    run_date: date | None = None,
    *,
    mailing: MailConfig | None = None,
    backlog: bool = False,
    parsed: Submissions | None = None,
) -> DataFrame:
    """Register, process and report on every file in the landing zone of ``root``. Return ``get_owned_jobs``.

    If ``mailing`` is set, a job completes only after its PDF and email are written. If ``backlog`` is set, pending
    jobs imported from another ledger run first, reading from ``parsed`` if their files are not in the input zone.
    Unfinished jobs are completed before new uploads are registered, since an upload may overwrite their input file.
    """
    bucket = Bucket(spark, root)
    if backlog:
        finish_backlog(Bucket(spark, root, parsed), merchant_directory, mailing)
    finish_uploads(bucket, merchant_directory, mailing)
    finish_jobs(
        bucket,
        register_landed_files(spark, root, run_date),
        merchant_directory,
        mailing,
    )
    return get_owned_jobs(bucket)


def get_owned_jobs(bucket: Bucket) -> DataFrame:
    """Return the jobs that landed in this bucket or were run from its backlog, with null counts filled with zero."""
    return (
        bucket.ledger.read()
        .filter(isnotnull("origin"))
        .fillna(0, [*JOB_COUNTERS, "loaded_rows"])
    )


def finish_jobs(
    bucket: Bucket,
    jobs: DataFrame,
    merchant_directory: DataFrame,
    mailing: MailConfig | None = None,
) -> None:
    """Run registered jobs through their remaining stages, without rereading the ledger between stages."""
    status = col("status")
    processed_jobs = process_jobs(
        bucket,
        bucket.claim(jobs.filter(status.isin(statuses.RECEIVED, statuses.PROCESSING))),
    )
    jobs_to_report = processed_jobs.unionByName(jobs).filter(
        status.isin(statuses.PROCESSED, statuses.REPORTING)
    )
    report_jobs(bucket, bucket.claim(jobs_to_report), merchant_directory, mailing)


def finish_uploads(
    bucket: Bucket, merchant_directory: DataFrame, mailing: MailConfig | None = None
) -> None:
    """Finish the jobs for uploads that were registered but not started, or left incomplete by an earlier run."""
    is_unfinished_upload = col("status").isin(*statuses.UNFINISHED) & (
        col("origin") == LANDED
    )
    jobs, job_count = materialize_with_count(
        bucket.ledger.read().filter(is_unfinished_upload)
    )
    if job_count:
        finish_jobs(bucket, jobs, merchant_directory, mailing)


def finish_backlog(
    bucket: Bucket, merchant_directory: DataFrame, mailing: MailConfig | None = None
) -> None:
    """Finish pending jobs imported from another ledger, recording their imported status as ``origin``.

    An imported job that is in progress and has no origin belongs to another worker and is skipped.
    """
    status = col("status")
    origin = coalesce(
        "origin", when(status.isin(statuses.RECEIVED, statuses.PROCESSED), status)
    )
    imported_jobs = (
        bucket.ledger.read()
        .withColumn("origin", origin)
        .filter(col("origin") != LANDED)
    )
    jobs, job_count = materialize_with_count(
        imported_jobs.filter(status.isin(*statuses.UNFINISHED))
    )
    if job_count:
        finish_jobs(bucket, jobs, merchant_directory, mailing)


def resume(
    spark: SparkSession,
    root: str,
    merchant_directory: DataFrame,
    parsed: Submissions | None = None,
    mailing: MailConfig | None = None,
) -> DataFrame:
    """Finish the ledger's in-progress jobs and return them with their previous status in ``resumed_from``."""
    bucket = Bucket(spark, root, parsed)
    interrupted_jobs = bucket.jobs_in(statuses.PROCESSING, statuses.REPORTING)
    finish_jobs(bucket, interrupted_jobs, merchant_directory, mailing)
    finished_jobs = bucket.ledger.read().join(
        interrupted_jobs.selectExpr("job_id", "status AS resumed_from"), "job_id"
    )
    return finished_jobs.fillna({"loaded_rows": 0})
