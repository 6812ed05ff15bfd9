"""Stage 3: write a data quality report for each processed file and finalize its job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from tillgate import statuses
from tillgate.jobs.bucket import Bucket
from tillgate.jobs.deliver import MailConfig, deliver_batch
from tillgate.operators.ledger import (
    REPORT_COLUMNS,
    derive_report_outcomes,
    with_counts,
)
from tillgate.operators.summary import compute_quality_counts, with_empty_files
from tillgate.operators.validation import validate
from tillgate.plans.joins import semi_join, anti_join
from tillgate.plans.workspace import materialize, materialize_with_count
from tillgate.sources.submissions import Submissions


def report_processed_jobs(
    spark: SparkSession,
    root: str,
    merchant_directory: DataFrame,
    parsed: Submissions | None = None,
    mailing: MailConfig | None = None,
) -> DataFrame:
    """Generate reports for all processed jobs in the bucket at ``root``, and return the jobs with their reports."""
    bucket = Bucket(spark, root, parsed)
    return report_jobs(
        bucket,
        bucket.claim(bucket.jobs_in(statuses.PROCESSED)),
        merchant_directory,
        mailing,
    )


def report_jobs(
    bucket: Bucket,
    jobs: DataFrame,
    merchant_directory: DataFrame,
    mailing: MailConfig | None = None,
) -> DataFrame:
    """Write missing reports for claimed jobs, plus PDFs and emails if ``mailing`` is set. Statuses are updated last."""
    outcomes, job_count = materialize_with_count(
        derive_report_outcomes(_fill_missing_counts(bucket, jobs), merchant_directory)
    )
    if not job_count:
        return outcomes
    is_complete = col("status") == statuses.COMPLETE
    if mailing:
        failed_job_ids = deliver_batch(bucket, outcomes.filter(is_complete), mailing)
        undelivered = semi_join(outcomes, failed_job_ids, "job_id").drop(
            *REPORT_COLUMNS
        )
        undelivered = undelivered.withColumns(
            {"status": lit(statuses.FAILED), "failed_step": lit("deliver")}
        )
        outcomes = materialize(
            anti_join(outcomes, failed_job_ids, "job_id").unionByName(
                undelivered, allowMissingColumns=True
            )
        )
    completed_jobs = outcomes.filter(is_complete)
    bucket.reports.merge(anti_join(completed_jobs, bucket.reports.read(), "job_id"))
    status_columns = ["status", "failed_step"]
    bucket.record(
        jobs.drop(*status_columns).join(
            outcomes.select("job_id", *status_columns), "job_id"
        )
    )
    return outcomes


def _fill_missing_counts(bucket: Bucket, jobs: DataFrame) -> DataFrame:
    """Reread and count the files of jobs imported without row counts. Other jobs keep their counts from processing."""
    jobs_without_counts = jobs.filter(isnull("total_rows"))
    if jobs_without_counts.isEmpty():
        return jobs
    submissions = bucket.submissions(jobs_without_counts)
    counts = with_empty_files(
        compute_quality_counts(validate(submissions.rows)), submissions.files
    )
    return jobs.filter(isnotnull("total_rows")).unionByName(
        with_counts(jobs_without_counts, counts)
    )
