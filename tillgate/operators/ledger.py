"""Job ledger transformations for registering files, claiming jobs and deriving job outcomes."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    lit,
    max_by,
    row_number,
    translate,
    when,
)

from tillgate import statuses
from tillgate.functions.names import arrival_status, report_name_of
from tillgate.operators.directory import MERCHANT_DETAIL_COLUMNS, with_file_merchant
from tillgate.operators.summary import REASON_COUNTERS, ROW_COUNTERS
from tillgate.plans.joins import lookup_join
from tillgate.plans.ordered import with_position

# Counters recorded during processing and included in the job's report.
JOB_COUNTERS = (*ROW_COUNTERS, *REASON_COUNTERS)
REPORT_COLUMNS = (*MERCHANT_DETAIL_COLUMNS, "report_name", *JOB_COUNTERS)


def create_jobs(
    files: DataFrame, ledger: DataFrame, run_date: date, file_count: int | None = None
) -> DataFrame:
    """Create a ledger entry per file. Job ids continue from the ledger's maximum, in file name order."""
    max_job_id = ledger.agg(coalesce(F.max("job_id"), lit(0))).scalar()
    return with_position(files, ["file_id"], file_count).select(
        (max_job_id + col("position")).alias("job_id"),
        arrival_status().alias("status"),
        lit(run_date).alias("time_updated"),
        *files.columns,
        when(arrival_status() == statuses.INVALID_NAME, "name").alias("failed_step"),
    )


def get_latest_jobs(
    ledger: DataFrame, job_statuses: Sequence[str], n: int
) -> DataFrame:
    """Return the ``n`` jobs with the highest ids in each of ``job_statuses``, ranked from 1 in ``queue_rank``."""
    top_per_status = [
        ledger.filter(col("status") == status).orderBy(desc("job_id")).limit(n)
        for status in job_statuses
    ]
    rank = row_number().over(Window.partitionBy("status").orderBy(desc("job_id")))
    return reduce(DataFrame.unionByName, top_per_status).withColumn("queue_rank", rank)


def claimed_status() -> Column:
    """Return the status a pending job transitions to when claimed, or null for any other job."""
    return coalesce(
        *[
            when(col("status") == pending, claimed)
            for pending, claimed in statuses.CLAIM_TRANSITIONS.items()
        ]
    )


def with_counts(jobs: DataFrame, counts: DataFrame, *extra_cols: str) -> DataFrame:
    """Join each job to its file's counters. The counters are null if the file is missing from ``counts``."""
    return lookup_join(
        jobs.drop(*JOB_COUNTERS),
        counts.select("file_id", *JOB_COUNTERS, *extra_cols),
        "file_id",
    )


def derive_processing_outcomes(jobs: DataFrame, counts: DataFrame) -> DataFrame:
    """Derive job outcomes after validation and load from each readable file's ``counts`` and ``written`` flag."""
    failed_step = expr(
        """CASE WHEN failed_step = 'copy' THEN 'copy' WHEN total_rows IS NULL THEN 'read'
            WHEN NOT written THEN 'write' WHEN unloadable_rows > 0 THEN 'load' END"""
    )
    outcomes = with_counts(jobs, counts, "unloadable_rows", "written").withColumns(
        {
            "status": when(failed_step.isNull(), statuses.PROCESSED).otherwise(
                statuses.FAILED
            ),
            "failed_step": failed_step,
            "loaded_rows": when(failed_step.isNull(), col("accepted_rows")).otherwise(
                0
            ),
        }
    )
    return outcomes.drop("unloadable_rows", "written").fillna(0, list(JOB_COUNTERS))


def derive_report_outcomes(file_counts: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the report columns and status to rows containing a ``file_id`` and its counters.

    Rows with no counters or no matching merchant are marked as failed and their report columns are set to null.
    """
    is_reportable = isnotnull("total_rows") & isnotnull("merchant_name")
    report_cols = {name: col(name) for name in REPORT_COLUMNS} | {
        "merchant_name": translate("merchant_name", " ", "_"),
        "business_type": translate("business_type", " ", "_"),
        "report_name": report_name_of(),
    }
    outcome_cols = {
        "status": when(is_reportable, statuses.COMPLETE).otherwise(statuses.FAILED),
        "failed_step": when(~is_reportable, "report"),
    }
    return with_file_merchant(file_counts, directory).withColumns(
        outcome_cols
        | {name: when(is_reportable, value) for name, value in report_cols.items()}
    )


def get_current_statuses(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Apply each job's latest status event to the ledger, ordering by ``seq`` because worker clocks are unreliable."""
    latest_events = events.groupBy("job_id").agg(
        max_by("status", "seq").alias("reported"), F.max("seq").alias("last_seq")
    )
    status = coalesce("reported", "status")
    merged = ledger.join(latest_events, "job_id", "left")
    return merged.withColumns(
        {"status": status, "changed": status != col("status")}
    ).drop("reported")


def count_jobs_by_status(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("status").agg(
        count("*").alias("jobs"),
        count_distinct("file_id").alias("files"),
        F.min("time_updated").alias("oldest_registered"),
    )
