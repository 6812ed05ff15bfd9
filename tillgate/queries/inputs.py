"""Shared query inputs: submissions from a data directory, and sandbox buckets to run jobs against."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillgate.jobs.bucket import Bucket
from tillgate.operators.summary import compute_quality_counts, with_empty_files
from tillgate.operators.validation import validate
from tillgate.plans.workspace import new_output_dir
from tillgate.sources.objects import raise_on_write_failures, write_objects
from tillgate.sources.submissions import Submissions, filter_zone_files
from tillgate.sources.tables import read_table, read_tables


def create_sandbox_bucket(
    spark: SparkSession, data_dir: str, *, ledger: bool = False, landing: bool = False
) -> Bucket:
    """Create a new bucket, optionally seeded with exact copies of the ledger and the landing zone files."""
    bucket = Bucket(spark, new_output_dir(spark, "bucket"))
    if ledger:
        bucket.record(read_table(spark, data_dir, "job_info"))
    if landing:
        uploads = filter_zone_files(read_table(spark, data_dir, "landing_objects"))
        raise_on_write_failures(
            write_objects(
                bucket.store, uploads.select("object_key", col("body").alias("content"))
            )
        )
    return bucket


def read_submissions(spark: SparkSession, data_dir: str) -> Submissions:
    """Read the input file listing and the already parsed rows from the data directory."""
    return Submissions(*read_tables(spark, data_dir, "input_files", "raw_transactions"))


def read_tagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all submitted rows, cleaned and tagged with their validation results."""
    return validate(read_table(spark, data_dir, "raw_transactions"))


def compute_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality counts for every file that is listed or has rows."""
    files, rows = read_submissions(spark, data_dir)
    return with_empty_files(compute_quality_counts(validate(rows)), files)
