"""Apply file versions so that a corrected file overwrites the outputs and stored rows of earlier versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, zeroifnull

from tillgate.jobs.bucket import Bucket
from tillgate.jobs.load import load_files
from tillgate.jobs.process import write_outputs
from tillgate.operators.summary import compute_quality_counts
from tillgate.operators.validation import validate
from tillgate.plans.groups import last_per_key
from tillgate.plans.joins import semi_join, anti_join
from tillgate.plans.parallel import run_concurrently
from tillgate.plans.workspace import materialize, materialize_with_count
from tillgate.sources.keyed_table import KeyedTable
from tillgate.sources.objects import raise_on_write_failures

# Composite key of a file version. `resent_at` is null for the first submission, so it sorts as the oldest.
_VERSION_KEY = ("file_id", "resent_at")
_VERSIONS_SCHEMA = "file_id string, resent_at timestamp_ntz, accepted_rows bigint, rejected_rows bigint, unloadable_rows bigint"


def apply_first_submissions(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Write the outputs and load the rows for the initial version of each file."""
    _apply_resends(
        Bucket(spark, root),
        rows.withColumn("resent_at", lit(None).cast("timestamp_ntz")),
    )


def apply_resends(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Apply resent files, treating rows with the same ``file_id`` and ``arrived_at`` as one complete version.

    Outputs reflect each file's latest version. Stored rows come from the latest loadable version, so an unloadable
    correction leaves existing rows intact. Versions may arrive out of order; already processed versions are skipped.
    """
    _apply_resends(Bucket(spark, root), rows.withColumn("resent_at", col("arrived_at")))


def get_file_version_summary(spark: SparkSession, root: str) -> DataFrame:
    """Return each file's resend count, the row counts of its latest version, and its current stored row count."""
    bucket = Bucket(spark, root)
    latest_version = F.max(struct("resent_at", "accepted_rows", "rejected_rows")).alias(
        "newest"
    )
    files = (
        _get_versions_table(bucket)
        .read()
        .groupBy("file_id")
        .agg(count("resent_at").alias("resends"), latest_version)
    )
    stored_counts = bucket.transactions.read().groupBy("file_id").count()
    return files.join(stored_counts, "file_id", "left").select(
        "file_id",
        "resends",
        "newest.accepted_rows",
        "newest.rejected_rows",
        zeroifnull("count").alias("stored_rows"),
    )


def _get_versions_table(bucket: Bucket) -> KeyedTable:
    return KeyedTable(
        bucket.spark, bucket.table_path("file_versions"), _VERSIONS_SCHEMA, _VERSION_KEY
    )


def _apply_resends(bucket: Bucket, rows: DataFrame) -> None:
    versions_table = _get_versions_table(bucket)
    existing_versions = versions_table.read()
    validated_rows = validate(rows)
    incoming_versions = materialize(
        compute_quality_counts(validated_rows, _VERSION_KEY)
    )
    new_versions = anti_join(incoming_versions, existing_versions, *_VERSION_KEY)
    all_versions = existing_versions.unionByName(
        new_versions.select(*existing_versions.columns)
    )

    def select_latest_if_new(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows and counts of each file's latest version in ``versions``, unless already processed."""
        latest_versions = last_per_key(
            versions.select(*_VERSION_KEY), ["file_id"], ["resent_at"]
        )
        selected_versions = materialize(
            semi_join(new_versions, latest_versions, *_VERSION_KEY)
        )
        # Few versions are skipped, so anti-joining on them avoids shuffling the rows regardless of the file count.
        skipped_versions, _ = materialize_with_count(
            anti_join(
                incoming_versions.select(*_VERSION_KEY),
                selected_versions,
                *_VERSION_KEY
            )
        )
        return (
            anti_join(validated_rows, skipped_versions, *_VERSION_KEY),
            selected_versions,
        )

    run_concurrently(
        bucket.spark,
        lambda: raise_on_write_failures(
            write_outputs(bucket.store, *select_latest_if_new(all_versions))
        ),
        lambda: load_files(
            bucket.transactions,
            *select_latest_if_new(all_versions.filter("unloadable_rows = 0"))
        ),
    )
    versions_table.merge(new_versions)
