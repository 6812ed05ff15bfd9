"""Stage 1: register uploads in the ledger and move them out of the landing zone."""

from collections.abc import Callable, Iterable, Iterator
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tillgate import zones
from tillgate.jobs.bucket import Bucket
from tillgate.operators.ledger import create_jobs
from tillgate.plans.joins import lookup_join, anti_join
from tillgate.plans.tasks import flat_map, for_each, repartition_across_cores
from tillgate.plans.workspace import materialize, materialize_with_count
from tillgate.sources.objects import ObjectStore, list_objects
from tillgate.sources.submissions import filter_zone_files

# Composite key of an upload: a resent file has the same name but a different modification time.
UPLOAD = ("file_id", "modified_at", "size_bytes")
UPLOAD_SCHEMA = "file_id string, modified_at timestamp_ntz, size_bytes bigint"

# The `origin` value for jobs whose file arrived through the landing zone.
LANDED = "LANDED"


def register_landed_files(
    spark: SparkSession, root: str, run_date: date | None = None
) -> DataFrame:
    """Register every file in the landing zone of ``root``, and return the new ledger entries."""
    bucket = Bucket(spark, root)
    return register_arrivals(
        bucket,
        filter_zone_files(list_objects(spark, bucket.store, zones.LANDING)),
        run_date,
    )


def register_arrivals(
    bucket: Bucket, arrivals: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Copy arrivals to the input zone, create a job for each, and move them to the archive.

    This order makes an interrupted run safe to retry. A file leaves the landing zone only after its job is recorded,
    and an already registered file is archived without creating a duplicate job. An upload overwritten since it was
    listed is skipped; the new version is registered in the next run.
    """
    uploads = arrivals.select(*UPLOAD)
    ledger = bucket.ledger.read()
    new_uploads = anti_join(uploads, ledger.filter(col("origin") == LANDED), *UPLOAD)
    new_jobs, _ = _stage_and_create_jobs(bucket, new_uploads, ledger, run_date)
    archive(bucket.store, uploads)
    return new_jobs


def register_arrivals_in_batches(
    bucket: Bucket,
    arrivals: DataFrame,
    split_batches: Callable[[DataFrame], Iterable[DataFrame]],
) -> None:
    """Register arrivals like ``register_arrivals``, in sequential batches produced by ``split_batches``.

    The ledger lookup runs once for all batches, and each batch's job ids continue from the previous batch, so the
    per-batch cost is independent of the ledger size.
    """
    if arrivals.isEmpty():
        return
    previous_jobs = bucket.ledger.read()
    registered_uploads = (
        previous_jobs.filter(col("origin") == LANDED)
        .select(*UPLOAD, lit(True).alias("has_job"))
        .distinct()
    )
    for batch in split_batches(
        materialize(lookup_join(arrivals.select(*UPLOAD), registered_uploads, UPLOAD))
    ):
        new_jobs, job_count = _stage_and_create_jobs(
            bucket, batch.filter(isnull("has_job")), previous_jobs
        )
        archive(bucket.store, batch)
        previous_jobs = new_jobs if job_count else previous_jobs


def _stage_and_create_jobs(
    bucket: Bucket,
    uploads: DataFrame,
    previous_jobs: DataFrame,
    run_date: date | None = None,
) -> tuple[DataFrame, int]:
    """Copy uploads to the input zone and record jobs with ids after ``previous_jobs``. Return the jobs and their count."""
    repartitioned = repartition_across_cores(uploads.select(*UPLOAD), "file_id")
    copy_results = flat_map(
        repartitioned,
        partial(_copy_to_input, bucket.store),
        f"{UPLOAD_SCHEMA}, copied boolean",
    )
    staged_uploads, job_count = materialize_with_count(
        copy_results.withColumn("origin", lit(LANDED))
    )
    if not job_count:
        return previous_jobs.limit(0), 0
    failed_step = coalesce("failed_step", when(~col("copied"), "copy"))
    jobs = create_jobs(
        staged_uploads, previous_jobs, run_date or date.today(), job_count
    )
    return bucket.record(jobs.withColumn("failed_step", failed_step)), job_count


def archive(store: ObjectStore, uploads: DataFrame) -> None:
    """Move uploads from the landing zone to the archive. Files that fail to move are left for the next run."""
    for_each(
        uploads.select(*UPLOAD), partial(store.lasting_error, _move_to_archive, store)
    )


def filter_unchanged_uploads(store: ObjectStore, uploads: DataFrame) -> DataFrame:
    """Return the uploads that have not been moved or overwritten since they were listed."""

    def keep_if_unchanged(*upload):
        return [upload] if _is_upload_unchanged(store, *upload) else []

    return flat_map(
        repartition_across_cores(uploads.select(*UPLOAD), "file_id"),
        keep_if_unchanged,
        UPLOAD_SCHEMA,
    )


def _is_upload_unchanged(
    store: ObjectStore, file_id: str, modified_at: datetime, size_bytes: int
) -> bool:
    return store.find(zones.LANDING + file_id) == (
        zones.LANDING + file_id,
        modified_at,
        size_bytes,
    )


def _copy_to_input(store: ObjectStore, file_id: str, *listed) -> Iterator[tuple]:
    """Copy an upload and yield it with a success flag, provided it matches the listing before and after the copy."""
    if _is_upload_unchanged(store, file_id, *listed):
        error = store.lasting_error(
            store.copy, zones.LANDING + file_id, zones.INPUT + file_id
        )
        if _is_upload_unchanged(store, file_id, *listed):
            yield file_id, *listed, error is None


def _move_to_archive(
    store: ObjectStore, file_id: str, modified_at: datetime, size_bytes: int
) -> None:
    """Archive an upload, backing up any previous version. A file overwritten since listing is left for the next run."""
    if not _is_upload_unchanged(store, file_id, modified_at, size_bytes):
        return
    if previous := store.find(zones.ARCHIVE + file_id):
        store.copy(
            previous.object_key,
            f"{zones.EARLIER_UPLOADS}{previous.modified_at:%Y%m%dT%H%M%S%f}/{file_id}",
        )
    store.move(zones.LANDING + file_id, zones.ARCHIVE + file_id)
