"""Watchers that poll a bucket's landing folder. Run only one of the two watchers per bucket.

Spark's file source would skip empty files, names starting with ``_`` or ``.``, and files re-uploaded under a name it
has already seen. Instead, each trigger lists the folder once on the executors into a table of pending uploads and
processes them in batches. Progress is derived from the folder and the bucket's tables, so a listing is never
replayed and cannot be stale after a restart.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.streaming import StreamingQuery

from tillgate import statuses, zones
from tillgate.functions.names import arrival_status, build_object_key
from tillgate.jobs.bucket import Bucket
from tillgate.jobs.deliver import MailConfig
from tillgate.jobs.flow import finish_backlog, finish_uploads, get_owned_jobs
from tillgate.jobs.register import (
    UPLOAD,
    UPLOAD_SCHEMA,
    register_arrivals_in_batches,
    archive,
    filter_unchanged_uploads,
)
from tillgate.plans.ordered import with_position
from tillgate.plans.workspace import new_output_dir, releasing_stages, materialize
from tillgate.schemas import SUBMISSION_SCHEMA
from tillgate.sources.keyed_table import KeyedTable
from tillgate.sources.objects import list_objects
from tillgate.sources.submissions import Submissions, filter_zone_files, read_files
from tillgate.streaming.live import Live

FILES_PER_POLL = 5000


def _start_polling_stream(
    spark: SparkSession, on_trigger: Callable[[], None], every: str | None
) -> StreamingQuery:
    """Start a stream that calls ``on_trigger`` at the trigger interval ``every``, or once if no interval is set."""

    def process_batch(_batch: DataFrame, _batch_id: int) -> None:
        with releasing_stages(spark):
            on_trigger()

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = rate_stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", new_output_dir(spark, "watch")
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def _validate_poll_size(files_per_poll: int) -> None:
    if files_per_poll < 1:
        raise ValueError("files_per_poll must be at least 1")


def _list_pending_uploads(bucket: Bucket) -> DataFrame:
    """List the uploads currently in the landing folder."""
    return filter_zone_files(
        list_objects(bucket.spark, bucket.store, zones.LANDING)
    ).select(*UPLOAD)


def _iter_poll_batches(
    pending_uploads: DataFrame, files_per_poll: int
) -> Iterator[DataFrame]:
    """Yield ``pending_uploads`` in batches of at most ``files_per_poll``, newest first."""
    upload_count = pending_uploads.count()
    if upload_count > files_per_poll:
        queue = materialize(with_position(pending_uploads, ["modified_at", "file_id"]))
        for end in range(upload_count, 0, -files_per_poll):
            yield queue.filter(
                col("position").between(end - files_per_poll + 1, end)
            ).drop("position")
    elif upload_count:
        yield pending_uploads


def ingested_rows(bucket: Bucket) -> KeyedTable:
    """Return the table to which ``watch_and_ingest`` appends the rows of each upload."""
    schema = f"file_id string, modified_at timestamp_ntz, line_no bigint, {SUBMISSION_SCHEMA}"
    return KeyedTable(
        bucket.spark,
        bucket.table_path("ingested_rows"),
        schema,
        ["file_id", "modified_at", "line_no"],
    )


def watch_and_ingest(
    spark: SparkSession,
    root: str,
    files_per_poll: int = FILES_PER_POLL,
    every: str | None = None,
) -> Live:
    """Ingest each upload once: validate its name, append its rows to a table and archive it.

    The result has one row per upload, with its ``status``, ``ingested_rows`` and ``archive_key``. If ``every`` is set,
    the stream runs until stopped. Otherwise it terminates after processing the currently available uploads.
    """
    _validate_poll_size(files_per_poll)
    bucket = Bucket(spark, root)
    rows_table = ingested_rows(bucket)
    schema = f"{UPLOAD_SCHEMA}, status string, ingested_rows bigint, archive_key string"
    files_table = KeyedTable(spark, bucket.table_path("ingested_files"), schema, UPLOAD)

    def ingest_batch(listed_uploads: DataFrame) -> None:
        parsed = read_files(
            bucket.store,
            listed_uploads.filter(arrival_status() == statuses.RECEIVED),
            zones.LANDING,
        )
        uploads = materialize(filter_unchanged_uploads(bucket.store, listed_uploads))
        # Overwrite any rows orphaned by an interrupted run. The broadcast holds at most files_per_poll uploads.
        written_rows = rows_table.merge(
            parsed.rows.join(broadcast(uploads), "file_id"),
            number=files_table.next_number(),
        )
        row_counts = written_rows.groupBy("file_id").agg(
            count("*").alias("ingested_rows")
        )
        result_columns = {
            "status": arrival_status(),
            "archive_key": build_object_key(zones.ARCHIVE),
        }
        archive(
            bucket.store,
            files_table.merge(
                uploads.join(row_counts, "file_id", "left")
                .fillna(0)
                .withColumns(result_columns)
            ),
        )

    def ingest_pending_uploads() -> None:
        if files_table.has_batch(0):
            archive(bucket.store, files_table.last_batch())
        for listed_uploads in _iter_poll_batches(
            _list_pending_uploads(bucket), files_per_poll
        ):
            ingest_batch(listed_uploads)

    return Live(
        _start_polling_stream(spark, ingest_pending_uploads, every),
        lambda: files_table.read().drop("size_bytes"),
    )


def watch_and_report(
    spark: SparkSession,
    root: str,
    directory: DataFrame,
    files_per_poll: int = FILES_PER_POLL,
    every: str | None = None,
    *,
    mailing: MailConfig | None = None,
    backlog: bool = False,
    parsed: Submissions | None = None,
) -> Live:
    """Run the equivalent of ``jobs.flow.ingest`` on every trigger, with the same options.

    Uploads are registered and archived in batches of ``files_per_poll``. The jobs from all batches in a trigger then
    go through the downstream stages together, so those stages start and read the bucket's tables once per trigger.
    """
    _validate_poll_size(files_per_poll)
    bucket = Bucket(spark, root)

    def run_pipeline() -> None:
        if backlog:
            finish_backlog(Bucket(spark, root, parsed), directory, mailing)
        finish_uploads(bucket, directory, mailing)
        first_batch_id = bucket.ledger.next_number()
        register_arrivals_in_batches(
            bucket,
            _list_pending_uploads(bucket),
            lambda uploads: _iter_poll_batches(uploads, files_per_poll),
        )
        if bucket.ledger.has_batch(first_batch_id):
            finish_uploads(bucket, directory, mailing)

    return Live(
        _start_polling_stream(spark, run_pipeline, every),
        lambda: get_owned_jobs(bucket),
    )
