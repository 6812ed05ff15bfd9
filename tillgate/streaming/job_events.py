"""Live views over job status events from workers, which can arrive late, duplicated or out of order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    getbit,
    inline,
    length,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
)

from tillgate import statuses
from tillgate.functions.times import interval_seconds, time_bucket
from tillgate.operators.monitoring import with_file_id
from tillgate.sources.keyed_table import KeyedTable
from tillgate.streaming.live import Live, start_upsert_stream, start_merge_stream

TIMED_OUT = "TIMED OUT"

_STATUS_COLUMNS = (
    "job_id",
    "file_id",
    "status",
    "last_seq",
    "changed_at",
    "event_count",
    "failures",
)
_OUTCOMES_SCHEMA = "job_id bigint, seq bigint, started_at timestamp_ntz, outcome string, ended_at timestamp_ntz"


def track_job_status(
    events: DataFrame, ledger: DataFrame, folder: str, every: str | None = None
) -> Live:
    """Maintain a table of each job's latest status, event count and failure count.

    State is a bitmap with one bit per event, in words of 64 ``seq`` values. Setting a bit is idempotent, so no
    separate deduplication is needed, and even large numbers of duplicates are aggregated before the shuffle. The table
    also has one row per job and word. Reads aggregate the few jobs that span several words and look up each job's file.
    """
    seq_mask = expr("shiftleft(1L, int(seq & 63))")
    bitmaps = events.groupBy("job_id", shiftright("seq", 6).alias("word")).agg(
        F.max(struct("seq", "status", "changed_at")).alias("latest"),
        bit_or(seq_mask).alias("seen"),
        bit_or(when(col("status") == statuses.FAILED, seq_mask).otherwise(0)).alias(
            "failed"
        ),
    )
    live = start_upsert_stream(bitmaps, ["job_id", "word"], folder, every)
    return live.viewed(
        lambda df: with_file_id(_aggregate_by_job(df), ledger).select(*_STATUS_COLUMNS)
    )


def _aggregate_by_job(bitmaps: DataFrame) -> DataFrame:
    jobs = bitmaps.groupBy("job_id").agg(
        F.max("latest").alias("latest"),
        F.sum(bit_count("seen")).alias("event_count"),
        F.sum(bit_count("failed")).alias("failures"),
    )
    return jobs.select("*", "latest.*").withColumnRenamed("seq", "last_seq")


def track_processing_outcomes(
    events: DataFrame, folder: str, limit: int = 1800, every: str | None = None
) -> Live:
    """Maintain a table that pairs each processing start with the outcome that followed within ``limit`` seconds.

    A start is marked as timed out until a matching outcome arrives, at which point its row is updated.
    State holds each job's events in time buckets of ``limit`` seconds. A micro-batch recomputes only affected buckets.
    """
    table = KeyedTable(
        events.sparkSession, f"{folder}/table", _OUTCOMES_SCHEMA, ["job_id", "seq"]
    )
    processing_events = events.filter(
        col("status").isin(statuses.PROCESSING, statuses.PROCESSED, statuses.FAILED)
    )
    # An outcome can match starts in its own time bucket or the previous one.
    event_bucket = time_bucket("changed_at", limit)
    first_bucket = when(col("status") == statuses.PROCESSING, event_bucket).otherwise(
        event_bucket - 1
    )
    bucketed_events = processing_events.withColumn(
        "slot", explode(sequence(first_bucket, event_bucket))
    )
    events_by_bucket = bucketed_events.groupBy("job_id", "slot").agg(
        collect_set(struct("seq", "status", "changed_at")).alias("events")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(
            _match_starts_to_outcomes(
                batch.select("job_id", "slot", inline("events")), limit
            ),
            number=batch_id,
        )

    return start_merge_stream(
        table, events_by_bucket, process_batch, f"{folder}/checkpoint", every
    )


def _match_starts_to_outcomes(events: DataFrame, limit: int) -> DataFrame:
    """Give each start of a slot the first later outcome in time, in n log n rows instead of all pairs.

    An outcome of the same slot is in time if it is not earlier than the start, one of the next slot if it is not
    later than the start's deadline. On either side that is a matter of ``rank`` in one order. The higher of two
    ranks has a 1 at the first bit where they differ, so starts and outcomes meet by that bit and the bits above it.
    """
    event_time = col("changed_at")
    is_start = col("status") == statuses.PROCESSING
    next_bucket_flags = when(is_start, lit([False, True])).otherwise(
        array(time_bucket(event_time, limit) > col("slot"))
    )
    deadline = when(is_start, event_time + interval_seconds(limit)).otherwise(
        event_time
    )
    bucket_window = Window.partitionBy("job_id", "slot", "next_slot")
    rank_window = bucket_window.orderBy(
        when(col("next_slot"), deadline).desc(),
        when(~col("next_slot"), event_time),
        ~is_start,
    )
    prefix_window = Window.partitionBy(
        "job_id", "slot", "next_slot", "bit", expr("shiftright(rank, bit + 1)")
    )
    outcome = when(~is_start, struct("seq", "status", "changed_at"))
    return (
        events.withColumn("next_slot", explode(next_bucket_flags))
        .withColumns(
            {
                "rank": row_number().over(rank_window),
                "bits": length(F.bin(count("*").over(bucket_window))),
            }
        )
        .withColumn("bit", explode(sequence(lit(0), "bits")))
        .filter((getbit("rank", "bit") == 0) == is_start)
        .withColumn("answer", F.min(outcome).over(prefix_window.orderBy(desc("seq"))))
        .filter(is_start)
        .groupBy("job_id", "seq", event_time.alias("started_at"))
        .agg(F.min("answer").alias("answer"))
        .selectExpr(
            "*",
            f"coalesce(answer.status, '{TIMED_OUT}') AS outcome",
            "answer.changed_at AS ended_at",
        )
    )
