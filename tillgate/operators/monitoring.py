"""Job status monitoring based on the events reported by workers.

Events can be late, duplicated or missing, and clocks can run backwards, so a job's events are always ordered by ``seq``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, isnull, lit, struct, trunc

from tillgate import statuses
from tillgate.functions.times import HOUR, truncate_to_day, seconds_between, time_bucket
from tillgate.plans.groups import last_per_key
from tillgate.plans.joins import lookup_join
from tillgate.plans.ordered import (
    integer_block,
    with_next,
    with_previous,
    with_running_totals,
)
from tillgate.plans.quantiles import rank_at_percentile, compute_order_statistics
from tillgate.plans.workspace import materialize


def _with_previous_event(events: DataFrame) -> DataFrame:
    return with_previous(
        events.distinct(), ["job_id"], ["seq"], integer_block("seq"), ["status"]
    )


def _with_end_time(events: DataFrame) -> DataFrame:
    """Add ``ended_at``: the time of the job's next event."""
    events_with_next = with_next(
        events, ["job_id"], ["seq"], integer_block("seq"), ["changed_at"]
    )
    return events_with_next.withColumn("ended_at", col("next.changed_at")).drop("next")


def with_file_id(jobs: DataFrame, ledger: DataFrame) -> DataFrame:
    return lookup_join(jobs, ledger.select("job_id", "file_id"), "job_id")


def compute_status_periods(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row for each contiguous period that a job spent in a status."""
    status_changes = (
        _with_previous_event(events)
        .filter("previous.status IS DISTINCT FROM status")
        .drop("previous")
    )
    return with_file_id(_with_end_time(status_changes), ledger).select(
        "job_id",
        col("seq").alias("first_seq"),
        "file_id",
        "status",
        col("changed_at").alias("valid_from"),
        col("ended_at").alias("valid_to"),
        isnull("ended_at").alias("is_current"),
    )


def compute_stage_durations(events: DataFrame) -> DataFrame:
    """Compute duration statistics per status, grouped by the week in which the job entered the status."""
    durations = _with_end_time(events.distinct()).select(
        "status",
        trunc(truncate_to_day("changed_at"), "week").alias("week_start"),
        seconds_between("changed_at", "ended_at").alias("length"),
    )
    keys = ["status", "week_start"]
    durations = materialize(durations.filter("length >= 0"))
    stats = durations.groupBy(*keys).agg(
        avg("length").alias("mean_seconds"), F.max("length").alias("max_seconds")
    )
    quantiles = compute_order_statistics(
        durations,
        keys,
        "length",
        {
            "median_seconds": rank_at_percentile(50),
            "p95_seconds": rank_at_percentile(95),
        },
    )
    return stats.join(quantiles, keys).selectExpr(
        *keys,
        "n AS stays",
        "mean_seconds",
        "median_seconds",
        "p95_seconds",
        "max_seconds"
    )


def find_invalid_transitions(events: DataFrame) -> DataFrame:
    """Return disallowed status transitions. ``after_gap`` flags those that a missing event may explain."""
    is_allowed = lit(False)
    for from_status, to_statuses in statuses.ALLOWED_TRANSITIONS.items():
        is_allowed |= col("previous.status").eqNullSafe(from_status) & col(
            "status"
        ).isin(*to_statuses)
    return (
        _with_previous_event(events)
        .filter(~is_allowed)
        .select(
            "job_id",
            "seq",
            col("previous.status").alias("from_status"),
            col("status").alias("to_status"),
            "changed_at",
            expr("seq > coalesce(previous.seq + 1, 0)").alias("after_gap"),
        )
    )


def find_idle_jobs(
    events: DataFrame, ledger: DataFrame, max_idle_seconds: int = HOUR
) -> DataFrame:
    """Return unfinished jobs idle for more than ``max_idle_seconds`` as of the latest event of any job."""
    latest_event_time = events.agg(F.max("changed_at")).scalar()
    unfinished_jobs = last_per_key(events, ["job_id"], ["seq"]).filter(
        col("status").isin(*statuses.UNFINISHED)
    )
    idle_times = unfinished_jobs.withColumn(
        "idle_seconds", seconds_between("changed_at", latest_event_time)
    )
    idle_jobs = with_file_id(
        idle_times.filter(col("idle_seconds") > max_idle_seconds), ledger
    )
    latest_jobs = ledger.groupBy("file_id").agg(F.max("job_id").alias("newest_job"))
    is_superseded = expr("coalesce(newest_job > job_id, false)").alias("superseded")
    return lookup_join(idle_jobs, latest_jobs, "file_id").select(
        "job_id", "file_id", "status", "changed_at", "idle_seconds", is_superseded
    )


def compute_daily_peak_concurrency(events: DataFrame, limit: int = 5) -> DataFrame:
    """Compute the peak number of files processed concurrently for each day on which a run starts.

    Uses a sweep line: each run emits +1 at its start and -1 at its end. It also emits a zero delta at the
    midnight before its start, so that runs still open from earlier days are counted.
    """
    runs = (
        _with_end_time(events.distinct())
        .filter(col("status") == statuses.PROCESSING)
        .filter("ended_at > changed_at")
    )
    deltas = runs.selectExpr(
        "stack(3, changed_at, 1, ended_at, -1, CAST(CAST(changed_at AS date) AS timestamp_ntz), 0) AS (instant, open)"
    )
    net_deltas = deltas.groupBy("instant").agg(
        F.sum("open").alias("open"), expr("count_if(open = 1)").alias("starts")
    )
    concurrency = with_running_totals(
        net_deltas, [], "instant", time_bucket("instant", HOUR), ["open"]
    )
    daily_peaks = concurrency.groupBy(truncate_to_day("instant").alias("run_day")).agg(
        F.sum("starts").alias("started"),
        F.max("open_so_far").alias("peak"),
        F.min(struct(-col("open_so_far"), "instant"))["instant"].alias("peak_at"),
    )
    return daily_peaks.filter("started > 0").withColumn(
        "over_limit", col("peak") > limit
    )
