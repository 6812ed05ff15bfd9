"""Test helpers that capture execution metrics and query plans from Spark's status stores."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from tillgate.plans.workspace import get_checkpoint_dir


def list_working_dirs(spark: SparkSession) -> set[Path]:
    """Return this session's existing working directories on shared storage."""
    return set(
        Path(urlsplit(get_checkpoint_dir(spark)).path).glob(
            f"tillgate/{spark.sparkContext.applicationId}/*"
        )
    )


def count_compiled_classes(spark: SparkSession) -> int:
    """Return the number of codegen classes the session's JVM has compiled so far."""
    return (
        spark._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME().getCount()
    )


def _wait_for_spark_context(spark: SparkSession):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context


@contextmanager
def records_read(spark: SparkSession, into: list[int]) -> Iterator[None]:
    """Append the number of records read from files within the block to `into`."""
    stages = []
    with stages_run(spark, stages):
        yield
    into.append(sum(stage.inputRecords() for stage in stages))


@contextmanager
def stages_run(spark: SparkSession, into: list) -> Iterator[None]:
    """Append the metrics of each stage run within the block to `into`."""
    first_stage_id = spark.sparkContext._jsc.sc().dagScheduler().nextStageId()
    yield
    context = _wait_for_spark_context(spark)
    tracker = spark.sparkContext.statusTracker()
    # Ignore stages evicted from the status store; long-running sessions evict skipped stages first.
    stage_ids = filter(
        tracker.getStageInfo,
        range(first_stage_id, context.dagScheduler().nextStageId()),
    )
    into.extend(
        context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    )


@contextmanager
def plans_run(spark: SparkSession, into: list[str]) -> Iterator[None]:
    """Append the final physical plan of each query run within the block to `into`."""

    def list_recent_executions() -> list:
        _wait_for_spark_context(spark)
        store = spark._jsparkSession.sharedState().statusStore()
        recent = store.executionsList(max(store.executionsCount() - 100, 0), 100)
        return [recent.apply(i) for i in range(recent.size())]

    last_execution_id = max(
        (execution.executionId() for execution in list_recent_executions()), default=-1
    )
    yield
    plans = [
        execution.physicalPlanDescription()
        for execution in list_recent_executions()
        if execution.executionId() > last_execution_id
    ]
    into.extend(plan.split("== Initial Plan ==")[0] for plan in plans)
