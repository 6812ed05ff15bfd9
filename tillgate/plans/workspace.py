"""Working directories on shared cluster storage, so that intermediate results survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

log = logging.getLogger(__name__)

_cleanup_paths: ContextVar[list[str]] = ContextVar("to_release")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillgate-"))
    return sc.getCheckpointDir()


def _unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_checkpoint_dir(spark)}/tillgate/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def new_output_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for one run's outputs."""
    path = _unique_path(spark, prefix)
    log.info("Writing %s to %s", prefix, path)
    return path


def save(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails rather than overwriting an existing path."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Unlike a checkpoint, a Parquet table allows downstream column pruning and gives the planner accurate size stats.
    """
    return save(df, new_scratch_dir(df.sparkSession))


def materialize_with_count(df: DataFrame, *aggregates: Column) -> tuple:
    """Materialize ``df`` and return it with its row count and ``aggregates``, all computed during the write.

    An empty result gets ``limit(0)`` so the optimizer knows it is empty and downstream operations launch no jobs.
    """
    observation = Observation()
    metrics = [
        aggregate.alias(f"total_{i}")
        for i, aggregate in enumerate([count("*"), *aggregates])
    ]
    materialized = materialize(df.observe(observation, *metrics))
    row_count, *aggregate_values = observation.get.values()
    return (
        materialized if row_count else materialized.limit(0),
        row_count,
        *aggregate_values,
    )


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory for the current run's temporary data."""
    path = _unique_path(spark, "stage")
    _cleanup_paths.get([]).append(path)
    return path


@contextmanager
def releasing_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created in this context so long-running jobs do not leak them."""
    scratch_dirs = []
    token = _cleanup_paths.set(scratch_dirs)
    try:
        yield
    finally:
        _cleanup_paths.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, scratch_dirs):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
