"""Helpers for running small Python functions on executors, with rows passed through Arrow."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice, starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A Parquet table up to this size may be a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def repartition_across_cores(
    df: DataFrame, *keys: str, min_tasks: int = 1
) -> DataFrame:
    """Repartition to use all cores. By default, Spark sizes tasks by data volume rather than processing cost."""
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, min_tasks), *keys
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores if the input is too small for a parallel scan. Larger inputs are not shuffled."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return repartition_across_cores(df, *keys) if size_bytes <= _ROW_GROUP_BYTES else df


def _batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, preserving their order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches):
        output_rows = func(_batches_to_tuples(batches))
        while chunk := list(islice(output_rows, batch_rows)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Call ``func`` with the values of each row and flatten the tuples it yields into a DataFrame."""
    return map_partitions(
        df, lambda rows: chain.from_iterable(starmap(func, rows)), schema, batch_rows
    )


def for_each(df: DataFrame, func: Callable[..., None]) -> None:
    """Call ``func`` with the values of each row, on all cores. Tasks may be retried, so it must be idempotent."""

    def process_batches(batches):
        for row in _batches_to_tuples(batches):
            func(*row)
        return iter(())

    repartition_across_cores(df, *df.columns).mapInArrow(
        process_batches, "unused int"
    ).write.format("noop").mode("append").save()
