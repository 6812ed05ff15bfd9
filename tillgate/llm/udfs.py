"""Helpers for running text-processing UDFs on size-limited Arrow batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a size. Batch size does not affect results.

    Words, token ids and bit matrices use many times the memory of their source text, outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "4m")


def map_values(
    column: Column | str, func_factory: Callable[[], Callable], result_type: str
) -> Column:
    """Apply a function to each value using an Arrow UDF. ``func_factory`` builds the function once per task."""
    use_small_batches(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            yield pa.array(
                [func(value) for value in batch.to_numpy(zero_copy_only=False)],
                arrow_type,
            )

    return arrow_udf(process_batches, spark_type)(column)


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


class CachedTranslationTable(dict):
    """A lazy ``str.translate`` table that calls ``rule`` once per distinct character and caches the result."""

    def __init__(self, rule: Callable[[str], str]):
        super().__init__()
        self.rule = rule

    def __missing__(self, code_point: int) -> int | str:
        replacement = self.rule(chr(code_point))
        self[code_point] = ord(replacement) if len(replacement) == 1 else replacement
        return self[code_point]
