"""Batch and streaming readers for the Parquet tables in a data directory. A table is a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillgate.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the table's existing and newly arriving files as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source treats a plain path as a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so it can prune joins and unions that use it."""
    return spark.createDataFrame([], schema).limit(0)
