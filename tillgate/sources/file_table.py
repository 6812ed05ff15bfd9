"""A Parquet table that supports exact lookups by ``file_id`` without a full scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from tillgate.functions.values import to_column

_LINE_BITS = 17


class FileTable:
    """A table hash-partitioned on ``file_id`` into ``shards`` partitions, each sorted by ``file_id``.

    A lookup reads one partition, where Parquet statistics skip the pages of other files. One partition per file would
    also allow pruning, but would create millions of small files. Readers must use the same shard count as the writer.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, shards: int = 32):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.shards = shards

    def _shard(self, file_id: Column | str) -> Column:
        return pmod(xxhash64(to_column(file_id)), lit(self.shards))

    def write(self, df: DataFrame) -> None:
        """Write a new table, splitting large files across tasks by line range."""
        sharded = df.withColumns(
            {
                "shard": self._shard("file_id"),
                "lines": shiftright("line_no", _LINE_BITS),
            }
        )
        rebalanced = sharded.hint("rebalance", "shard", "lines").drop("lines")
        rebalanced.sortWithinPartitions(
            "shard", "file_id", "line_no"
        ).write.partitionBy("shard").parquet(self.path)

    def fetch(self, file_id: str | None) -> DataFrame:
        df = self.spark.read.schema(f"{self.schema}, shard bigint").parquet(self.path)
        lookup_key = lit(file_id).cast("string")
        return df.filter(
            (col("shard") == self._shard(lookup_key)) & (col("file_id") == lookup_key)
        ).drop("shard")
